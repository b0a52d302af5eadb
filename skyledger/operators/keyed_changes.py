"""Applying keyed insert/update/delete requests to a table, set-based.

An insert on an absent key creates it; on a present key it is refused and changes
nothing. A delete on a present key removes it; on an absent key it changes nothing.
Both are idempotent set/reset steps, so whether a key exists just before a change is
decided by the last create or delete event before it, or by the initial table when
there is none: a per-key running ``last`` over the ordered changes. A field's final
value is the one set by the latest applied insert or update naming it, a max of
(position, value) per key.

Outcomes: applied, missing_field, no_fields, duplicate_key, not_found, restricted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def named(field: str) -> Column:
    """The request names ``field`` in ``set_fields`` (a named NULL counts as supplied)."""
    return F.coalesce(F.array_contains("set_fields", field), F.lit(False))


def first_unnamed(fields: list[str]) -> Column:
    """The first of ``fields`` the request does not name, or NULL."""
    return F.coalesce(*[F.when(~named(f), F.lit(f)) for f in fields], F.lit(None).cast("string"))


def replay_keyed(
    initial: DataFrame,
    changes: DataFrame,
    key: list[str],
    fields: list[str],
    insert_fields: dict[str, Column],
    update_fields: dict[str, Column],
    kills: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay ``changes`` (already carrying ``pos``, ``invalid`` and ``restricted``) on ``initial``.

    ``invalid`` is the state-independent outcome (missing_field, no_fields) or NULL;
    ``restricted`` marks deletes refused while the key is in use. ``insert_fields`` and
    ``update_fields`` map each field to the value an applied request sets (update
    fields only when named). ``kills`` holds (key, pos) deletes cascaded from elsewhere.

    Returns (final rows, outcomes (seq, outcome), applied deletes (key, pos)).
    """
    events = changes.select(
        *key, "pos", "seq", "op", "invalid", "restricted",
        *[v.alias(f"_ins_{f}") for f, v in insert_fields.items()],
        *[F.when(named(f), F.struct(v.alias("v"))).alias(f"_upd_{f}") for f, v in update_fields.items()],
        F.when((F.col("op") == "insert") & F.col("invalid").isNull(), F.lit("create"))
        .when((F.col("op") == "delete") & ~F.coalesce(F.col("restricted"), F.lit(False)), F.lit("delete"))
        .alias("effect"),
        F.lit(True).alias("is_change"),
    )
    if kills is not None:
        filler = [c for c in events.columns if c not in key + ["pos", "effect", "is_change"]]
        kill_rows = kills.select(*key, "pos").select(
            "*", *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in filler],
            F.lit("delete").alias("effect"), F.lit(False).alias("is_change"),
        )
        events = events.unionByName(kill_rows)

    # A NULL key never matches, as in SQL: such inserts always add a row of their own and
    # such updates and deletes find nothing.
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    present = initial.select(*key).distinct().withColumn("initially", F.lit(True))
    order = Window.partitionBy(*key).orderBy("pos")
    before = F.last("effect", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    judged = (
        events.join(present, key, "left")
        .withColumn("alive_before", ~null_key & F.coalesce(before == "create", F.col("initially"), F.lit(False)))
        .withColumn(
            "outcome",
            F.when(F.col("invalid").isNotNull(), F.col("invalid"))
            .when((F.col("op") == "insert") & F.col("alive_before"), F.lit("duplicate_key"))
            .when(F.col("op") == "insert", F.lit("applied"))
            .when(~F.col("alive_before"), F.lit("not_found"))
            .when((F.col("op") == "delete") & F.coalesce(F.col("restricted"), F.lit(False)), F.lit("restricted"))
            .otherwise(F.lit("applied")),
        )
    )
    changed = judged.where("is_change")
    applied = changed.where(F.col("outcome") == "applied")

    # Final existence: the last create/delete event per key, else the initial table.
    last_effect = events.where(F.col("effect").isNotNull()).groupBy(*key).agg(
        F.max_by("effect", "pos").alias("last_effect")
    )
    # Latest value per field among applied inserts and applied updates naming it.
    setters = applied.where(F.col("op").isin("insert", "update")).select(
        *key, "pos", "op",
        *[
            F.when(F.col("op") == "insert", F.struct(F.col(f"_ins_{f}").alias("v")))
            .otherwise(F.col(f"_upd_{f}") if f in update_fields else F.lit(None))
            .alias(f)
            for f in fields
        ],
    )
    latest = setters.groupBy(*key).agg(
        *[F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("pos").alias("p"), F.col(f).alias("s")))).alias(f"_{f}")
          for f in fields]
    )
    created_keys = applied.where((F.col("op") == "insert") & ~null_key).select(*key).distinct()
    keyless_rows = applied.where((F.col("op") == "insert") & null_key).select(
        *key, *[F.col(f"_ins_{f}").alias(f) for f in fields]
    )
    base = initial.unionByName(
        created_keys.join(initial.select(*key).distinct(), key, "left_anti").select(
            *key, *[F.lit(None).cast(initial.schema[f].dataType).alias(f) for f in fields]
        )
    )
    final = (
        base.join(last_effect, key, "left")
        .where(F.coalesce(F.col("last_effect") == "create", F.lit(True)))
        .join(latest, key, "left")
        .select(*key, *[
            F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.s.v")).otherwise(F.col(f)).alias(f) for f in fields
        ])
        .select(*initial.columns)
    ).unionByName(keyless_rows.select(*initial.columns))
    deletes = applied.where(F.col("op") == "delete").select(*key, "pos")
    return final, changed.select("seq", "outcome"), deletes


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
