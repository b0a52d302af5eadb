"""Distributed numbering of ordered rows.

A global ``row_number()`` window would pull every row into one task. Instead rows are
range-partitioned on the order, numbered inside each partition, and shifted by the
running total of the partition sizes (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_sequence(df: DataFrame, order: list[Column], name: str, start: Column | int = 1) -> DataFrame:
    """Add ``name`` = ``start`` + position of each row in ``order`` (0-based), over all rows.

    ``order`` must be a total order (end it on a unique column). The intermediate with
    partition ids is checkpointed so both uses of it see the same partitioning.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    parted = (
        df.repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("bigint"),
        ),
    ).select("_part", "_offset")
    return (
        local.join(offsets, "_part")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def running_states(events: DataFrame, key: list[str], order: list[str], fields: list[str], opens: str,
                   at: str) -> DataFrame:
    """Carries states along the ordered events of each key, however many events a key has.

    Each of ``fields`` is a struct that an event may set or leave NULL; it is replaced by the last
    one set up to and including the event. ``state`` counts the events of the key so far for which
    the column ``opens`` holds, and ``next_at`` is ``at`` of the key's next event (NULL after the
    last). ``order`` must order the events of a key fully; keys must not be NULL.

    Events are range-partitioned by key and order, so a key with very many events is spread over
    several tasks. Only keys at the edges of a partition, at most two each, can go on in another;
    what they had reached there is carried over as one row per partition.
    """
    parted = events.repartitionByRange(*key, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part", *key).orderBy(*order)
    so_far = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = parted.withColumns({f: F.last(f, ignorenulls=True).over(so_far) for f in fields} | {
        "state": F.sum(F.col(opens).cast("long")).over(so_far), "next_at": F.lead(F.struct(at)).over(local)})

    edges = parted.groupBy("_part").agg(F.min(F.struct(*key)).alias("a"), F.max(F.struct(*key)).alias("b")).select(
        F.explode(F.array("a", "b")).alias("k")).select(*[F.col(f"k.{k}").alias(k) for k in key]).distinct()
    place = F.struct(*order)
    parts = parted.join(edges, key, "left_semi").groupBy("_part", *key).agg(
        F.sum(F.col(opens).cast("long")).alias("_state"), F.min_by(F.struct(at), place).alias("_first"),
        *[F.max_by(f, F.when(F.col(f).isNotNull(), place)).alias(f"_{f}") for f in fields])
    along = Window.partitionBy(*key).orderBy("_part")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_part", *key, F.sum("_state").over(before).alias("_state"), F.lead("_first").over(along).alias("_first"),
                           *[F.last(f"_{f}", ignorenulls=True).over(before).alias(f"_{f}") for f in fields])
    return rows.join(carried, ["_part", *key], "left").withColumns(
        {f: F.coalesce(f, f"_{f}") for f in fields}
        | {"state": F.col("state") + F.coalesce("_state", F.lit(0)), "next_at": F.coalesce("next_at", "_first")[at]}
    ).drop("_part", "_state", "_first", *[f"_{f}" for f in fields])
