"""Applying the flight change feed to the cleaned tables, set-based.

Changes apply as if one at a time in (received_at, seq) order, but no step iterates
over changes. A key exists at a change's position when it was created before it (or
existed initially) and its first delete after creation is not earlier; that first
delete is a min-aggregation per key. A patched field keeps the value of the latest
applied update naming it, a max-aggregation of (position, value) per key. Both are
partial aggregations, so a flight that draws a large share of all changes is spread
over many tasks before the final merge.

Outcomes: applied, missing_field, no_fields, not_found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sequence import dense_sequence
from skyledger.operators.checks import first_missing_field
from skyledger.operators.patches import TablePatch

FLIGHT_FIELDS = ["flight_no", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport",
                 "status", "aircraft_code", "actual_departure", "actual_arrival"]
INSERT_FIELDS = ["flight_no", "scheduled_departure", "scheduled_arrival", "departure_airport", "arrival_airport",
                 "status", "aircraft_code"]


def change_position() -> F.Column:
    """Total order of changes: arrival time, then sequence number."""
    return F.struct(F.col("received_at"), F.col("seq"))


def _named(field: str) -> F.Column:
    return F.coalesce(F.array_contains("set_fields", field), F.lit(False))


#: By table, the kinds of keys by which a batch removes rows.
FLIGHT_REMOVALS = {name: [["flight_id"]] for name in ("flights", "ticket_flights", "boarding_passes")}


def apply_flight_changes(flights: DataFrame, legs: DataFrame, passes: DataFrame, changes: DataFrame,
                         id_mark: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(flights, legs, passes, outcomes) after the changes; see ``flight_patches``."""
    patches, outcomes = flight_patches(flights, changes, id_mark)
    return (patches["flights"].apply(flights), patches["ticket_flights"].apply(legs),
            patches["boarding_passes"].apply(passes), outcomes)


def flight_patches(flights: DataFrame, changes: DataFrame, id_mark: DataFrame | None = None
                   ) -> tuple[dict[str, TablePatch], DataFrame]:
    """Apply flight inserts, updates and deletes; deletes cascade to legs and boarding passes.

    Returns (patches by table, outcomes) with outcomes (seq, op, flight_id, outcome).
    An insert needs number, both scheduled times, both airports and aircraft; it gets the
    next id after the largest so far, status 'Scheduled' when absent or NULL, and no
    actual times. An update must name one of the nine non-key columns and sets exactly
    those it names (NULL clears). A rejected change alters nothing. ``id_mark`` (one row,
    ``last_id``) is the largest id ever given, so ids of deleted flights are not reused.
    """
    c = changes.withColumn("pos", change_position())

    # Inserts: state-independent validation, then dense new ids after the current maximum.
    inserts = c.where(F.col("op") == "insert").withColumn("missing", first_missing_field(F.lit("flight")))
    base = flights.agg(F.coalesce(F.max("flight_id"), F.lit(0)).cast("bigint").alias("_base"))
    if id_mark is not None:
        base = base.crossJoin(id_mark.agg(F.max("last_id").alias("_mark"))).select(
            F.greatest("_base", F.coalesce("_mark", F.lit(0).cast("bigint"))).alias("_base"))
    valid = inserts.where(F.col("missing").isNull()).crossJoin(base)
    created = dense_sequence(valid, [F.col("received_at"), F.col("seq")], "new_id", F.col("_base") + 1)
    new_rows = created.select(
        F.col("new_id").alias("flight_id"),
        *[F.when(_named(f), F.col(f)).alias(f) for f in INSERT_FIELDS if f != "status"],
        F.coalesce(F.when(_named("status"), F.col("status")), F.lit("Scheduled")).alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("actual_departure"),
        F.lit(None).cast("timestamp_ntz").alias("actual_arrival"),
        F.col("pos").alias("created_at"),
    )

    # Every flight id that exists at some point, with the position it starts to exist
    # (NULL for flights present before the batch).
    # Only ids some update or delete names matter, so the flights are semi-joined with
    # those first instead of listing every id.
    named_ids = c.where(F.col("op").isin("update", "delete") & F.col("flight_id").isNotNull()).select(
        "flight_id").distinct()
    births = (
        flights.select("flight_id").join(named_ids, "flight_id", "left_semi").distinct()
        .withColumn("created_at", F.lit(None).cast(c.schema["pos"].dataType))
        .unionByName(new_rows.select("flight_id", "created_at"))
        .withColumn("born", F.lit(True))
    )

    targeted = c.where(F.col("op").isin("update", "delete")).withColumn(
        "has_fields", F.exists("set_fields", lambda f: f.isin(FLIGHT_FIELDS))
    )
    deletes = targeted.where(F.col("op") == "delete").select("flight_id", F.col("pos").alias("del_pos"))
    first_delete = (
        deletes.join(births, "flight_id")
        .where(F.col("created_at").isNull() | (F.col("del_pos") > F.col("created_at")))
        .groupBy("flight_id")
        .agg(F.min("del_pos").alias("first_delete"))
    )
    judged = (
        targeted.join(births, "flight_id", "left")
        .join(first_delete, "flight_id", "left")
        .withColumn(
            "alive",
            F.coalesce("born", F.lit(False))
            & (F.col("created_at").isNull() | (F.col("pos") > F.col("created_at")))
            & (F.col("first_delete").isNull() | (F.col("pos") <= F.col("first_delete"))),
        )
        .withColumn(
            "outcome",
            F.when((F.col("op") == "update") & ~F.col("has_fields"), F.lit("no_fields"))
            .when(~F.col("alive"), F.lit("not_found"))
            .otherwise(F.lit("applied")),
        )
        # One row per request: materialized once, since the outcomes and all three tables
        # derive from it.
        .checkpoint()
    )

    # Latest applied value per field and flight.
    applied_updates = judged.where((F.col("op") == "update") & (F.col("outcome") == "applied"))
    patches = applied_updates.groupBy("flight_id").agg(
        *[F.max(F.when(_named(f), F.struct(F.col("pos").alias("p"), F.col(f).alias("v")))).alias(f"_{f}")
          for f in FLIGHT_FIELDS]
    )
    deleted = judged.where((F.col("op") == "delete") & (F.col("outcome") == "applied")).select("flight_id").distinct()

    # Only flights that some change touched are written anew.
    touched = judged.where("outcome = 'applied'").select("flight_id").distinct()
    current = flights.join(touched, "flight_id", "left_semi").unionByName(new_rows.drop("created_at"))
    patched = current.join(patches, "flight_id", "left").select(
        "flight_id",
        *[F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v")).otherwise(F.col(f)).alias(f) for f in FLIGHT_FIELDS],
    ).join(deleted, "flight_id", "left_anti")

    outcomes = reduce(DataFrame.unionByName, [
        inserts.where(F.col("missing").isNotNull()).select("seq", "op", "flight_id", F.lit("missing_field").alias("outcome")),
        created.select("seq", "op", F.col("new_id").alias("flight_id"), F.lit("applied").alias("outcome")),
        judged.select("seq", "op", "flight_id", "outcome"),
    ])
    return {"flights": TablePatch(patched, [touched]), "ticket_flights": TablePatch(removed=[deleted]),
            "boarding_passes": TablePatch(removed=[deleted])}, outcomes
