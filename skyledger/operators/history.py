"""Every state that flights, aircraft and airports have had under their change feeds.

A state holds from the change that opened it (NULL: from before all changes) until the next
applied change to the same record. Fields that a change leaves alone are carried over from the
state before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exprs import display_text
from skyledger.functions.sequence import running_states
from skyledger.operators.changes import FLIGHT_FIELDS, apply_flight_changes
from skyledger.operators.fleet_changes import apply_fleet_changes, plain_name
from skyledger.operators.keyed_changes import named


def record_history(records: DataFrame, applied: DataFrame, key: str, fields: dict[str, Column],
                   defaults: dict[str, Column] | None = None) -> DataFrame:
    """History of ``records`` under their ``applied`` changes (a change feed with the record's key).

    ``fields`` gives the value that a change sets where it names the field. An insert sets all of
    them; one that it doesn't name gets its value in ``defaults``, else NULL. Returns key, state
    (from 1), valid_from, valid_to, seq and the fields. Records and changes without a key are left
    out, as nothing can refer to them.
    """
    start = records.where(F.col(key).isNotNull()).select(
        key, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("long").alias("seq"),
        F.lit(True).alias("opens"), *[F.struct(F.col(f).alias("v")).alias(f) for f in fields])

    def setting(f: str, value: Column) -> Column:
        unnamed = (defaults or {}).get(f, F.lit(None).cast(records.schema[f].dataType))
        return F.when(named(f), F.struct(value.alias("v"))).when(F.col("op") == "insert", F.struct(unnamed.alias("v")))

    events = applied.where(F.col(key).isNotNull()).select(
        key, F.col("received_at").alias("valid_from"), "seq", (F.col("op") != "delete").alias("opens"),
        *[setting(f, value).alias(f) for f, value in fields.items()])
    return (
        running_states(start.unionByName(events), [key], ["valid_from", "seq"], list(fields), "opens", "valid_from")
        .where("opens")
        .select(key, "state", "valid_from", F.col("next_at").alias("valid_to"), "seq",
                *[F.col(f"{f}.v").alias(f) for f in fields])
    )


def flight_history(flights: DataFrame, legs: DataFrame, passes: DataFrame, changes: DataFrame) -> DataFrame:
    """All states of all flights; those without valid_to are the flights left after the feed."""
    outcomes = apply_flight_changes(flights, legs, passes, changes)[3].where("outcome = 'applied'")
    applied = changes.drop("flight_id").join(outcomes.select("seq", "flight_id"), "seq")
    # An insert never carries actual times, and a missing or NULL status means 'Scheduled'.
    inserted = F.col("op") == "insert"
    values = {f: F.col(f) for f in FLIGHT_FIELDS} | {
        "status": F.when(inserted, F.coalesce("status", F.lit("Scheduled"))).otherwise(F.col("status")),
        **{f: F.when(~inserted, F.col(f)) for f in ("actual_departure", "actual_arrival")}}
    return record_history(flights, applied, "flight_id", values, {"status": F.lit("Scheduled")})


def fleet_history(aircraft: DataFrame, airports: DataFrame, seats: DataFrame, flights: DataFrame,
                  changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All states of aircraft (model) and of airports (name and city)."""
    outcomes = apply_fleet_changes(aircraft, airports, seats, flights, changes)[3].where("outcome = 'applied'")
    applied = changes.join(outcomes.select("seq"), "seq", "left_semi")
    return (
        record_history(aircraft, applied.where("entity = 'aircraft'"), "aircraft_code", {"model": plain_name("model")}),
        record_history(airports, applied.where("entity = 'airport'"), "airport_code",
                       {"airport_name": plain_name("airport_name"), "city": plain_name("city")}),
    )


def as_of(rows: DataFrame, at: str, code: str, history: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
    """Adds to each row the ``fields`` (new name: history column) that held for its ``code`` at its time ``at``.

    A state that began at that very moment counts. Rows without a time take the values from
    before all changes. 'Unknown' stands for a missing record or value. States of one record
    never overlap, so no row is repeated.
    """
    states = history.select(F.col(key).alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
                            *[F.col(old).alias(new) for new, old in fields.items()])
    begun = F.col("_from").isNull() | F.coalesce(F.col("_from") <= F.col(at), F.lit(False))
    holds = F.when(F.col(at).isNull(), F.col("_from").isNull()).otherwise(
        begun & (F.col("_to").isNull() | (F.col("_to") > F.col(at))))
    return rows.join(states, (F.col(code) == F.col("_key")) & holds, "left").drop("_key", "_from", "_to").withColumns(
        {new: display_text(new) for new in fields})


def flights_as_of(flights: DataFrame, aircraft: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with the model and airport names that held at their scheduled departure, from both histories."""
    out = as_of(flights, "scheduled_departure", "aircraft_code", aircraft, "aircraft_code", {"aircraft_model": "model"})
    for side in ("departure", "arrival"):
        out = as_of(out, "scheduled_departure", f"{side}_airport", airports, "airport_code",
                    {f"{side}_airport_name": "airport_name", f"{side}_city": "city"})
    return out.select("flight_id", "scheduled_departure", "aircraft_code", "aircraft_model", "departure_airport",
                      "departure_airport_name", "departure_city", "arrival_airport", "arrival_airport_name", "arrival_city")
