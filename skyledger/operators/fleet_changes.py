"""Applying aircraft, airport and seat change requests to the cleaned dimension tables.

Deletes of an aircraft or airport still used by a flight are refused ('restricted');
deleting an aircraft also deletes its seats. Names arrive either as plain text or as
language-keyed JSON; tables store plain text, so a JSON object gives its 'en' value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.changes import change_position
from skyledger.operators.keyed_changes import first_unnamed, named, replay_keyed, union_all
from skyledger.schema import REQUIRED_FIELDS

UPDATABLE = {
    "aircraft": ["model", "range"],
    "airport": ["airport_name", "city", "timezone", "coordinates"],
    "seat": ["fare_conditions"],
}


def plain_name(c: str | Column) -> Column:
    """Plain text of a name: a JSON object gives its 'en' member, other text is kept."""
    text = F.col(c) if isinstance(c, str) else c
    is_object = F.ltrim(text).startswith("{") & F.from_json(text, "map<string,string>").isNotNull()
    return F.when(is_object, F.get_json_object(text, "$.en")).otherwise(text)


def _validity(entity: str) -> Column:
    any_updatable = F.lit(False)
    for f in UPDATABLE[entity]:
        any_updatable = any_updatable | named(f)
    return (
        F.when((F.col("op") == "insert") & first_unnamed(REQUIRED_FIELDS[entity]).isNotNull(), F.lit("missing_field"))
        .when((F.col("op") == "update") & ~any_updatable, F.lit("no_fields"))
    )


def _supplied(f: str, value: Column | None = None) -> Column:
    return F.when(named(f), value if value is not None else F.col(f))


def apply_fleet_changes(aircraft: DataFrame, airports: DataFrame, seats: DataFrame, flights: DataFrame,
                        changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Returns (aircraft, airports, seats, outcomes (seq, entity, op, outcome))."""
    c = changes.withColumn("pos", change_position())
    used_aircraft = flights.select("aircraft_code").where(F.col("aircraft_code").isNotNull()).distinct()
    used_airports = (
        flights.select(F.explode(F.array("departure_airport", "arrival_airport")).alias("airport_code"))
        .where(F.col("airport_code").isNotNull())
        .distinct()
    )

    def requests(entity: str, used: DataFrame | None, key: str) -> DataFrame:
        rows = c.where(F.col("entity") == entity).withColumn("invalid", _validity(entity))
        if used is None:
            return rows.withColumn("restricted", F.lit(False))
        return (
            rows.join(used.select(F.col(key).alias("_used")), F.col(key) == F.col("_used"), "left")
            .withColumn("restricted", (F.col("op") == "delete") & F.col("_used").isNotNull())
            .drop("_used")
        )

    ac_req = requests("aircraft", used_aircraft, "aircraft_code")
    new_aircraft, ac_out, ac_deleted = replay_keyed(
        aircraft, ac_req, ["aircraft_code"], ["model", "range"],
        insert_fields={"model": _supplied("model", plain_name("model")), "range": _supplied("range")},
        update_fields={"model": plain_name("model"), "range": F.col("range")},
    )

    seat_req = requests("seat", None, "aircraft_code")
    seat_keys = seats.select("aircraft_code", "seat_no").unionByName(
        seat_req.select("aircraft_code", "seat_no")
    ).where(F.col("aircraft_code").isNotNull() & F.col("seat_no").isNotNull()).distinct()
    seat_kills = ac_deleted.join(seat_keys, "aircraft_code").select("aircraft_code", "seat_no", "pos")
    new_seats, seat_out, _ = replay_keyed(
        seats, seat_req, ["aircraft_code", "seat_no"], ["fare_conditions"],
        insert_fields={"fare_conditions": _supplied("fare_conditions")},
        update_fields={"fare_conditions": F.col("fare_conditions")},
        kills=seat_kills,
    )

    ap_req = requests("airport", used_airports, "airport_code")
    new_airports, ap_out, _ = replay_keyed(
        airports, ap_req, ["airport_code"], ["airport_name", "city", "coordinates", "timezone"],
        insert_fields={
            "airport_name": _supplied("airport_name", plain_name("airport_name")),
            "city": _supplied("city", plain_name("city")),
            "coordinates": _supplied("coordinates"),
            "timezone": _supplied("timezone"),
        },
        update_fields={
            "airport_name": plain_name("airport_name"),
            "city": plain_name("city"),
            "coordinates": F.col("coordinates"),
            "timezone": F.col("timezone"),
        },
    )
    outcomes = union_all([ac_out, seat_out, ap_out]).join(c.select("seq", "entity", "op"), "seq").select(
        "seq", "entity", "op", "outcome"
    )
    return new_aircraft, new_airports, new_seats, outcomes
