"""Looks up everything that the update and delete requests of the change feeds name.

Each job returns one table for all its entities; columns that an entity lacks are NULL. A
key without a match gives one row with ``found`` false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.exprs import display_text
from skyledger.operators import documents, search
from skyledger.plans.tables import CleanTables

ROW_FIELDS = (
    "entity string, found boolean, book_ref string, book_date timestamp_ntz, total_amount bigint, ticket_no bigint, "
    "passenger_id string, flight_id bigint, fare_conditions string, amount bigint, boarding_no bigint, seat_no string, "
    "aircraft_code string, model string, range bigint, airport_code string, airport_name string, city string, "
    "coordinates string, timezone string"
)
DOCUMENT_FIELDS = (
    "collection string, id string, found boolean, flight_no string, scheduled_departure timestamp_ntz, "
    "scheduled_arrival timestamp_ntz, departure_airport string, arrival_airport string, status string, "
    "aircraft_code string, actual_departure timestamp_ntz, actual_arrival timestamp_ntz, model string, range bigint, "
    "airport_name string, city string, coordinates string, timezone string, version bigint"
)
EMBEDDED_FIELDS = (
    "entity string, found boolean, ticket_no bigint, book_ref string, passenger_id string, flight_id bigint, "
    "boarding_no bigint, aircraft_code string, seat_no string, fare_conditions string, version bigint"
)


def _targets(changes: DataFrame, keys: list[str], entity: str | None = None) -> DataFrame:
    """Distinct whole keys of the requests that update or delete."""
    wanted = changes.where(F.col("op").isin("update", "delete")).dropna(subset=keys)
    return (wanted if entity is None else wanted.where(F.col("entity") == entity)).select(*keys).distinct()


def _stack(parts: list[DataFrame], fields: str) -> DataFrame:
    """All ``parts`` under the columns of ``fields``, in that order."""
    columns = [f.strip().split(" ") for f in fields.split(",")]
    rows = None
    for part in parts:
        own = part.select(*((F.col(n) if n in part.columns else F.lit(None)).cast(kind).alias(n) for n, kind in columns))
        rows = own if rows is None else rows.unionByName(own)
    return rows


def _shown(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({n: display_text(n) for n in names})


def lookup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of the bookings, tickets, legs, passes, aircraft, airports and seats that requests name."""
    t = CleanTables(spark, folder)
    bookings, fleet = t.changes("booking_changes"), t.changes("fleet_changes")
    wanted = [
        ("booking", bookings, t.bookings, ["book_ref"]),
        ("ticket", bookings, t.tickets, ["ticket_no"]),
        ("leg", bookings, t.legs, ["ticket_no", "flight_id"]),
        ("boarding_pass", bookings, t.passes, ["ticket_no", "flight_id"]),
        ("aircraft", fleet, _shown(t.aircraft, "model"), ["aircraft_code"]),
        ("airport", fleet, _shown(t.airports, "airport_name", "city"), ["airport_code"]),
        ("seat", fleet, t.seats, ["aircraft_code", "seat_no"]),
    ]
    return _stack(
        [search.lookup_rows(rows, _targets(feed, keys, name), keys).withColumn("entity", F.lit(name)) for name, feed, rows, keys in wanted],
        ROW_FIELDS,
    )


def lookup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flight, aircraft and airport documents that requests name, flat with their version."""
    t = CleanTables(spark, folder)
    fleet = t.changes("fleet_changes")
    flights = documents.flatten_flights(t.flight_docs)
    aircraft = _shown(t.aircraft_docs, "model").select(
        F.col("_id").alias("aircraft_code"), "model", F.coalesce("range", F.lit(0)).alias("range"), "version")
    airports = _shown(t.airport_docs, "airport_name", "city").select(
        F.col("_id").alias("airport_code"), "airport_name", "city",
        F.coalesce("coordinates", F.lit("")).alias("coordinates"), F.coalesce("timezone", F.lit("")).alias("timezone"), "version")
    wanted = [
        ("flights", flights, "flight_id", _targets(t.changes("flight_changes"), ["flight_id"])),
        ("aircrafts", aircraft, "aircraft_code", _targets(fleet, ["aircraft_code"], "aircraft")),
        ("airports", airports, "airport_code", _targets(fleet, ["airport_code"], "airport")),
    ]
    return _stack(
        [search.lookup_rows(docs, keys, [key]).withColumnRenamed(key, "id").withColumn("collection", F.lit(name)) for name, docs, key, keys in wanted],
        DOCUMENT_FIELDS,
    )


def lookup_embedded(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded tickets, boarding passes and seats that requests name, with their document's version.

    Only the bookings of the named tickets are nested, and only with those tickets.
    """
    t = CleanTables(spark, folder)
    changes = t.changes("booking_changes")
    tickets, passes = _targets(changes, ["ticket_no"], "ticket"), _targets(changes, ["ticket_no", "flight_id"], "boarding_pass")
    seats = _targets(t.changes("fleet_changes"), ["aircraft_code", "seat_no"], "seat")
    named = tickets.union(passes.select("ticket_no")).distinct()
    own = [df.join(named, "ticket_no", "left_semi") for df in (t.tickets, t.legs, t.passes)]
    docs = documents.nest_bookings(t.bookings, own[0], own[1], t.routes, own[2])
    found = [
        ("ticket", search.lookup_embedded_tickets(docs, tickets)),
        ("boarding_pass", search.lookup_embedded_passes(docs, passes).drop("book_ref")),
        ("seat", search.lookup_embedded_seats(t.aircraft_docs, seats)),
    ]
    return _stack([rows.withColumn("entity", F.lit(name)) for name, rows in found], EMBEDDED_FIELDS)
