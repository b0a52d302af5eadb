"""Nesting cleaned tables into documents, and flattening documents back into rows.

Collections: aircrafts (seat map embedded), airports, flights (aircraft and both
airports embedded as copies) and bookings (tickets > legs > boarding pass).
Every document starts at version 1. Arrays are sorted by their key when built, so a
document's content never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.exprs import display_text, route
from skyledger.schema import SEAT_STRUCT

CONTACT_DATA = "{}"


def nest_aircraft(aircraft: DataFrame, seats: DataFrame) -> DataFrame:
    """One document per aircraft with its seats sorted by seat label; no seats gives []."""
    seat_maps = seats.groupBy("aircraft_code").agg(
        F.array_sort(F.collect_list(F.struct("seat_no", "fare_conditions"))).alias("seats")
    )
    empty = F.array().cast(T.ArrayType(SEAT_STRUCT))
    return aircraft.join(seat_maps, "aircraft_code", "left").select(
        F.col("aircraft_code").alias("_id"),
        display_text("model").alias("model"),
        "range",
        F.coalesce("seats", empty).alias("seats"),
        F.lit(1).cast("bigint").alias("version"),
    )


def nest_airports(airports: DataFrame) -> DataFrame:
    """One document per airport with display names filled in."""
    return airports.select(
        F.col("airport_code").alias("_id"),
        display_text("airport_name").alias("airport_name"),
        display_text("city").alias("city"),
        "coordinates",
        "timezone",
        F.lit(1).cast("bigint").alias("version"),
    )


def _place(prefix: str, code_col: str) -> F.Column:
    return F.struct(
        F.col(code_col).alias("airport_code"),
        display_text(f"{prefix}_name").alias("airport_name"),
        display_text(f"{prefix}_city").alias("city"),
        F.col(f"{prefix}_tz").alias("timezone"),
    )


def nest_flights(flights: DataFrame, aircraft: DataFrame, airports: DataFrame) -> DataFrame:
    """One document per flight embedding copies of its aircraft and both airports.

    Every flight is kept; a missing dimension gives 'Unknown' names and a NULL timezone.
    """
    a = aircraft.select(F.col("aircraft_code").alias("a_code"), F.col("model").alias("a_model"))

    def place(prefix: str) -> DataFrame:
        return airports.select(
            F.col("airport_code").alias(f"{prefix}_code"),
            F.col("airport_name").alias(f"{prefix}_name"),
            F.col("city").alias(f"{prefix}_city"),
            F.col("timezone").alias(f"{prefix}_tz"),
        )

    joined = (
        flights.join(a, flights.aircraft_code == a.a_code, "left")
        .join(place("dep"), F.col("departure_airport") == F.col("dep_code"), "left")
        .join(place("arr"), F.col("arrival_airport") == F.col("arr_code"), "left")
    )
    return joined.select(
        F.col("flight_id").alias("_id"),
        "flight_no",
        "scheduled_departure",
        "scheduled_arrival",
        "status",
        "actual_departure",
        "actual_arrival",
        F.struct(F.col("aircraft_code").alias("code"), display_text("a_model").alias("model")).alias("aircraft"),
        _place("dep", "departure_airport").alias("departure"),
        _place("arr", "arrival_airport").alias("arrival"),
        F.lit(1).cast("bigint").alias("version"),
    )


def nest_bookings(
    bookings: DataFrame, tickets: DataFrame, legs: DataFrame, routes: DataFrame, passes: DataFrame
) -> DataFrame:
    """Booking documents: tickets with their flight legs, each leg with its boarding pass.

    Inner joins drop legs whose flight is missing, tickets with no leg and bookings with
    no ticket. A leg carries its flight's number, route and departure; its pass is set
    only when the boarding number is neither NULL nor 0. A ticket number listed by two
    bookings appears in both.

    Legs are shuffled twice (by flight for the flight columns, then by ticket for the
    passes, the tickets and the per-ticket grouping); the last grouping is per booking.
    """
    flight_cols = routes.select("flight_id", "flight_no", "route", "scheduled_departure")
    # Passes gathered per ticket, so they meet the legs on ticket_no alone: that join, the
    # tickets join and the per-ticket grouping then share one partitioning by ticket_no.
    passes_per_ticket = passes.groupBy("ticket_no").agg(
        F.collect_list(F.struct("flight_id", "boarding_no", "seat_no")).alias("ticket_passes")
    )
    legs_with_flight = legs.join(flight_cols, "flight_id").join(passes_per_ticket, "ticket_no", "left")
    # Each leg meets every pass with its (ticket_no, flight_id), or none (as a left join would).
    matching = F.filter(F.coalesce("ticket_passes", F.array()), lambda p: p["flight_id"] == F.col("flight_id"))
    leg_rows = legs_with_flight.withColumn("p", F.explode_outer(matching)).select(
        "ticket_no",
        F.struct(
            "flight_id",
            "flight_no",
            "route",
            "scheduled_departure",
            "fare_conditions",
            "amount",
            F.when(
                F.col("p.boarding_no").isNotNull() & (F.col("p.boarding_no") != 0),
                F.struct(F.col("p.boarding_no").alias("boarding_no"), F.col("p.seat_no").alias("seat_no")),
            ).alias("boarding_pass"),
        ).alias("leg"),
    )
    ticket_docs = (
        tickets.join(leg_rows, "ticket_no")
        .groupBy("book_ref", "ticket_no")
        .agg(F.min("passenger_id").alias("passenger_id"), F.sort_array(F.collect_list("leg")).alias("flight_legs"))
        .select(
            "book_ref",
            F.struct("ticket_no", "passenger_id", F.lit(CONTACT_DATA).alias("contact_data"), "flight_legs").alias(
                "ticket"
            ),
        )
    )
    per_booking = ticket_docs.groupBy("book_ref").agg(F.sort_array(F.collect_list("ticket")).alias("tickets"))
    return bookings.join(per_booking, "book_ref").select(
        F.col("book_ref").alias("_id"),
        "book_date",
        "total_amount",
        "tickets",
        F.lit(1).cast("bigint").alias("version"),
    )


# --- Embedded rows straight from the tables ------------------------------------------------
#
# What flattening the built booking documents would give, without building them: reports and
# searches that only need the embedded rows join the tables and gather nothing.

def booked_tickets(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Tickets that booking documents embed, as ``flatten_tickets`` gives them, with version."""
    flown = legs.join(flights.select("flight_id"), "flight_id", "left_semi").select("ticket_no")
    return (
        tickets.join(flown, "ticket_no", "left_semi").groupBy("book_ref", "ticket_no").agg(F.min("passenger_id").alias("passenger_id"))
        .join(bookings.select("book_ref"), "book_ref")
        .select("ticket_no", "book_ref", "passenger_id", F.lit(1).cast("bigint").alias("version"))
    )


def booked_legs(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, routes: DataFrame, passes: DataFrame) -> DataFrame:
    """Legs that booking documents embed, as ``flatten_legs`` gives them, with book_ref and version.

    A leg with several boarding passes is embedded once for each; there are few such legs, so
    passes are counted first.
    """
    repeated = passes.groupBy("ticket_no", "flight_id").agg(F.count("*").alias("_copies")).where("_copies > 1")
    return (
        legs.join(routes.select("flight_id", "route"), "flight_id")
        .join(repeated, ["ticket_no", "flight_id"], "left")
        .join(tickets.select("ticket_no", "book_ref").join(bookings.select("book_ref"), "book_ref"), "ticket_no")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)).cast("int"))))
        .select("ticket_no", "flight_id", "fare_conditions", "amount", "route", "book_ref", F.lit(1).cast("bigint").alias("version"))
    )


def booked_passes(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame, passes: DataFrame) -> DataFrame:
    """Boarding passes that booking documents embed, as ``flatten_boarding_passes`` gives them."""
    return (
        passes.where("boarding_no != 0")
        .join(legs.select("ticket_no", "flight_id"), ["ticket_no", "flight_id"])
        .join(flights.select("flight_id"), "flight_id")
        .join(tickets.select("ticket_no", "book_ref").join(bookings.select("book_ref"), "book_ref"), "ticket_no")
        .select("ticket_no", "flight_id", "boarding_no", "seat_no")
    )


def booked_bookings(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Booking documents without their tickets: _id, book_date, total_amount, version."""
    flown = legs.join(flights.select("flight_id"), "flight_id", "left_semi").select("ticket_no")
    return bookings.join(tickets.join(flown, "ticket_no", "left_semi"), "book_ref", "left_semi").select(
        F.col("book_ref").alias("_id"), "book_date", "total_amount", F.lit(1).cast("bigint").alias("version"))


def flatten_flights(docs: DataFrame) -> DataFrame:
    """Flight documents back to the flat flights layout plus version (1 when NULL)."""
    return docs.select(
        F.col("_id").alias("flight_id"),
        "flight_no",
        "scheduled_departure",
        "scheduled_arrival",
        F.col("departure.airport_code").alias("departure_airport"),
        F.col("arrival.airport_code").alias("arrival_airport"),
        "status",
        F.col("aircraft.code").alias("aircraft_code"),
        "actual_departure",
        "actual_arrival",
        F.coalesce("version", F.lit(1).cast("bigint")).alias("version"),
    )


def flatten_tickets(docs: DataFrame) -> DataFrame:
    """One row per embedded ticket: ticket_no, book_ref, passenger_id."""
    return docs.select(F.col("_id").alias("book_ref"), F.explode("tickets").alias("t")).select(
        F.col("t.ticket_no").alias("ticket_no"), "book_ref", F.col("t.passenger_id").alias("passenger_id")
    )


def embedded_legs(docs: DataFrame) -> DataFrame:
    """One row per embedded leg with its booking, ticket and the whole leg struct."""
    return (
        docs.select(F.col("_id").alias("book_ref"), "version", F.explode("tickets").alias("t"))
        .select("book_ref", "version", F.col("t.ticket_no").alias("ticket_no"), F.explode("t.flight_legs").alias("leg"))
    )


def flatten_legs(docs: DataFrame) -> DataFrame:
    """One row per embedded leg: ticket_no, flight_id, fare_conditions, amount, route."""
    return leg_columns(embedded_legs(docs))


def leg_columns(embedded: DataFrame) -> DataFrame:
    """``flatten_legs`` from rows of ``embedded_legs``."""
    return embedded.select(
        "ticket_no",
        F.col("leg.flight_id").alias("flight_id"),
        F.col("leg.fare_conditions").alias("fare_conditions"),
        F.col("leg.amount").alias("amount"),
        F.col("leg.route").alias("route"),
    )


def flatten_seats(docs: DataFrame) -> DataFrame:
    """One row per embedded seat: aircraft_code, seat_no, fare_conditions."""
    return docs.select(F.col("_id").alias("aircraft_code"), F.explode("seats").alias("s")).select(
        "aircraft_code", F.col("s.seat_no").alias("seat_no"), F.col("s.fare_conditions").alias("fare_conditions")
    )


def flatten_boarding_passes(docs: DataFrame) -> DataFrame:
    """One row per embedded leg that carries a boarding pass."""
    return pass_columns(embedded_legs(docs))


def pass_columns(embedded: DataFrame) -> DataFrame:
    """``flatten_boarding_passes`` from rows of ``embedded_legs``."""
    return embedded.where(F.col("leg.boarding_pass").isNotNull()).select(
        "ticket_no",
        F.col("leg.flight_id").alias("flight_id"),
        F.col("leg.boarding_pass.boarding_no").alias("boarding_no"),
        F.col("leg.boarding_pass.seat_no").alias("seat_no"),
    )


def document_routes(flight_docs: DataFrame) -> DataFrame:
    """Flight documents with the route built from their embedded airport codes."""
    return flight_docs.withColumn("route", route("departure.airport_code", "arrival.airport_code"))


# --- Reference SQL (DuckDB) for flattened documents, from flat joins over the raw tables. ---

def _display_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END"


def _documents_cte() -> str:
    from skyledger.operators.clean import CLEAN_TABLES_CTE

    return CLEAN_TABLES_CTE + (
        ", d_flights AS (SELECT f.flight_id AS _id, f.flight_no, f.scheduled_departure, f.scheduled_arrival, "
        "f.status, f.actual_departure, f.actual_arrival, f.aircraft_code AS code, "
        + _display_sql("a.model") + " AS model, f.departure_airport AS dep, f.arrival_airport AS arr, "
        + _display_sql("ap.city") + " AS arr_city FROM c_flights f "
        "LEFT JOIN c_aircraft a ON a.aircraft_code = f.aircraft_code "
        "LEFT JOIN c_airports ap ON ap.airport_code = f.arrival_airport), "
        "d_legs AS (SELECT b.book_ref, t.ticket_no, l.flight_id, l.fare_conditions, l.amount, r.route, "
        "p.boarding_no, p.seat_no FROM c_bookings b JOIN c_tickets t ON t.book_ref = b.book_ref "
        "JOIN c_legs l ON l.ticket_no = t.ticket_no JOIN c_routes r ON r.flight_id = l.flight_id "
        "LEFT JOIN c_passes p ON p.ticket_no = l.ticket_no AND p.flight_id = l.flight_id), "
        "d_passes AS (SELECT ticket_no, flight_id, boarding_no, seat_no FROM d_legs "
        "WHERE boarding_no IS NOT NULL AND boarding_no <> 0), "
        "d_aircraft AS (SELECT a.aircraft_code AS _id, a.range, "
        "(SELECT count(*) FROM c_seats s WHERE s.aircraft_code = a.aircraft_code) AS capacity FROM c_aircraft a) "
    )


DOCUMENTS_CTE = _documents_cte()

FLATTEN_FLIGHTS_SQL = DOCUMENTS_CTE + "SELECT *, 1::BIGINT AS version FROM c_flights"
FLATTEN_TICKETS_SQL = DOCUMENTS_CTE + (
    "SELECT t.ticket_no, t.book_ref, min(t.passenger_id) AS passenger_id FROM c_tickets t "
    "WHERE EXISTS (SELECT 1 FROM d_legs l WHERE l.book_ref = t.book_ref AND l.ticket_no = t.ticket_no) "
    "GROUP BY t.book_ref, t.ticket_no"
)
FLATTEN_LEGS_SQL = DOCUMENTS_CTE + "SELECT ticket_no, flight_id, fare_conditions, amount, route FROM d_legs"
FLATTEN_SEATS_SQL = DOCUMENTS_CTE + (
    "SELECT s.aircraft_code, s.seat_no, s.fare_conditions FROM c_seats s "
    "WHERE s.aircraft_code IN (SELECT aircraft_code FROM c_aircraft)"
)
FLATTEN_BOARDING_PASSES_SQL = DOCUMENTS_CTE + "SELECT * FROM d_passes"
NEST_AIRPORTS_SQL = DOCUMENTS_CTE + (
    "SELECT airport_code AS _id, " + _display_sql("airport_name") + " AS airport_name, "
    + _display_sql("city") + " AS city, coordinates, timezone, 1::BIGINT AS version FROM c_airports"
)
