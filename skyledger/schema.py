"""Entity registry: raw and typed schemas, keys and references of the airline data.

One place describes every table, so that cleaning, key checks, searches and change
jobs all agree on names, types and keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw exports: everything is text except the integer ids the source already types.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "aircrafts_data": _struct(("aircraft_code", S), ("model", S), ("range", S)),
    "airports_data": _struct(
        ("airport_code", S), ("airport_name", S), ("city", S), ("coordinates", S), ("timezone", S)
    ),
    "flights": _struct(
        ("flight_id", L), ("flight_no", S), ("scheduled_departure", S), ("scheduled_arrival", S),
        ("departure_airport", S), ("arrival_airport", S), ("status", S), ("aircraft_code", S),
        ("actual_departure", S), ("actual_arrival", S),
    ),
    "bookings": _struct(("book_ref", S), ("book_date", S), ("total_amount", S)),
    "tickets": _struct(("ticket_no", S), ("book_ref", S), ("passenger_id", S)),
    "ticket_flights": _struct(("ticket_no", S), ("flight_id", L), ("fare_conditions", S), ("amount", S)),
    "seats": _struct(("aircraft_code", S), ("seat_no", S), ("fare_conditions", S)),
    "boarding_passes": _struct(("ticket_no", S), ("flight_id", L), ("boarding_no", L), ("seat_no", S)),
}

# Typed tables after cleaning.
CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "aircrafts_data": _struct(("aircraft_code", S), ("model", S), ("range", L)),
    "airports_data": _struct(
        ("airport_code", S), ("airport_name", S), ("city", S), ("coordinates", S), ("timezone", S)
    ),
    "flights": _struct(
        ("flight_id", L), ("flight_no", S), ("scheduled_departure", TS), ("scheduled_arrival", TS),
        ("departure_airport", S), ("arrival_airport", S), ("status", S), ("aircraft_code", S),
        ("actual_departure", TS), ("actual_arrival", TS),
    ),
    "bookings": _struct(("book_ref", S), ("book_date", TS), ("total_amount", L)),
    "tickets": _struct(("ticket_no", L), ("book_ref", S), ("passenger_id", S)),
    "ticket_flights": _struct(("ticket_no", L), ("flight_id", L), ("fare_conditions", S), ("amount", L)),
    "seats": _struct(("aircraft_code", S), ("seat_no", S), ("fare_conditions", S)),
    "boarding_passes": _struct(("ticket_no", L), ("flight_id", L), ("boarding_no", L), ("seat_no", S)),
}

FLIGHT_COLUMNS = [f.name for f in CLEAN_SCHEMAS["flights"].fields]

PRIMARY_KEYS: dict[str, list[str]] = {
    "aircrafts_data": ["aircraft_code"],
    "airports_data": ["airport_code"],
    "flights": ["flight_id"],
    "bookings": ["book_ref"],
    "tickets": ["ticket_no"],
    "ticket_flights": ["ticket_no", "flight_id"],
    "seats": ["aircraft_code", "seat_no"],
    "boarding_passes": ["ticket_no", "flight_id"],
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("flights", "departure_airport", "airports_data", "airport_code"),
    ("flights", "arrival_airport", "airports_data", "airport_code"),
    ("flights", "aircraft_code", "aircrafts_data", "aircraft_code"),
    ("tickets", "book_ref", "bookings", "book_ref"),
    ("ticket_flights", "ticket_no", "tickets", "ticket_no"),
    ("ticket_flights", "flight_id", "flights", "flight_id"),
    ("seats", "aircraft_code", "aircrafts_data", "aircraft_code"),
    ("boarding_passes", "ticket_no", "tickets", "ticket_no"),
    ("boarding_passes", "flight_id", "flights", "flight_id"),
]

# The six flight statuses the flight collection accepts, exactly as written.
FLIGHT_STATUSES = ["Scheduled", "On Time", "Delayed", "Departed", "Arrived", "Cancelled"]

# The three fare classes shown as pivot columns, in display order.
FARE_CLASSES = ["Economy", "Business", "Comfort"]

# Change feeds: the typed payload each request may carry.
CHANGE_SCHEMAS: dict[str, T.StructType] = {
    "flight_changes": _struct(
        ("seq", L), ("received_at", TS), ("op", S), ("flight_id", L), ("flight_no", S),
        ("scheduled_departure", TS), ("scheduled_arrival", TS), ("departure_airport", S),
        ("arrival_airport", S), ("status", S), ("aircraft_code", S), ("actual_departure", TS),
        ("actual_arrival", TS), ("set_fields", T.ArrayType(S)), ("expected_version", L),
    ),
    "booking_changes": _struct(
        ("seq", L), ("received_at", TS), ("entity", S), ("op", S), ("book_ref", S), ("book_date", TS),
        ("total_amount", L), ("ticket_no", L), ("passenger_id", S), ("flight_id", L),
        ("fare_conditions", S), ("amount", L), ("boarding_no", L), ("seat_no", S),
        ("set_fields", T.ArrayType(S)), ("expected_version", L),
    ),
    "fleet_changes": _struct(
        ("seq", L), ("received_at", TS), ("entity", S), ("op", S), ("aircraft_code", S), ("model", S),
        ("range", L), ("seat_no", S), ("fare_conditions", S), ("airport_code", S), ("airport_name", S),
        ("city", S), ("coordinates", S), ("timezone", S), ("set_fields", T.ArrayType(S)),
        ("expected_version", L),
    ),
}

# Fields an insert request must name, in the order they are checked, per entity.
REQUIRED_FIELDS: dict[str, list[str]] = {
    "flight": ["flight_no", "scheduled_departure", "scheduled_arrival", "departure_airport",
               "arrival_airport", "aircraft_code"],
    "booking": ["ticket_no", "book_ref", "passenger_id"],
    "ticket": ["ticket_no", "book_ref", "passenger_id"],
    "leg": ["ticket_no", "flight_id", "fare_conditions", "amount"],
    "boarding_pass": ["ticket_no", "flight_id", "boarding_no", "seat_no"],
    "aircraft": ["aircraft_code", "model", "range"],
    "airport": ["airport_code", "airport_name", "city"],
    "seat": ["aircraft_code", "seat_no", "fare_conditions"],
}

# Nested document schemas.
SEAT_STRUCT = _struct(("seat_no", S), ("fare_conditions", S))
PLACE_STRUCT = _struct(("airport_code", S), ("airport_name", S), ("city", S), ("timezone", S))
PASS_STRUCT = _struct(("boarding_no", L), ("seat_no", S))
LEG_STRUCT = _struct(
    ("flight_id", L), ("flight_no", S), ("route", S), ("scheduled_departure", TS),
    ("fare_conditions", S), ("amount", L), ("boarding_pass", PASS_STRUCT),
)
TICKET_STRUCT = _struct(
    ("ticket_no", L), ("passenger_id", S), ("contact_data", S), ("flight_legs", T.ArrayType(LEG_STRUCT)),
)

DOCUMENT_SCHEMAS: dict[str, T.StructType] = {
    "aircrafts": _struct(("_id", S), ("model", S), ("range", L), ("seats", T.ArrayType(SEAT_STRUCT)),
                         ("version", L)),
    "airports": _struct(("_id", S), ("airport_name", S), ("city", S), ("coordinates", S),
                        ("timezone", S), ("version", L)),
    "flights": _struct(
        ("_id", L), ("flight_no", S), ("scheduled_departure", TS), ("scheduled_arrival", TS),
        ("status", S), ("actual_departure", TS), ("actual_arrival", TS),
        ("aircraft", _struct(("code", S), ("model", S))), ("departure", PLACE_STRUCT),
        ("arrival", PLACE_STRUCT), ("version", L),
    ),
    "bookings": _struct(("_id", S), ("book_date", TS), ("total_amount", L),
                        ("tickets", T.ArrayType(TICKET_STRUCT)), ("version", L)),
}
