"""Cleaning: raw text exports to typed tables.

Each function takes the raw DataFrame and returns the typed one. Exact repeated raw rows
count once; keys are not enforced here (see ``checks``), so violating rows stay visible.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exprs import digits_to_long, json_member, parse_local_ts, truncate_money, whole_number

TIME_COLUMNS = ["scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival"]


def clean_aircraft(raw: DataFrame) -> DataFrame:
    """English model name from the language-keyed text (NULL if absent); range as a whole number."""
    return raw.select(
        "aircraft_code",
        json_member("model", "en").alias("model"),
        whole_number("range").alias("range"),
    )


def clean_airports(raw: DataFrame) -> DataFrame:
    """English name and city from the language-keyed text; coordinates and timezone unchanged."""
    return raw.select(
        "airport_code",
        json_member("airport_name", "en").alias("airport_name"),
        json_member("city", "en").alias("city"),
        "coordinates",
        "timezone",
    )


def clean_flights(raw: DataFrame) -> DataFrame:
    """Distinct raw flights with the four time texts read as wall-clock date-times."""
    cols = [parse_local_ts(c).alias(c) if c in TIME_COLUMNS else F.col(c) for c in raw.columns]
    return raw.distinct().select(*cols)


def clean_bookings(raw: DataFrame) -> DataFrame:
    """Distinct raw bookings; date parsed, total truncated toward zero."""
    return raw.distinct().select(
        "book_ref",
        parse_local_ts("book_date").alias("book_date"),
        truncate_money("total_amount").alias("total_amount"),
    )


def clean_tickets(raw: DataFrame) -> DataFrame:
    """Distinct raw tickets; the zero-padded number becomes an integer."""
    return raw.distinct().select(
        digits_to_long("ticket_no").alias("ticket_no"), "book_ref", "passenger_id"
    )


def clean_ticket_flights(raw: DataFrame) -> DataFrame:
    """Distinct raw legs; integer keys, amount truncated toward zero."""
    return raw.distinct().select(
        digits_to_long("ticket_no").alias("ticket_no"),
        "flight_id",
        "fare_conditions",
        truncate_money("amount").alias("amount"),
    )


def clean_seats(raw: DataFrame) -> DataFrame:
    """Distinct raw seat rows, text unchanged."""
    return raw.distinct().select("aircraft_code", "seat_no", "fare_conditions")


def clean_boarding_passes(raw: DataFrame) -> DataFrame:
    """Distinct raw passes; integer ticket number, boarding number 0 kept."""
    return raw.distinct().select(
        digits_to_long("ticket_no").alias("ticket_no"), "flight_id", "boarding_no", "seat_no"
    )


CLEANERS = {
    "aircrafts_data": clean_aircraft,
    "airports_data": clean_airports,
    "flights": clean_flights,
    "bookings": clean_bookings,
    "tickets": clean_tickets,
    "ticket_flights": clean_ticket_flights,
    "seats": clean_seats,
    "boarding_passes": clean_boarding_passes,
}


# --- The same cleaning in DuckDB SQL, over views named like the raw tables. ---------

def _ts_sql(c: str) -> str:
    head = f"substr({c}, 1, 19)"
    return (f"CASE WHEN regexp_full_match({head}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}(:\\d{{2}})?') "
            f"THEN TRY_CAST({head} AS TIMESTAMP) END")


def _money_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN trunc(TRY_CAST({c} AS DECIMAL(38,10)))::BIGINT END")


def _digits_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def _en_sql(c: str) -> str:
    return f"CASE WHEN json_valid({c}) AND json_type({c}::JSON) = 'OBJECT' THEN json_extract_string({c}, '$.en') END"


CLEAN_AIRCRAFT_SQL = (
    f"SELECT aircraft_code, {_en_sql('model')} AS model, {_money_sql('range')} AS range FROM aircrafts_data"
)
CLEAN_AIRPORTS_SQL = (
    f"SELECT airport_code, {_en_sql('airport_name')} AS airport_name, {_en_sql('city')} AS city, "
    "coordinates, timezone FROM airports_data"
)
CLEAN_FLIGHTS_SQL = (
    "SELECT flight_id, flight_no, "
    f"{_ts_sql('scheduled_departure')} AS scheduled_departure, {_ts_sql('scheduled_arrival')} AS scheduled_arrival, "
    "departure_airport, arrival_airport, status, aircraft_code, "
    f"{_ts_sql('actual_departure')} AS actual_departure, {_ts_sql('actual_arrival')} AS actual_arrival "
    "FROM (SELECT DISTINCT * FROM flights)"
)
CLEAN_BOOKINGS_SQL = (
    f"SELECT book_ref, {_ts_sql('book_date')} AS book_date, {_money_sql('total_amount')} AS total_amount "
    "FROM (SELECT DISTINCT * FROM bookings)"
)
CLEAN_TICKETS_SQL = (
    f"SELECT {_digits_sql('ticket_no')} AS ticket_no, book_ref, passenger_id FROM (SELECT DISTINCT * FROM tickets)"
)
CLEAN_TICKET_FLIGHTS_SQL = (
    f"SELECT {_digits_sql('ticket_no')} AS ticket_no, flight_id, fare_conditions, {_money_sql('amount')} AS amount "
    "FROM (SELECT DISTINCT * FROM ticket_flights)"
)
CLEAN_SEATS_SQL = "SELECT DISTINCT aircraft_code, seat_no, fare_conditions FROM seats"
CLEAN_BOARDING_PASSES_SQL = (
    f"SELECT {_digits_sql('ticket_no')} AS ticket_no, flight_id, boarding_no, seat_no "
    "FROM (SELECT DISTINCT * FROM boarding_passes)"
)

# All cleaned tables as a WITH prefix, for reference SQL of the reports.
CLEAN_TABLES_CTE = (
    "WITH c_aircraft AS (" + CLEAN_AIRCRAFT_SQL + "), "
    "c_airports AS (" + CLEAN_AIRPORTS_SQL + "), "
    "c_flights AS (" + CLEAN_FLIGHTS_SQL + "), "
    "c_bookings AS (" + CLEAN_BOOKINGS_SQL + "), "
    "c_tickets AS (" + CLEAN_TICKETS_SQL + "), "
    "c_legs AS (" + CLEAN_TICKET_FLIGHTS_SQL + "), "
    "c_seats AS (" + CLEAN_SEATS_SQL + "), "
    "c_passes AS (" + CLEAN_BOARDING_PASSES_SQL + "), "
    "c_routes AS (SELECT *, departure_airport || ' -> ' || arrival_airport AS route FROM c_flights) "
)


def _localize_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' "
            f"WHEN json_valid({c}) AND json_type({c}::JSON) = 'OBJECT' THEN "
            f"coalesce(json_extract_string({c}, '$.en'), json_extract_string({c}, '$.*')[1], 'Unknown') "
            f"WHEN json_valid({c}) AND json_type({c}::JSON) = 'VARCHAR' THEN json_extract_string({c}, '$') "
            f"ELSE {c} END")


def _names_sql(value, aircraft: str, airports: str) -> str:
    return (
        f"SELECT 'aircrafts_data' AS table_name, aircraft_code AS code, 'model' AS field, {value('model')} AS value "
        f"FROM {aircraft} UNION ALL "
        f"SELECT 'airports_data', airport_code, 'airport_name', {value('airport_name')} FROM {airports} UNION ALL "
        f"SELECT 'airports_data', airport_code, 'city', {value('city')} FROM {airports}"
    )


LOCALIZE_NAMES_SQL = _names_sql(_localize_sql, "aircrafts_data", "airports_data")
ENCODE_LOCALIZED_NAMES_SQL = CLEAN_TABLES_CTE + _names_sql(
    lambda c: "'{\"en\":' || coalesce(CAST(to_json(" + c + ") AS VARCHAR), 'null') || '}'", "c_aircraft", "c_airports")
