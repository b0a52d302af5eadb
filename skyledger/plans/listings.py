"""The dashboard's listings: which column and term each opens with, and reference SQL.

``LISTINGS`` maps each listing to (column, term, page, per_page). The SQL constants state
the same pages and totals in DuckDB over the raw tables, for the tests.
"""

from __future__ import annotations

from skyledger.operators.documents import DOCUMENTS_CTE

LISTINGS: dict[str, tuple[str, str, int, int]] = {
    "search_flights": ("flight_no", "v1", 2, 20),
    "search_bookings": ("book_ref", "ab", 1, 20),
    "search_aircraft": ("model", "ORBELLE", 1, 20),
    "search_airports": ("city", "KA", 1, 20),
    "search_tickets": ("passenger_id", "99 1", 3, 50),
    "search_legs": ("fare_conditions", "busi", 10, 20),
    "search_seats": ("seat_no", "1a", 2, 20),
    "search_boarding_passes": ("boarding_no", "77", 1, 20),
    "doc_search_flights": ("route", "^q", 1, 20),
    "doc_search_bookings": ("book_ref", "f{2}", 1, 20),
    "doc_search_aircraft": ("model", "orbelle|tavrin", 1, 20),
    "doc_search_airports": ("timezone", "gmt-1[01]$", 1, 20),
    "doc_search_tickets": ("ticket_no", "4821", 1, 20),
    "doc_search_legs": ("fare_conditions", "^comf", 5, 20),
    "doc_search_seats": ("fare_conditions", "BUS", 1, 20),
    "doc_search_boarding_passes": ("boarding_no", "7", 1, 20),
}


def _display(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END"


def _like(c: str, name: str) -> str:
    return f"CAST({c} AS VARCHAR) ILIKE '%{LISTINGS[name][1]}%'"


def _regex(c: str, name: str) -> str:
    return f"coalesce(regexp_matches(CAST({c} AS VARCHAR), '(?i){LISTINGS[name][1]}'), false)"


# (select list, source with filter, order) per listing, as DuckDB SQL.
_MATCHES: dict[str, tuple[str, str, str]] = {
    "search_flights": ("*", "c_flights WHERE " + _like("flight_no", "search_flights"),
                       "scheduled_departure DESC NULLS LAST, flight_id ASC"),
    "search_bookings": ("*", "c_bookings WHERE " + _like("book_ref", "search_bookings"),
                        "book_date DESC NULLS LAST, book_ref ASC"),
    "search_aircraft": ("aircraft_code, " + _display("model") + " AS model, range",
                        "c_aircraft WHERE " + _like("model", "search_aircraft"), "aircraft_code"),
    "search_airports": ("airport_code, " + _display("airport_name") + " AS airport_name, " + _display("city")
                        + " AS city, coordinates, timezone", "c_airports WHERE " + _like("city", "search_airports"),
                        "airport_code"),
    "search_tickets": ("*", "c_tickets WHERE " + _like("passenger_id", "search_tickets"),
                       "ticket_no NULLS FIRST, book_ref NULLS FIRST, passenger_id NULLS FIRST"),
    "search_legs": ("*", "c_legs WHERE " + _like("fare_conditions", "search_legs"),
                    "ticket_no NULLS FIRST, flight_id NULLS FIRST, amount NULLS FIRST, fare_conditions NULLS FIRST"),
    "search_seats": ("*", "c_seats WHERE " + _like("seat_no", "search_seats"), "aircraft_code, seat_no"),
    "search_boarding_passes": ("*", "c_passes WHERE " + _like("boarding_no", "search_boarding_passes"),
                               "ticket_no NULLS FIRST, flight_id NULLS FIRST, boarding_no NULLS FIRST, "
                               "seat_no NULLS FIRST"),
    "doc_search_flights": ("*, 1::BIGINT AS version", "c_flights WHERE " + _regex("departure_airport", "doc_search_flights")
                           + " OR " + _regex("arrival_airport", "doc_search_flights"), "flight_id"),
    "doc_search_bookings": ("book_ref, book_date, total_amount, 1::BIGINT AS version",
                            "c_bookings b WHERE EXISTS (SELECT 1 FROM d_legs l WHERE l.book_ref = b.book_ref) AND "
                            + _regex("book_ref", "doc_search_bookings"), "book_date DESC NULLS LAST, book_ref"),
    "doc_search_aircraft": ("aircraft_code, " + _display("model") + " AS model, coalesce(range, 0) AS range, "
                            "1::BIGINT AS version", "c_aircraft WHERE " + _regex(_display("model"), "doc_search_aircraft"),
                            "aircraft_code"),
    "doc_search_airports": ("airport_code, " + _display("airport_name") + " AS airport_name, " + _display("city")
                            + " AS city, coalesce(coordinates, '') AS coordinates, coalesce(timezone, '') AS timezone, "
                            "1::BIGINT AS version", "c_airports WHERE " + _regex("timezone", "doc_search_airports"),
                            "airport_code"),
    "doc_search_tickets": ("ticket_no, book_ref, passenger_id",
                           "(SELECT t.ticket_no, t.book_ref, min(t.passenger_id) AS passenger_id FROM c_tickets t "
                           "WHERE EXISTS (SELECT 1 FROM d_legs l WHERE l.book_ref = t.book_ref AND "
                           "l.ticket_no = t.ticket_no) GROUP BY t.book_ref, t.ticket_no) WHERE "
                           + _regex("ticket_no", "doc_search_tickets") + " OR " + _regex("book_ref", "doc_search_tickets")
                           + " OR " + _regex("passenger_id", "doc_search_tickets"),
                           "ticket_no NULLS FIRST, book_ref NULLS FIRST, passenger_id NULLS FIRST"),
    "doc_search_legs": ("ticket_no, flight_id, fare_conditions, amount",
                        "d_legs WHERE " + _regex("fare_conditions", "doc_search_legs"),
                        "ticket_no NULLS FIRST, flight_id NULLS FIRST, amount NULLS FIRST, fare_conditions NULLS FIRST"),
    "doc_search_seats": ("s.aircraft_code, s.seat_no, s.fare_conditions",
                         "c_seats s WHERE s.aircraft_code IN (SELECT aircraft_code FROM c_aircraft) AND "
                         + _regex("fare_conditions", "doc_search_seats"), "aircraft_code, seat_no, fare_conditions"),
    "doc_search_boarding_passes": ("*", "d_passes WHERE boarding_no = 7",
                                   "ticket_no NULLS FIRST, flight_id NULLS FIRST, boarding_no NULLS FIRST, "
                                   "seat_no NULLS FIRST"),
}


def _page_sql(name: str) -> str:
    cols, source, order = _MATCHES[name]
    _, _, page, per_page = LISTINGS[name]
    return (DOCUMENTS_CTE + f"SELECT {cols} FROM {source} ORDER BY {order} "
            f"LIMIT {per_page} OFFSET {(page - 1) * per_page}")


LISTING_PAGE_SQL: dict[str, str] = {name: _page_sql(name) for name in LISTINGS}

PAGE_SUMMARY_SQL = DOCUMENTS_CTE + " UNION ALL ".join(
    f"SELECT '{name}' AS search, count(*)::BIGINT AS total, {LISTINGS[name][2]}::BIGINT AS page, "
    f"{LISTINGS[name][3]}::BIGINT AS per_page, ((count(*) + {LISTINGS[name][3] - 1}) // {LISTINGS[name][3]})::BIGINT "
    f"AS total_pages FROM {_MATCHES[name][1]}"
    for name in LISTINGS
)

_FLIGHT_COLS = ("flight_no, scheduled_departure, scheduled_arrival, departure_airport, arrival_airport, status, "
                "aircraft_code, actual_departure, actual_arrival")

LOOKUP_FLIGHTS_SQL = DOCUMENTS_CTE + (
    ", k AS (SELECT DISTINCT flight_id FROM flight_changes WHERE op IN ('update', 'delete') AND flight_id IS NOT NULL) "
    "SELECT k.flight_id, f.flight_id IS NOT NULL AS found, "
    + ", ".join(f"f.{c.strip()}" for c in _FLIGHT_COLS.split(",")) + " FROM k LEFT JOIN c_flights f ON f.flight_id = k.flight_id"
)
LOOKUP_BOOKING_DOCUMENTS_SQL = DOCUMENTS_CTE + (
    ", k AS (SELECT DISTINCT book_ref FROM booking_changes WHERE entity = 'booking' AND op IN ('update', 'delete') "
    "AND book_ref IS NOT NULL), d AS (SELECT b.* FROM c_bookings b WHERE EXISTS "
    "(SELECT 1 FROM d_legs l WHERE l.book_ref = b.book_ref)) "
    "SELECT k.book_ref, d.book_ref IS NOT NULL AS found, d.book_date, d.total_amount, "
    "CASE WHEN d.book_ref IS NOT NULL THEN 1 END::BIGINT AS version FROM k LEFT JOIN d ON d.book_ref = k.book_ref"
)
LOOKUP_EMBEDDED_LEGS_SQL = DOCUMENTS_CTE + (
    ", k AS (SELECT DISTINCT ticket_no, flight_id FROM booking_changes WHERE entity = 'leg' "
    "AND op IN ('update', 'delete') AND ticket_no IS NOT NULL AND flight_id IS NOT NULL) "
    "SELECT k.ticket_no, k.flight_id, l.ticket_no IS NOT NULL AS found, l.book_ref, l.fare_conditions, l.amount, "
    "CASE WHEN l.ticket_no IS NOT NULL THEN 1 END::BIGINT AS version FROM k "
    "LEFT JOIN d_legs l ON l.ticket_no = k.ticket_no AND l.flight_id = k.flight_id"
)
