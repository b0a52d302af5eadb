"""Single-kind change operations, for callers that hold requests of one kind only.

Each function applies the requests of one entity and operation from a change DataFrame
(other rows are ignored) with the same rules as the feed appliers it delegates to, and
returns the new tables or documents with one outcome per request. Requests apply in
(received_at, seq) order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import booking_changes, changes, doc_changes, fleet_changes


def _only(requests: DataFrame, entity: str | None, op: str) -> DataFrame:
    kept = requests.where(F.col("op") == op)
    return kept if entity is None else kept.where(F.col("entity") == entity)


# --- Flights (tables): deletes cascade to legs and boarding passes. --------------------------

def insert_flights(flights, legs, passes, requests):
    return changes.apply_flight_changes(flights, legs, passes, _only(requests, None, "insert"))


def update_flights(flights, legs, passes, requests):
    return changes.apply_flight_changes(flights, legs, passes, _only(requests, None, "update"))


def delete_flights(flights, legs, passes, requests):
    return changes.apply_flight_changes(flights, legs, passes, _only(requests, None, "delete"))


# --- Bookings, tickets, legs, boarding passes (tables). -------------------------------------

def _bookings(entity: str, op: str):
    def run(bookings, tickets, legs, passes, requests, now: dt.datetime):
        return booking_changes.apply_booking_changes(
            bookings, tickets, legs, passes, _only(requests, entity, op), now)
    return run


def insert_booking_tickets(bookings, tickets, legs, passes, requests, now):
    """Insert tickets, first creating their booking (dated ``now``, amount 0) if it is new."""
    return _bookings("booking", "insert")(bookings, tickets, legs, passes, requests, now)


def update_bookings(bookings, tickets, legs, passes, requests, now):
    return _bookings("booking", "update")(bookings, tickets, legs, passes, requests, now)


def delete_bookings(bookings, tickets, legs, passes, requests, now):
    """Delete bookings with their tickets, and those tickets' legs and passes."""
    return _bookings("booking", "delete")(bookings, tickets, legs, passes, requests, now)


def insert_tickets(bookings, tickets, legs, passes, requests, now):
    return _bookings("ticket", "insert")(bookings, tickets, legs, passes, requests, now)


def update_tickets(bookings, tickets, legs, passes, requests, now):
    return _bookings("ticket", "update")(bookings, tickets, legs, passes, requests, now)


def delete_tickets(bookings, tickets, legs, passes, requests, now):
    """Delete tickets with their legs and passes; booking totals are left alone."""
    return _bookings("ticket", "delete")(bookings, tickets, legs, passes, requests, now)


def insert_legs(bookings, tickets, legs, passes, requests, now):
    return _bookings("leg", "insert")(bookings, tickets, legs, passes, requests, now)


def update_legs(bookings, tickets, legs, passes, requests, now):
    return _bookings("leg", "update")(bookings, tickets, legs, passes, requests, now)


def delete_legs(bookings, tickets, legs, passes, requests, now):
    """Delete legs; their boarding passes stay."""
    return _bookings("leg", "delete")(bookings, tickets, legs, passes, requests, now)


def insert_boarding_passes(bookings, tickets, legs, passes, requests, now):
    return _bookings("boarding_pass", "insert")(bookings, tickets, legs, passes, requests, now)


def update_boarding_passes(bookings, tickets, legs, passes, requests, now):
    return _bookings("boarding_pass", "update")(bookings, tickets, legs, passes, requests, now)


def delete_boarding_passes(bookings, tickets, legs, passes, requests, now):
    return _bookings("boarding_pass", "delete")(bookings, tickets, legs, passes, requests, now)


# --- Aircraft, airports, seats (tables): deletes in use are refused. ------------------------

def _fleet(entity: str, op: str):
    def run(aircraft, airports, seats, flights, requests):
        return fleet_changes.apply_fleet_changes(aircraft, airports, seats, flights, _only(requests, entity, op))
    return run


def insert_aircraft(aircraft, airports, seats, flights, requests):
    return _fleet("aircraft", "insert")(aircraft, airports, seats, flights, requests)


def update_aircraft(aircraft, airports, seats, flights, requests):
    return _fleet("aircraft", "update")(aircraft, airports, seats, flights, requests)


def delete_aircraft(aircraft, airports, seats, flights, requests):
    """Delete aircraft no flight uses, with their seats; others are 'restricted'."""
    return _fleet("aircraft", "delete")(aircraft, airports, seats, flights, requests)


def insert_airports(aircraft, airports, seats, flights, requests):
    return _fleet("airport", "insert")(aircraft, airports, seats, flights, requests)


def update_airports(aircraft, airports, seats, flights, requests):
    return _fleet("airport", "update")(aircraft, airports, seats, flights, requests)


def delete_airports(aircraft, airports, seats, flights, requests):
    """Delete airports no flight departs from or arrives at; others are 'restricted'."""
    return _fleet("airport", "delete")(aircraft, airports, seats, flights, requests)


def insert_seats(aircraft, airports, seats, flights, requests):
    return _fleet("seat", "insert")(aircraft, airports, seats, flights, requests)


def update_seats(aircraft, airports, seats, flights, requests):
    return _fleet("seat", "update")(aircraft, airports, seats, flights, requests)


def delete_seats(aircraft, airports, seats, flights, requests):
    return _fleet("seat", "delete")(aircraft, airports, seats, flights, requests)


# --- Documents: guarded updates, embedded edits. --------------------------------------------

def doc_insert_flights(flight_docs, requests):
    return doc_changes.apply_flight_doc_changes(flight_docs, _only(requests, None, "insert"))


def doc_update_flights(flight_docs, requests):
    return doc_changes.apply_flight_doc_changes(flight_docs, _only(requests, None, "update"))


def doc_delete_flights(flight_docs, requests):
    """Delete flight documents; legs embedded in bookings stay."""
    return doc_changes.apply_flight_doc_changes(flight_docs, _only(requests, None, "delete"))


def _doc_bookings(entity: str, op: str):
    def run(booking_docs, requests, now: dt.datetime):
        return doc_changes.apply_booking_doc_changes(booking_docs, _only(requests, entity, op), now)
    return run


def doc_insert_bookings(booking_docs, requests, now):
    return _doc_bookings("booking", "insert")(booking_docs, requests, now)


def doc_update_bookings(booking_docs, requests, now):
    return _doc_bookings("booking", "update")(booking_docs, requests, now)


def doc_delete_bookings(booking_docs, requests, now):
    return _doc_bookings("booking", "delete")(booking_docs, requests, now)


def doc_insert_tickets(booking_docs, requests, now):
    return _doc_bookings("ticket", "insert")(booking_docs, requests, now)


def doc_update_tickets(booking_docs, requests, now):
    return _doc_bookings("ticket", "update")(booking_docs, requests, now)


def doc_delete_tickets(booking_docs, requests, now):
    return _doc_bookings("ticket", "delete")(booking_docs, requests, now)


def doc_insert_legs(booking_docs, requests, now):
    return _doc_bookings("leg", "insert")(booking_docs, requests, now)


def doc_update_legs(booking_docs, requests, now):
    return _doc_bookings("leg", "update")(booking_docs, requests, now)


def doc_delete_legs(booking_docs, requests, now):
    """Remove matching legs together with their passes."""
    return _doc_bookings("leg", "delete")(booking_docs, requests, now)


def doc_insert_boarding_passes(booking_docs, requests, now):
    return _doc_bookings("boarding_pass", "insert")(booking_docs, requests, now)


def doc_update_boarding_passes(booking_docs, requests, now):
    return _doc_bookings("boarding_pass", "update")(booking_docs, requests, now)


def doc_delete_boarding_passes(booking_docs, requests, now):
    return _doc_bookings("boarding_pass", "delete")(booking_docs, requests, now)


def _doc_fleet(entity: str, op: str):
    def run(aircraft_docs, airport_docs, requests):
        return doc_changes.apply_fleet_doc_changes(aircraft_docs, airport_docs, _only(requests, entity, op))
    return run


def doc_insert_aircraft(aircraft_docs, airport_docs, requests):
    return _doc_fleet("aircraft", "insert")(aircraft_docs, airport_docs, requests)


def doc_update_aircraft(aircraft_docs, airport_docs, requests):
    return _doc_fleet("aircraft", "update")(aircraft_docs, airport_docs, requests)


def doc_delete_aircraft(aircraft_docs, airport_docs, requests):
    """Delete aircraft documents with their seats, even if a flight uses them."""
    return _doc_fleet("aircraft", "delete")(aircraft_docs, airport_docs, requests)


def doc_insert_airports(aircraft_docs, airport_docs, requests):
    return _doc_fleet("airport", "insert")(aircraft_docs, airport_docs, requests)


def doc_update_airports(aircraft_docs, airport_docs, requests):
    return _doc_fleet("airport", "update")(aircraft_docs, airport_docs, requests)


def doc_delete_airports(aircraft_docs, airport_docs, requests):
    return _doc_fleet("airport", "delete")(aircraft_docs, airport_docs, requests)


def doc_insert_seats(aircraft_docs, airport_docs, requests):
    return _doc_fleet("seat", "insert")(aircraft_docs, airport_docs, requests)


def doc_update_seats(aircraft_docs, airport_docs, requests):
    return _doc_fleet("seat", "update")(aircraft_docs, airport_docs, requests)


def doc_delete_seats(aircraft_docs, airport_docs, requests):
    return _doc_fleet("seat", "delete")(aircraft_docs, airport_docs, requests)
