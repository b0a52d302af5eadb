"""Properties of the change jobs and of nesting, on the odd tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger.operators import booking_changes, changes, doc_changes, documents
from skyledger.plans.tables import CleanTables

NOW = dt.datetime(2025, 11, 22)


def orphan_legs(legs, tickets):
    return legs.where(F.col("ticket_no").isNotNull()).join(tickets.select("ticket_no"), "ticket_no", "left_anti").count()


def test_deletes_leave_no_new_orphans(spark, odd_dir):
    t = CleanTables(spark, odd_dir)
    deletes = t.changes("booking_changes").where(F.col("op") == "delete")
    b, tk, lg, ps, _ = booking_changes.apply_booking_changes(t.bookings, t.tickets, t.legs, t.passes, deletes, NOW)
    assert orphan_legs(lg, tk) <= orphan_legs(t.legs, t.tickets)
    f, legs, passes, _ = changes.apply_flight_changes(
        t.flights, t.legs, t.passes, t.changes("flight_changes").where(F.col("op") == "delete"))
    gone_flight = legs.join(f.select("flight_id"), "flight_id", "left_anti").count()
    assert gone_flight <= t.legs.join(t.flights.select("flight_id"), "flight_id", "left_anti").count()


def test_rejected_requests_change_nothing(spark, odd_dir):
    t = CleanTables(spark, odd_dir)
    feed = t.changes("flight_changes")
    f_all, legs_all, passes_all, outcomes = changes.apply_flight_changes(t.flights, t.legs, t.passes, feed)
    accepted = outcomes.where(F.col("outcome") == "applied").select("seq")
    f, legs, passes, _ = changes.apply_flight_changes(t.flights, t.legs, t.passes,
                                                      feed.join(accepted, "seq", "left_semi"))
    for a, b in ((f, f_all), (legs, legs_all), (passes, passes_all)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_winner_per_document_version(spark, odd_dir):
    t = CleanTables(spark, odd_dir)
    feed = t.changes("flight_changes")
    _, outcomes = doc_changes.apply_flight_doc_changes(t.flight_docs, feed)
    winners = (
        outcomes.where((F.col("op") == "update") & (F.col("outcome") == "applied"))
        .join(feed.select("seq", "expected_version"), "seq")
        .groupBy("flight_id", "expected_version").count()
        .where(F.col("count") > 1)
    )
    assert winners.count() == 0
    # Each applied guarded update moves its document to the version after the one it expected.
    applied = (outcomes.where((F.col("op") == "update") & (F.col("outcome") == "applied"))
               .join(feed.select("seq", "expected_version"), "seq"))
    assert applied.where(F.col("version") != F.col("expected_version") + 1).count() == 0


def test_flights_and_seats_round_trip_exactly(spark, odd_dir):
    t = CleanTables(spark, odd_dir)
    flat = documents.flatten_flights(t.flight_docs).drop("version")
    assert flat.exceptAll(t.flights).count() == 0 and t.flights.exceptAll(flat).count() == 0
    known = t.seats.join(t.aircraft.select("aircraft_code"), "aircraft_code", "left_semi")
    seats = documents.flatten_seats(t.aircraft_docs)
    assert seats.exceptAll(known).count() == 0 and known.exceptAll(seats).count() == 0
