"""Cleaning jobs against their reference SQL, and the key and reference checks."""

from __future__ import annotations

import pytest

from helpers import as_rows, duck_over
from skyledger.operators import clean
from skyledger.plans import jobs

CASES = {
    "clean_flights": clean.CLEAN_FLIGHTS_SQL,
    "clean_bookings": clean.CLEAN_BOOKINGS_SQL,
    "clean_tickets": clean.CLEAN_TICKETS_SQL,
    "clean_ticket_flights": clean.CLEAN_TICKET_FLIGHTS_SQL,
    "clean_boarding_passes": clean.CLEAN_BOARDING_PASSES_SQL,
    "clean_seats": clean.CLEAN_SEATS_SQL,
    "clean_aircraft": clean.CLEAN_AIRCRAFT_SQL,
    "clean_airports": clean.CLEAN_AIRPORTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_cleaning_matches_reference_sql(spark, odd_dir, name):
    got = getattr(jobs, name)(spark, odd_dir).collect()
    want = duck_over(odd_dir).execute(CASES[name]).fetchall()
    assert as_rows(got) == as_rows(want)


def test_load_reports_every_check(spark, odd_dir, tmp_path):
    rows = jobs.load_clean_tables(spark, odd_dir, str(tmp_path / "tables")).collect()
    checks = {(r.table_name, r.check): r.violations for r in rows}
    assert len(checks) == 8 * 2 + 9
    assert checks[("flights", "duplicate_key")] == 0
    con = duck_over(odd_dir)
    dup_legs = con.execute(
        "SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM (" + clean.CLEAN_TICKET_FLIGHTS_SQL + ") "
        "WHERE ticket_no IS NOT NULL GROUP BY ticket_no, flight_id HAVING count(*) > 1)"
    ).fetchone()[0]
    assert checks[("ticket_flights", "duplicate_key")] == dup_legs
    orphans = con.execute(
        "SELECT count(*) FROM (" + clean.CLEAN_TICKET_FLIGHTS_SQL + ") l WHERE flight_id IS NOT NULL "
        "AND flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL)"
    ).fetchone()[0]
    assert checks[("ticket_flights", "orphan_flight_id")] == orphans
