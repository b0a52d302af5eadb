"""Table and document reports: hand-worked cases and reference SQL."""

from __future__ import annotations

import pytest

from helpers import as_rows, duck_over, raw, ts
from skyledger.operators import checks, doc_reports, documents, reports
from skyledger.plans import jobs
from skyledger.plans.tables import CleanTables
from skyledger.schema import RAW_SCHEMAS

AIRCRAFT = [("C01", '{"en": "Model A"}', "3000"), ("C02", '{"en": "Model A"}', "5000"), ("C03", None, "1000")]
AIRPORTS = [("AAA", '{"en": "A Intl"}', '{"en": "Alpha"}', "(1,2)", "Etc/GMT-3"),
            ("BBB", '{"en": "B Intl"}', '{"en": "Beta"}', "(3,4)", "Etc/GMT-3")]


class FrameTables(CleanTables):
    """Clean tables over raw frames built in the test."""

    def __init__(self, spark, **frames):
        super().__init__(spark, "")
        self.frames = {name: raw(spark, name, frames.get(name, [])) for name in RAW_SCHEMAS}

    def raw(self, name):
        return self.frames[name]


def flight(fid, dep="AAA", arr="BBB", status="Arrived", aircraft="C01", delay=None, sched_min=0):
    arrival = ts(sched_min + 60)
    actual = ts(sched_min + 60 + delay) if delay is not None else None
    return (fid, f"QV{fid:04d}", ts(sched_min), arrival, dep, arr, status, aircraft, ts(sched_min), actual)


def test_delay_reports_differ_by_model(spark):
    t = FrameTables(spark, aircrafts_data=AIRCRAFT, airports_data=AIRPORTS, flights=[
        flight(1, delay=120), flight(2, delay=30), flight(3, delay=-30), flight(4, delay=None)])
    assert as_rows(reports.least_punctual_routes(t.routes).collect()) == [("AAA -> BBB", 75.0)]
    assert as_rows(doc_reports.doc_least_punctual_routes(t.flight_docs).collect()) == [("AAA -> BBB", 75.0)]
    assert reports.average_delay(t.flights).first()[0] == 75.0
    assert doc_reports.doc_average_delay(t.flight_docs).first()[0] == 75.0
    assert reports.cancellation_stats(t.flights, t.aircraft).first()["avg_delay_minutes"] == 40.0
    doc = doc_reports.doc_cancellation_stats(t.flight_docs).collect()
    assert [(r.model, r.avg_delay_minutes) for r in doc] == [("Model A", 30.0)]
    assert reports.flight_overview(t.flights).first()["ontime_flights"] == 4


def test_threshold_rounding_rules(spark):
    exactly_60 = [flight(i, delay=60) for i in range(1, 4)]
    t = FrameTables(spark, aircrafts_data=AIRCRAFT, airports_data=AIRPORTS, flights=exactly_60)
    assert reports.least_punctual_routes(t.routes).count() == 0
    assert doc_reports.doc_least_punctual_routes(t.flight_docs).count() == 0
    # Three flights late by 3600 s and one by 3601 s: the rounded mean is 60.00.
    rows = [flight(i, delay=60) for i in range(1, 4)]
    last = list(flight(4, delay=60))
    last[9] = last[9].replace(":00+03", ":01+03")
    t = FrameTables(spark, aircrafts_data=AIRCRAFT, airports_data=AIRPORTS, flights=rows + [tuple(last)])
    assert reports.least_punctual_routes(t.routes).count() == 0
    assert as_rows(doc_reports.doc_least_punctual_routes(t.flight_docs).collect()) == [("AAA -> BBB", 60.0)]


def test_cancelled_only_aircraft(spark):
    t = FrameTables(spark, aircrafts_data=AIRCRAFT, airports_data=AIRPORTS,
                    flights=[flight(1, status="Cancelled"), flight(2, status="Cancelled")])
    r = reports.cancellation_stats(t.flights, t.aircraft).first()
    assert r.avg_delay_minutes is None and r.total_cancellations == 2
    d = doc_reports.doc_cancellation_stats(t.flight_docs).first()
    assert d.avg_delay_minutes == 0.0 and d.total_cancellations == 2


def test_status_case(spark):
    t = FrameTables(spark, aircrafts_data=AIRCRAFT, airports_data=AIRPORTS,
                    flights=[flight(1, status="delayed"), flight(2, status="Delayed"), flight(3, status="Arrived ")])
    assert reports.flight_overview(t.flights).first()["delayed_flights"] == 2
    assert doc_reports.doc_flight_overview(t.flight_docs).first()["delayed_flights"] == 1
    bad = as_rows(checks.validate_flight_documents(t.flight_docs).collect())
    assert bad == [(1, ["status_value"]), (3, ["status_value"])]


def test_occupancy_capped_only_in_documents(spark):
    seats = [("C01", "1A", "Economy"), ("C01", "1B", "Economy")]
    flights = [flight(1, delay=5), flight(2, delay=5), flight(3, delay=5)]
    tickets = [(f"{i:013d}", "B0000001", f"P{i}") for i in range(1, 5)]
    legs = [(f"{i:013d}", 1, "Economy", "100.00") for i in (1, 2, 3)] + [(f"{4:013d}", 2, "Economy", "100.00")]
    passes = [(f"{i:013d}", 1, i, f"1{'ABC'[i - 1]}") for i in (1, 2, 3)] + [(f"{4:013d}", 2, 1, "1A")]
    t = FrameTables(spark, aircrafts_data=AIRCRAFT, airports_data=AIRPORTS, flights=flights, seats=seats,
                    tickets=tickets, ticket_flights=legs, boarding_passes=passes,
                    bookings=[("B0000001", ts(), "400.00")])
    assert as_rows(reports.route_occupancy(t.routes, t.seats, t.passes).collect()) == [("AAA -> BBB", 100.0)]
    doc = doc_reports.doc_route_occupancy(t.flight_docs, t.aircraft_docs, t.doc_passes).collect()
    assert as_rows(doc) == [("AAA -> BBB", 75.0)]


def test_market_share_counts_orphans_only_in_tables(spark):
    flights = [flight(1)]
    tickets = [(f"{i:013d}", "B0000001", f"P{i}") for i in range(1, 5)]
    legs = [(f"{i:013d}", 1, "Economy", "10.00") for i in (1, 2, 3)] + [(f"{4:013d}", 99, "Economy", "10.00")]
    t = FrameTables(spark, aircrafts_data=AIRCRAFT, airports_data=AIRPORTS, flights=flights, tickets=tickets,
                    ticket_flights=legs, bookings=[("B0000001", ts(), "40.00")])
    assert as_rows(reports.top_market_share(t.routes, t.legs).collect()) == [("AAA -> BBB", 3, 75.0)]
    assert as_rows(doc_reports.doc_top_market_share(t.doc_legs).collect()) == [("AAA -> BBB", 3, 100.0)]
    tables = {n: t.by_name(n) for n in RAW_SCHEMAS}
    orphans = {(r.table_name, r.check): r.violations for r in checks.check_foreign_keys(tables).collect()}
    assert orphans[("ticket_flights", "orphan_flight_id")] == 1


def test_zero_revenue_route_only_in_documents(spark):
    flights = [flight(1), flight(2, dep="BBB", arr="AAA")]
    tickets = [("0000000000001", "B0000001", "P1"), ("0000000000002", "B0000001", "P2")]
    legs = [("0000000000001", 1, "Economy", "0.00"), ("0000000000002", 2, "Economy", "50.00")]
    t = FrameTables(spark, aircrafts_data=AIRCRAFT, airports_data=AIRPORTS, flights=flights, tickets=tickets,
                    ticket_flights=legs, bookings=[("B0000001", ts(), "50.00")])
    assert as_rows(reports.bottom_revenue_routes(t.routes, t.legs).collect()) == [("BBB -> AAA", 50)]
    doc = as_rows(doc_reports.doc_bottom_revenue_routes(t.doc_legs).collect())
    assert doc == [("AAA -> BBB", 0), ("BBB -> AAA", 50)]


def test_unknown_aircraft_kept_only_in_documents(spark):
    t = FrameTables(spark, aircrafts_data=AIRCRAFT, airports_data=AIRPORTS,
                    flights=[flight(1, aircraft="ZZZ"), flight(2, aircraft="C01")])
    assert [r.aircraft_code for r in reports.aircraft_by_route(t.routes, t.aircraft).collect()] == ["C01"]
    doc = {(r.aircraft_code, r.aircraft_model) for r in doc_reports.doc_aircraft_by_route(t.flight_docs).collect()}
    assert doc == {("C01", "Model A"), ("ZZZ", "Unknown")}
    counts = {(r.aircraft_code, r.aircraft_model) for r in doc_reports.doc_aircraft_flight_counts(t.flight_docs).collect()}
    assert ("ZZZ", "Unknown") in counts


def test_pass_numbered_zero(spark):
    seats = [("C01", "1A", "Economy"), ("C01", "1B", "Economy")]
    t = FrameTables(spark, aircrafts_data=AIRCRAFT, airports_data=AIRPORTS, flights=[flight(1)], seats=seats,
                    tickets=[("0000000000001", "B0000001", "P1")],
                    ticket_flights=[("0000000000001", 1, "Economy", "1.00")],
                    boarding_passes=[("0000000000001", 1, 0, "1A")], bookings=[("B0000001", ts(), "1.00")])
    assert as_rows(reports.route_occupancy(t.routes, t.seats, t.passes).collect()) == [("AAA -> BBB", 50.0)]
    legs = t.booking_docs.first().tickets[0].flight_legs
    assert legs[0].boarding_pass is None


ORACLES = {
    name: getattr(reports, name.upper() + "_SQL")
    for name in ["flight_routes", "least_punctual_routes", "flight_overview", "average_delay", "busiest_routes",
                 "route_occupancy", "top_market_share", "bottom_market_share", "revenue_by_class",
                 "top_revenue_routes", "bottom_revenue_routes", "revenue_by_route_class", "aircraft_by_route",
                 "top_destinations", "aircraft_utilization", "aircraft_flight_counts", "cancellation_stats",
                 "aircraft_schedule"]
}
ORACLES.update({
    "doc_" + name: getattr(doc_reports, "DOC_" + name.upper() + "_SQL")
    for name in list(ORACLES) if name != "flight_routes"
})
ORACLES.update({
    name: getattr(documents, name.upper() + "_SQL")
    for name in ["flatten_flights", "flatten_tickets", "flatten_legs", "flatten_seats", "flatten_boarding_passes",
                 "nest_airports"]
})


def _rounded(rows):
    return as_rows(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_reports_match_reference_sql(spark, small_dir, odd_dir, name):
    for folder in (small_dir, odd_dir):
        got = getattr(jobs, name)(spark, folder).collect()
        want = duck_over(folder).execute(ORACLES[name]).fetchall()
        assert _rounded(got) == _rounded(want), (name, folder)
