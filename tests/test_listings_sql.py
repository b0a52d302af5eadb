"""Listings, lookups, checks, names and dashboard views against their reference SQL."""

from __future__ import annotations

import pytest

from helpers import as_rows, duck_over
from skyledger.operators import checks, clean, dashboard, trends
from skyledger.plans import jobs, listings

CASES = dict(listings.LISTING_PAGE_SQL)
CASES.update({
    "page_summary": listings.PAGE_SUMMARY_SQL,
    "lookup_flights": listings.LOOKUP_FLIGHTS_SQL,
    "lookup_booking_documents": listings.LOOKUP_BOOKING_DOCUMENTS_SQL,
    "lookup_embedded_legs": listings.LOOKUP_EMBEDDED_LEGS_SQL,
    "check_required_fields": checks.CHECK_REQUIRED_FIELDS_SQL,
    "validate_flight_documents": checks.VALIDATE_FLIGHT_DOCUMENTS_SQL,
    "localize_names": clean.LOCALIZE_NAMES_SQL,
    "encode_localized_names": clean.ENCODE_LOCALIZED_NAMES_SQL,
})
CASES.update(dashboard.DASHBOARD_SQL)
CASES.update({
    "booking_total_drift": trends.BOOKING_TOTAL_DRIFT_SQL,
    "seasonal_route_trends": trends.SEASONAL_ROUTE_TRENDS_SQL,
    "route_heatmap": trends.ROUTE_HEATMAP_SQL,
})


def _norm(rows):
    return as_rows(tuple(tuple(v) if isinstance(v, list) else round(v, 6) if isinstance(v, float) else v
                         for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, odd_dir, name):
    for folder in (small_dir, odd_dir):
        got = getattr(jobs, name)(spark, folder).collect()
        want = duck_over(folder).execute(CASES[name]).fetchall()
        assert _norm(got) == _norm(want), (name, folder)


def test_pages_cover_every_match_once(spark, small_dir):
    from skyledger.operators import search
    from skyledger.plans.tables import CleanTables

    legs = CleanTables(spark, small_dir).legs
    found = search.search_legs(legs, "fare_conditions", "o")
    total = found.total().first()[0]
    seen = []
    for page in range(1, total // 20 + 3):
        seen += [tuple(r) for r in found.page(page, 20).collect()]
    assert len(seen) == total
    assert sorted(seen, key=repr) == sorted((tuple(r) for r in found.matches.collect()), key=repr)


def test_page_counts_round_up(spark):
    from skyledger.operators import search

    for n, pages in ((0, 0), (40, 2), (41, 3)):
        df = spark.range(n).withColumnRenamed("id", "x")
        found = search.Search(df, [df.x])
        row = search.page_summary({"s": (found, 1, 20)}).first()
        assert (row.total, row.total_pages) == (n, pages)
