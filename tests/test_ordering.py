"""Reports and pages come back in their stated order (row-set comparisons cannot see this)."""

from __future__ import annotations

from skyledger.plans import jobs


def _key_desc_then_asc(value, name):
    # Sort key: value descending (NULL last), then name ascending (NULL first).
    return (value is None, -(value or 0), name is not None, name or "")


def test_ranked_reports_are_sorted(spark, odd_dir):
    rows = jobs.least_punctual_routes(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda r: _key_desc_then_asc(r.avg_delay_mins, r.route))
    rows = jobs.busiest_routes(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda r: _key_desc_then_asc(r.flight_count, r.route))
    rows = jobs.top_revenue_routes(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda r: _key_desc_then_asc(r.total_revenue, r.route))
    rows = jobs.bottom_market_share(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda r: (r.market_share_percent, r.route is not None, r.route or ""))
    rows = jobs.aircraft_flight_counts(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda r: (-r.flight_count, r.aircraft_code))
    rows = jobs.doc_cancellation_stats(spark, odd_dir).collect()
    assert [r.total_cancellations for r in rows] == sorted((r.total_cancellations for r in rows), reverse=True)


def test_pages_are_sorted(spark, odd_dir):
    rows = jobs.search_flights(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda r: (r.scheduled_departure is None,
                                               -(r.scheduled_departure.timestamp() if r.scheduled_departure else 0),
                                               r.flight_id))
    rows = jobs.doc_search_bookings(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda r: (r.book_date is None,
                                               -(r.book_date.timestamp() if r.book_date else 0), r.book_ref))
    rows = jobs.search_seats(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda r: (r.aircraft_code, r.seat_no))
    rows = jobs.route_list(spark, odd_dir).collect()
    assert rows == sorted(rows, key=lambda r: (r.route is not None, r.route or ""))
