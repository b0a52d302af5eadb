"""Every change job reports exactly one outcome per request, through the full job path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.plans import jobs
from skyledger.plans.tables import CleanTables

FEEDS = {
    "flight_change_stream": "flight_changes",
    "doc_flight_change_stream": "flight_changes",
    "booking_change_stream": "booking_changes",
    "doc_booking_change_stream": "booking_changes",
    "fleet_change_batch": "fleet_changes",
    "doc_fleet_change_batch": "fleet_changes",
}
OUTCOMES = {"applied", "missing_field", "no_fields", "missing_version", "duplicate_key", "invalid", "restricted",
            "not_found", "conflict"}


@pytest.mark.parametrize("job", sorted(FEEDS))
def test_one_outcome_per_request(spark, small_dir, job):
    out = getattr(jobs, job)(spark, small_dir)
    feed = CleanTables(spark, small_dir).changes(FEEDS[job])
    seqs = [r.seq for r in out.select("seq").collect()]
    assert sorted(seqs) == sorted(r.seq for r in feed.select("seq").collect())
    assert {r.outcome for r in out.select("outcome").distinct().collect()} <= OUTCOMES
    assert out.where(F.col("outcome").isNull()).count() == 0
