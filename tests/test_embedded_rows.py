"""Embedded rows joined from the tables equal those of the built documents, and need no nesting."""

from __future__ import annotations

from collections import Counter

import pytest

from skyledger.operators import documents
from skyledger.plans import jobs
from skyledger.plans.tables import CleanTables


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_rows_equal_flattened_documents(spark, tables, request):
    t = CleanTables(spark, request.getfixturevalue(tables))
    docs = t.booking_docs.checkpoint()
    pairs = {
        "bookings": (t.doc_bookings, docs.drop("tickets")),
        "tickets": (t.doc_tickets, documents.flatten_tickets(docs)),
        "legs": (t.doc_legs, documents.flatten_legs(docs)),
        "passes": (t.doc_passes, documents.flatten_boarding_passes(docs)),
    }
    for name, (joined, flattened) in pairs.items():
        assert joined.columns == flattened.columns
        assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, flattened.collect())), name


@pytest.mark.parametrize("job", [jobs.doc_top_market_share, jobs.doc_revenue_by_class, jobs.flatten_boarding_passes,
                                 jobs.doc_search_legs, jobs.doc_search_bookings, jobs.lookup_embedded_legs])
def test_reports_over_embedded_rows_gather_nothing(spark, small_dir, capsys, job):
    job(spark, small_dir).explain()
    assert "collect_list" not in capsys.readouterr().out
