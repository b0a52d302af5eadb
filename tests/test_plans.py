"""Physical plans: pruning, pushdown, and no Python or cartesian steps in the reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyledger.operators import dashboard, doc_reports, reports
from skyledger.plans import jobs
from skyledger.plans.tables import CleanTables, StoredTables
from skyledger.sources.tables import read_documents, write_clustered, write_documents, write_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stored"))
    raw = CleanTables(spark, small_dir)
    for name in jobs.TABLE_NAMES:
        write_table(raw.by_name(name), os.path.join(root, "tables", name))
    jobs.write_collections(StoredTables(spark, os.path.join(root, "tables")), os.path.join(root, "docs"))
    return StoredTables(spark, os.path.join(root, "tables"), os.path.join(root, "docs"))


def report_frames(t):
    return {
        "least_punctual_routes": reports.least_punctual_routes(t.routes),
        "route_occupancy": reports.route_occupancy(t.routes, t.seats, t.passes),
        "top_market_share": reports.top_market_share(t.routes, t.legs),
        "revenue_by_route_class": reports.revenue_by_route_class(t.routes, t.legs),
        "aircraft_schedule": reports.aircraft_schedule(t.routes, t.aircraft),
        "cancellation_stats": reports.cancellation_stats(t.flights, t.aircraft),
        "doc_route_occupancy": doc_reports.doc_route_occupancy(t.flight_docs, t.aircraft_docs, t.doc_passes),
        "doc_top_market_share": doc_reports.doc_top_market_share(t.doc_legs),
        "key_metrics": dashboard.key_metrics(reports.flight_overview(t.flights), reports.average_delay(t.flights)),
    }


def test_reports_stay_in_the_jvm(stored):
    for name, df in report_frames(stored).items():
        plan = plan_of(df)
        for step in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
            assert step not in plan, (name, step)


def test_passes_are_read_by_flight_only(stored):
    plan = plan_of(reports.route_occupancy(stored.routes, stored.seats, stored.passes))
    assert "ReadSchema: struct<flight_id:bigint>" in plan


def test_schedule_limits_before_the_shuffle(stored):
    plan = plan_of(reports.aircraft_schedule(stored.routes, stored.aircraft))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_clustered_flights_prune_months_and_files(spark, stored, tmp_path):
    path = str(tmp_path / "flights")
    flights = stored.flights.withColumn("departure_month", F.substring(F.col("scheduled_departure").cast("string"), 1, 7))
    write_clustered(flights, path, ["departure_month"], ["status", "departure_airport", "arrival_airport",
                                                         "aircraft_code"])
    months = [d for d in os.listdir(path) if d.startswith("departure_month=")]
    assert len(months) > 1
    back = spark.read.parquet(path)
    query = back.where((F.col("departure_month") == "2025-03") & (F.col("status") == "Cancelled"))
    plan = plan_of(query)
    assert "PartitionFilters: [isnotnull(departure_month" in plan
    assert "EqualTo(status,Cancelled)" in plan
    assert back.count() == stored.flights.count()


def test_nested_fields_are_read_alone(spark, stored, tmp_path):
    path = str(tmp_path / "flight_docs")
    write_documents(stored.flight_docs, path)
    df = read_documents(spark, path, "flights", ["_id", "status", "aircraft.code"])
    plan = plan_of(df)
    assert "ReadSchema: struct<_id:bigint,status:string,aircraft:struct<code:string>>" in plan
