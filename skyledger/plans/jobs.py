"""Runnable jobs: each takes a SparkSession and the folder holding the raw exports.

A job reads the raw tables it needs with declared schemas, cleans them, and returns one
lazy DataFrame. Report jobs build documents fresh from the cleaned tables, so table and
document reports can be compared on the same data.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.exprs import encode_localized, localize
from skyledger.operators import (
    booking_changes,
    changes,
    checks,
    dashboard,
    doc_changes,
    doc_reports,
    documents,
    fleet_changes,
    reports,
    search,
    trends,
)
from skyledger.operators.patches import TablePatch
from skyledger.plans.listings import LISTINGS
from skyledger.plans.tables import CleanTables, StoredTables
from skyledger.schema import CHANGE_SCHEMAS, CLEAN_SCHEMAS, DOCUMENT_SCHEMAS
from skyledger.session import new_work_dir
from skyledger.sources.tables import (
    feed_files,
    read_documents,
    read_table,
    write_clustered,
    write_documents,
    write_table,
)
from skyledger.streaming.change_stream import ChangeStream

TABLE_NAMES = list(CLEAN_SCHEMAS)


def _t(spark: SparkSession, folder: str) -> CleanTables:
    return CleanTables(spark, folder)


# --- Cleaning -------------------------------------------------------------------------

def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).flights


def clean_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).bookings


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).tickets


def clean_ticket_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).legs


def clean_boarding_passes(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).passes


def clean_seats(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).seats


def clean_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).aircraft


def clean_airports(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).airports


def flight_routes(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).routes


def _name_rows(aircraft: DataFrame, airports: DataFrame, fn) -> DataFrame:
    a = aircraft.select(F.lit("aircrafts_data").alias("table_name"), F.col("aircraft_code").alias("code"),
                        F.lit("model").alias("field"), fn("model").alias("value"))
    parts = [
        airports.select(F.lit("airports_data").alias("table_name"), F.col("airport_code").alias("code"),
                        F.lit(f).alias("field"), fn(f).alias("value"))
        for f in ("airport_name", "city")
    ]
    return reduce(DataFrame.unionByName, [a, *parts])


def localize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display text of every language-keyed aircraft and airport name of the raw exports."""
    t = _t(spark, folder)
    return _name_rows(t.raw("aircrafts_data"), t.raw("airports_data"), localize)


def encode_localized_names(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned aircraft and airport names exported back to language-keyed JSON text."""
    t = _t(spark, folder)
    return _name_rows(t.aircraft, t.airports, encode_localized)


def load_clean_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the eight raw tables, write them, and count key and reference violations.

    The typed tables go to ``out`` (a new folder under the checkpoint root by default)
    and the checks read the written tables, so cleaning runs once.
    """
    t = _t(spark, folder)
    out = out or new_work_dir(spark, "clean-tables")
    for name in TABLE_NAMES:
        write_table(t.by_name(name), os.path.join(out, name))
    written = {n: read_table(spark, os.path.join(out, n), CLEAN_SCHEMAS[n]) for n in TABLE_NAMES}
    return checks.check_primary_keys(written).unionByName(checks.check_foreign_keys(written))


# --- Documents --------------------------------------------------------------------------

def nest_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).aircraft_docs


def nest_airports(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).airport_docs


def nest_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).flight_docs


def nest_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).booking_docs


def flatten_flights(spark: SparkSession, folder: str) -> DataFrame:
    return documents.flatten_flights(_t(spark, folder).flight_docs)


def flatten_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).doc_tickets


def flatten_legs(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).doc_legs


def flatten_seats(spark: SparkSession, folder: str) -> DataFrame:
    return documents.flatten_seats(_t(spark, folder).aircraft_docs)


def flatten_boarding_passes(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder).doc_passes


def validate_flight_documents(spark: SparkSession, folder: str) -> DataFrame:
    return checks.validate_flight_documents(_t(spark, folder).flight_docs)


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return checks.check_required_fields(
        {n: t.changes(n) for n in ("flight_changes", "booking_changes", "fleet_changes")}
    )


COLLECTIONS = ["aircrafts", "airports", "flights", "bookings"]


def write_collections(t: CleanTables, out: str) -> dict[str, str]:
    """Write the four collections under ``out`` and return their paths."""
    built = {"aircrafts": t.aircraft_docs, "airports": t.airport_docs, "flights": t.flight_docs,
             "bookings": t.booking_docs}
    paths = {}
    for name, df in built.items():
        paths[name] = os.path.join(out, name)
        write_documents(df, paths[name])
    return paths


def migrate_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean, write the typed tables, build the four collections from them and write those.

    Returns the number of documents and embedded elements per written collection.
    """
    out = out or new_work_dir(spark, "documents")
    tables = os.path.join(out, "tables")
    load_src = _t(spark, folder)
    for name in TABLE_NAMES:
        write_table(load_src.by_name(name), os.path.join(tables, name))
    cleaned = StoredTables(spark, tables)
    paths = write_collections(cleaned, os.path.join(out, "collections"))
    counts = []
    for name in COLLECTIONS:
        docs = read_documents(spark, paths[name], name)
        embedded = {
            "aircrafts": F.sum(F.size("seats")),
            "bookings": F.sum(F.aggregate("tickets", F.lit(0), lambda acc, t: acc + F.size(t["flight_legs"]))),
        }.get(name, F.lit(0))
        counts.append(docs.agg(
            F.lit(name).alias("collection"),
            F.count(F.lit(1)).alias("documents"),
            F.coalesce(embedded.cast("bigint"), F.lit(0).cast("bigint")).alias("embedded"),
        ))
    return reduce(DataFrame.unionByName, counts)


def read_flight_document_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flight collection, then read back only the nested fields the fleet reports use."""
    out = new_work_dir(spark, "flight-docs")
    path = os.path.join(out, "flights")
    write_documents(_t(spark, folder).flight_docs, path)
    return read_documents(
        spark, path, "flights", ["_id", "status", "aircraft.code", "departure.airport_code", "arrival.airport_code"]
    ).toDF("flight_id", "status", "aircraft_code", "departure_airport", "arrival_airport")


def write_flights_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned flights by departure month, clustered on the filter columns; read back."""
    out = os.path.join(new_work_dir(spark, "flights-clustered"), "flights")
    flights = _t(spark, folder).flights.withColumn(
        "departure_month", F.substring(F.col("scheduled_departure").cast("string"), 1, 7)
    )
    write_clustered(flights, out, ["departure_month"],
                    ["status", "departure_airport", "arrival_airport", "aircraft_code"])
    schema = T.StructType(CLEAN_SCHEMAS["flights"].fields + [T.StructField("departure_month", T.StringType())])
    return read_table(spark, out, schema).drop("departure_month")


# --- Table reports ------------------------------------------------------------------------

def least_punctual_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.least_punctual_routes(_t(spark, folder).routes)


def flight_overview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flight_overview(_t(spark, folder).flights)


def average_delay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_delay(_t(spark, folder).flights)


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_routes(_t(spark, folder).routes)


def route_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.route_occupancy(t.routes, t.seats, t.passes)


def top_market_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_market_share(t.routes, t.legs)


def bottom_market_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.bottom_market_share(t.routes, t.legs)


def revenue_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_class(_t(spark, folder).legs)


def top_revenue_routes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_revenue_routes(t.routes, t.legs)


def bottom_revenue_routes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.bottom_revenue_routes(t.routes, t.legs)


def revenue_by_route_class(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.revenue_by_route_class(t.routes, t.legs)


def aircraft_by_route(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.aircraft_by_route(t.routes, t.aircraft)


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_destinations(t.flights, t.airports)


def aircraft_utilization(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.aircraft_utilization(t.flights, t.aircraft)


def aircraft_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.aircraft_flight_counts(t.flights, t.aircraft)


def cancellation_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.cancellation_stats(t.flights, t.aircraft)


def aircraft_schedule(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.aircraft_schedule(t.routes, t.aircraft)


# --- Document reports ---------------------------------------------------------------------

def doc_least_punctual_routes(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_least_punctual_routes(_t(spark, folder).flight_docs)


def doc_flight_overview(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_flight_overview(_t(spark, folder).flight_docs)


def doc_average_delay(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_average_delay(_t(spark, folder).flight_docs)


def doc_busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_busiest_routes(_t(spark, folder).flight_docs)


def doc_route_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return doc_reports.doc_route_occupancy(t.flight_docs, t.aircraft_docs, t.doc_passes)


def doc_top_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_top_market_share(_t(spark, folder).doc_legs)


def doc_bottom_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_bottom_market_share(_t(spark, folder).doc_legs)


def doc_revenue_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_revenue_by_class(_t(spark, folder).doc_legs)


def doc_top_revenue_routes(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_top_revenue_routes(_t(spark, folder).doc_legs)


def doc_bottom_revenue_routes(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_bottom_revenue_routes(_t(spark, folder).doc_legs)


def doc_revenue_by_route_class(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_revenue_by_route_class(_t(spark, folder).doc_legs)


def doc_aircraft_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_aircraft_by_route(_t(spark, folder).flight_docs)


def doc_top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_top_destinations(_t(spark, folder).flight_docs)


def doc_aircraft_utilization(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return doc_reports.doc_aircraft_utilization(t.flight_docs, t.aircraft_docs)


def doc_aircraft_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_aircraft_flight_counts(_t(spark, folder).flight_docs)


def doc_cancellation_stats(spark: SparkSession, folder: str) -> DataFrame:
    return doc_reports.doc_cancellation_stats(_t(spark, folder).flight_docs)


def doc_aircraft_schedule(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return doc_reports.doc_aircraft_schedule(t.flight_docs, t.aircraft)


# --- Dashboard views ----------------------------------------------------------------------

def key_metrics(spark: SparkSession, folder: str) -> DataFrame:
    flights = _t(spark, folder).flights
    return dashboard.key_metrics(reports.flight_overview(flights), reports.average_delay(flights))


def revenue_class_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.revenue_class_pivot(revenue_by_route_class(spark, folder))


def route_aircraft_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.route_aircraft_matrix(aircraft_by_route(spark, folder))


def route_list(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.route_list(aircraft_by_route(spark, folder))


def top_mileage_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_mileage_aircraft(aircraft_utilization(spark, folder))


# --- Searches ------------------------------------------------------------------------------

def _searches(t: CleanTables) -> dict[str, tuple[search.Search, int, int]]:
    """Every listing with the column, term and page the dashboard opens it with."""
    flat_flights = documents.flatten_flights(t.flight_docs)
    sources = {
        "search_flights": (search.search_flights, t.flights),
        "search_bookings": (search.search_bookings, t.bookings),
        "search_aircraft": (search.search_aircraft, t.aircraft),
        "search_airports": (search.search_airports, t.airports),
        "search_tickets": (search.search_tickets, t.tickets),
        "search_legs": (search.search_legs, t.legs),
        "search_seats": (search.search_seats, t.seats),
        "search_boarding_passes": (search.search_boarding_passes, t.passes),
        "doc_search_flights": (search.doc_search_flights, flat_flights),
        "doc_search_bookings": (search.doc_search_bookings, t.doc_bookings),
        "doc_search_aircraft": (search.doc_search_aircraft, t.aircraft_docs),
        "doc_search_airports": (search.doc_search_airports, t.airport_docs),
        "doc_search_tickets": (search.doc_search_tickets, t.doc_tickets),
        "doc_search_legs": (search.doc_search_legs, t.doc_legs),
        "doc_search_seats": (search.doc_search_seats, documents.flatten_seats(t.aircraft_docs)),
        "doc_search_boarding_passes": (search.doc_search_boarding_passes, t.doc_passes),
    }
    out = {}
    for name, (fn, df) in sources.items():
        column, term, page, per_page = LISTINGS[name]
        out[name] = (fn(df, column, term), page, per_page)
    return out


def _search_page(spark: SparkSession, folder: str, name: str) -> DataFrame:
    found, page, per_page = _searches(_t(spark, folder))[name]
    return found.page(page, per_page)


def search_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "search_flights")


def search_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "search_bookings")


def search_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "search_aircraft")


def search_airports(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "search_airports")


def search_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "search_tickets")


def search_legs(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "search_legs")


def search_seats(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "search_seats")


def search_boarding_passes(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "search_boarding_passes")


def doc_search_flights(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "doc_search_flights")


def doc_search_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "doc_search_bookings")


def doc_search_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "doc_search_aircraft")


def doc_search_airports(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "doc_search_airports")


def doc_search_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "doc_search_tickets")


def doc_search_legs(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "doc_search_legs")


def doc_search_seats(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "doc_search_seats")


def doc_search_boarding_passes(spark: SparkSession, folder: str) -> DataFrame:
    return _search_page(spark, folder, "doc_search_boarding_passes")


def page_summary(spark: SparkSession, folder: str) -> DataFrame:
    return search.page_summary(_searches(_t(spark, folder)))


# --- Lookups -------------------------------------------------------------------------------

def _targets(changes: DataFrame, keys: list[str], entity: str | None = None) -> DataFrame:
    wanted = changes.where(F.col("op").isin("update", "delete"))
    if entity is not None:
        wanted = wanted.where(F.col("entity") == entity)
    for k in keys:
        wanted = wanted.where(F.col(k).isNotNull())
    return wanted.select(*keys).distinct()


def lookup_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Current flight rows for every flight an update or delete request targets."""
    t = _t(spark, folder)
    return search.lookup_rows(t.flights, _targets(t.changes("flight_changes"), ["flight_id"]), ["flight_id"])


def lookup_booking_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Booking documents, flat with version, for every booking an update or delete request targets."""
    t = _t(spark, folder)
    keys = _targets(t.changes("booking_changes"), ["book_ref"], "booking")
    return search.lookup_documents(t.doc_bookings, keys, "book_ref", ["book_date", "total_amount"])


def lookup_embedded_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded legs, with booking and version, for every leg an update or delete request targets."""
    t = _t(spark, folder)
    keys = _targets(t.changes("booking_changes"), ["ticket_no", "flight_id"], "leg")
    legs = t.booked_legs.select("ticket_no", "flight_id", "book_ref", "fare_conditions", "amount", "version")
    return search.lookup_rows(legs, keys, ["ticket_no", "flight_id"])


# --- Audits --------------------------------------------------------------------------------

def compare_multisets(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """One row: sizes of two row multisets and how many rows of each have no match in the other.

    A single grouping over the tagged union, so NULLs compare equal and nothing is joined.
    """
    tagged = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*columns).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r"))
    return per_row.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("bigint").alias("left_only"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("bigint").alias("right_only"),
    )


def nesting_roundtrip_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the built documents and count rows lost or gained against the cleaned tables."""
    t = stored_snapshot(spark, folder)
    flight_cols = [c for c in CLEAN_SCHEMAS["flights"].fieldNames()]
    pairs = {
        "flights": (t.flights, documents.flatten_flights(t.flight_docs), flight_cols),
        "tickets": (t.tickets, documents.flatten_tickets(t.booking_docs), ["ticket_no", "book_ref", "passenger_id"]),
        "legs": (t.legs, documents.flatten_legs(t.booking_docs), ["ticket_no", "flight_id", "fare_conditions", "amount"]),
        "seats": (t.seats, documents.flatten_seats(t.aircraft_docs), ["aircraft_code", "seat_no", "fare_conditions"]),
        "boarding_passes": (t.passes, documents.flatten_boarding_passes(t.booking_docs),
                            ["ticket_no", "flight_id", "boarding_no", "seat_no"]),
    }
    rows = [
        compare_multisets(table, docs, cols).select(
            F.lit(name).alias("entity"),
            F.col("left_rows").alias("table_rows"),
            F.col("right_rows").alias("document_rows"),
            F.col("left_only").alias("lost"),
            F.col("right_only").alias("gained"),
        )
        for name, (table, docs, cols) in pairs.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def stored_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> StoredTables:
    """Clean and write the tables once, build and write the collections once, and read
    both back, so several reports share one snapshot instead of rebuilding it."""
    out = out or new_work_dir(spark, "snapshot")
    raw = _t(spark, folder)
    tables = os.path.join(out, "tables")
    for name in TABLE_NAMES:
        write_table(raw.by_name(name), os.path.join(tables, name))
    write_collections(StoredTables(spark, tables), os.path.join(out, "collections"))
    return StoredTables(spark, tables, os.path.join(out, "collections"))


# Each table report with its document twin, as functions of one set of tables.
REPORT_TWINS = [
    ("least_punctual_routes", lambda t: reports.least_punctual_routes(t.routes),
     lambda t: doc_reports.doc_least_punctual_routes(t.flight_docs)),
    ("flight_overview", lambda t: reports.flight_overview(t.flights),
     lambda t: doc_reports.doc_flight_overview(t.flight_docs)),
    ("average_delay", lambda t: reports.average_delay(t.flights),
     lambda t: doc_reports.doc_average_delay(t.flight_docs)),
    ("busiest_routes", lambda t: reports.busiest_routes(t.routes),
     lambda t: doc_reports.doc_busiest_routes(t.flight_docs)),
    ("route_occupancy", lambda t: reports.route_occupancy(t.routes, t.seats, t.passes),
     lambda t: doc_reports.doc_route_occupancy(t.flight_docs, t.aircraft_docs, t.doc_passes)),
    ("top_market_share", lambda t: reports.top_market_share(t.routes, t.legs),
     lambda t: doc_reports.doc_top_market_share(t.doc_legs)),
    ("bottom_market_share", lambda t: reports.bottom_market_share(t.routes, t.legs),
     lambda t: doc_reports.doc_bottom_market_share(t.doc_legs)),
    ("revenue_by_class", lambda t: reports.revenue_by_class(t.legs),
     lambda t: doc_reports.doc_revenue_by_class(t.doc_legs)),
    ("top_revenue_routes", lambda t: reports.top_revenue_routes(t.routes, t.legs),
     lambda t: doc_reports.doc_top_revenue_routes(t.doc_legs)),
    ("bottom_revenue_routes", lambda t: reports.bottom_revenue_routes(t.routes, t.legs),
     lambda t: doc_reports.doc_bottom_revenue_routes(t.doc_legs)),
    ("revenue_by_route_class", lambda t: reports.revenue_by_route_class(t.routes, t.legs),
     lambda t: doc_reports.doc_revenue_by_route_class(t.doc_legs)),
    ("aircraft_by_route", lambda t: reports.aircraft_by_route(t.routes, t.aircraft),
     lambda t: doc_reports.doc_aircraft_by_route(t.flight_docs)),
    ("top_destinations", lambda t: reports.top_destinations(t.flights, t.airports),
     lambda t: doc_reports.doc_top_destinations(t.flight_docs)),
    ("aircraft_utilization", lambda t: reports.aircraft_utilization(t.flights, t.aircraft),
     lambda t: doc_reports.doc_aircraft_utilization(t.flight_docs, t.aircraft_docs)),
    ("aircraft_flight_counts", lambda t: reports.aircraft_flight_counts(t.flights, t.aircraft),
     lambda t: doc_reports.doc_aircraft_flight_counts(t.flight_docs)),
    ("cancellation_stats", lambda t: reports.cancellation_stats(t.flights, t.aircraft),
     lambda t: doc_reports.doc_cancellation_stats(t.flight_docs)),
    ("aircraft_schedule", lambda t: reports.aircraft_schedule(t.routes, t.aircraft),
     lambda t: doc_reports.doc_aircraft_schedule(t.flight_docs, t.aircraft)),
]


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def report_parity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run each table report and its document twin on one stored snapshot; count unmatched rows."""
    out = new_work_dir(spark, "snapshot")
    t = stored_snapshot(spark, folder, out)
    t.keep_embedded_legs(os.path.join(out, "embedded_legs"))
    rows = []
    for name, table_fn, doc_fn in REPORT_TWINS:
        table, docs = table_fn(t), doc_fn(t)
        shared = [c for c in table.columns if c in docs.columns]
        rows.append(compare_multisets(_as_text(table, shared), _as_text(docs, shared), shared).select(
            F.lit(name).alias("report"),
            F.col("left_rows").alias("table_rows"),
            F.col("right_rows").alias("document_rows"),
            F.col("left_only").alias("only_in_tables"),
            F.col("right_only").alias("only_in_documents"),
        ))
    return reduce(DataFrame.unionByName, rows)


# --- Change feeds ------------------------------------------------------------------------------

def _write_initial(t: CleanTables, names: list[str], out: str) -> dict[str, str]:
    paths = {}
    for name in names:
        paths[name] = os.path.join(out, "initial", name)
        write_table(t.by_name(name), paths[name])
    return paths


FLIGHT_OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("flight_id", T.LongType()), T.StructField("outcome", T.StringType()),
])


ID_MARK_SCHEMA = T.StructType([T.StructField("last_id", T.LongType())])


def _write_id_mark(ids: DataFrame, path: str) -> str:
    write_table(ids.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("last_id")), path)
    return path


def _next_id_mark(outcomes: DataFrame) -> TablePatch:
    """Adds the largest flight id that this batch's inserts got; the largest of all rows counts."""
    return TablePatch(outcomes.where((F.col("op") == "insert") & (F.col("outcome") == "applied")).agg(
        F.max("flight_id").alias("last_id")))


def _apply_flights(spark: SparkSession, state: dict[str, DataFrame], batch: DataFrame):
    patches, outcomes = changes.flight_patches(state["flights"], batch, state["id_mark"])
    return patches | {"id_mark": _next_id_mark(outcomes)}, outcomes


def flight_change_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the flight change feed onto the cleaned flights, legs and passes; return outcomes."""
    work = work_dir or new_work_dir(spark, "flight-changes")
    names = ["flights", "ticket_flights", "boarding_passes"]
    t = _t(spark, folder)
    initial = _write_initial(t, names, work)
    initial["id_mark"] = _write_id_mark(t.flights.select(F.col("flight_id").alias("id")),
                                        os.path.join(work, "initial", "id_mark"))
    schemas = {n: CLEAN_SCHEMAS[n] for n in names} | {"id_mark": ID_MARK_SCHEMA}
    feed, files = feed_files(spark, folder, "flight_changes")
    stream = ChangeStream(spark, feed, CHANGE_SCHEMAS["flight_changes"], initial, schemas,
                          changes.FLIGHT_REMOVALS, _apply_flights, work, files)
    stream.run()
    return stream.outcomes(FLIGHT_OUTCOME_SCHEMA).select("seq", "op", "flight_id", "outcome")


FLEET_OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("entity", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("outcome", T.StringType()),
])


def fleet_change_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply aircraft, airport and seat requests to the cleaned dimensions; write them; return outcomes."""
    t = _t(spark, folder)
    out = out or new_work_dir(spark, "fleet-changes")
    aircraft, airports, seats, outcomes = fleet_changes.apply_fleet_changes(
        t.aircraft, t.airports, t.seats, t.flights, t.changes("fleet_changes")
    )
    write_table(outcomes, os.path.join(out, "outcomes"))
    for name, df in {"aircrafts_data": aircraft, "airports_data": airports, "seats": seats}.items():
        write_table(df, os.path.join(out, name))
    return read_table(spark, os.path.join(out, "outcomes"), FLEET_OUTCOME_SCHEMA)


BOOKING_OUTCOME_SCHEMA = FLEET_OUTCOME_SCHEMA
FEED_NOW = dt.datetime(2025, 11, 22, 0, 0, 0)
BOOKING_TABLES = ["bookings", "tickets", "ticket_flights", "boarding_passes"]


def _apply_bookings(now: dt.datetime):
    def run(spark: SparkSession, state: dict[str, DataFrame], batch: DataFrame):
        return booking_changes.booking_patches(*[state[name] for name in BOOKING_TABLES], batch, now)
    return run


def booking_change_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                          now: dt.datetime = FEED_NOW) -> DataFrame:
    """Stream the booking change feed onto the cleaned booking tables; return one outcome per change.

    ``now`` dates the bookings an insert creates.
    """
    work = work_dir or new_work_dir(spark, "booking-changes")
    initial = _write_initial(_t(spark, folder), BOOKING_TABLES, work)
    feed, files = feed_files(spark, folder, "booking_changes")
    stream = ChangeStream(spark, feed, CHANGE_SCHEMAS["booking_changes"], initial,
                          {n: CLEAN_SCHEMAS[n] for n in BOOKING_TABLES}, booking_changes.BOOKING_REMOVALS,
                          _apply_bookings(now), work, files)
    stream.run()
    return stream.outcomes(BOOKING_OUTCOME_SCHEMA).select("seq", "entity", "op", "outcome")


DOC_FLIGHT_OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("flight_id", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("version", T.LongType()),
])
DOC_BOOKING_OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("entity", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("book_ref", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("version", T.LongType()),
])
DOC_FLEET_OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("entity", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("version", T.LongType()),
])


def _apply_flight_docs(spark: SparkSession, state: dict[str, DataFrame], batch: DataFrame):
    patch, outcomes = doc_changes.flight_doc_patch(state["flights"], batch, state["id_mark"])
    return {"flights": patch, "id_mark": _next_id_mark(outcomes)}, outcomes


def doc_flight_change_stream(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Stream the flight change feed onto the flight collection with version checks; return outcomes."""
    work = work_dir or new_work_dir(spark, "flight-doc-changes")
    docs = _t(spark, folder).flight_docs
    initial = {"flights": os.path.join(work, "initial", "flights")}
    write_documents(docs, initial["flights"])
    initial["id_mark"] = _write_id_mark(docs.select(F.col("_id").alias("id")), os.path.join(work, "initial", "id_mark"))
    feed, files = feed_files(spark, folder, "flight_changes")
    stream = ChangeStream(spark, feed, CHANGE_SCHEMAS["flight_changes"], initial,
                          {"flights": DOCUMENT_SCHEMAS["flights"], "id_mark": ID_MARK_SCHEMA},
                          {"flights": doc_changes.DOC_REMOVALS}, _apply_flight_docs,
                          work, files)
    stream.run()
    return stream.outcomes(DOC_FLIGHT_OUTCOME_SCHEMA).select("seq", "op", "flight_id", "outcome", "version")


def _apply_booking_docs(now: dt.datetime):
    def run(spark: SparkSession, state: dict[str, DataFrame], batch: DataFrame):
        patch, outcomes = doc_changes.booking_doc_patch(state["bookings"], batch, now)
        return {"bookings": patch}, outcomes
    return run


def doc_booking_change_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                              now: dt.datetime = FEED_NOW) -> DataFrame:
    """Stream the booking change feed onto the booking collection, editing embedded records; return outcomes."""
    work = work_dir or new_work_dir(spark, "booking-doc-changes")
    initial = {"bookings": os.path.join(work, "initial", "bookings")}
    write_documents(_t(spark, folder).booking_docs, initial["bookings"])
    feed, files = feed_files(spark, folder, "booking_changes")
    stream = ChangeStream(spark, feed, CHANGE_SCHEMAS["booking_changes"], initial,
                          {"bookings": DOCUMENT_SCHEMAS["bookings"]}, {"bookings": doc_changes.DOC_REMOVALS},
                          _apply_booking_docs(now), work, files)
    stream.run()
    return stream.outcomes(DOC_BOOKING_OUTCOME_SCHEMA).select("seq", "entity", "op", "book_ref", "outcome", "version")


def doc_fleet_change_batch(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply aircraft, airport and seat requests to the aircraft and airport collections; return outcomes."""
    t = _t(spark, folder)
    out = out or new_work_dir(spark, "fleet-doc-changes")
    aircraft, airports, outcomes = doc_changes.apply_fleet_doc_changes(
        t.aircraft_docs, t.airport_docs, t.changes("fleet_changes"))
    write_documents(aircraft, os.path.join(out, "aircrafts"))
    write_documents(airports, os.path.join(out, "airports"))
    write_table(outcomes, os.path.join(out, "outcomes"))
    return read_table(spark, os.path.join(out, "outcomes"), DOC_FLEET_OUTCOME_SCHEMA)


# --- Trends and data quality ------------------------------------------------------------------

def booking_total_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking's stored total against the sum of its legs."""
    t = _t(spark, folder)
    return trends.booking_total_drift(t.bookings, t.tickets, t.legs)


def seasonal_route_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, cancellations and lateness per route and departure month."""
    return trends.seasonal_route_trends(_t(spark, folder).routes)


def route_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and cancellations per departure and arrival airport pair."""
    return trends.route_heatmap(_t(spark, folder).flights)
