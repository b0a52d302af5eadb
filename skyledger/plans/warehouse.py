"""Jobs that keep history, enforce integrity and serve analytics: functions of (spark, folder).

Each writes its tables under ``out`` (a new folder under the checkpoint root by default) and
returns its result from what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import delays, enforce, history, paging, ranked_search, star, unit_revenue
from skyledger.plans.tables import CleanTables
from skyledger.session import new_work_dir
from skyledger.sources.tables import write_table


def _stored(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    write_table(df, os.path.join(out, name))
    return spark.read.schema(df.schema).parquet(os.path.join(out, name))


def flight_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit trail of flights: every state under the change feed with the time it held."""
    out = out or new_work_dir(spark, "flight-history")
    t = CleanTables(spark, folder)
    return _stored(spark, history.flight_history(t.flights, t.legs, t.passes, t.changes("flight_changes")), out, "flight_history")


def flights_as_of_dimensions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every flight with the aircraft model and airport names of its departure time."""
    out = out or new_work_dir(spark, "dimension-history")
    t = CleanTables(spark, folder)
    aircraft, airports = history.fleet_history(t.aircraft, t.airports, t.seats, t.flights, t.changes("fleet_changes"))
    return history.flights_as_of(t.flights, _stored(spark, aircraft, out, "aircraft_history"),
                                 _stored(spark, airports, out, "airport_history"))


def load_enforced_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the cleaned tables with their rules enforced; report every quarantined row with its reasons.

    Each table's folder has its accepted rows under ``accepted=true`` and the quarantined ones,
    with their reasons, under ``accepted=false``.
    """
    out = out or new_work_dir(spark, "enforced-tables")
    t = CleanTables(spark, folder)

    def store(name: str, judged: DataFrame) -> DataFrame:
        judged.write.mode("overwrite").partitionBy("accepted").parquet(os.path.join(out, name))
        return spark.read.schema(judged.schema).parquet(os.path.join(out, name))

    _, quarantined = enforce.enforce_tables({name: t.by_name(name) for name in enforce.LOAD_ORDER}, store)
    return enforce.quarantine_report(quarantined)


PAGE_SIZE = 20


def keyset_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All pages of the scheduled flights by id; ``paging.page_after`` gives any one from the written listing."""
    path = os.path.join(out or new_work_dir(spark, "flight-pages"), "scheduled_flights")
    flights = CleanTables(spark, folder).flights
    paging.write_listing(flights.where("status = 'Scheduled'"), "flight_id", path)
    return paging.number_pages(spark.read.schema(flights.schema).parquet(path), "flight_id", PAGE_SIZE)


def build_star_schema(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flight facts and their date, route and aircraft dimensions, written and joined."""
    out = out or new_work_dir(spark, "star-schema")
    t = CleanTables(spark, folder)
    dimensions = {name: _stored(spark, df, out, name) for name, df in star.build_dimensions(t.routes, t.aircraft).items()}
    facts = _stored(spark, star.build_flight_facts(t.routes, t.legs, t.passes, dimensions["dim_route"]), out, "flight_facts")
    return star.join_star(facts, dimensions)


def revenue_per_seat_mile(spark: SparkSession, folder: str) -> DataFrame:
    """Unit revenue of every route over its arrived flights."""
    t = CleanTables(spark, folder)
    return unit_revenue.revenue_per_seat_mile(t.routes, t.airports, t.seats, t.legs)


def predict_flight_delays(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Delays predicted for test and upcoming flights; the model, its means and its test error are written."""
    out = out or new_work_dir(spark, "delay-model")
    flights = _stored(spark, delays.split_flights(CleanTables(spark, folder).routes), out, "flights")
    train = flights.where("part = 'train'")
    means = _stored(spark, delays.trait_means(train), out, "trait_means")
    model, mean = delays.fit_delays(train, means)
    if model is not None:
        model.write().overwrite().save(os.path.join(out, "regression"))
    predicted = _stored(spark, delays.predict_delays(flights.where("part != 'train'"), means, model, mean), out, "predictions")
    write_table(delays.delay_errors(predicted, mean), os.path.join(out, "errors"))
    return predicted


def ranked_flight_search(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The best flights for every flight number and every 'DEP to ARR' of the timetable, from a written index."""
    out = out or new_work_dir(spark, "flight-index")
    flights = CleanTables(spark, folder).flights
    ranked_search.write_flight_index(flights, out)
    between = F.concat("departure_airport", F.lit(" to "), "arrival_airport")
    searches = flights.select(F.explode(F.array("flight_no", between)).alias("search")).where("search is not null")
    return ranked_search.search_all(spark, out, searches)
