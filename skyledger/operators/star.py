"""The analytics star schema: flight facts with date, route and aircraft dimensions.

Every dimension has a member for NULL, and the aircraft dimension one for each code that flights
use without a record, so joining facts to dimensions loses and repeats nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exprs import display_text
from skyledger.functions.sequence import dense_sequence

UNKNOWN_ID = 0


def date_id(date: Column) -> Column:
    """A date as a number such as 20250914; ``UNKNOWN_ID`` for NULL."""
    return F.coalesce(F.year(date) * 10_000 + F.month(date) * 100 + F.day(date), F.lit(UNKNOWN_ID)).cast("long")


def build_dimensions(routes: DataFrame, aircraft: DataFrame) -> dict[str, DataFrame]:
    """dim_date, dim_route and dim_aircraft of ``routes`` (flights with their route label)."""
    date = F.to_date("scheduled_departure")
    known = dense_sequence(routes.select("route").where("route is not null").distinct(), [F.col("route")], "route_id", UNKNOWN_ID + 1)
    codes = routes.select("aircraft_code").unionByName(aircraft.select("aircraft_code")).distinct()
    models = aircraft.groupBy(F.col("aircraft_code").alias("code")).agg(F.first("model", ignorenulls=True).alias("model"))
    unknown = routes.sparkSession.createDataFrame([(UNKNOWN_ID, None)], "route_id long, route string")
    return {
        "dim_date": routes.select(date_id(date).alias("date_id"), date.alias("departure_date")).distinct(),
        "dim_route": known.select("route_id", "route").unionByName(unknown),
        "dim_aircraft": codes.join(models, F.col("aircraft_code") == F.col("code"), "left").select(
            "aircraft_code", display_text("model").alias("aircraft_model")),
    }


def build_flight_facts(routes: DataFrame, legs: DataFrame, passes: DataFrame, dim_route: DataFrame) -> DataFrame:
    """One row per flight with the keys of its dimensions, its revenue and its passengers."""
    revenue = legs.groupBy("flight_id").agg(F.sum("amount").alias("revenue"))
    passengers = passes.groupBy("flight_id").agg(F.count("*").alias("passengers"))
    return routes.join(dim_route, "route", "left").join(revenue, "flight_id", "left").join(passengers, "flight_id", "left").select(
        "flight_id", date_id(F.to_date("scheduled_departure")).alias("date_id"),
        F.coalesce("route_id", F.lit(UNKNOWN_ID)).cast("long").alias("route_id"), "aircraft_code",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("revenue", "passengers")])


def join_star(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Facts with the columns of their dimensions; NULL codes meet the dimension's NULL member."""
    keys = {"dim_date": "date_id", "dim_route": "route_id", "dim_aircraft": "aircraft_code"}
    joined = reduce(lambda rows, name: rows.join(
        dimensions[name].withColumnRenamed(keys[name], "_key"), F.col(keys[name]).eqNullSafe(F.col("_key"))).drop("_key"), keys, facts)
    return joined.select("flight_id", "date_id", "route_id", "aircraft_code", "departure_date", "route", "aircraft_model",
                         "revenue", "passengers")
