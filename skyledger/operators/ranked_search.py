"""Free-text search over flights by a stored index, most relevant flights first.

Terms are runs of letters and digits, whatever their case. A rare term counts for more than a
common one: a flight scores ``ln(1 + flights / flights with the term)`` for every distinct term
of the search that it holds. Of equal scores the latest departure comes first.

The index has a list of flights for every term, sorted by term, so that one search reads only the
lists of its own terms. Many searches at once are answered without scoring whole lists: flights
that hold two terms of a search are found by that pair, and of those that hold only one term no
more than the list's first few can be among the results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LISTS_SCHEMA = "term string, flight_id long, scheduled_departure timestamp_ntz"
FLIGHTS_SCHEMA = "flight_id long, scheduled_departure timestamp_ntz, terms array<string>"
TERMS_SCHEMA = "term string, weight double"


def terms_of(*texts: str | Column) -> Column:
    """Distinct terms of all ``texts`` in lower case, sorted; NULL texts give none."""
    runs = F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.sort_array(F.array_distinct(F.transform(runs, F.lower)))


def write_flight_index(flights: DataFrame, path: str) -> None:
    """Writes the flights with their terms, the lists by term, and what each term is worth."""
    spark = flights.sparkSession
    flights.select("flight_id", "scheduled_departure", terms_of("flight_no", "departure_airport", "arrival_airport").alias("terms")
                   ).write.mode("overwrite").parquet(os.path.join(path, "flights"))
    found = spark.read.schema(FLIGHTS_SCHEMA).parquet(os.path.join(path, "flights"))
    lists = found.select(F.explode("terms").alias("term"), "flight_id", "scheduled_departure")
    lists.repartitionByRange("term", "flight_id").sortWithinPartitions("term").write.mode("overwrite").parquet(os.path.join(path, "lists"))
    total = found.agg(F.count("*").alias("total"))
    lists.groupBy("term").agg(F.count("*").alias("n")).crossJoin(total).select(
        "term", F.log(1 + F.col("total") / F.col("n")).alias("weight")
    ).repartitionByRange("term").sortWithinPartitions("term").write.mode("overwrite").parquet(os.path.join(path, "terms"))


def _read(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(path, name))


def _ranked(rows: DataFrame, group: list[str], size: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc_nulls_last("scheduled_departure"), "flight_id")
    return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= size)


def search_flights(spark: SparkSession, path: str, text: str, size: int = 20) -> DataFrame:
    """The ``size`` best flights for one search: rank, flight_id and score. Reads the lists of its terms only."""
    terms = spark.range(1).select(terms_of(F.lit(text)).alias("terms")).first().terms
    lists = _read(spark, path, "lists", LISTS_SCHEMA).where(F.col("term").isin(terms))
    weights = _read(spark, path, "terms", TERMS_SCHEMA).where(F.col("term").isin(terms))
    scored = lists.join(weights, "term").groupBy("flight_id", "scheduled_departure").agg(F.round(F.sum("weight"), 6).alias("score"))
    best = scored.orderBy(F.desc("score"), F.desc_nulls_last("scheduled_departure"), "flight_id").limit(size)
    return _ranked(best, [], size).select("rank", "flight_id", "score")


def search_all(spark: SparkSession, path: str, searches: DataFrame, size: int = 20) -> DataFrame:
    """The ``size`` best flights for each distinct ``search``: search, rank, flight_id and score."""
    asked = searches.select("search").distinct().withColumn("term", F.explode(terms_of("search")))
    # Terms that no flight holds drop out here.
    wanted = asked.join(_read(spark, path, "terms", TERMS_SCHEMA), "term").groupBy("search").agg(
        F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("wanted")).checkpoint()
    flights = _read(spark, path, "flights", FLIGHTS_SCHEMA)

    first = Window.partitionBy("term").orderBy(F.desc_nulls_last("scheduled_departure"), "flight_id")
    heads = flights.withColumn("term", F.explode("terms")).withColumn("_place", F.row_number().over(first)).where(
        F.col("_place") <= size).drop("_place")
    by_term = wanted.withColumn("term", F.explode("wanted.term")).join(heads, "term").drop("term")

    def pairs(terms: Column) -> Column:
        return F.explode(F.flatten(F.transform(terms, lambda a: F.transform(
            F.filter(terms, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))))))

    by_pair = wanted.withColumn("pair", pairs(F.col("wanted.term"))).join(
        flights.withColumn("pair", pairs(F.col("terms"))), "pair").drop("pair")

    held = F.filter("wanted", lambda w: F.array_contains("terms", w["term"]))
    score = F.round(F.aggregate(held, F.lit(0.0), lambda total, w: total + w["weight"]), 6)
    found = by_term.unionByName(by_pair).select("search", "flight_id", "scheduled_departure", score.alias("score")).distinct()
    return _ranked(found, ["search"], size).select("search", "rank", "flight_id", "score")
