"""Predicting arrival delays from past flights.

What route, aircraft and hour of departure say about a delay is the mean delay of past flights
that share them. A linear regression weighs these means. Nothing that is known only after
departure enters a prediction.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exprs import delay_seconds

#: Flights due from then on test the model; those before train it.
TEST_FROM = "2025-10-01"
#: A mean counts like so many more flights with the overall mean delay.
PRIOR_FLIGHTS = 2.0

TRAITS = {"route": "route", "aircraft": "aircraft_code", "hour": "cast(hour(scheduled_departure) as string)"}


def split_flights(routes: DataFrame, test_from: str = TEST_FROM) -> DataFrame:
    """Flights that train or test a model, or are still to come, with ``part``, ``delay`` (minutes) and their traits."""
    arrived = (F.col("status") == "Arrived") & F.col("actual_arrival").isNotNull() & F.col("scheduled_arrival").isNotNull()
    late = F.col("scheduled_departure") >= F.lit(test_from).cast("timestamp_ntz")
    part = F.when(arrived & late, "test").when(arrived & ~late, "train").when(
        F.col("status").isin("Scheduled", "On Time", "Delayed"), "upcoming")
    return routes.select(
        "flight_id", part.alias("part"),
        F.when(arrived, delay_seconds("actual_arrival", "scheduled_arrival") / 60).alias("delay"),
        *[F.coalesce(F.expr(sql), F.lit("")).alias(trait) for trait, sql in TRAITS.items()]).where("part is not null")


def trait_means(train: DataFrame) -> DataFrame:
    """Number and summed delay of training flights by trait and value, and over all (trait 'all')."""
    pairs = [F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS]
    every = F.struct(F.lit("all").alias("trait"), F.lit("").alias("value"))
    return train.select("delay", F.explode(F.array(*pairs, every)).alias("k")).groupBy("k.trait", "k.value").agg(
        F.count("*").alias("n"), F.sum("delay").alias("total"))


def _with_means(flights: DataFrame, means: DataFrame, mean: float, own: Column) -> DataFrame:
    """Adds each trait's mean delay; ``own`` says whether the flight itself is among those counted.

    A training flight must not see its own delay, so that is taken out of its means.
    """
    n, total = (F.when(own, c).otherwise(0.0) for c in (F.lit(1.0), F.col("delay")))
    for trait in TRAITS:
        seen = means.where(F.col("trait") == trait).select(F.col("value").alias(trait), F.col("n").alias("_n"), F.col("total").alias("_total"))
        flights = flights.join(seen, trait, "left").withColumn(
            f"{trait}_mean", (F.coalesce("_total", F.lit(0.0)) - total + PRIOR_FLIGHTS * mean)
            / (F.coalesce("_n", F.lit(0)) - n + PRIOR_FLIGHTS)).drop("_n", "_total")
    return VectorAssembler(inputCols=[f"{t}_mean" for t in TRAITS], outputCol="features").transform(flights)


def fit_delays(train: DataFrame, means: DataFrame) -> tuple[LinearRegressionModel | None, float]:
    """(regression over the trait means, mean delay); without training flights (None, 0)."""
    over_all = means.where("trait = 'all'").first()
    if over_all is None:
        return None, 0.0
    mean = over_all.total / over_all.n
    model = LinearRegression(labelCol="delay", predictionCol="predicted_delay", regParam=0.01).fit(
        _with_means(train, means, mean, F.lit(True)))
    return model, mean


def predict_delays(flights: DataFrame, means: DataFrame, model: LinearRegressionModel | None, mean: float) -> DataFrame:
    """flight_id, part, actual_delay and predicted_delay of flights that the model has not learnt from."""
    if model is None:
        scored = flights.withColumn("predicted_delay", F.lit(mean))
    else:
        scored = model.transform(_with_means(flights, means, mean, F.lit(False)))
    return scored.select("flight_id", "part", F.when(F.col("part") == "test", F.col("delay")).alias("actual_delay"), "predicted_delay")


def delay_errors(predicted: DataFrame, mean: float) -> DataFrame:
    """Root mean squared error over the test flights, beside that of always predicting ``mean``."""
    def error(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("actual_delay") - guess, 2)))

    return predicted.where("part = 'test'").agg(
        F.count("*").alias("flights"), error(F.col("predicted_delay")).alias("model_error"), error(F.lit(mean)).alias("mean_error"))
