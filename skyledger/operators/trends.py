"""Data-quality and trend reports beyond the dashboard.

``booking_total_drift`` checks each booking's stored total against the sum of its legs;
``seasonal_route_trends`` follows every route month by month; ``route_heatmap`` counts
flights per airport pair. Both aggregate the large
tables before any join, like the dashboard reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exprs import delay_seconds, mean_minutes
from skyledger.operators.clean import CLEAN_TABLES_CTE
from skyledger.operators.reports import mean_minutes_sql


def booking_total_drift(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Per booking: stored total, the sum of its tickets' leg amounts, and the difference.

    Legs are summed per ticket first, then per booking, so only one row per ticket meets
    the bookings. A ticket listed by two bookings counts in both; a booking with no legs
    sums to 0. ``matches`` is true when the stored total equals the sum.
    """
    per_ticket = legs.where(F.col("ticket_no").isNotNull()).groupBy("ticket_no").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"))
    per_booking = (
        tickets.select("ticket_no", "book_ref").where(F.col("book_ref").isNotNull())
        .join(per_ticket, "ticket_no")
        .groupBy("book_ref")
        .agg(F.sum("amount").alias("legs_total"))
    )
    return bookings.join(per_booking, "book_ref", "left").select(
        "book_ref",
        "total_amount",
        F.coalesce("legs_total", F.lit(0)).cast("bigint").alias("legs_total"),
        (F.col("total_amount") - F.coalesce("legs_total", F.lit(0))).cast("bigint").alias("drift"),
        F.coalesce(F.col("total_amount") == F.coalesce("legs_total", F.lit(0)), F.lit(False)).alias("matches"),
    )


def seasonal_route_trends(routes: DataFrame) -> DataFrame:
    """Per route and departure month ('YYYY-MM'): flights, cancellations, late arrivals and
    their mean delay in minutes (2 decimals, NULL when none was late)."""
    late = (
        (F.col("status") == "Arrived") & F.col("actual_arrival").isNotNull() & F.col("scheduled_arrival").isNotNull()
        & (delay_seconds("actual_arrival", "scheduled_arrival") > 0)
    )
    return (
        routes.withColumn("month", F.substring(F.col("scheduled_departure").cast("string"), 1, 7))
        .groupBy("route", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.coalesce(F.col("status") == "Cancelled", F.lit(False))).alias("cancelled"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
            F.sum(F.when(late, delay_seconds("actual_arrival", "scheduled_arrival"))).alias("late_sec"),
        )
        .select(
            "route", "month", "flights", "cancelled", "late",
            mean_minutes("late_sec", "late").alias("avg_late_minutes"),
        )
    )


def route_heatmap(flights: DataFrame) -> DataFrame:
    """Flights and cancellations per (departure, arrival) airport pair that has flights.

    The sparse input of a heat map: pairs without flights are left out rather than
    crossing every airport with every other.
    """
    return flights.groupBy("departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.coalesce(F.col("status") == "Cancelled", F.lit(False))).alias("cancelled"),
    )


BOOKING_TOTAL_DRIFT_SQL = CLEAN_TABLES_CTE + (
    ", pt AS (SELECT ticket_no, coalesce(sum(amount), 0) AS amount FROM c_legs WHERE ticket_no IS NOT NULL "
    "GROUP BY ticket_no), pb AS (SELECT t.book_ref, sum(pt.amount) AS legs_total FROM c_tickets t "
    "JOIN pt ON pt.ticket_no = t.ticket_no WHERE t.book_ref IS NOT NULL GROUP BY t.book_ref) "
    "SELECT b.book_ref, b.total_amount, coalesce(pb.legs_total, 0)::BIGINT AS legs_total, "
    "(b.total_amount - coalesce(pb.legs_total, 0))::BIGINT AS drift, "
    "coalesce(b.total_amount = coalesce(pb.legs_total, 0), false) AS matches "
    "FROM c_bookings b LEFT JOIN pb ON pb.book_ref = b.book_ref"
)

SEASONAL_ROUTE_TRENDS_SQL = CLEAN_TABLES_CTE + (
    ", f AS (SELECT route, strftime(scheduled_departure, '%Y-%m') AS month, status, "
    "CASE WHEN status = 'Arrived' AND actual_arrival IS NOT NULL AND scheduled_arrival IS NOT NULL "
    "AND epoch(actual_arrival) - epoch(scheduled_arrival) > 0 "
    "THEN (epoch(actual_arrival) - epoch(scheduled_arrival))::BIGINT END AS late_sec FROM c_routes) "
    "SELECT route, month, count(*)::BIGINT AS flights, count(*) FILTER (WHERE status = 'Cancelled')::BIGINT "
    "AS cancelled, count(late_sec)::BIGINT AS late, CASE WHEN count(late_sec) > 0 THEN "
    + mean_minutes_sql("sum(late_sec)", "count(late_sec)") + " END AS avg_late_minutes "
    "FROM f GROUP BY route, month"
)

ROUTE_HEATMAP_SQL = CLEAN_TABLES_CTE + (
    "SELECT departure_airport, arrival_airport, count(*)::BIGINT AS flights, "
    "count(*) FILTER (WHERE status = 'Cancelled')::BIGINT AS cancelled FROM c_flights "
    "GROUP BY departure_airport, arrival_airport"
)
