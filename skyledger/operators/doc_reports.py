"""Dashboard reports over the document collections.

Each answers the same question as its table twin in ``reports`` but reads the embedded
copies (route, model, city), which may be stale after changes, and keeps the document
model's own rules: case-sensitive status tests, capped occupancy, zero for all-NULL
sums, unknown aircraft and airports kept. ``legs`` and ``passes`` are the rows embedded in the
booking documents, as ``documents.flatten_legs`` and ``flatten_boarding_passes`` give them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.exprs import delay_seconds, mean_minutes, round_half_away
from skyledger.operators import reports
from skyledger.operators.documents import DOCUMENTS_CTE, document_routes
from skyledger.operators.reports import mean_minutes_sql


def doc_least_punctual_routes(flight_docs: DataFrame, min_delay: float = 60.0, n: int = 50) -> DataFrame:
    """Threshold and order use the unrounded mean delay."""
    return reports.least_punctual_routes(document_routes(flight_docs), min_delay, n, round_first=False)


def doc_flight_overview(flight_docs: DataFrame) -> DataFrame:
    """Substring tests for 'Delayed' and 'Cancel' respect case."""
    return reports.flight_overview(flight_docs, ignore_case=False)


def doc_average_delay(flight_docs: DataFrame) -> DataFrame:
    """Mean delay over all late arrivals of the flight documents."""
    return reports.average_delay(flight_docs)


def doc_busiest_routes(flight_docs: DataFrame, n: int = 10) -> DataFrame:
    """Routes from the embedded airport codes with the most documents."""
    return reports.busiest_routes(document_routes(flight_docs), n)


def doc_route_occupancy(flight_docs: DataFrame, aircraft_docs: DataFrame, passes: DataFrame, n: int = 10) -> DataFrame:
    """Flown passengers per seat, each flight capped at 100 percent, averaged per route (2 dp)."""
    usable = flight_docs.where(
        F.col("departure.airport_code").isNotNull() & (F.col("departure.airport_code") != "")
        & F.col("arrival.airport_code").isNotNull() & (F.col("arrival.airport_code") != "")
        & F.col("aircraft.code").isNotNull() & (F.col("aircraft.code") != "")
    ).select(
        F.col("_id").alias("flight_id"),
        F.col("aircraft.code").alias("aircraft_code"),
        F.concat(F.col("departure.airport_code"), F.lit(" -> "), F.col("arrival.airport_code")).alias("route"),
    )
    capacity = aircraft_docs.select(F.col("_id").alias("aircraft_code"), F.size("seats").alias("capacity")).where(
        F.col("capacity") > 0
    )
    flown = passes.groupBy("flight_id").agg(F.count(F.lit(1)).alias("flown"))
    per_flight = usable.join(flown, "flight_id").join(capacity, "aircraft_code").withColumn(
        "pct", F.least(F.col("flown") * F.lit(100.0) / F.col("capacity"), F.lit(100.0))
    )
    return (
        per_flight.groupBy("route")
        .agg(round_half_away(F.avg("pct"), 2).alias("avg_occupancy_percent"))
        .orderBy(F.col("avg_occupancy_percent").desc(), F.col("route").asc())
        .limit(n)
    )


def _leg_route_counts(legs: DataFrame) -> DataFrame:
    per_route = legs.groupBy("route").agg(F.count(F.lit(1)).alias("total_tickets_sold"))
    # The grand total is a window over the per-route rows (one per route), so the
    # collection is scanned once.
    grand = F.sum("total_tickets_sold").over(Window.partitionBy())
    return per_route.withColumn("grand_total", grand).select(
        "route",
        "total_tickets_sold",
        round_half_away(F.col("total_tickets_sold") * F.lit(100.0) / F.col("grand_total"), 6).alias(
            "market_share_percent"
        ),
    )


def doc_top_market_share(legs: DataFrame, n: int = 10) -> DataFrame:
    """Each embedded leg's own route against all embedded legs."""
    return (
        _leg_route_counts(legs)
        .orderBy(F.col("market_share_percent").desc(), F.col("route").asc_nulls_first())
        .limit(n)
    )


def doc_bottom_market_share(legs: DataFrame, n: int = 10) -> DataFrame:
    """Smallest shares of embedded legs, without the count column."""
    return (
        _leg_route_counts(legs)
        .orderBy(F.col("market_share_percent").asc(), F.col("route").asc_nulls_first())
        .limit(n)
        .select("route", "market_share_percent")
    )


def _leg_revenue(legs: DataFrame, keys: list[str], name: str) -> DataFrame:
    return legs.groupBy(*keys).agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast("bigint")).alias(name)
    )


def doc_revenue_by_class(legs: DataFrame) -> DataFrame:
    """Revenue per fare class over embedded legs; an all-NULL class sums to 0."""
    return _leg_revenue(legs, ["fare_conditions"], "total_revenue_by_class")


def doc_top_revenue_routes(legs: DataFrame, n: int = 3) -> DataFrame:
    """Routes earning the most, by each embedded leg's own route."""
    return (
        _leg_revenue(legs, ["route"], "total_revenue")
        .orderBy(F.col("total_revenue").desc(), F.col("route").asc_nulls_first())
        .limit(n)
    )


def doc_bottom_revenue_routes(legs: DataFrame, n: int = 3) -> DataFrame:
    """Routes earning the least, zero and negative totals kept."""
    return (
        _leg_revenue(legs, ["route"], "total_revenue")
        .orderBy(F.col("total_revenue").asc(), F.col("route").asc_nulls_first())
        .limit(n)
    )


def doc_revenue_by_route_class(legs: DataFrame, n: int = 20) -> DataFrame:
    """Largest (embedded route, fare class) revenue pairs."""
    return (
        _leg_revenue(legs, ["route", "fare_conditions"], "total_revenue_by_class")
        .orderBy(
            F.col("total_revenue_by_class").desc(),
            F.col("route").asc_nulls_first(),
            F.col("fare_conditions").asc_nulls_first(),
        )
        .limit(n)
    )


def doc_aircraft_by_route(flight_docs: DataFrame, n: int = 100) -> DataFrame:
    """Busiest (route, aircraft) pairs from embedded copies; unknown aircraft kept."""
    return (
        document_routes(flight_docs)
        .groupBy("route", F.col("aircraft.code").alias("aircraft_code"), F.col("aircraft.model").alias("aircraft_model"))
        .agg(F.count(F.lit(1)).alias("total_flights_on_route"))
        .orderBy(
            F.col("total_flights_on_route").desc(),
            F.col("route").asc_nulls_first(),
            F.col("aircraft_code").asc_nulls_first(),
            F.col("aircraft_model").asc_nulls_first(),
        )
        .limit(n)
    )


def doc_top_destinations(flight_docs: DataFrame, n: int = 3) -> DataFrame:
    """Top arrival airports by embedded (code, city); unknown airports kept."""
    return (
        flight_docs.groupBy(F.col("arrival.airport_code").alias("airport_code"), F.col("arrival.city").alias("city"))
        .agg(F.count(F.lit(1)).alias("total_arrivals"))
        .orderBy(
            F.col("total_arrivals").desc(), F.col("airport_code").asc_nulls_first(), F.col("city").asc_nulls_first()
        )
        .limit(n)
    )


def doc_aircraft_utilization(flight_docs: DataFrame, aircraft_docs: DataFrame, n: int = 10) -> DataFrame:
    """Arrived documents per aircraft code times the aircraft document's rated range."""
    arrived = (
        flight_docs.where(F.col("status") == "Arrived")
        .groupBy(F.col("aircraft.code").alias("aircraft_code"))
        .agg(F.count(F.lit(1)).alias("arrived"), F.min("aircraft.model").alias("aircraft_model"))
    )
    return (
        arrived.join(aircraft_docs.select(F.col("_id").alias("aircraft_code"), "range"), "aircraft_code")
        .select("aircraft_code", "aircraft_model", (F.col("arrived") * F.col("range")).alias("total_mileage"))
        .orderBy(F.col("total_mileage").desc_nulls_last(), F.col("aircraft_code").asc())
        .limit(n)
    )


def doc_aircraft_flight_counts(flight_docs: DataFrame) -> DataFrame:
    """Documents per embedded (aircraft code, model); unknown aircraft kept."""
    return (
        flight_docs.groupBy(F.col("aircraft.code").alias("aircraft_code"), F.col("aircraft.model").alias("aircraft_model"))
        .agg(F.count(F.lit(1)).alias("flight_count"))
        .orderBy(
            F.col("flight_count").desc(),
            F.col("aircraft_code").asc_nulls_first(),
            F.col("aircraft_model").asc_nulls_first(),
        )
    )


def doc_cancellation_stats(flight_docs: DataFrame) -> DataFrame:
    """Per aircraft code, shown by model: total delay over all arrived documents; 0 if none."""
    timed = (F.col("status") == "Arrived") & F.col("actual_arrival").isNotNull() & F.col("scheduled_arrival").isNotNull()
    per_code = flight_docs.groupBy(F.col("aircraft.code").alias("aircraft_code")).agg(
        F.min("aircraft.model").alias("model"),
        F.sum(F.when(timed, delay_seconds("actual_arrival", "scheduled_arrival"))).alias("total_delay"),
        F.count_if(F.coalesce(F.col("status") == "Arrived", F.lit(False))).alias("arrived"),
        F.count_if(F.coalesce(F.col("status") == "Cancelled", F.lit(False))).alias("total_cancellations"),
    )
    return per_code.orderBy(F.col("total_cancellations").desc(), F.col("aircraft_code").asc_nulls_first()).select(
        "model",
        F.coalesce(mean_minutes(F.coalesce("total_delay", F.lit(0)), "arrived"), F.lit(0.0)).alias("avg_delay_minutes"),
        "total_cancellations",
    )


def doc_aircraft_schedule(flight_docs: DataFrame, aircraft: DataFrame, n: int = 50) -> DataFrame:
    """Each aircraft's ``n`` earliest documents by departure text, with placeholders for gaps."""
    codes = aircraft.select(F.col("aircraft_code")).distinct()
    shown = flight_docs.select(
        F.col("aircraft.code").alias("aircraft_code"),
        F.col("_id"),
        F.coalesce(F.substring(F.col("scheduled_departure").cast("string"), 1, 16), F.lit("")).alias(
            "scheduled_departure_time"
        ),
        F.concat(
            F.coalesce("departure.airport_code", F.lit("???")), F.lit(" -> "),
            F.coalesce("arrival.airport_code", F.lit("???")),
        ).alias("route"),
        F.coalesce("status", F.lit("Unknown")).alias("status"),
    ).join(codes, "aircraft_code", "left_semi")
    order = Window.partitionBy("aircraft_code").orderBy(F.col("scheduled_departure_time").asc(), F.col("_id").asc())
    return (
        shown.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(
            "aircraft_code",
            F.col("_id").cast("string").alias("flight_id"),
            "route",
            "scheduled_departure_time",
            "status",
        )
    )


# --- Reference SQL (DuckDB) over the raw tables, via flat joins equal to the documents. ---

def _round_sql(x: str, digits: int) -> str:
    s = float(10 ** digits)
    return f"(sign({x}) * floor(abs({x}) * {s} + 0.5) / {s} + 0.0)"


_ROUTE = "dep || ' -> ' || arr"
_LATE = ("SELECT *, " + _ROUTE + " AS route, (epoch(actual_arrival) - epoch(scheduled_arrival))::BIGINT AS delay_sec "
         "FROM d_flights WHERE status = 'Arrived' AND actual_arrival IS NOT NULL AND scheduled_arrival IS NOT NULL "
         "AND epoch(actual_arrival) - epoch(scheduled_arrival) > 0")
_D = DOCUMENTS_CTE

DOC_LEAST_PUNCTUAL_ROUTES_SQL = _D + (
    ", late AS (" + _LATE + "), g AS (SELECT route, sum(delay_sec)::DOUBLE / (count(*) * 60.0) AS m, "
    "sum(delay_sec) AS d, count(*) AS n FROM late GROUP BY route) SELECT route, " + mean_minutes_sql("d", "n") + " AS avg_delay_mins FROM g WHERE m > 60 "
    "ORDER BY m DESC, route ASC NULLS FIRST LIMIT 50"
)
DOC_FLIGHT_OVERVIEW_SQL = _D + (
    "SELECT count(*)::BIGINT AS total_flights, count(*) FILTER (WHERE status LIKE '%Delayed%')::BIGINT "
    "AS delayed_flights, count(*) FILTER (WHERE status LIKE '%Cancel%')::BIGINT AS cancelled_flights, "
    "count(*) FILTER (WHERE status IN ('Arrived', 'On Time'))::BIGINT AS ontime_flights FROM d_flights"
)
DOC_AVERAGE_DELAY_SQL = _D + (
    ", late AS (" + _LATE + "), g AS (SELECT sum(delay_sec) AS d, count(*) AS n FROM late) "
    "SELECT coalesce(" + mean_minutes_sql("d", "n") + ", 0.0) AS avg_delay_minutes FROM g"
)
DOC_BUSIEST_ROUTES_SQL = _D + (
    "SELECT " + _ROUTE + " AS route, count(*)::BIGINT AS flight_count FROM d_flights GROUP BY 1 "
    "ORDER BY flight_count DESC, route ASC NULLS FIRST LIMIT 10"
)
DOC_ROUTE_OCCUPANCY_SQL = _D + (
    ", flown AS (SELECT flight_id, count(*) AS flown FROM d_passes GROUP BY flight_id), "
    "f AS (SELECT " + _ROUTE + " AS route, least(flown.flown * 100.0 / a.capacity, 100.0) AS pct FROM d_flights d "
    "JOIN flown ON flown.flight_id = d._id JOIN d_aircraft a ON a._id = d.code "
    "WHERE dep IS NOT NULL AND dep <> '' AND arr IS NOT NULL AND arr <> '' AND code IS NOT NULL AND code <> '' "
    "AND a.capacity > 0) "
    "SELECT route, " + _round_sql("avg(pct)", 2) + " AS avg_occupancy_percent FROM f GROUP BY route "
    "ORDER BY avg_occupancy_percent DESC, route ASC LIMIT 10"
)
_DOC_SHARE = (
    ", g AS (SELECT route, count(*)::BIGINT AS total_tickets_sold FROM d_legs GROUP BY route), "
    "s AS (SELECT route, total_tickets_sold, " + _round_sql("total_tickets_sold * 100.0 / sum(total_tickets_sold) "
                                                             "OVER ()", 6) + " AS market_share_percent FROM g) "
)
DOC_TOP_MARKET_SHARE_SQL = _D + _DOC_SHARE + (
    "SELECT * FROM s ORDER BY market_share_percent DESC, route ASC NULLS FIRST LIMIT 10"
)
DOC_BOTTOM_MARKET_SHARE_SQL = _D + _DOC_SHARE + (
    "SELECT route, market_share_percent FROM s ORDER BY market_share_percent ASC, route ASC NULLS FIRST LIMIT 10"
)
DOC_REVENUE_BY_CLASS_SQL = _D + (
    "SELECT fare_conditions, coalesce(sum(amount), 0)::BIGINT AS total_revenue_by_class FROM d_legs "
    "GROUP BY fare_conditions"
)
_DOC_REV = ", rr AS (SELECT route, coalesce(sum(amount), 0)::BIGINT AS total_revenue FROM d_legs GROUP BY route) "
DOC_TOP_REVENUE_ROUTES_SQL = _D + _DOC_REV + (
    "SELECT * FROM rr ORDER BY total_revenue DESC, route ASC NULLS FIRST LIMIT 3"
)
DOC_BOTTOM_REVENUE_ROUTES_SQL = _D + _DOC_REV + (
    "SELECT * FROM rr ORDER BY total_revenue ASC, route ASC NULLS FIRST LIMIT 3"
)
DOC_REVENUE_BY_ROUTE_CLASS_SQL = _D + (
    "SELECT route, fare_conditions, coalesce(sum(amount), 0)::BIGINT AS total_revenue_by_class FROM d_legs "
    "GROUP BY route, fare_conditions ORDER BY total_revenue_by_class DESC, route ASC NULLS FIRST, "
    "fare_conditions ASC NULLS FIRST LIMIT 20"
)
DOC_AIRCRAFT_BY_ROUTE_SQL = _D + (
    "SELECT " + _ROUTE + " AS route, code AS aircraft_code, model AS aircraft_model, "
    "count(*)::BIGINT AS total_flights_on_route FROM d_flights GROUP BY 1, 2, 3 ORDER BY total_flights_on_route DESC, "
    "route ASC NULLS FIRST, aircraft_code ASC NULLS FIRST, aircraft_model ASC NULLS FIRST LIMIT 100"
)
DOC_TOP_DESTINATIONS_SQL = _D + (
    "SELECT arr AS airport_code, arr_city AS city, count(*)::BIGINT AS total_arrivals FROM d_flights GROUP BY 1, 2 "
    "ORDER BY total_arrivals DESC, airport_code ASC NULLS FIRST, city ASC NULLS FIRST LIMIT 3"
)
DOC_AIRCRAFT_UTILIZATION_SQL = _D + (
    ", g AS (SELECT code, count(*) AS n, min(model) AS aircraft_model FROM d_flights WHERE status = 'Arrived' "
    "GROUP BY code) SELECT g.code AS aircraft_code, g.aircraft_model, (g.n * a.range)::BIGINT AS total_mileage "
    "FROM g JOIN d_aircraft a ON a._id = g.code ORDER BY total_mileage DESC NULLS LAST, aircraft_code ASC LIMIT 10"
)
DOC_AIRCRAFT_FLIGHT_COUNTS_SQL = _D + (
    "SELECT code AS aircraft_code, model AS aircraft_model, count(*)::BIGINT AS flight_count FROM d_flights "
    "GROUP BY 1, 2 ORDER BY flight_count DESC, aircraft_code ASC NULLS FIRST, aircraft_model ASC NULLS FIRST"
)
DOC_CANCELLATION_STATS_SQL = _D + (
    ", g AS (SELECT code, min(model) AS model, sum(CASE WHEN status = 'Arrived' AND actual_arrival IS NOT NULL "
    "AND scheduled_arrival IS NOT NULL THEN (epoch(actual_arrival) - epoch(scheduled_arrival))::BIGINT END) AS d, "
    "count(*) FILTER (WHERE status = 'Arrived') AS arrived, "
    "count(*) FILTER (WHERE status = 'Cancelled')::BIGINT AS total_cancellations FROM d_flights GROUP BY code) "
    "SELECT model, CASE WHEN arrived > 0 THEN " + mean_minutes_sql("coalesce(d, 0)", "arrived")
    + " ELSE 0.0 END AS avg_delay_minutes, total_cancellations FROM g "
    "ORDER BY total_cancellations DESC, code ASC NULLS FIRST"
)
DOC_AIRCRAFT_SCHEDULE_SQL = _D + (
    ", s AS (SELECT code AS aircraft_code, _id, coalesce(strftime(scheduled_departure, '%Y-%m-%d %H:%M'), '') AS t, "
    "coalesce(dep, '???') || ' -> ' || coalesce(arr, '???') AS route, coalesce(status, 'Unknown') AS status "
    "FROM d_flights WHERE code IN (SELECT aircraft_code FROM c_aircraft)), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY aircraft_code ORDER BY t ASC, _id ASC) AS rk FROM s) "
    "SELECT aircraft_code, _id::VARCHAR AS flight_id, route, t AS scheduled_departure_time, status FROM k WHERE rk <= 50"
)
