"""Dashboard views derived from report results: headline metrics, pivots and labels.

Inputs here are already-limited report results (at most a few hundred rows), so the
pivots and grids below are small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.exprs import round_half_away
from skyledger.schema import FARE_CLASSES


def key_metrics(overview: DataFrame, delay: DataFrame) -> DataFrame:
    """One row: total flights, on-time rate (1 dp, 0 with no flights), average delay, cancellations."""
    rate = F.when(
        F.col("total_flights") > 0,
        round_half_away(F.col("ontime_flights") * F.lit(100.0) / F.col("total_flights"), 1),
    ).otherwise(F.lit(0.0))
    return overview.crossJoin(delay).select(
        "total_flights", rate.alias("ontime_rate"), "avg_delay_minutes", "cancelled_flights"
    )


def revenue_class_pivot(pairs: DataFrame) -> DataFrame:
    """One row per route of (route, class, revenue) pairs with a zero-filled column per class.

    ``total`` sums every class present in the input (NULL counted as 0).
    """
    amount = F.coalesce(F.col("total_revenue_by_class"), F.lit(0).cast("bigint"))
    per_class = [
        F.coalesce(F.sum(F.when(F.col("fare_conditions") == c, amount)), F.lit(0).cast("bigint")).alias(c)
        for c in FARE_CLASSES
    ]
    return (
        pairs.groupBy("route")
        .agg(*per_class, F.sum(amount).alias("total"))
        .orderBy(F.col("total").desc(), F.col("route").asc_nulls_first())
    )


def route_aircraft_matrix(counts: DataFrame, route: str | None = None, n: int = 15) -> DataFrame:
    """Zero-filled grid of flights per (route, aircraft) from the route-by-aircraft report.

    Routes are the first ``n`` distinct routes in report order, i.e. ranked by their largest
    single cell; with ``route`` given, only that route. Each route carries its cells, so the
    report is computed once; it is bounded, and the grid holds at most ``n`` times its rows.
    """
    cell = F.struct("aircraft_code", F.col("total_flights_on_route").alias("flights"))
    chosen = counts if route is None else counts.where(F.col("route") == route)
    ranked = (
        chosen.groupBy("route")
        .agg(F.max("total_flights_on_route").alias("top_cell"), F.collect_list(cell).alias("cells"))
        .orderBy(F.col("top_cell").desc(), F.col("route").asc_nulls_first())
        .limit(n)
    )
    planes = F.array_distinct(F.flatten(F.collect_list("cells.aircraft_code").over(Window.partitionBy())))
    grid = ranked.withColumn("planes", planes).withColumn("aircraft_code", F.explode("planes"))
    own = F.get(F.filter("cells", lambda c: c["aircraft_code"] == F.col("aircraft_code")), F.lit(0))
    return grid.select("route", "aircraft_code", F.coalesce(own["flights"], F.lit(0).cast("bigint")).alias("flights"))


def route_list(counts: DataFrame) -> DataFrame:
    """Sorted distinct routes of the route-by-aircraft report."""
    return counts.select("route").distinct().orderBy(F.col("route").asc_nulls_first())


def top_mileage_aircraft(utilization: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` aircraft by mileage proxy, labelled 'CODE (Model) : 1825k mi'."""
    thousands = round_half_away(F.col("total_mileage") / F.lit(1000.0), 0).cast("bigint")
    return (
        utilization.orderBy(F.col("total_mileage").desc_nulls_last(), F.col("aircraft_code").asc())
        .limit(n)
        .select(
            "aircraft_code",
            "aircraft_model",
            "total_mileage",
            F.concat(
                F.col("aircraft_code"), F.lit(" ("), F.col("aircraft_model"), F.lit(") : "),
                thousands.cast("string"), F.lit("k mi"),
            ).alias("label"),
        )
    )


# --- Reference SQL (DuckDB) over the raw tables. ---------------------------------------

def _reference_sql() -> dict[str, str]:
    from skyledger.operators import reports

    cte = reports.CLEAN_TABLES_CTE

    def rnd(x: str, digits: int) -> str:
        s = float(10 ** digits)
        return f"(sign({x}) * floor(abs({x}) * {s} + 0.5) / {s} + 0.0)"

    late = ("SELECT (epoch(actual_arrival) - epoch(scheduled_arrival))::BIGINT AS d FROM c_flights "
            "WHERE status = 'Arrived' AND actual_arrival IS NOT NULL AND scheduled_arrival IS NOT NULL "
            "AND epoch(actual_arrival) - epoch(scheduled_arrival) > 0")
    pivot_cols = ", ".join(
        f"coalesce(sum(CASE WHEN fare_conditions = '{c}' THEN coalesce(total_revenue_by_class, 0) END), 0)::BIGINT "
        f"AS {c}" for c in FARE_CLASSES)
    return {
        "key_metrics": cte + (
            ", o AS (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE lower(status) LIKE '%cancel%')::BIGINT AS c, "
            "count(*) FILTER (WHERE status IN ('Arrived', 'On Time')) AS ok FROM c_flights), "
            "d AS (SELECT sum(d)::DOUBLE / (count(*) * 60.0) AS m FROM (" + late + ")) "
            "SELECT o.n AS total_flights, CASE WHEN o.n > 0 THEN " + rnd("o.ok * 100.0 / o.n", 1)
            + " ELSE 0.0 END AS ontime_rate, coalesce(" + rnd("d.m", 2) + ", 0.0) AS avg_delay_minutes, "
            "o.c AS cancelled_flights FROM o, d"),
        "revenue_class_pivot": cte + (
            ", p AS (" + reports.REVENUE_BY_ROUTE_CLASS_BODY + ") SELECT route, " + pivot_cols
            + ", sum(coalesce(total_revenue_by_class, 0))::BIGINT AS total FROM p GROUP BY route "
            "ORDER BY total DESC, route ASC NULLS FIRST"),
        "route_list": cte + (
            ", p AS (" + reports.AIRCRAFT_BY_ROUTE_BODY + ") SELECT DISTINCT route FROM p ORDER BY route NULLS FIRST"),
        "route_aircraft_matrix": cte + (
            ", p AS (" + reports.AIRCRAFT_BY_ROUTE_BODY + "), "
            "r AS (SELECT route FROM p GROUP BY route ORDER BY max(total_flights_on_route) DESC, route ASC NULLS FIRST "
            "LIMIT 15), a AS (SELECT DISTINCT aircraft_code FROM p "
            "WHERE EXISTS (SELECT 1 FROM r WHERE r.route IS NOT DISTINCT FROM p.route)) "
            "SELECT r.route, a.aircraft_code, coalesce(p.total_flights_on_route, 0)::BIGINT AS flights "
            "FROM r CROSS JOIN a LEFT JOIN p ON p.route IS NOT DISTINCT FROM r.route "
            "AND p.aircraft_code = a.aircraft_code"),
        "top_mileage_aircraft": cte + (
            ", u AS (" + reports.AIRCRAFT_UTILIZATION_BODY + ") SELECT aircraft_code, aircraft_model, total_mileage, "
            "aircraft_code || ' (' || aircraft_model || ') : ' || CAST(" + rnd("total_mileage / 1000.0", 0)
            + " AS BIGINT) || 'k mi' AS label FROM u ORDER BY total_mileage DESC NULLS LAST, aircraft_code LIMIT 5"),
    }


DASHBOARD_SQL = _reference_sql()
