"""Dashboard reports over the cleaned tables.

Large inputs (legs, boarding passes) are reduced to one row per flight before they meet
the flights table, so hot flights and hot routes are absorbed by partial aggregation and
only small per-flight rows are shuffled. Dimension joins (aircraft, airports, seat maps)
are left to adaptive execution, which broadcasts a side only once its measured size is
below the broadcast threshold and otherwise keeps a shuffle join.

Every sort ends on the group key so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.exprs import delay_seconds, display_text, mean_minutes, round_half_away, route
from skyledger.operators.clean import CLEAN_TABLES_CTE


def flight_routes(flights: DataFrame) -> DataFrame:
    """Every flight plus its directed route 'DEP -> ARR' (NULL if either airport is NULL)."""
    return flights.withColumn("route", route("departure_airport", "arrival_airport"))


def _late_flights(flights: DataFrame) -> DataFrame:
    """Arrived flights with both arrival times whose arrival was later than scheduled."""
    return (
        flights.where(
            (F.col("status") == "Arrived")
            & F.col("actual_arrival").isNotNull()
            & F.col("scheduled_arrival").isNotNull()
        )
        .withColumn("delay_sec", delay_seconds("actual_arrival", "scheduled_arrival"))
        .where(F.col("delay_sec") > 0)
    )


def _mean_minutes(sum_sec: str, n: str) -> F.Column:
    return F.col(sum_sec) / (F.col(n) * F.lit(60.0))


def least_punctual_routes(routes: DataFrame, min_delay: float = 60.0, n: int = 50,
                          round_first: bool = True) -> DataFrame:
    """Routes whose late flights average more than ``min_delay`` minutes late, worst first.

    With ``round_first`` the threshold and order use the mean rounded to 2 decimals;
    otherwise the unrounded mean (the document-model rule).
    """
    per_route = (
        _late_flights(routes)
        .groupBy("route")
        .agg(F.sum("delay_sec").alias("sum_sec"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", _mean_minutes("sum_sec", "n"))
        .withColumn("avg_delay_mins", mean_minutes("sum_sec", "n"))
    )
    key = "avg_delay_mins" if round_first else "mean"
    return (
        per_route.where(F.col(key) > F.lit(min_delay))
        .orderBy(F.col(key).desc(), F.col("route").asc_nulls_first())
        .limit(n)
        .select("route", "avg_delay_mins")
    )


def flight_overview(flights: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Total, delayed, cancelled and on-time flight counts in one row.

    Delayed and cancelled are substring tests on status ('delayed', 'cancel'), ignoring
    case unless ``ignore_case`` is false ('Delayed', 'Cancel' then). On time means status
    exactly 'Arrived' or 'On Time'.
    """
    status = F.lower("status") if ignore_case else F.col("status")
    delayed, cancel = ("delayed", "cancel") if ignore_case else ("Delayed", "Cancel")
    return flights.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(F.coalesce(status.contains(delayed), F.lit(False))).alias("delayed_flights"),
        F.count_if(F.coalesce(status.contains(cancel), F.lit(False))).alias("cancelled_flights"),
        F.count_if(F.coalesce(F.col("status").isin("Arrived", "On Time"), F.lit(False))).alias("ontime_flights"),
    )


def average_delay(flights: DataFrame) -> DataFrame:
    """Mean delay in minutes over all late arrivals, 2 decimals; 0 when there is none."""
    return (
        _late_flights(flights)
        .agg(F.sum("delay_sec").alias("sum_sec"), F.count(F.lit(1)).alias("n"))
        .select(F.coalesce(mean_minutes("sum_sec", "n"), F.lit(0.0)).alias("avg_delay_minutes"))
    )


def busiest_routes(routes: DataFrame, n: int = 10) -> DataFrame:
    """Routes with the most flights of any status."""
    return (
        routes.groupBy("route")
        .agg(F.count(F.lit(1)).alias("flight_count"))
        .orderBy(F.col("flight_count").desc(), F.col("route").asc_nulls_first())
        .limit(n)
    )


def passes_per_flight(passes: DataFrame) -> DataFrame:
    """Boarding passes counted per flight (partial aggregation absorbs hot flights)."""
    return passes.groupBy("flight_id").agg(F.count(F.lit(1)).alias("passes"))


def seats_per_aircraft(seats: DataFrame) -> DataFrame:
    """Seat rows counted per aircraft."""
    return seats.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("seats"))


def route_occupancy(routes: DataFrame, seats: DataFrame, passes: DataFrame, n: int = 10) -> DataFrame:
    """Routes whose flights are fullest on average: passes * 100 / seats per flight, not capped."""
    per_flight = (
        routes.select("flight_id", "aircraft_code", "route")
        .join(passes_per_flight(passes), "flight_id")
        .join(seats_per_aircraft(seats), "aircraft_code")
        .withColumn("pct", F.col("passes") * F.lit(100.0) / F.col("seats"))
    )
    return (
        per_flight.groupBy("route")
        .agg(round_half_away(F.avg("pct"), 6).alias("avg_occupancy_percent"))
        .orderBy(F.col("avg_occupancy_percent").desc(), F.col("route").asc_nulls_first())
        .limit(n)
    )


def _route_leg_counts(routes: DataFrame, legs: DataFrame) -> DataFrame:
    """Per route: legs sold and their share of all legs (orphan legs count in the total only)."""
    per_flight = legs.where(F.col("ticket_no").isNotNull()).groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs")
    )
    # The grand total is a window over one row per route and one for orphan legs, so the
    # legs are read once.
    return (
        per_flight.join(routes.select("flight_id", "route", F.lit(True).alias("flown")), "flight_id", "left")
        .groupBy("flown", "route")
        .agg(F.sum("legs").alias("total_tickets_sold"))
        .withColumn("grand_total", F.sum("total_tickets_sold").over(Window.partitionBy()))
        .where("flown")
        .select(
            "route",
            "total_tickets_sold",
            round_half_away(F.col("total_tickets_sold") * F.lit(100.0) / F.col("grand_total"), 6).alias(
                "market_share_percent"
            ),
        )
    )


def top_market_share(routes: DataFrame, legs: DataFrame, n: int = 10) -> DataFrame:
    """Routes with the largest share of all legs sold."""
    return (
        _route_leg_counts(routes, legs)
        .orderBy(F.col("market_share_percent").desc(), F.col("route").asc_nulls_first())
        .limit(n)
    )


def bottom_market_share(routes: DataFrame, legs: DataFrame, n: int = 10) -> DataFrame:
    """Routes with the smallest non-zero share of all legs sold."""
    return (
        _route_leg_counts(routes, legs)
        .where(F.col("total_tickets_sold") > 0)
        .orderBy(F.col("market_share_percent").asc(), F.col("route").asc_nulls_first())
        .limit(n)
    )


def revenue_by_class(legs: DataFrame) -> DataFrame:
    """Sum of leg amounts per fare class, orphan legs included."""
    return (
        legs.groupBy("fare_conditions")
        .agg(F.sum("amount").alias("total_revenue_by_class"))
        .orderBy(F.col("total_revenue_by_class").desc_nulls_last(), F.col("fare_conditions").asc_nulls_first())
    )


def _route_revenue(routes: DataFrame, legs: DataFrame, by_class: bool = False) -> DataFrame:
    keys = ["flight_id", "fare_conditions"] if by_class else ["flight_id"]
    per_flight = legs.groupBy(*keys).agg(F.sum("amount").alias("revenue"))
    group = ["route", "fare_conditions"] if by_class else ["route"]
    return routes.select("flight_id", "route").join(per_flight, "flight_id").groupBy(*group).agg(
        F.sum("revenue").alias("total")
    )


def top_revenue_routes(routes: DataFrame, legs: DataFrame, n: int = 3) -> DataFrame:
    """Routes earning the most from their legs, any flight status."""
    return (
        _route_revenue(routes, legs)
        .orderBy(F.col("total").desc_nulls_last(), F.col("route").asc_nulls_first())
        .limit(n)
        .select("route", F.col("total").alias("total_revenue"))
    )


def bottom_revenue_routes(routes: DataFrame, legs: DataFrame, n: int = 3) -> DataFrame:
    """Routes earning the least, among those whose legs total more than zero."""
    return (
        _route_revenue(routes, legs)
        .where(F.col("total") > 0)
        .orderBy(F.col("total").asc(), F.col("route").asc_nulls_first())
        .limit(n)
        .select("route", F.col("total").alias("total_revenue"))
    )


def revenue_by_route_class(routes: DataFrame, legs: DataFrame, n: int = 20) -> DataFrame:
    """The largest (route, fare class) revenue pairs."""
    return (
        _route_revenue(routes, legs, by_class=True)
        .orderBy(
            F.col("total").desc_nulls_last(),
            F.col("route").asc_nulls_first(),
            F.col("fare_conditions").asc_nulls_first(),
        )
        .limit(n)
        .select("route", "fare_conditions", F.col("total").alias("total_revenue_by_class"))
    )


def aircraft_by_route(routes: DataFrame, aircraft: DataFrame, n: int = 100) -> DataFrame:
    """Busiest (route, aircraft) pairs with the aircraft's display model; unknown aircraft dropped."""
    counts = routes.groupBy("route", "aircraft_code").agg(F.count(F.lit(1)).alias("total_flights_on_route"))
    return (
        counts.join(aircraft.select("aircraft_code", display_text("model").alias("aircraft_model")), "aircraft_code")
        .orderBy(
            F.col("total_flights_on_route").desc(),
            F.col("route").asc_nulls_first(),
            F.col("aircraft_code").asc_nulls_first(),
        )
        .limit(n)
        .select("route", "aircraft_code", "aircraft_model", "total_flights_on_route")
    )


def top_destinations(flights: DataFrame, airports: DataFrame, n: int = 3) -> DataFrame:
    """Airports receiving the most flights of any status, with their display city."""
    counts = flights.groupBy(F.col("arrival_airport").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("total_arrivals")
    )
    return (
        counts.join(airports.select("airport_code", display_text("city").alias("city")), "airport_code")
        .orderBy(F.col("total_arrivals").desc(), F.col("airport_code").asc())
        .limit(n)
        .select("airport_code", "city", "total_arrivals")
    )


def aircraft_utilization(flights: DataFrame, aircraft: DataFrame, n: int = 10) -> DataFrame:
    """Rated range summed over each aircraft's arrived flights (a mileage proxy), largest first."""
    arrived = flights.where(F.col("status") == "Arrived").groupBy("aircraft_code").agg(
        F.count(F.lit(1)).alias("arrived")
    )
    return (
        arrived.join(aircraft, "aircraft_code")
        .select(
            "aircraft_code",
            display_text("model").alias("aircraft_model"),
            (F.col("range") * F.col("arrived")).alias("total_mileage"),
        )
        .orderBy(F.col("total_mileage").desc_nulls_last(), F.col("aircraft_code").asc())
        .limit(n)
    )


def aircraft_flight_counts(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights per known aircraft that has any, busiest first."""
    counts = flights.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("flight_count"))
    return (
        counts.join(aircraft, "aircraft_code")
        .select("aircraft_code", display_text("model").alias("aircraft_model"), "flight_count")
        .orderBy(F.col("flight_count").desc(), F.col("aircraft_code").asc())
    )


def _delay_and_cancellations_per_code(flights: DataFrame, code_col: str) -> DataFrame:
    arrived_timed = (
        (F.col("status") == "Arrived") & F.col("actual_arrival").isNotNull() & F.col("scheduled_arrival").isNotNull()
    )
    return flights.groupBy(F.col(code_col).alias("aircraft_code")).agg(
        F.sum(F.when(arrived_timed, delay_seconds("actual_arrival", "scheduled_arrival"))).alias("sum_sec"),
        F.count_if(arrived_timed).alias("timed"),
        F.count_if(F.coalesce(F.col("status") == "Arrived", F.lit(False))).alias("arrived"),
        F.count_if(F.coalesce(F.col("status") == "Cancelled", F.lit(False))).alias("cancelled"),
    )


def cancellation_stats(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Per aircraft model text: signed mean arrival delay of timed arrivals and cancellations."""
    per_code = _delay_and_cancellations_per_code(flights, "aircraft_code")
    return (
        per_code.join(aircraft.select("aircraft_code", "model"), "aircraft_code")
        .groupBy("model")
        .agg(F.sum("sum_sec").alias("sum_sec"), F.sum("timed").alias("n"), F.sum("cancelled").alias("total_cancellations"))
        .select(
            "model",
            mean_minutes("sum_sec", "n").alias("avg_delay_minutes"),
            "total_cancellations",
        )
        .orderBy(F.col("total_cancellations").desc(), F.col("model").asc_nulls_first())
    )


def aircraft_schedule(routes: DataFrame, aircraft: DataFrame, n: int = 50,
                      aircraft_code: str | None = None) -> DataFrame:
    """Each aircraft's ``n`` earliest scheduled flights, departure shown to the minute.

    The per-aircraft limit is a ranked-window filter, which Spark evaluates as a partial
    limit inside each partition before the shuffle, so a busy aircraft sends only ``n``
    rows per partition.
    """
    codes = aircraft.select("aircraft_code").distinct()
    if aircraft_code is not None:
        codes = codes.where(F.col("aircraft_code") == aircraft_code)
    own = routes.join(codes, "aircraft_code", "left_semi")
    order = Window.partitionBy("aircraft_code").orderBy(
        F.col("scheduled_departure").asc_nulls_first(), F.col("flight_id").asc()
    )
    return (
        own.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(
            "aircraft_code",
            "flight_id",
            "route",
            F.substring(F.col("scheduled_departure").cast("string"), 1, 16).alias("scheduled_departure_time"),
            "status",
        )
    )


# --- Reference SQL (DuckDB), over views named like the raw tables. ---------------------

def mean_minutes_sql(seconds: str, n: str) -> str:
    """Mean minutes in whole hundredths: add half a unit, divide without remainder."""
    return f"(sign({seconds}) * ((abs({seconds}) * 100 + {n} * 30) // nullif({n} * 60, 0)) / 100.0 + 0.0)"


def _round_sql(x: str, digits: int) -> str:
    s = float(10 ** digits)
    return f"(sign({x}) * floor(abs({x}) * {s} + 0.5) / {s} + 0.0)"


_LATE = ("SELECT *, (epoch(actual_arrival) - epoch(scheduled_arrival))::BIGINT AS delay_sec FROM {src} "
         "WHERE status = 'Arrived' AND actual_arrival IS NOT NULL AND scheduled_arrival IS NOT NULL "
         "AND epoch(actual_arrival) - epoch(scheduled_arrival) > 0")

FLIGHT_ROUTES_SQL = CLEAN_TABLES_CTE + "SELECT * FROM c_routes"

LEAST_PUNCTUAL_ROUTES_SQL = CLEAN_TABLES_CTE + (
    ", late AS (" + _LATE.format(src="c_routes") + "), "
    "g AS (SELECT route, sum(delay_sec) AS d, count(*) AS n FROM late GROUP BY route), "
    "r AS (SELECT route, " + mean_minutes_sql("d", "n") + " AS avg_delay_mins FROM g) "
    "SELECT route, avg_delay_mins FROM r WHERE avg_delay_mins > 60 "
    "ORDER BY avg_delay_mins DESC, route ASC NULLS FIRST LIMIT 50"
)

FLIGHT_OVERVIEW_SQL = CLEAN_TABLES_CTE + (
    "SELECT count(*)::BIGINT AS total_flights, "
    "count(*) FILTER (WHERE lower(status) LIKE '%delayed%')::BIGINT AS delayed_flights, "
    "count(*) FILTER (WHERE lower(status) LIKE '%cancel%')::BIGINT AS cancelled_flights, "
    "count(*) FILTER (WHERE status IN ('Arrived', 'On Time'))::BIGINT AS ontime_flights FROM c_flights"
)

AVERAGE_DELAY_SQL = CLEAN_TABLES_CTE + (
    ", late AS (" + _LATE.format(src="c_flights") + "), "
    "g AS (SELECT sum(delay_sec) AS d, count(*) AS n FROM late) "
    "SELECT coalesce(" + mean_minutes_sql("d", "n") + ", 0.0) AS avg_delay_minutes FROM g"
)

BUSIEST_ROUTES_SQL = CLEAN_TABLES_CTE + (
    "SELECT route, count(*)::BIGINT AS flight_count FROM c_routes GROUP BY route "
    "ORDER BY flight_count DESC, route ASC NULLS FIRST LIMIT 10"
)

ROUTE_OCCUPANCY_SQL = CLEAN_TABLES_CTE + (
    ", pf AS (SELECT flight_id, count(*) AS passes FROM c_passes GROUP BY flight_id), "
    "sa AS (SELECT aircraft_code, count(*) AS seats FROM c_seats GROUP BY aircraft_code), "
    "f AS (SELECT r.route, pf.passes * 100.0 / sa.seats AS pct FROM c_routes r "
    "JOIN pf ON pf.flight_id = r.flight_id JOIN sa ON sa.aircraft_code = r.aircraft_code), "
    "g AS (SELECT route, " + _round_sql("avg(pct)", 6) + " AS avg_occupancy_percent FROM f GROUP BY route) "
    "SELECT * FROM g ORDER BY avg_occupancy_percent DESC, route ASC NULLS FIRST LIMIT 10"
)

_SHARE = (
    ", l AS (SELECT * FROM c_legs WHERE ticket_no IS NOT NULL), "
    "t AS (SELECT count(*) AS grand FROM l), "
    "g AS (SELECT r.route, count(*)::BIGINT AS total_tickets_sold FROM l JOIN c_routes r ON r.flight_id = l.flight_id "
    "GROUP BY r.route), "
    "s AS (SELECT route, total_tickets_sold, " + _round_sql("total_tickets_sold * 100.0 / grand", 6)
    + " AS market_share_percent FROM g, t) "
)
TOP_MARKET_SHARE_SQL = CLEAN_TABLES_CTE + _SHARE + (
    "SELECT * FROM s ORDER BY market_share_percent DESC, route ASC NULLS FIRST LIMIT 10"
)
BOTTOM_MARKET_SHARE_SQL = CLEAN_TABLES_CTE + _SHARE + (
    "SELECT * FROM s WHERE total_tickets_sold > 0 ORDER BY market_share_percent ASC, route ASC NULLS FIRST LIMIT 10"
)

REVENUE_BY_CLASS_SQL = CLEAN_TABLES_CTE + (
    "SELECT fare_conditions, sum(amount)::BIGINT AS total_revenue_by_class FROM c_legs GROUP BY fare_conditions "
    "ORDER BY total_revenue_by_class DESC NULLS LAST, fare_conditions ASC NULLS FIRST"
)

_ROUTE_REV = (
    ", rr AS (SELECT r.route, sum(l.amount)::BIGINT AS total_revenue FROM c_legs l "
    "JOIN c_routes r ON r.flight_id = l.flight_id GROUP BY r.route) "
)
TOP_REVENUE_ROUTES_SQL = CLEAN_TABLES_CTE + _ROUTE_REV + (
    "SELECT * FROM rr ORDER BY total_revenue DESC NULLS LAST, route ASC NULLS FIRST LIMIT 3"
)
BOTTOM_REVENUE_ROUTES_SQL = CLEAN_TABLES_CTE + _ROUTE_REV + (
    "SELECT * FROM rr WHERE total_revenue > 0 ORDER BY total_revenue ASC, route ASC NULLS FIRST LIMIT 3"
)
REVENUE_BY_ROUTE_CLASS_BODY = (
    "SELECT r.route, l.fare_conditions, sum(l.amount)::BIGINT AS total_revenue_by_class FROM c_legs l "
    "JOIN c_routes r ON r.flight_id = l.flight_id GROUP BY r.route, l.fare_conditions "
    "ORDER BY total_revenue_by_class DESC NULLS LAST, route ASC NULLS FIRST, fare_conditions ASC NULLS FIRST LIMIT 20"
)
REVENUE_BY_ROUTE_CLASS_SQL = CLEAN_TABLES_CTE + REVENUE_BY_ROUTE_CLASS_BODY

_DISPLAY = "CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END"

AIRCRAFT_BY_ROUTE_BODY = (
    "SELECT r.route, r.aircraft_code, " + _DISPLAY.format(c="a.model") + " AS aircraft_model, "
    "count(*)::BIGINT AS total_flights_on_route FROM c_routes r JOIN c_aircraft a ON a.aircraft_code = r.aircraft_code "
    "GROUP BY r.route, r.aircraft_code, a.model "
    "ORDER BY total_flights_on_route DESC, route ASC NULLS FIRST, aircraft_code ASC NULLS FIRST LIMIT 100"
)
AIRCRAFT_BY_ROUTE_SQL = CLEAN_TABLES_CTE + AIRCRAFT_BY_ROUTE_BODY
TOP_DESTINATIONS_SQL = CLEAN_TABLES_CTE + (
    "SELECT a.airport_code, " + _DISPLAY.format(c="a.city") + " AS city, count(*)::BIGINT AS total_arrivals "
    "FROM c_flights f JOIN c_airports a ON a.airport_code = f.arrival_airport GROUP BY a.airport_code, a.city "
    "ORDER BY total_arrivals DESC, airport_code ASC LIMIT 3"
)
AIRCRAFT_UTILIZATION_BODY = (
    "SELECT a.aircraft_code, " + _DISPLAY.format(c="a.model") + " AS aircraft_model, "
    "(a.range * count(*))::BIGINT AS total_mileage FROM c_flights f JOIN c_aircraft a ON a.aircraft_code = f.aircraft_code "
    "WHERE f.status = 'Arrived' GROUP BY a.aircraft_code, a.model, a.range "
    "ORDER BY total_mileage DESC NULLS LAST, aircraft_code ASC LIMIT 10"
)
AIRCRAFT_UTILIZATION_SQL = CLEAN_TABLES_CTE + AIRCRAFT_UTILIZATION_BODY
AIRCRAFT_FLIGHT_COUNTS_SQL = CLEAN_TABLES_CTE + (
    "SELECT a.aircraft_code, " + _DISPLAY.format(c="a.model") + " AS aircraft_model, count(*)::BIGINT AS flight_count "
    "FROM c_flights f JOIN c_aircraft a ON a.aircraft_code = f.aircraft_code GROUP BY a.aircraft_code, a.model "
    "ORDER BY flight_count DESC, aircraft_code ASC"
)
CANCELLATION_STATS_SQL = CLEAN_TABLES_CTE + (
    ", j AS (SELECT a.model, f.status, CASE WHEN f.status = 'Arrived' AND f.actual_arrival IS NOT NULL "
    "AND f.scheduled_arrival IS NOT NULL THEN (epoch(f.actual_arrival) - epoch(f.scheduled_arrival))::BIGINT END AS d "
    "FROM c_flights f JOIN c_aircraft a ON a.aircraft_code = f.aircraft_code), "
    "g AS (SELECT model, sum(d) AS total, count(d) AS n, "
    "count(*) FILTER (WHERE status = 'Cancelled')::BIGINT AS total_cancellations FROM j GROUP BY model) "
    "SELECT model, CASE WHEN n > 0 THEN " + mean_minutes_sql("total", "n") + " END AS avg_delay_minutes, total_cancellations "
    "FROM g ORDER BY total_cancellations DESC, model ASC NULLS FIRST"
)
AIRCRAFT_SCHEDULE_SQL = CLEAN_TABLES_CTE + (
    ", k AS (SELECT r.*, row_number() OVER (PARTITION BY r.aircraft_code "
    "ORDER BY r.scheduled_departure ASC NULLS FIRST, r.flight_id ASC) AS rk FROM c_routes r "
    "WHERE r.aircraft_code IN (SELECT aircraft_code FROM c_aircraft)) "
    "SELECT aircraft_code, flight_id, route, strftime(scheduled_departure, '%Y-%m-%d %H:%M') AS scheduled_departure_time, "
    "status FROM k WHERE rk <= 50"
)
