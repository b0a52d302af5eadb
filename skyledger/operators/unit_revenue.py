"""Revenue per available seat mile, the airline's unit revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8
_NUMBER = r"([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)"
_PAIR = rf"^\s*\(\s*{_NUMBER}\s*,\s*{_NUMBER}\s*\)\s*$"


def longitude_latitude(text: str | Column) -> tuple[Column, Column]:
    """Degrees from '(longitude,latitude)' text; NULL where it has another form."""
    return tuple(F.regexp_extract(text, _PAIR, part).try_cast("double") for part in (1, 2))


def great_circle_miles(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance over a sphere between two points in degrees (haversine, so short ones stay exact)."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((lat1, lat2), (lon1, lon2))]
    chord = half[0] * half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1] * half[1]
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_MILES)


def revenue_per_seat_mile(routes: DataFrame, airports: DataFrame, seats: DataFrame, legs: DataFrame) -> DataFrame:
    """Per route: revenue and seat miles of its arrived flights, and one over the other.

    Flights with an unknown airport, unreadable coordinates or no seats are left out with their
    revenue. Legs are summed per flight first, so a flight's seat miles count once.
    """
    lon, lat = longitude_latitude("coordinates")
    places = airports.select("airport_code", lon.alias("lon"), lat.alias("lat")).where("lon is not null and lat is not null")
    start, end = (places.select(F.col("airport_code").alias(f"{side}_airport"), F.col("lon").alias(f"{side}_lon"),
                                F.col("lat").alias(f"{side}_lat")) for side in ("departure", "arrival"))
    return (
        routes.where("status = 'Arrived'")
        .join(start, "departure_airport").join(end, "arrival_airport")
        .join(seats.groupBy("aircraft_code").agg(F.count("*").alias("seats")), "aircraft_code")
        .join(legs.groupBy("flight_id").agg(F.sum("amount").alias("revenue")), "flight_id", "left")
        .withColumn("miles", great_circle_miles(*[F.col(c) for c in ("departure_lon", "departure_lat", "arrival_lon", "arrival_lat")]))
        .groupBy("route")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("total_revenue"),
             F.sum(F.col("seats") * F.col("miles")).alias("seat_miles"))
        .where("seat_miles > 0")
        .withColumn("revenue_per_seat_mile", F.col("total_revenue") / F.col("seat_miles"))
    )
