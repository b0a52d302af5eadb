"""Builders for small raw tables written inside tests."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import RAW_SCHEMAS

RAW_TABLES = list(RAW_SCHEMAS)


def raw(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def ts(minutes_after_noon: int = 0, day: int = 1) -> str:
    """Source time text: 2025-03-<day> 12:00 plus the given minutes, with a +03 offset."""
    t = dt.datetime(2025, 3, day, 12, 0) + dt.timedelta(minutes=minutes_after_noon)
    return t.strftime("%Y-%m-%d %H:%M:%S") + "+03"


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES + ["flight_changes", "booking_changes", "fleet_changes"]:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
