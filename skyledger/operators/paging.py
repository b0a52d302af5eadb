"""Listings that are read page by page, each page continuing after the last key seen.

Unlike an offset, a key costs the same on any page and isn't shifted by rows that come or go
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sequence import dense_sequence


def write_listing(rows: DataFrame, key: str, path: str) -> None:
    """Writes ``rows`` in ranges of ``key``, so that a page's filter skips all files before it."""
    rows.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def page_after(listing: DataFrame, key: str, after: int | str | None, size: int) -> DataFrame:
    """The ``size`` rows that follow the key ``after`` (None: the first ones), in order."""
    return (listing if after is None else listing.where(F.col(key) > F.lit(after))).orderBy(key).limit(size)


def number_pages(listing: DataFrame, key: str, size: int) -> DataFrame:
    """All pages at once: each row with its ``page`` (from 1) and ``after_id``, the last key of the page before.

    ``key`` must be unique. Numbering takes no step that sees all rows in one task.
    """
    paged = dense_sequence(listing, [F.col(key)], "_row", 0).withColumn("page", F.floor(F.col("_row") / size) + 1).drop("_row")
    last = paged.groupBy((F.col("page") + 1).alias("page")).agg(F.max(key).alias("after_id"))
    return paged.join(last, "page", "left").select("page", "after_id", *listing.columns)
