"""Reading and writing tables and document collections.

Every read declares its schema, so no job depends on inference, and every write goes
to a path of its own: a job never overwrites the folder it reads from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schema import CHANGE_SCHEMAS, CLEAN_SCHEMAS, DOCUMENT_SCHEMAS, RAW_SCHEMAS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store Spark finds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def feed_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of feed ``name``: one Parquet file, or a folder of part files.

    Raises FileNotFoundError where the feed is neither.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(path.toString())
    return (table_path(folder, name), "*.parquet") if files.getFileStatus(path).isDirectory() else (folder, f"{name}.parquet")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside ``folder`` ('<folder>/<name>.<fmt>')."""
    return os.path.join(folder, f"{name}.{fmt}")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Scan one flat table with a declared schema (Parquet, CSV with header, or JSON Lines)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw export as delivered: text columns plus the ids the source already types."""
    return read_table(spark, table_path(folder, name), RAW_SCHEMAS[name])


def read_changes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A change feed (flight_changes, booking_changes or fleet_changes) with its declared schema."""
    return read_table(spark, table_path(folder, name), CHANGE_SCHEMAS[name])


def read_clean(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A table written by the cleaning job."""
    return read_table(spark, table_path(folder, name, fmt), CLEAN_SCHEMAS[name], fmt)


def read_documents(
    spark: SparkSession, path: str, collection: str, fields: list[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Scan a document collection with its nested schema, optionally keeping only some dotted paths.

    Selecting nested fields lets Parquet read only those leaves.
    """
    df = spark.read.schema(DOCUMENT_SCHEMAS[collection]).format(fmt).load(path)
    if fields:
        df = df.select(*[F.col(f).alias(f.replace(".", "_")) for f in fields])
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def write_documents(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a collection by bulk load; JSON output omits absent (NULL) fields."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "true")
    writer.save(path)


def write_clustered(
    df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str], fmt: str = "parquet"
) -> None:
    """Write ``df`` so filtered reads skip data.

    Folders per ``partition_by`` value (partition pruning), and inside each folder rows
    range-partitioned and sorted on ``cluster_by`` so every file covers a narrow key
    range and Parquet min/max statistics prune row groups.
    """
    ordered = df.repartitionByRange(*[F.col(c) for c in partition_by + cluster_by]).sortWithinPartitions(
        *(partition_by + cluster_by)
    )
    ordered.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(path)
