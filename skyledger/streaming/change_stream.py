"""Applying a change feed as a stream, one micro-batch at a time.

The feed is read with Structured Streaming and a declared schema. A micro-batch writes only what
it changed: the rows that come and the keys whose rows go, under a folder named by the batch id.
Readers merge these change files with the base tables, and every few batches the merge is written
as a new base, so neither writing a batch nor reading the tables grows with the age of the stream.

Replaying a batch after a failure rewrites exactly its own folder, and the streaming checkpoint
records which batches are done, so a restart neither skips nor repeats a change. A marker in a
batch's folder tells that its files are complete and on which base they build.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyledger.operators.patches import TablePatch, merge_patches
from skyledger.sources.tables import path_exists, write_table

ApplyFn = Callable[[SparkSession, dict[str, DataFrame], DataFrame], tuple[dict[str, TablePatch], DataFrame]]

COMMIT_MARKER = "_BATCH_COMMITTED"


def state_dir(work_dir: str, batch_id: int) -> str:
    return os.path.join(work_dir, "state", f"batch_{batch_id:09d}")


def outcomes_dir(work_dir: str) -> str:
    return os.path.join(work_dir, "outcomes")


class ChangeStream:
    """Runs ``apply`` over the micro-batches of a change feed.

    The feed is every file in ``feed_dir`` matching ``file_glob``, taken oldest first.
    ``initial`` maps each state table to the folder holding its starting rows, ``schemas`` to its
    schema, and ``removals`` to the kinds of keys by which batches remove its rows. ``apply``
    returns a patch for each state table and the outcomes of the batch. A new base is written
    every ``compact_every`` batches.
    """

    def __init__(self, spark: SparkSession, feed_dir: str, feed_schema: T.StructType,
                 initial: dict[str, str], schemas: dict[str, T.StructType], removals: dict[str, list[list[str]]],
                 apply: ApplyFn, work_dir: str, file_glob: str = "*.parquet", state_format: str = "parquet",
                 compact_every: int = 10):
        self.spark = spark
        self.feed_dir = feed_dir
        self.file_glob = file_glob
        self.feed_schema = feed_schema
        self.initial = initial
        self.schemas = schemas
        self.removals = removals
        self.apply = apply
        self.work_dir = work_dir
        self.state_format = state_format
        self.compact_every = compact_every

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).format(self.state_format).load(path)

    def _base_of(self, batch_id: int) -> int:
        """The batch whose base the tables after ``batch_id`` build on; -1 stands for the initial tables."""
        if batch_id < 0:
            return -1
        marker = os.path.join(state_dir(self.work_dir, batch_id), COMMIT_MARKER)
        return self.spark.read.schema("batch_id long, base long").parquet(marker).first().base

    def _patch(self, name: str, batch_id: int) -> TablePatch:
        folder, schema = os.path.join(state_dir(self.work_dir, batch_id), name), self.schemas[name]
        return TablePatch(
            self._read(os.path.join(folder, "added"), schema),
            [self._read(os.path.join(folder, "removed_" + "_".join(key)), T.StructType([schema[k] for k in key]))
             for key in self.removals.get(name, [])])

    def _merged(self, name: str, base: int, batch_id: int) -> DataFrame:
        start = self.initial[name] if base < 0 else os.path.join(state_dir(self.work_dir, base), name, "base")
        return merge_patches(self._read(start, self.schemas[name]),
                             [self._patch(name, b) for b in range(base + 1, batch_id + 1)])

    def latest_state(self, name: str, batch_id: int) -> DataFrame:
        """Table ``name`` as it was after batch ``batch_id`` (-1: before all)."""
        return self._merged(name, self._base_of(batch_id), batch_id)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        base = self._base_of(batch_id - 1)
        target = state_dir(self.work_dir, batch_id)
        batch = batch.persist()
        try:
            patches, outcomes = self.apply(
                self.spark, {name: self._merged(name, base, batch_id - 1) for name in self.initial}, batch)
            for name, patch in patches.items():
                added = self.spark.createDataFrame([], self.schemas[name]) if patch.added is None else patch.added
                write_table(added, os.path.join(target, name, "added"), self.state_format)
                for key, keys in zip(self.removals.get(name, []), patch.removed, strict=True):
                    write_table(keys.select(*key), os.path.join(target, name, "removed_" + "_".join(key)), self.state_format)
            write_table(outcomes, os.path.join(outcomes_dir(self.work_dir), f"batch_id={batch_id}"))
        finally:
            batch.unpersist()
        if batch_id - base >= self.compact_every:
            for name in self.initial:
                write_table(self._merged(name, base, batch_id), os.path.join(target, name, "base"), self.state_format)
            base = batch_id
        write_table(self.spark.createDataFrame([(batch_id, base)], "batch_id long, base long"),
                    os.path.join(target, COMMIT_MARKER))

    def run(self, available_now: bool = True, every: str = "5 seconds", max_files_per_trigger: int | None = None):
        """Start the stream; with ``available_now`` it processes what is there and stops."""
        reader = (
            self.spark.readStream.schema(self.feed_schema).format("parquet").option("pathGlobFilter", self.file_glob)
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        writer = (
            reader.load(self.feed_dir)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", os.path.join(self.work_dir, "checkpoint"))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def outcomes(self, schema: T.StructType) -> DataFrame:
        """All outcome rows written so far (none when no batch has run yet)."""
        if not path_exists(self.spark, os.path.join(state_dir(self.work_dir, 0), COMMIT_MARKER)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(outcomes_dir(self.work_dir))
