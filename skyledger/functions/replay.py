"""Running an in-order Python replay over families of rows, one partition per call.

Rows are hash-partitioned by their family and sorted by (family, received_at, seq), so
each family's rows are contiguous inside one partition, its state rows (no arrival
time, sorted first) come before its requests, and the requests arrive in the order
they apply. One Arrow-batched call per partition walks the families; each family's
rows reach ``replay`` as an iterator, so requests stream through with constant memory
and only the family's state is held. Output rows are emitted in small batches.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skyledger.session import ship_package

OUTPUT_BATCH_ROWS = 4096


def replay_families(rows: DataFrame, family: str, replay: Callable[[Iterator[dict]], Iterable[dict]],
                    out_schema: T.StructType, out_arrow: pa.Schema,
                    order: tuple[str, ...] = ("received_at", "seq")) -> DataFrame:
    """Apply ``replay`` to the ordered rows of every ``family`` value; return all rows it emits."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered = (row for batch in batches for row in batch.to_pylist())
        out: list[dict] = []
        for _, group in itertools.groupby(ordered, key=lambda r: r[family]):
            for row in replay(group):
                out.append(row)
                if len(out) >= OUTPUT_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(out, schema=out_arrow)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=out_arrow)

    return rows.repartition(family).sortWithinPartitions(family, *order).mapInArrow(run, out_schema)
