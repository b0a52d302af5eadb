"""What a batch of changes does to a table: some rows go, others come.

Change operators return such patches instead of whole tables, so a caller may apply them at
once, or store them and merge them with the table when it is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TablePatch:
    """Rows whose key is listed in one of ``removed`` go, then the rows of ``added`` come.

    Each frame of ``removed`` holds distinct values of the columns it has. NULL matches nothing.
    """

    added: DataFrame | None = None
    removed: list[DataFrame] = field(default_factory=list)

    def apply(self, table: DataFrame) -> DataFrame:
        rows = table
        for keys in self.removed:
            rows = rows.join(keys, keys.columns, "left_anti")
        rows = rows.select(*table.columns)
        return rows if self.added is None else rows.unionByName(self.added.select(*table.columns))


def merge_patches(table: DataFrame, patches: list[TablePatch]) -> DataFrame:
    """``table`` after all ``patches`` in order, with one join per kind of key however many there are.

    Every patch must list the same kinds of keys in the same order. A row goes where its key was
    removed by a patch later than the one that added it.
    """
    if not patches:
        return table
    rows = table.withColumn("_since", F.lit(-1))
    for n, patch in enumerate(patches):
        if patch.added is not None:
            rows = rows.unionByName(patch.added.select(*table.columns).withColumn("_since", F.lit(n)))
    for kind in range(len(patches[0].removed)):
        gone = None
        for n, patch in enumerate(patches):
            keys = patch.removed[kind].withColumn("_gone", F.lit(n))
            gone = keys if gone is None else gone.unionByName(keys)
        key = patches[0].removed[kind].columns
        last = gone.groupBy(*key).agg(F.max("_gone").alias("_gone"))
        rows = rows.join(last, key, "left").where("_gone is null or _gone <= _since").drop("_gone")
    return rows.select(*table.columns)
