"""Merging stored patches equals applying them one after another."""

from __future__ import annotations

import random

from skyledger.operators.patches import TablePatch, merge_patches


def test_merged_patches_equal_patches_in_turn(spark):
    rng = random.Random(4)

    def rows(n):
        return spark.createDataFrame([(rng.choice([None, *range(12)]), rng.choice([None, *range(4)]), rng.random()) for _ in range(n)],
                                     "ticket_no long, flight_id long, amount double")

    table = rows(80)
    patches = [
        TablePatch(rows(6) if i else None, [rows(4).select("ticket_no", "flight_id").distinct(), rows(1).select("ticket_no").distinct()])
        for i in range(5)]
    in_turn = table
    for patch in patches:
        in_turn = patch.apply(in_turn)
    assert sorted(merge_patches(table, patches).collect(), key=repr) == sorted(in_turn.collect(), key=repr)
    assert merge_patches(table, []).count() == 80
