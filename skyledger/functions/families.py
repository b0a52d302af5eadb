"""Connected families of linked records.

Records that can affect one another through a change (a booking, the tickets it lists,
their legs and passes) form a family. Callers pass only the links a batch can follow, so
the work grows with the batch, not with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.components import connected_components


def connected_families(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(node, family) for every node reachable from ``seeds`` (column ``node``) through ``edges`` (a, b).

    The family label is the smallest seed of the component. The number of steps grows with
    the logarithm of the longest chain of links, so chains of any length settle.
    """
    start = seeds.where(F.col("node").isNotNull()).distinct()
    groups = connected_components(edges)
    grouped = start.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    families = grouped.groupBy("component").agg(F.min("node").alias("family"))
    members = groups.unionByName(grouped.select("node", "component")).distinct()
    return members.join(families, "component").select("node", "family").checkpoint()
