"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.tables import written


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie every neighbour on one side of a node to the node's smallest neighbour.

    ``edges`` point from the larger to the smaller node. Upward, each node ties
    its larger neighbours; downward, its smaller ones and itself. Both keep the
    components and bring every node nearer to its component's smallest.
    """
    if upward:
        around = edges.unionAll(edges.select(F.col("smaller").alias("larger"), F.col("larger").alias("smaller")))
    else:
        around = edges
    around = around.toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    tied = around.join(least, "node").withColumn("least", F.least("least", "node"))
    if upward:
        tied = tied.where(F.col("other") > F.col("node")).select(F.col("other").alias("larger"), F.col("least").alias("smaller"))
    else:
        tied = tied.select(F.col("other").alias("larger"), F.col("least").alias("smaller")).unionAll(
            least.select(F.col("node").alias("larger"), F.col("least").alias("smaller")))
    return tied.where(F.col("larger") > F.col("smaller")).distinct()


def _all_tied(edges: DataFrame) -> bool:
    """Whether every node is tied to its component's smallest node, and to no other."""
    ends = edges.select(F.col("larger").alias("node"), F.lit(1).alias("ties"), F.lit(0).alias("tied")).unionAll(
        edges.select("smaller", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("ties").alias("ties"), F.max("tied").alias("tied")).where("ties > 1 or ties = 1 and tied = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node with itself do not matter. A component is named by its
    smallest node, which has a row too. The number of passes grows with the
    logarithm of the longest chain, and each pass is written before the next.
    Links that already tie each node to its component's smallest need no pass.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("larger"), F.least(a, b).alias("smaller"))
                    .distinct(), "components")
    while not _all_tied(edges):
        edges = written(_to_smallest(_to_smallest(edges, upward=True), upward=False), "components")
    return edges.select(F.col("larger").alias("node"), F.col("smaller").alias("component")).unionAll(
        edges.select(F.col("smaller").alias("node"), F.col("smaller").alias("component")).distinct())
