"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from weekone.scratch import materialize

# The graph is far smaller than the corpus, so derive its partition count from the edge count.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``node``, ``parent`` row for every node except the smallest in each component.

    ``edges`` point from a ``node`` to a smaller ``parent``. In each iteration, a node hooks onto
    its smallest parent and jumps to its grandparent, and its other edges are rewired with it, until
    the edges form stars. The edge count never grows, and a path of n nodes takes about log n
    iterations. Hooks are aggregated map-side, and adaptive query execution handles join skew on a
    hot parent.
    """
    edges = materialize(edges.select("node", "parent"))
    num_partitions = max(
        edges.count() // EDGES_PER_TASK,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    edges = edges.coalesce(num_partitions)
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("hook"))
        hooks = materialize(min_parents.coalesce(num_partitions))
        grandparents = hooks.toDF("parent", "grandparent")
        target = coalesce("grandparent", "parent")
        is_hook = col("parent") == col("hook")
        source = when(is_hook, col("node")).otherwise(col("hook"))
        updated_edges = materialize(
            edges.join(hooks, "node")
            .join(grandparents, "parent", "left")
            .groupBy(
                greatest(source, target).alias("node"),
                least(source, target).alias("parent"),
            )
            .agg(bool_or(~is_hook | isnotnull("grandparent")).alias("changed"))
            .coalesce(num_partitions)
        )
        if updated_edges.where("changed").isEmpty():
            return hooks.toDF("node", "parent")
        edges = updated_edges.where(col("node") != col("parent")).drop("changed")
