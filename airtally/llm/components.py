"""Connected components, either in memory or distributed over an edge DataFrame of any size."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from airtally.files import FileSystem
from airtally.llm.frames import settle
from airtally.session import new_work_folder


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(num_nodes)``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with ``root``, its smallest reachable node.

    Each iteration rewires the edges towards the smallest nodes and halves path lengths, until every
    component is a star. Both sides of the joins are materialized, so Spark can split the edges of a
    large star across many tasks.
    """
    spark = edges.sparkSession
    work_dir = new_work_folder(spark, "components")
    checkpoint_ids = count()

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{work_dir}/{next(checkpoint_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        endpoints = greatest(*edges.columns).alias("high"), least(*edges.columns).alias(
            "low"
        )
        canonical_edges = (
            edges.select(*endpoints).filter(col("high") > col("low")).distinct()
        )
        edges = checkpoint(canonical_edges.withColumn("moved", lit(True)))
        while not edges.filter("moved").isEmpty():
            parents = edges.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("parent")
            )
            edges = checkpoint(_rewire_edges(edges, checkpoint(parents)))
        leaves = edges.select(col("high").alias("node"), col("low").alias("root"))
        return settle(leaves.union(leaves.select("root", "root").distinct()))
    finally:
        FileSystem(spark, work_dir).remove(work_dir)


def _rewire_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Reattach each node's other edges to its parent, then move each low endpoint to its parent."""
    is_non_parent_edge = col("low") != col("parent")
    reattached = edges.join(parents.withColumnRenamed("node", "high"), "high").select(
        when(is_non_parent_edge, col("low")).otherwise(col("high")).alias("high"),
        col("parent").alias("node"),
        is_non_parent_edge.alias("moved"),
    )
    return (
        reattached.join(parents, "node", "left")
        .groupBy("high", coalesce("parent", "node").alias("low"))
        .agg(F.max(col("moved") | isnotnull("parent")).alias("moved"))
    )
