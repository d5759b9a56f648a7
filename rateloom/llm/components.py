"""Distributed connected components for graphs of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from rateloom.llm.arrays import union_components
from rateloom.llm.spreading import Materializer, compute_bucket_count
from rateloom.operators.skew import salted_join
from rateloom.sources.storage import checkpoint, scratch_tables

LINK_SCHEMA = "node BIGINT, parent BIGINT"

_LINKS_PER_BUCKET = 1_000_000


def connected_components(
    links: DataFrame, materialize_result: Materializer = checkpoint
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, ``parent``, omitting nodes that map to themselves.

    ``links`` is an undirected edge list with the same two columns, and is read twice. Links with a null endpoint are
    ignored. Each iteration replaces the links in every hash bucket with star graphs and then applies pointer jumping,
    so even a chain converges in a logarithmic number of iterations. Links are bucketed by their larger endpoint to
    avoid skew from large stars. Each iteration is materialized to a table on shared storage, and
    ``materialize_result`` stores the final result.
    """
    spark = links.sparkSession
    endpoints = greatest("node", "parent").alias("node"), least("node", "parent").alias(
        "parent"
    )
    links = links.filter(col("node") != col("parent")).select(*endpoints)
    bucket = pmod(
        xxhash64("node"),
        lit(compute_bucket_count(spark, links.count(), _LINKS_PER_BUCKET)),
    )
    with scratch_tables(spark) as materialize:
        while True:
            forest = materialize(
                links.withColumn("bucket", bucket)
                .groupBy("bucket")
                .applyInArrow(_build_star_links, LINK_SCHEMA)
            )
            if _has_converged(forest):
                return materialize_result(forest.distinct())
            links = _compress_paths(forest)


def _build_star_links(links: pa.Table) -> pa.Table:
    """Link every node directly to the smallest node reachable through ``links``."""
    nodes, endpoints = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    parents = nodes[union_components(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)


def _compress_paths(forest: DataFrame) -> DataFrame:
    grandparents = (
        forest.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    joined = salted_join(forest, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    assignments = forest.select(
        explode(array("node", "parent")).alias("member"), "parent"
    )
    conflict_flags = assignments.groupBy("member").agg(
        (F.min("parent") < F.max("parent")).alias("disputed")
    )
    return conflict_flags.filter("disputed").count() == 0
