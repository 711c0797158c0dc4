"""Iterative graph algorithms built on joins and aggregations. Lineage is truncated by staging to shared storage."""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import not_null
from fleetfolio.operators.joins import join_null_safe, lookup
from fleetfolio.sources.scratch import release_staged, stage, stage_with_metrics

# With Spark's default of 10,000 rows per Arrow batch, a task holds a million edges at a time.
_BATCHES_IN_MEMORY = 100
_JUMPS_PER_PASS = 3
_RANK_STEPS_PER_STAGE = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its connected component, given undirected edges (`node`, `other`).

    Returns (`node`, `component`) for every node except each component's minimum. Each iteration applies the
    large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which preserve connectivity and never increase the edge count. In practice the number of iterations is
    logarithmic in the length of the longest path.
    """
    links = links.filter(F.col("node") != F.col("other"))
    links = links.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    links = stage(_merge_local_components(links))
    while not _is_star_forest(links):
        previous = links
        links = stage(_merge_local_components(_small_star(_large_star(links))))
        release_staged(previous)
    return links.withColumnRenamed("other", "component")


def _with_min_neighbour(links: DataFrame, end: str) -> DataFrame:
    """Add `lowest`, the minimum out-neighbour of the node in column `end`. Edges always point to the smaller node."""
    return lookup(
        links,
        links.groupBy(F.col("node").alias(end)).agg(F.min("other").alias("lowest")),
        [end],
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum out-neighbour of its smaller endpoint, if there is one."""
    return _with_min_neighbour(links, "other").select(
        "node", F.coalesce("lowest", "other").alias("other")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its out-neighbours to the minimum of those neighbours."""
    new_source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(links, "node")
        .select(new_source, "lowest")
        .toDF("node", "other")
        .distinct()
    )


def _merge_local_components(links: DataFrame) -> DataFrame:
    """Connect the nodes of each task-local component to its minimum node.

    This optimisation reduces the number of iterations and does not affect the result.
    """

    def merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
            endpoints = pa.chunked_array(
                [batch[side] for side in ("node", "other") for batch in chunk]
            )
            nodes = endpoints.unique().sort()
            edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            parents = np.arange(len(nodes))
            while (edges := edges[:, edges[0] != edges[1]]).size:
                np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
                while not np.array_equal(parents, grandparents := parents[parents]):
                    parents = grandparents
                edges = parents[edges]
            non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(non_roots), "other": nodes.take(parents[non_roots])}
            )

    return links.hint("rebalance", "node").mapInArrow(merge_components, links.schema)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    node_flags = endpoints.groupBy("end").agg(
        ((F.min("side") == 0) & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def resolve_ancestry(nodes: DataFrame) -> DataFrame:
    """Follow `parent_id` from each `id` to its topmost existing ancestor, `top_id`, which is `depth` edges away.

    `status` is 'rooted' if that ancestor has no parent, 'orphaned' if its parent is missing, and 'cyclic' if
    the path enters a cycle. Each iteration applies pointer jumping over the previous iteration's pointers, so the
    distance covered grows exponentially. If an iteration resolves no nodes, all remaining nodes are cyclic.
    """
    nodes = stage(nodes.select("id", "parent_id"))
    parents = nodes.select(
        F.col("id").alias("parent_id"), F.col("id").alias("stored_parent")
    )
    has_parent = not_null("stored_parent")
    pointers = stage(
        lookup(nodes, parents, ["parent_id"]).select(
            "id",
            "parent_id",
            F.when(F.col("parent_id").isNull(), "rooted")
            .when(~has_parent, "orphaned")
            .alias("status"),
            F.coalesce("stored_parent", "id").alias("top_id"),
            has_parent.cast("long").alias("depth"),
        )
    )
    resolved = pointers.filter(not_null("status"))
    pending = pointers.filter(~not_null("status"))
    while True:
        next_pointers = resolved.unionByName(pending).select(
            F.col("id").alias("top_id"),
            F.struct("status", "top_id", "depth").alias("next"),
        )
        # A topmost node points to itself with depth 0, so further jumps are no-ops.
        for _ in range(_JUMPS_PER_PASS):
            pending = lookup(pending, next_pointers, ["top_id"]).selectExpr(
                "id",
                "parent_id",
                "next.status",
                "next.top_id",
                "depth + next.depth AS depth",
            )
        updated, counts = stage_with_metrics(
            pending, rows=F.count("*"), resolved=F.count("status")
        )
        resolved = resolved.unionByName(updated.filter(not_null("status")))
        pending = updated.filter(~not_null("status"))
        if counts["resolved"] in (0, counts["rows"]):
            cyclic = pending.select("id", "parent_id", F.lit("cyclic").alias("status"))
            return resolved.unionByName(cyclic, allowMissingColumns=True)


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    iterations: int,
    damping: float = 0.85,
    links_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute the PageRank `score` of each non-null `node` over edges (`source`, `target`, `weight`).

    Runs `iterations` steps from uniform scores. The teleport mass (`1 - damping` of each score, or the whole score
    of a dangling node) is distributed evenly over all nodes. It is stored in a virtual node with a null ID and is
    linear in the previous scores, so each step is a single join and sum with no global total to collect.

    Edges are partitioned once, and each step shuffles only scores. A node with more than `links_per_task` edges
    is split into shards, with its score replicated to each. This affects performance only.
    """
    out_weights = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    teleport_prob = F.when(not_null("outgoing"), 1 - damping).otherwise(1.0)
    nodes = (
        nodes.select("node")
        .join(out_weights, "node", "left")
        .withColumn("leak", teleport_prob)
    )
    nodes, node_metrics = stage_with_metrics(nodes, count=F.count("*"))
    uniform_prob = 1 / max(node_metrics["count"], 1)

    damped_edges = lookup(
        links, nodes.selectExpr("node AS source", "outgoing"), ["source"]
    ).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    teleport_out = nodes.select(
        F.col("node").alias("target"), F.lit(uniform_prob).alias("share")
    )
    edges = damped_edges.unionByName(teleport_out, allowMissingColumns=True)
    teleport_in = (
        lookup(edges, nodes.selectExpr("node AS target", "leak"), ["target"])
        .groupBy("source")
        .agg(F.sum(F.col("share") * F.col("leak")).alias("share"))
    )
    transitions, metrics = stage_with_metrics(
        edges.unionByName(teleport_in, allowMissingColumns=True), links=F.count("*")
    )
    hubs = (
        transitions.groupBy("source")
        .agg(F.ceil(F.count("*") / links_per_task).alias("shards"))
        .filter("shards > 1")
    )
    cached_edges = _partition_and_cache_edges(
        transitions, hubs, max(ceil(metrics["links"] / links_per_task), 1)
    )

    scores = nodes.select(
        F.col("node").alias("source"), F.lit(uniform_prob).alias("score")
    )
    scores = scores.unionByName(
        nodes.agg((F.sum("leak") * uniform_prob).alias("score")),
        allowMissingColumns=True,
    )
    scores = _with_shard_counts(scores, hubs, "source")
    for step in range(0, iterations, _RANK_STEPS_PER_STAGE):
        previous = scores
        scores = stage(
            _propagate_scores(
                scores, cached_edges, min(_RANK_STEPS_PER_STAGE, iterations - step)
            )
        )
        if step:
            release_staged(previous)
    cached_edges.unpersist()
    return scores.filter(not_null("source")).selectExpr("source AS node", "score")


def _with_shard_counts(rows: DataFrame, hubs: DataFrame, end: str) -> DataFrame:
    """Add `shards`, the shard count of the node in column `end`, defaulting to 1."""
    return join_null_safe(rows, hubs.toDF(end, "shards"), [end], "left").fillna(
        1, "shards"
    )


def _partition_and_cache_edges(
    transitions: DataFrame, hubs: DataFrame, num_partitions: int
) -> DataFrame:
    """Partition edges by their (source, shard) `key` and cache them. Lost blocks are rebuilt from the staged table."""
    key = F.struct(
        "source", F.pmod(F.xxhash64("target"), F.col("shards")).alias("shard")
    )
    keyed = _with_shard_counts(transitions, hubs, "source").select(
        key.alias("key"), "target", "share"
    )
    cached = (
        _with_shard_counts(keyed, hubs, "target")
        .repartition(num_partitions, "key")
        .sortWithinPartitions("key")
        .persist()
    )
    # The planner uses a cached table's partitioning only after the cache is materialised.
    cached.count()
    return cached


def _propagate_scores(scores: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    for _ in range(steps):
        replicated_scores = scores.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        )
        scores = (
            edges.join(
                replicated_scores.select(
                    F.struct("source", "shard").alias("key"), "score"
                ),
                "key",
            )
            .groupBy(F.col("target").alias("source"))
            .agg(
                F.sum(F.col("share") * F.col("score")).alias("score"),
                F.max("shards").alias("shards"),
            )
        )
    return scores
