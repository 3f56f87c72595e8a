"""Algorithms on the bipartite ratings graph, where each rating is an edge between a user and a book.

A node is an ID with a one-letter prefix that distinguishes users from books. Every iteration is materialized to
truncate lineage, so query plans stay short and executor loss only affects the current step.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.validity import MIN_INTERACTIONS
from shelfrank.operators.cleaning import filter_min_interactions
from shelfrank.operators.joins import join_lookup
from shelfrank.sources.scratch import materialize

_USER_PREFIX = "u"
_BOOK_PREFIX = "b"

# Steps per hash seed. A hub adopts the lowest adjacent hash, so with the same seed its neighbours join it next step.
_STEPS_PER_DRAW = 6

_MAX_BROADCAST_ID_BYTES = 4_000_000


def _build_edges(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        F.concat(F.lit(_USER_PREFIX), "user_id").alias("node"),
        F.concat(F.lit(_BOOK_PREFIX), "isbn").alias("neighbour"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))


def _is_user() -> Column:
    return F.col("node").startswith(_USER_PREFIX)


def _strip_node_prefix() -> Column:
    return F.substr("node", F.lit(2))


def _find_prunable_nodes(edges: pa.RecordBatch, k: int) -> pa.Array:
    """Return the nodes removed by iterative pruning within one batch of edges, each carrying its node's ``degree``.

    Any subset of edges is safe: pruning the rest can only lower degrees further, so these nodes cannot be in the k-core.
    """
    nodes = edges["node"].dictionary_encode()
    sources = nodes.indices.to_numpy()
    degrees = np.zeros(len(nodes.dictionary) + 1, np.int64)
    targets = pc.index_in(edges["neighbour"], nodes.dictionary).fill_null(-1).to_numpy()
    degrees[sources] = edges["degree"].to_numpy()
    while (is_pruned := degrees[sources] < k).any():
        np.subtract.at(degrees, targets[is_pruned], 1)
        sources = sources[~is_pruned]
        targets = targets[~is_pruned]
    return nodes.dictionary.filter(degrees[:-1] < k)


def _run_pruning_round(
    edges: DataFrame, degrees: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Drop nodes with degree below ``k`` and update the rest. ``candidates`` certain to be pruned are capped at k - 1."""

    def compute_degree_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, delta in (
                (batch["neighbour"].filter(pc.less(batch["degree"], k)), -1),
                (_find_prunable_nodes(batch, k), 0),
            ):
                yield pa.record_batch(
                    {"node": nodes, "degree": np.full(len(nodes), delta)}
                )

    degree_deltas = (
        join_lookup(edges, candidates, "node")
        .hint("rebalance")
        .mapInArrow(compute_degree_deltas, "node string, degree bigint")
    )
    # A delta of 0 marks a node for pruning in the next round.
    degree = F.least(
        F.sum("degree"), F.when(F.bool_or(F.col("degree") == 0), k - 1)
    ).alias("degree")
    return (
        degrees.filter(F.col("degree") >= k)
        .unionByName(degree_deltas)
        .groupBy("node")
        .agg(degree)
        .filter("degree > 0")
    )


def _prune_to_k_core(edges: DataFrame, degrees: DataFrame, k: int) -> DataFrame:
    """Iteratively prune nodes with a ``degree`` below ``k`` and return those that remain.

    Each round scans for the edges of nodes with degree at most ``k``. Once over half of the stored edges have been
    pruned, the rest are rematerialized.
    """
    degree, stored_edge_count = F.col("degree"), 0
    aggregates = (
        F.count_if(degree < k),
        F.sum(F.when(degree <= k, F.octet_length("node"))),
        F.sum(degree),
    )
    while True:
        sparse_node_count, candidate_bytes, remaining_edge_count = degrees.agg(
            *aggregates
        ).first()
        if not sparse_node_count:
            return degrees
        if 2 * remaining_edge_count < (
            stored_edge_count := max(stored_edge_count, remaining_edge_count)
        ):
            remaining_edges = join_lookup(edges, degrees, "node", "left_semi")
            edges = materialize(
                join_lookup(
                    remaining_edges,
                    degrees.toDF("neighbour", "degree"),
                    "neighbour",
                    "left_semi",
                )
            )
            stored_edge_count = remaining_edge_count
        candidates = degrees.filter(degree <= k)
        should_broadcast = candidate_bytes <= _MAX_BROADCAST_ID_BYTES
        degrees = materialize(
            _run_pruning_round(
                edges,
                degrees,
                F.broadcast(candidates) if should_broadcast else candidates,
                k,
            )
        )


def filter_k_core(clean_ratings: DataFrame, k: int = MIN_INTERACTIONS) -> DataFrame:
    """Return the largest subset of the cleaned ratings in which every user and book has at least ``k`` ratings."""
    # Most nodes are sparse from the start. Dropping their ratings first reduces the scan in every later round.
    ratings = materialize(filter_min_interactions(clean_ratings, k, k))
    edges = _symmetrize_edges(_build_edges(ratings))
    degrees = materialize(edges.groupBy("node").agg(F.count("*").alias("degree")))
    pruned_nodes = materialize(
        degrees.join(_prune_to_k_core(edges, degrees, k), "node", "left_anti")
    )
    pruned_users = pruned_nodes.filter(_is_user()).select(
        _strip_node_prefix().alias("user_id")
    )
    pruned_books = pruned_nodes.filter(~_is_user()).select(
        _strip_node_prefix().alias("isbn")
    )
    return join_lookup(
        join_lookup(ratings, pruned_users, "user_id", "left_anti"),
        pruned_books,
        "isbn",
        "left_anti",
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest hash among itself and its neighbours."""

    def build_sort_key(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), col_name).alias("draw"),
            F.col(col_name).alias("leader"),
        )

    min_sort_key = F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(min_sort_key["leader"].alias("leader"))
    )


def _replace_with_leader(df: DataFrame, col_name: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``col_name`` with its leader, if it has one."""
    leader_lookup = leaders.select(
        F.col("node").alias(col_name), F.col("leader").alias("_next")
    )
    return (
        join_lookup(df, leader_lookup, col_name, "left")
        .withColumn(col_name, F.coalesce("_next", col_name))
        .drop("_next")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map edge endpoints to their leaders, dropping self-loops and duplicate edges."""
    relabelled_edges = _replace_with_leader(
        _replace_with_leader(edges, "node", leaders), "neighbour", leaders
    ).filter("node != neighbour")
    endpoint_cols = ("node", "neighbour")
    return relabelled_edges.select(
        F.least(*endpoint_cols).alias("node"),
        F.greatest(*endpoint_cols).alias("neighbour"),
    ).distinct()


def find_component_leaders(edges: DataFrame, step: int = 0) -> DataFrame:
    """Assign the same ``leader`` to every ``node`` in a connected component, given (``node``, ``neighbour``) edges.

    Randomized contraction shrinks any graph, even a long path, by a constant factor per step
    (Boegeholz, Brand and Todor, 2020), so the recursion depth is logarithmic.
    """
    leaders = materialize(_choose_leaders(edges, seed=step // _STEPS_PER_DRAW))
    contracted_edges = materialize(_contract_edges(edges, leaders))
    if contracted_edges.isEmpty():
        return leaders
    return materialize(
        _replace_with_leader(
            leaders, "leader", find_component_leaders(contracted_edges, step + 1)
        )
    )


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return each user and book with its connected component's label (the smallest user ID) and size.

    Factor model scores are not comparable across components, because no rating connects them.
    """
    node_leaders = find_component_leaders(materialize(_build_edges(ratings)))
    components = node_leaders.groupBy("leader").agg(
        F.min(F.when(_is_user(), _strip_node_prefix())).alias("component"),
        F.count_if(_is_user()).alias("component_users"),
        F.count_if(~_is_user()).alias("component_books"),
    )
    return join_lookup(node_leaders, components, "leader").select(
        F.when(_is_user(), "user").otherwise("item").alias("side"),
        _strip_node_prefix().alias("id"),
        "component",
        "component_users",
        "component_books",
    )
