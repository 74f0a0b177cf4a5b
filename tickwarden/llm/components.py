"""Connected components of a document graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.tasks import Batches, map_batches
from tickwarden.plans.joins import size_aware_join
from tickwarden.plans.scratch import checkpoint

LINKS_PER_TASK = "spark.tickwarden.linksPerTask"
_DEFAULT_LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from a two-column edge list.

    Returns a checkpointed DataFrame of ``doc_id`` and ``component``, the smallest id reachable from
    that document. The smallest id in each component has no row of its own.

    Uses the large-star and small-star operations of Kiveris et al. (2014). They need only each
    node's minimum neighbour, so a high-degree node's edges are never collected in one place. Once
    the edge count is at most ``LINKS_PER_TASK``, a single task finishes the computation.
    """
    max_local_edges = int(
        edges.sparkSession.conf.get(LINKS_PER_TASK, str(_DEFAULT_LINKS_PER_TASK))
    )
    id_cols = edges.columns
    edges = edges.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    edges = checkpoint(edges.where("high != low"))
    while edges.count() > max_local_edges:
        if _is_star_forest(edges):
            return edges.toDF("doc_id", "component")
        edges = _small_star(_large_star(edges))
    return checkpoint(
        map_batches(edges.coalesce(1), _label_components, "doc_id long, component long")
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root ids of an in-memory graph and the smallest id in each one's component."""
    ids, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids != ids[parent]
    return ids[is_non_root], ids[parent][is_non_root]


def _label_components(batches: Batches) -> Batches:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        ids, components = local_connected_components(
            edges["high"].to_numpy(), edges["low"].to_numpy()
        )
        yield pa.record_batch({"doc_id": ids, "component": components})


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = size_aware_join(edges, _min_neighbours(edges, "low"), "low")
    return checkpoint(
        joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = size_aware_join(edges, _min_neighbours(edges, "high"), "high")
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return checkpoint(
        joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return checkpoint(
        edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("smallest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    is_inner = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )
