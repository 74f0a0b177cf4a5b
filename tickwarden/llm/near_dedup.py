"""Near-duplicate detection using MinHash LSH with tensored banding.

Documents that share a bucket in any table are candidates. A bucket may hold a third of the corpus,
so its pairs are never enumerated. Instead, each candidate pair is resolved in one of three stages.

1. Compare each document with the leaders (smallest ids) of some of its buckets. This resolves all
   buckets of size two and merges most true duplicates, which then count once in every bucket.
2. In buckets that still span several components, prune documents with too few shingles occurring
   in other components. This removes documents that merely share a passage.
3. Compare the remaining documents block by block with every document they could still match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.components import connected_components
from tickwarden.llm.confirm import verify_candidates
from tickwarden.llm.minhash import (
    Banding,
    Similarity,
    compute_signatures,
    explode_lsh_keys,
)
from tickwarden.llm.rows import quoted_columns, coalesce_text
from tickwarden.llm.tasks import Batches, map_batches, rechunk_batches
from tickwarden.plans.joins import size_aware_join
from tickwarden.plans.scratch import checkpoint

DEFAULT_SIMILARITY = Similarity()
_MEMBER_COLUMNS = ["doc_id", "n_shingles"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    banding: Banding | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A component's id is its smallest ``doc_id``, and that document is kept. Every match is verified
    on the full shingle sets of both texts; false negatives occur only at the banding's miss rate.

    Rows with a null text, no words or a null ``doc_id`` never match and are kept. Rows that share
    an id are treated as one document, which can match through any of its texts. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long"), coalesce_text())
    signatures = checkpoint(
        compute_signatures(
            texts, similarity, banding or Banding.for_similarity(similarity)
        )
    )
    eligible = signatures.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    representatives, duplicate_edges = _deduplicate_shingle_sets(eligible)

    half_keys = representatives.select(
        *_MEMBER_COLUMNS, F.posexplode("halves").alias("collection", "half")
    )
    shared_half_keys = checkpoint(
        half_keys.groupBy("half").count().where("count > 1").select("half")
    )
    candidates = _collect_shared_halves(half_keys, shared_half_keys)
    # Three later steps need the candidate texts, so checkpoint them to scan the corpus only once.
    texts = checkpoint(
        size_aware_join(texts, candidates.select("doc_id"), "doc_id", "left_semi")
    )
    components = connected_components(
        verify_candidates(_pair_with_bucket_leaders(candidates), texts, similarity)
    )
    edges = duplicate_edges.union(components)
    remaining = _find_remaining_candidates(
        _with_component(candidates, components), texts, similarity
    )
    if remaining is not None:
        edges = edges.union(verify_candidates(remaining, texts, similarity))

    labelled = _with_component(
        signatures.select(*_MEMBER_COLUMNS), connected_components(edges)
    )
    is_kept = F.col("component").eqNullSafe(F.col("doc_id"))
    return labelled.select(
        *_MEMBER_COLUMNS,
        F.col("component").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns."""
    duplicate_ids = checkpoint(
        find_near_duplicates(docs, similarity).where(~F.col("kept")).select("doc_id")
    )
    return size_aware_join(docs, duplicate_ids, "doc_id", "left_anti").select(
        *quoted_columns(docs)
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per distinct shingle set, and edges to it from its duplicates."""
    fingerprint_counts = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    joined = size_aware_join(
        signatures,
        checkpoint(fingerprint_counts.where("n > 1").drop("n")),
        "fingerprint",
    )
    is_first = F.col("doc_id") == F.col("first")
    representatives = joined.where(F.col("first").isNull()).union(
        joined.where(is_first).distinct()
    )
    return representatives.select(*_MEMBER_COLUMNS, "halves"), joined.where(
        ~is_first
    ).select("doc_id", "first")


def _collect_shared_halves(
    half_keys: DataFrame, shared_half_keys: DataFrame
) -> DataFrame:
    """Collect each document's shared half keys, since only those can form a shared LSH key."""
    matched = size_aware_join(half_keys, shared_half_keys, "half", "left_semi")
    by_document = matched.groupBy(*matched.drop("collection", "half").columns)
    aggregated = by_document.agg(
        F.collect_set(F.struct("collection", "half")).alias("halves")
    )
    return checkpoint(aggregated.where(F.size("halves") > 1))


def _distinct_buckets(
    memberships: DataFrame, member_col: str, wanted: str, *extra_aggs: Column
) -> DataFrame:
    """Return buckets of two or more members that satisfy the SQL predicate ``wanted``.

    Buckets with identical members are deduplicated.
    """
    fingerprint = F.struct(
        F.min(member_col), F.max(member_col), F.bit_xor(F.xxhash64(member_col))
    )
    size = F.count("*").alias("size")
    buckets = memberships.groupBy("key").agg(
        size, fingerprint.alias("membership"), *extra_aggs
    )
    return checkpoint(
        buckets.where("size > 1").where(wanted).dropDuplicates(["size", "membership"])
    )


def _pair_with_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each document with the leaders (smallest ids) of its basic and size-two buckets."""
    memberships = explode_lsh_keys(candidates)
    leader = F.min("doc_id").alias("leader")
    is_basic = F.bool_or("is_basic").alias("is_basic")
    buckets = _distinct_buckets(
        memberships, "doc_id", "is_basic OR size = 2", leader, is_basic
    )
    with_leader = size_aware_join(
        memberships, buckets.select("key", "leader"), "key", "inner"
    )
    # The leader is the only document on the left side, so its shingle count does not matter.
    leader = F.struct(
        F.col("leader").alias("doc_id"), F.lit(0).cast("long").alias("n_shingles")
    )
    pair_rows = F.inline(F.array(leader, F.struct(*_MEMBER_COLUMNS)))
    sides = (
        with_leader.where("leader != doc_id")
        .select(F.col("leader").alias("group"), pair_rows)
        .distinct()
    )
    doc_id = F.col("doc_id")
    return checkpoint(
        sides.withColumns({"component": doc_id, "is_left": doc_id == F.col("group")})
    )


def _find_remaining_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame | None:
    """Return the left and right sides of the remaining comparisons, or None if there are none.

    Overlapping unresolved buckets form a group. The right side holds all of its documents. The left
    side excludes its largest component, to avoid comparing that component with itself.
    """
    half_keys = candidates.select("doc_id", "component", F.inline("halves"))
    docs = _collect_shared_halves(
        half_keys, _find_cross_component_keys(half_keys, "half")
    )
    memberships = checkpoint(explode_lsh_keys(docs).groupBy("key", "component").count())
    unresolved_buckets = _distinct_buckets(
        memberships, "component", "docs > 2", F.sum("count").alias("docs")
    )
    if unresolved_buckets.isEmpty():
        return None
    memberships = checkpoint(
        size_aware_join(
            memberships, unresolved_buckets.select("key"), "key", "left_semi"
        )
    )
    unresolved_components = checkpoint(memberships.select("component").distinct())
    docs = checkpoint(
        size_aware_join(
            docs.drop("halves"), unresolved_components, "component", "left_semi"
        )
    )

    docs = _filter_by_shingle_overlap(docs, texts, similarity)
    memberships = checkpoint(
        size_aware_join(memberships, docs.select("component"), "component", "left_semi")
    )
    if (remaining_keys := _find_cross_component_keys(memberships, "key")).isEmpty():
        return None
    edges = size_aware_join(memberships, remaining_keys, "key", "inner").select(
        "component", "lowest"
    )
    groups = connected_components(edges.distinct()).toDF("component", "group")
    groups = checkpoint(groups.union(groups.select("group", "group")).distinct())
    grouped = size_aware_join(docs, groups, "component", "inner")
    largest_components = (
        grouped.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(F.max_by("component", F.struct("count", "component")).alias("component"))
    )
    left = size_aware_join(
        grouped,
        checkpoint(largest_components.select("component")),
        "component",
        "left_anti",
    )
    sides = [
        left.withColumn("is_left", F.lit(True)),
        grouped.withColumn("is_left", F.lit(False)),
    ]
    return checkpoint(sides[0].unionByName(sides[1]))


def _filter_by_shingle_overlap(
    docs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep documents that share enough shingles with other components to allow a match."""

    def compute_shingle_sets(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            values, offsets = similarity.sets(batch["text"])
            shingles = pa.ListArray.from_arrays(
                offsets.astype("int32"), values.view("int64")
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    doc_texts = size_aware_join(texts, docs, "doc_id", "inner").select(
        "doc_id", "component", "text"
    )
    shingle_sets = checkpoint(
        map_batches(
            doc_texts,
            compute_shingle_sets,
            "doc_id long, component long, shingles array<long>",
        )
    )
    exploded = shingle_sets.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    ).select(*_MEMBER_COLUMNS, "component", F.explode("shingles").alias("shingle"))
    # Shared shingles grow with the corpus, so always use a sort-merge join. Both sides read directly
    # from checkpoints, which lets AQE split partitions skewed by a common passage.
    shared_shingles = exploded.join(
        _find_cross_component_keys(exploded, "shingle").hint("merge"),
        "shingle",
        "left_semi",
    )
    overlap_counts = shared_shingles.groupBy(*_MEMBER_COLUMNS, "component").count()
    return checkpoint(
        overlap_counts.where(
            similarity.holds(F.col("count"), F.col("n_shingles"))
        ).drop("count")
    )


def _find_cross_component_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the keys that occur in more than one component."""
    component_bounds = df.groupBy(key_col).agg(
        F.min("component").alias("lowest"), F.max("component").alias("top")
    )
    return checkpoint(component_bounds.where("lowest != top").drop("top"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = size_aware_join(df, components, "doc_id")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))
