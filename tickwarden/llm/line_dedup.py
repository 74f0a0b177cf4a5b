"""Remove boilerplate lines repeated across documents, such as menus, notices and licence lines.

Two Bloom filters select candidate lines whose hash may occur more than once. Only candidates are
shuffled with their text, to compute exact document counts and find each line's first occurrence.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.bloom import find_duplicate_candidates
from tickwarden.llm.rows import (
    quoted_columns,
    row_key,
    coalesce_text,
    unique_column_name,
)
from tickwarden.plans.joins import size_aware_join
from tickwarden.plans.scratch import checkpoint

WHITE_SPACE = " \t\n\v\f\r"


def normalize_line(line: Column) -> Column:
    """Build a line's deduplication key by trimming ASCII whitespace and lowercasing A to Z."""
    return F.translate(_strip_whitespace(line), ascii_uppercase, ascii_lowercase)


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Rewrite ``text`` without its repeated lines, and add ``n_lines`` (before) and ``n_dropped``.

    A line goes if its key has at least ``min_chars`` characters and occurs in ``min_documents``
    documents or more. With ``keep_first``, its first occurrence in the smallest ``doc_id`` stays.

    A null or empty text is one empty line and comes back empty. Repeated rows count as one document
    and are all rewritten alike; a null ``doc_id`` is the smallest. Other columns are carried along,
    those with the added names are replaced, and an empty table stays empty.
    """
    if min_documents < 2:
        raise ValueError(
            "a line must occur in at least two documents to count as repeated"
        )
    candidates = checkpoint(_find_candidate_lines(docs, min_chars))
    occurrence = F.struct("doc", "number")
    repeated = candidates.groupBy("key").agg(
        F.count_distinct("doc").alias("documents"), F.min(occurrence).alias("first")
    )
    repeated = checkpoint(repeated.where(F.col("documents") >= min_documents))
    lines_to_drop = size_aware_join(
        candidates, repeated, "key", "inner", F.octet_length("key")
    )
    if keep_first:
        lines_to_drop = lines_to_drop.where(occurrence != F.col("first"))

    base_docs = docs.select(*quoted_columns(docs, without=("n_lines", "n_dropped")))
    join_key, numbers_col, lines_col = (
        unique_column_name(docs, name) for name in ("doc", "numbers", "lines")
    )
    marked = _with_line_numbers(
        base_docs, lines_to_drop, join_key, numbers_col, "left"
    ).withColumn(lines_col, _split_lines())
    cleaned_text = F.array_join(
        _remove_lines_at(F.col(lines_col), F.col(numbers_col)), "\n"
    )
    return marked.withColumns(
        {
            "text": F.when(F.col(numbers_col).isNull(), coalesce_text()).otherwise(
                cleaned_text
            ),
            "n_lines": F.size(lines_col).cast("long"),
            "n_dropped": F.zeroifnull(F.array_size(numbers_col)).cast("long"),
        }
    ).drop(join_key, numbers_col, lines_col)


def _find_candidate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc``, ``number`` and ``key`` for each line flagged by the Bloom filters."""
    texts = docs.select("doc_id", "text")
    lines = texts.select(
        row_key().alias("doc"), F.posexplode(_split_lines()).alias("number", "line")
    )
    lines = lines.withColumn("line", _strip_whitespace(F.col("line")))
    # Unicode lowercasing and byte length are faster than building the key, with no false negatives.
    hashes = lines.where(F.octet_length("line") >= min_chars).select(
        "doc", "number", F.xxhash64(F.lower("line")).alias("hash")
    )
    candidate_docs = _with_line_numbers(
        texts, find_duplicate_candidates(checkpoint(hashes)), "doc", "numbers", "inner"
    )
    return (
        candidate_docs.withColumn("lines", _split_lines())
        .select("doc", "lines", F.explode("numbers").alias("number"))
        .select("doc", "number", normalize_line(F.get("lines", "number")).alias("key"))
        .where(F.length("key") >= min_chars)
    )


def _with_line_numbers(
    docs: DataFrame, lines: DataFrame, join_key: str, numbers_col: str, how: str
) -> DataFrame:
    """Join each document to a sorted array of its line numbers from ``lines``."""
    numbers_by_doc = lines.groupBy(F.col("doc").alias(join_key)).agg(
        F.sort_array(F.collect_set("number")).alias(numbers_col)
    )
    return size_aware_join(
        docs.withColumn(join_key, row_key()),
        checkpoint(numbers_by_doc),
        join_key,
        how,
        4 * F.size(numbers_col),
    )


def _remove_lines_at(lines: Column, indices: Column) -> Column:
    """Remove the lines at the sorted ``indices`` by concatenating the slices between them."""
    lower_bounds = F.array_prepend(indices, -1)
    upper_bounds = F.array_append(indices, F.size(lines))
    return F.flatten(
        F.zip_with(
            lower_bounds, upper_bounds, lambda a, b: F.slice(lines, a + 2, b - a - 1)
        )
    )


def _split_lines() -> Column:
    return F.split(coalesce_text(), "\n")


def _strip_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))
