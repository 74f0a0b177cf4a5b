"""Shared column expressions, so that all operators handle document tables consistently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coalesce_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit("")).alias(column)


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64(coalesce_text()).alias("variant"))


def unique_column_name(df: DataFrame, wanted: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while wanted in existing_names:
        wanted = f"_{wanted}"
    return wanted


def quoted_columns(df: DataFrame, *, without: tuple[str, ...] = ()) -> list[Column]:
    """Return the columns not in ``without``, quoted so that names may contain dots or backticks."""
    names = (name for name in df.columns if name.lower() not in without)
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in names]
