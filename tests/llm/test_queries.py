"""Test the built-in queries against their DuckDB SQL equivalents."""

import duckdb
import pytest

from tests.support import assert_same_rows, rows, to_tuples
from tickwarden.llm import queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
    ],
    ids=["exact copies", "repeated lines", "archives"],
)
def test_query_matches_duckdb_before_and_after_shuffle_output_loss(
    spark, data_root, query, statement
):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = conn.sql(statement).to_arrow_table()
    actual_df = query(spark, str(data_dir))
    assert actual_df.columns == expected.column_names
    assert_same_rows(rows(actual_df), to_tuples(expected))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(rows(actual_df), to_tuples(expected))
