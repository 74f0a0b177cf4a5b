"""Test sharding by rendezvous hashing: balance, stability and contiguous slots."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    AT_SCALE_CONF,
    CONFLICTING_COLUMNS,
    make_docs_df,
    make_docs_with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, rows, settings
from tickwarden.llm.sharding import (
    assign_shards,
    count_shard_moves,
    rendezvous_shard,
    write_shards,
)

NUM_KEYS = 60_000


@pytest.fixture
def records(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(records):
    sizes = dict(
        rows(records.groupBy(rendezvous_shard(F.col("doc_id"), [1, 0, 2, 3])).count())
    )
    assert sizes == pytest.approx(
        {0: NUM_KEYS / 6, 2: NUM_KEYS / 3, 3: NUM_KEYS / 2}, rel=0.03
    )


def test_adding_or_removing_a_shard_moves_only_its_keys(records):
    moves = rows(count_shard_moves(records, [1] * 24, [1] * 25))
    assert {target for _, target, _ in moves} == {24}
    assert sum(count for *_, count in moves) == pytest.approx(NUM_KEYS / 25, rel=0.07)
    assert {
        source for source, *_ in rows(count_shard_moves(records, [1, 2, 1], [1, 0, 1]))
    } == {1}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    keys = [*range(500), *[7] * 250, None, None]
    docs_df = make_docs_with_conflicting_columns(
        spark, [(key, None) for key in keys], "slot"
    )
    sharded_df = assign_shards(docs_df, [1, 1, 2])
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    actual = rows(sharded_df, "shard", "slot", "doc_id", "bucket")
    sizes = Counter(shard for shard, *_ in actual)
    expected_slots = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted(row[:2] for row in actual) == expected_slots and len(actual) == len(
        keys
    )
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", executed_plan(sharded_df)
    )
    with settings(spark, AT_SCALE_CONF):
        repartitioned_df = assign_shards(docs_df.repartition(7), [1, 1, 2])
        assert_same_rows(
            rows(repartitioned_df, "shard", "slot", "doc_id", "bucket"), actual
        )


def test_shards_are_written_in_slot_order(spark, records, tmp_path):
    with settings(spark, AT_SCALE_CONF):
        write_shards(assign_shards(records, [1, 1]), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert rows(assign_shards(make_docs_df(spark, []), [1])) == []
    for weights in ([], [0, 0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError):
            rendezvous_shard(F.col("doc_id"), weights)
