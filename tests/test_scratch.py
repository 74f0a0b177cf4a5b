"""Tests for checkpointing intermediate results to the cluster's shared scratch directory."""

from types import SimpleNamespace

import pytest

from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, settings
from tickwarden.plans.scratch import new_scratch_path, checkpoint
from tickwarden.queries.catalog import QUERIES


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    stub_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"},
        sparkContext=spark.sparkContext,
    )
    first, second = (new_scratch_path(stub_spark, "store") for _ in range(2))
    assert first != second and first.startswith("hdfs://cluster/shared/store-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "store")


def test_checkpointed_rows_are_computed_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    checkpointed_df = checkpoint(spark.range(100).mapInArrow(count_rows, "id long"))
    assert (checkpointed_df.count(), checkpointed_df.count(), rows_computed.value) == (
        100,
        100,
        100,
    )


@pytest.mark.parametrize("name", ["regate_history", "divergence_episodes"])
def test_chunked_keys_return_same_rows_after_shuffle_output_loss(
    spark, awkward_dir, name
):
    with settings(spark, CLUSTER_LIKE_CONF):
        result_df = QUERIES[name](spark, str(awkward_dir))
        expected = result_df.collect()
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(result_df.collect(), expected)
