"""Validate row-to-run lineage against a brute-force scan of all runs for each row."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, make_df, rows, settings
from tickwarden import schemas
from tickwarden.operators.tracing import attach_run_id


def from_epoch_micros(micros):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


@pytest.mark.parametrize("changes", [{}, CLUSTER_LIKE_CONF], ids=["whole", "in pieces"])
def test_attaches_latest_started_run_with_nested_tied_and_inverted_intervals(
    spark, changes
):
    rng = random.Random(0)
    starts = [rng.randrange(-250, 250) for _ in range(90)]
    runs = [
        (start, i, start + rng.choice([-2, 0, 1, 3, 8, 70]))
        for i, start in enumerate(starts)
    ]
    run_log = [
        dict(
            id=i,
            list_id=i % 2,
            run_start=from_epoch_micros(start),
            run_end=from_epoch_micros(end),
        )
        for start, i, end in runs
    ]
    tick_keys = [(list_id, ts) for list_id in range(3) for ts in range(-300, 300)]
    expected = [
        (list_id, from_epoch_micros(ts), max(matching_runs)[1])
        for list_id, ts in tick_keys
        if (
            matching_runs := [
                run for run in runs if run[1] % 2 == list_id and run[0] <= ts <= run[2]
            ]
        )
    ]
    schema = schemas.columns(list_id=schemas.LONG, observed_at=schemas.TIMESTAMP)
    ticks_df = make_df(
        spark,
        schema,
        [
            dict(list_id=list_id, observed_at=from_epoch_micros(ts))
            for list_id, ts in tick_keys
        ],
    )
    with settings(spark, changes):
        assert_same_rows(
            rows(attach_run_id(ticks_df, make_df(spark, schemas.RUN_LOG, run_log))),
            expected,
        )
