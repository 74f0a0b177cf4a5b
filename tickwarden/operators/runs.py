"""Update the run log from run events and compute collector health metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.clock import Clock
from tickwarden.functions.decimals import percent
from tickwarden.functions.times import (
    MICROS_PER_SECOND,
    to_local_date,
    truncate_to_hour,
    micros_between,
)
from tickwarden.operators.feeds import POLL_SECONDS
from tickwarden.operators.periods import REPORT_HOURS, filter_last_hours
from tickwarden.plans.series import Series
from tickwarden.schemas import FAILED, RUN_RESULT, RUNNING, SUCCESS

START, FINISH = "start", "finish"

# Prefixes of logged timeouts and HTTP errors, as (error code, human-readable message).
_TIMEOUT_PREFIXES = ("API_TIMEOUT", "API timeout")
_HTTP_PREFIXES = ("HTTP_", "HTTP error")
# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def deduplicate_run_events(events: DataFrame) -> DataFrame:
    """Keep only the earliest start event and the latest finish event of each run."""
    sort_key = F.struct("event_at", "event_id")
    event = F.struct(*events.columns)
    selected_event = F.when(
        F.col("kind") == START, F.min_by(event, sort_key)
    ).otherwise(F.max_by(event, sort_key))
    lifecycle_events = events.where(F.col("kind").isin(START, FINISH))
    return (
        lifecycle_events.groupBy("run_id", "kind")
        .agg(selected_event.alias("event"))
        .select("event.*")
    )


def changed_runs(run_log: DataFrame, deduplicated_events: DataFrame) -> DataFrame:
    """Return the run log rows to upsert for the events from :func:`deduplicate_run_events`.

    A start event creates a run if it is not logged yet. A finish event overwrites the run's result,
    including with nulls, even if the run already finished. Unmatched finish events are dropped.
    """

    def select_events(kind: str, *fields: Column | str) -> DataFrame:
        matching_events = deduplicated_events.where(F.col("kind") == kind)
        return matching_events.select(
            F.col("run_id").alias("id"), F.struct(*fields).alias(kind)
        )

    start_events = select_events(
        START,
        "list_id",
        F.col("event_at").alias("run_start"),
        F.lit(0).alias("records_processed"),
        F.lit(0).alias("records_inserted"),
        F.lit(RUNNING).alias("status"),
    )
    finish_events = select_events(
        FINISH, F.col("event_at").alias("run_end"), *RUN_RESULT.names
    )
    existing_runs = run_log.join(finish_events, "id")
    new_runs = start_events.select("id", f"{START}.*").join(run_log, "id", "left_anti")
    runs = existing_runs.unionByName(
        new_runs.join(finish_events, "id", "left"), allowMissingColumns=True
    )
    finish = F.col(FINISH)
    column_updates = {
        name: F.when(finish.isNotNull(), finish[name]).otherwise(F.col(name))
        for name in ("run_end", *RUN_RESULT.names)
    }
    return runs.withColumns(column_updates).drop(FINISH)


def events_to_spans(events: DataFrame) -> DataFrame:
    """Convert each start or finish event to a span with only its start or finish time set."""
    return events.where(F.col("kind").isin(START, FINISH)).select(
        "run_id",
        F.when(F.col("kind") == START, F.col("event_at")).alias("started_at"),
        F.when(F.col("kind") == FINISH, F.col("event_at")).alias("finished_at"),
    )


def compute_run_states(
    spans: DataFrame, schedule_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Merge each run's spans and classify it as on time, overrun, unfinished or missing a start."""
    is_overrun = (
        micros_between("started_at", "finished_at")
        > schedule_seconds * MICROS_PER_SECOND
    )
    return (
        spans.groupBy("run_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("finished_at").alias("finished_at"),
        )
        .withColumn(
            "run_state",
            F.when(F.col("started_at").isNull(), "no_start")
            .when(F.col("finished_at").isNull(), "unfinished")
            .when(is_overrun, "overrun")
            .otherwise("on_time"),
        )
    )


def audit_runs(run_log: DataFrame, prices: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the logged and actual row counts for each poll in the run log."""

    def count_rows_per_poll(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy(F.col("batch_id").alias("poll_id")).agg(
            F.count("*").alias(output_column)
        )

    logged_counts = run_log.groupBy(F.col("id").alias("poll_id")).agg(
        F.count("*").alias("log_rows"),
        F.min("status").alias("status"),
        F.sum("records_inserted").alias("logged_inserted"),
        F.sum("records_rejected").alias("logged_rejected"),
    )
    return (
        logged_counts.join(count_rows_per_poll(prices, "tick_rows"), "poll_id", "left")
        .join(count_rows_per_poll(rejects, "reject_rows"), "poll_id", "left")
        .fillna(0, ["tick_rows", "reject_rows"])
    )


def run_health(
    run_log: DataFrame, clock: Clock, hours: int = REPORT_HOURS
) -> DataFrame:
    """Count the runs started in the last ``hours``, grouped by status."""
    recent_runs = filter_last_hours(run_log, "run_start", clock, hours)
    return recent_runs.groupBy("status").agg(F.count("*").alias("runs"))


def find_run_outages(run_log: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed runs for each collector, ignoring unfinished runs."""
    finished_runs = run_log.where(F.col("status").isin(SUCCESS, FAILED)).select(
        "list_id", "run_start", "id", "status", "error_message"
    )
    run = F.struct("run_start", "id")
    # Gaps and islands: failed runs that share the same next successful run form one outage.
    return (
        Series.of(finished_runs, "list_id", "run_start", "id")
        .with_next("recovery", F.when(F.col("status") == SUCCESS, run))
        .to_frame()
        .where(F.col("status") == FAILED)
        .groupBy("list_id", "recovery")
        .agg(
            F.min(F.struct("run_start", "id", "error_message")).alias("first"),
            F.max("run_start").alias("last_failed_at"),
            F.count("*").alias("failed_runs"),
        )
        .select(
            "list_id",
            F.col("first.id").alias("first_run_id"),
            F.col("first.run_start").alias("started_at"),
            "last_failed_at",
            "failed_runs",
            F.col("first.error_message").alias("first_error"),
            F.col("recovery.run_start").alias("recovered_at"),
        )
    )


def build_run_scorecard(run_log: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute success rate, error counts, throughput and mean latency per collector and day."""
    status = F.col("status")

    def count_failures(prefixes: tuple[str, str]) -> Column:
        matches_code, matches_message = map(F.col("error_message").startswith, prefixes)
        return F.count_if((status == FAILED) & (matches_code | matches_message))

    run_count = F.count("*")
    success_count = F.count_if(status == SUCCESS)
    failure_count = F.count_if(status == FAILED)
    timeout_count = count_failures(_TIMEOUT_PREFIXES)
    http_error_count = count_failures(_HTTP_PREFIXES)
    return run_log.groupBy(
        "list_id", to_local_date("run_start", timezone).alias("run_date")
    ).agg(
        run_count.alias("runs"),
        success_count.alias("succeeded"),
        failure_count.alias("failed"),
        F.count_if(status == RUNNING).alias("running"),
        percent(success_count, run_count).alias("success_pct"),
        timeout_count.alias("timeouts"),
        http_error_count.alias("http_errors"),
        (failure_count - timeout_count - http_error_count).alias("other_errors"),
        F.sum(F.zeroifnull("records_processed")).alias("records_processed"),
        F.sum(F.zeroifnull("records_inserted")).alias("records_inserted"),
        F.avg(F.when(status == SUCCESS, F.col("api_latency_ms"))).alias(
            "avg_latency_ms"
        ),
    )


def approx_latency_percentiles(run_log: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Estimate the hourly median and tail latency of successful runs using mergeable sketches."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    latency = F.col("api_latency_ms")
    percentiles = F.percentile_approx(
        latency, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        run_log.where((F.col("status") == SUCCESS) & latency.isNotNull())
        .groupBy(truncate_to_hour("run_start", timezone).alias("hour_start"))
        .agg(
            F.count("*").alias("runs"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(latency).alias("max_ms"),
        )
    )
