"""Row lineage: match stored rows to the run that fetched them, by collector and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.times import MICROS_PER_SECOND
from tickwarden.operators.feeds import POLL_SECONDS
from tickwarden.plans.joins import lookup_join
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.series import Series


def reconcile_run_log(
    run_log: DataFrame, prices: DataFrame, rejects: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return each run with its actual ``stored`` and ``rejected`` row counts.

    ``finding`` reports how the stored count compares with the logged insert count.
    """
    ticks = prices.select(
        "symbol", "observed_at", F.lit(True).alias("is_stored")
    ).unionByName(
        rejects.select("symbol", "observed_at", F.lit(False).alias("is_stored"))
    )
    watchlist_ticks = lookup_join(
        ticks, watchlist.select("symbol", "list_id"), "symbol", "inner"
    )
    actual_counts = (
        attach_run_id(watchlist_ticks.drop("symbol"), run_log)
        .groupBy("id")
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("rejected"),
        )
    )
    stored_count = F.col("stored")
    logged_count = F.col("records_inserted")
    finding = (
        F.when(stored_count == logged_count, "equal")
        .when(stored_count < logged_count, "fewer_stored")
        .when(stored_count > logged_count, "more_stored")
        .otherwise("unknown")
    )
    runs = run_log.select("id", "list_id", "status", "records_inserted").join(
        actual_counts, "id", "left"
    )
    return runs.fillna(0, ["stored", "rejected"]).withColumn("finding", finding)


def attach_run_id(df: DataFrame, run_log: DataFrame) -> DataFrame:
    """Add the ``id`` of the latest-starting run of the same ``list_id`` that covers each row.

    Unmatched rows are dropped. An unfinished run is assumed to last one poll interval. An as-of
    lookup on run starts resolves nearly every row: either the most recently started run covers it,
    or no run does. This avoids a range join between each row and all of its overlapping runs.
    """
    start = F.unix_micros("run_start")
    end = F.coalesce(F.unix_micros("run_end"), start + POLL_SECONDS * MICROS_PER_SECOND)
    runs = run_log.select("list_id", "id", start.alias("at"), end.alias("end"))
    timestamped_rows = df.withColumns(
        {"at": F.unix_micros("observed_at"), "is_row": F.lit(True)}
    )
    timeline = timestamped_rows.unionByName(runs, allowMissingColumns=True)
    event_time = F.col("at")
    covered_rows = checkpoint(
        Series.of(timeline, "list_id", "at", "is_row", "id")
        .with_previous("last", F.when(F.col("is_row").isNull(), F.struct("id", "end")))
        .with_greatest_before(reach=F.col("end"))
        .to_frame()
        .where(F.col("is_row") & (F.col("reach") >= event_time))
        .select(
            *df.columns,
            event_time,
            F.when(F.col("last.end") >= event_time, F.col("last.id")).alias("id")
        )
    )
    resolved = covered_rows.where("id IS NOT NULL")
    unresolved = covered_rows.where("id IS NULL")
    if not unresolved.isEmpty():
        covering_runs = _find_last_covering_run(
            unresolved.select("list_id", "at").distinct(), runs
        )
        resolved = resolved.unionByName(
            lookup_join(
                unresolved.drop("id"), covering_runs, ["list_id", "at"], "inner"
            )
        )
    return resolved.drop("at")


def _find_last_covering_run(timestamps: DataFrame, runs: DataFrame) -> DataFrame:
    """Find the latest covering run for timestamps at which a later-starting run has already ended.

    Only runs that end after their successor can match. Each run is split into aligned buckets of
    1, 2, 4, ... microseconds (dyadic intervals), at most two per level. Each timestamp is then
    equi-joined on its bucket at every level.
    """
    runs_with_next = Series.of(runs, "list_id", "at", "id").with_next(
        "next_end", F.col("end")
    )
    enclosing_runs = checkpoint(
        runs_with_next.to_frame().where("end > next_end AND end >= at")
    )
    max_duration = enclosing_runs.agg(F.max(F.col("end") - F.col("at") + 1)).first()[0]
    level = F.explode(F.sequence(F.lit(0), F.lit(max_duration.bit_length()))).alias(
        "level"
    )

    def to_bucket(timestamp: Column) -> Column:
        return F.call_function("shiftright", timestamp, F.col("level"))

    start_bucket = -to_bucket(-F.col("at"))
    stop_bucket = to_bucket(F.col("end") + 1)
    boundary_buckets = F.array(
        F.when(start_bucket % 2 != 0, start_bucket),
        F.when(stop_bucket % 2 != 0, stop_bucket - 1),
    )
    run_buckets = (
        enclosing_runs.select("*", level)
        .where(start_bucket < stop_bucket)
        .withColumn("cell", F.explode(F.array_compact(boundary_buckets)))
        .groupBy("list_id", "level", "cell")
        .agg(F.max(F.struct("at", "id")).alias("run"))
    )
    timestamp_buckets = timestamps.select("*", level).withColumn(
        "cell", to_bucket(F.col("at"))
    )
    matches = lookup_join(
        timestamp_buckets, run_buckets, ["list_id", "level", "cell"], "inner"
    )
    return matches.groupBy("list_id", "at").agg(F.max("run")["id"].alias("id"))
