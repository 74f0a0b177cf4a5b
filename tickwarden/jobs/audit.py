"""Audit the stored tables against the data quality rules, without modifying them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.plans.joins import lookup_join
from tickwarden.schemas import (
    BAR_KEY,
    LONG,
    MAX_LABEL_LENGTH,
    PRIMARY,
    RUNNING,
    SECONDARY,
    STRING,
    TICK_KEY,
    columns,
)
from tickwarden.sources.store import Store
from tickwarden.sources.table import Table, TableSpec

# Rows inserted by this library have no id, so each violation also records the row's key as JSON.
VIOLATIONS = TableSpec(
    "audit_violations", columns(table_name=STRING, rule=STRING, id=LONG, row_key=STRING)
)


def audit_store(store: Store, watchlist: DataFrame) -> DataFrame:
    """Run all checks and overwrite ``audit_violations`` with one row per violation.

    Returns the ``checked`` and ``failed`` row counts and the lowest failing id (``first_id``) for
    each table and rule. A comparison with null is not a violation, except in the ``justified``
    rule, where a rejected price must be provably invalid.
    """
    checks = [
        _check_prices(store.primary, PRIMARY, watchlist),
        _check_prices(store.secondary, SECONDARY, watchlist),
        _check_rejects(store.rejects),
        _check_runs(store.run_log),
        _check_bars(store.summary),
    ]
    rules, violations = (reduce(DataFrame.unionByName, dfs) for dfs in zip(*checks))
    failure_counts = (
        store.table(VIOLATIONS)
        .replace(violations)
        .groupBy("table_name", "rule")
        .agg(F.count("*").alias("failed"), F.min("id").alias("first_id"))
    )
    return rules.join(failure_counts, ["table_name", "rule"], "left").fillna(
        0, "failed"
    )


def _check_prices(
    table: Table, feed: str, watchlist: DataFrame
) -> tuple[DataFrame, DataFrame]:
    watched_symbols = watchlist.select("symbol", F.lit(True).alias("is_watched"))
    return _evaluate_rules(
        table,
        lookup_join(
            _flag_duplicate_keys(table.read(), TICK_KEY), watched_symbols, "symbol"
        ),
        TICK_KEY,
        positive_price=F.col("price") <= 0,
        unique_key=F.col("is_repeated"),
        text_length=F.greatest(F.length("symbol"), F.length("source"))
        > MAX_LABEL_LENGTH,
        watched=F.col("is_watched").isNull(),
        own_source=~F.col("source").eqNullSafe(feed),
        time_order=F.col("created_at") < F.col("observed_at"),
    )


def _check_rejects(table: Table) -> tuple[DataFrame, DataFrame]:
    price = F.col("price")
    is_invalid = (price <= 0) | ~price.between(
        F.col("expected_range_min"), F.col("expected_range_max")
    )
    return _evaluate_rules(
        table, table.read(), TICK_KEY, justified=~is_invalid.eqNullSafe(True)
    )


def _check_runs(table: Table) -> tuple[DataFrame, DataFrame]:
    return _evaluate_rules(
        table,
        table.read(),
        ["id", "poll_id"],
        closed=F.col("run_end").isNull() | (F.col("status") == RUNNING),
        time_order=F.col("run_end") < F.col("run_start"),
        counts=F.col("records_inserted") > F.col("records_processed"),
    )


def _check_bars(table: Table) -> tuple[DataFrame, DataFrame]:
    price_cols = ("open_price", "close_price", "avg_price")
    return _evaluate_rules(
        table,
        _flag_duplicate_keys(table.read(), BAR_KEY),
        BAR_KEY,
        positive_price=F.col("low_price") <= 0,
        unique_key=F.col("is_repeated"),
        price_order=(F.least(*price_cols) < F.col("low_price"))
        | (F.greatest(*price_cols) > F.col("high_price")),
    )


def _evaluate_rules(
    table: Table, df: DataFrame, key_cols: list[str], **failure_conditions: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the checked row count per rule, and one violation per failing row and rule."""
    table_name = F.lit(table.spec.name).alias("table_name")
    count_df = table.read().agg(F.count("*").alias("checked"))
    failed_rules = F.array(
        *(F.when(condition, rule) for rule, condition in failure_conditions.items())
    )
    violations = df.select("*", F.explode(failed_rules).alias("rule")).where(
        "rule IS NOT NULL"
    )
    return (
        count_df.select(
            table_name,
            F.explode(F.lit(list(failure_conditions))).alias("rule"),
            "checked",
        ),
        violations.select(
            table_name, "rule", "id", F.to_json(F.struct(*key_cols)).alias("row_key")
        ),
    )


def _flag_duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    duplicate_flags = df.groupBy(*key_cols).agg((F.count("*") > 1).alias("is_repeated"))
    return lookup_join(df, duplicate_flags.where("is_repeated"), key_cols)
