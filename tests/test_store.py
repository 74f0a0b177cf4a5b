"""Tests for stored tables: atomic writes, upserts, pruning and compaction."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import T0, executed_plan, make_df, rows, ticks
from tickwarden import Store
from tickwarden.schemas import DATE, LONG, STRING, columns
from tickwarden.sources.store import PRIMARY_PRICES
from tickwarden.sources.table import Step, TableSpec

NOTES = TableSpec(
    "notes", columns(key=LONG, on=DATE, text=STRING), "on", upsert_key=["key"]
)


def make_notes_df(spark, **texts):
    records = [
        {"key": ord(key), "on": date(2025, 11, 1), "text": text}
        for key, text in texts.items()
    ]
    return make_df(spark, NOTES.schema, records)


def read_texts(table):
    return sorted(row[0] for row in rows(table.read(), "text"))


def test_new_table_is_empty_with_declared_schema(store):
    empty_df = store.primary.read()
    assert empty_df.isEmpty()
    assert empty_df.schema.simpleString() == PRIMARY_PRICES.schema.simpleString()


def test_upsert_replaces_row_without_affecting_earlier_snapshots(spark, store):
    table = store.table(NOTES)
    table.append(make_notes_df(spark, a="old", b="other"))
    snapshot_df = table.read()
    table.append(make_notes_df(spark, a="new"))
    assert read_texts(Store(spark, store.root).table(NOTES)) == ["new", "other"]
    assert sorted(rows(snapshot_df, "text")) == [("old",), ("other",)]


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table(NOTES)
    table.append(make_notes_df(spark, a="kept"))
    null_key_df = make_notes_df(spark, a="lost", b="keyless").replace(
        ord("b"), None, "key"
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException, match="notes.key must not be null"):
            write(null_key_df)
    assert (read_texts(table), table.version) == (["kept"], 1)


def test_repeated_idempotency_key_skips_write_and_returns_original_rows(spark, store):
    table = store.table(NOTES)
    table.append(make_notes_df(spark, a="first"), Step("job", 0))
    assert rows(
        table.append(make_notes_df(spark, b="again"), Step("job", 0)), "text"
    ) == [("first",)]
    table.append(make_notes_df(spark, c="another writer"), Step("other job", 0))
    assert read_texts(table) == ["another writer", "first"]


def test_concurrent_write_fails_instead_of_overwriting_first_commit(
    spark, store, monkeypatch
):
    table = store.table(NOTES)
    concurrent_table = Store(spark, store.root).table(NOTES)
    original_write = table._write

    def write_after_concurrent_commit(*args):
        concurrent_table.append(make_notes_df(spark, a="theirs"))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(make_notes_df(spark, b="ours"))
    assert read_texts(table) == ["theirs"]


def test_reading_by_date_prunes_unrelated_files(spark, store):
    store.primary.append(ticks(spark, (1, 0, 100)))
    store.primary.append(ticks(spark, (2, 24 * 60, 101)))
    today_df = store.primary.read_days([T0.date()])
    assert rows(today_df, "price") == [(100,)] and len(today_df.inputFiles()) == 1
    assert rows(store.primary.read(since=T0.date() + timedelta(days=1)), "price") == [
        (101,)
    ]


def test_compaction_preserves_rows_and_reports_unused_folders(spark, store):
    for text in ("one", "two", "three"):
        store.table(NOTES).append(make_notes_df(spark, a=text, b=text))
    (table,) = store.existing_tables()
    assert (table.compact(), table.compact()) == (3, 0)
    assert (
        read_texts(table) == ["three", "three"] and len(table.read().inputFiles()) == 1
    )
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True] * 3


def test_incremental_read_is_exact_unless_compacted_with_older_rows(spark, store):
    for batch_id in range(3):
        store.primary.append(ticks(spark, (batch_id, batch_id, 100)))
    store.primary.compact()
    store.primary.append(ticks(spark, (3, 3, 100)))
    reopened = Store(spark, store.root).primary
    assert reopened.version == 5 and rows(
        reopened.read_added(3, exact=True), "batch_id"
    ) == [(3,)]
    assert (
        reopened.read_added(2, exact=True) is None
        and reopened.read_added(2).count() == 4
    )


def test_small_upsert_to_large_table_shuffles_and_rewrites_only_changed_rows(
    spark, store
):
    table = store.table(
        TableSpec("states", columns(key=LONG, text=STRING), upsert_key=["key"])
    )
    table.replace(
        spark.range(50_000).selectExpr("id AS key", "md5(string(id)) AS text")
    )
    base_files = set(table.read().inputFiles())
    for text in ("changed", "changed again"):
        table.append(make_notes_df(spark, a=text))
    matching_df = table.read_matching(make_notes_df(spark, a="").select("key"))
    plan = executed_plan(matching_df)
    assert rows(matching_df, "text") == [("changed again",)]
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert table.compact() == 2 and base_files < set(table.read().inputFiles())

    for text in ("and again", "once more"):
        table.append(make_notes_df(spark, a=text))
    assert (table.compact(), table.load_count, table.read().count()) == (3, 2, 50_000)
    assert rows(table.read().where("key = 97"), "text") == [("once more",)]


def test_adopt_requires_empty_table_and_existing_files(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.primary.adopt(tmp_path / "old")
    ticks(spark, (1, 0, 100)).write.parquet(str(tmp_path / "old"))
    store.primary.adopt(tmp_path / "old")
    assert rows(store.primary.read(), "price") == [(100,)]
    with pytest.raises(ValueError, match="written already"):
        store.primary.adopt(tmp_path / "old")
