"""Text file exports for consumers outside Spark."""

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.sources.files import HadoopDirectory

MANIFEST_FILE = "_manifest.json"


class IncompleteExportError(Exception):
    """The directory's last export did not finish, so it may mix old and new part files."""


def publish_lines(
    lines: DataFrame, path: str, suffix: str, line_sep: str = "\n"
) -> None:
    """Write one sorted text column to UTF-8 files ``part-00000<suffix>``, ..., preserving order.

    File names are deterministic, so republishing overwrites the previous export file by file.
    Stale parts beyond the new last part are truncated. Other files in the directory are untouched.
    ``_manifest.json`` has ``"complete": false`` from before the first part is published until
    after the last.
    """
    directory = HadoopDirectory(lines.sparkSession, path)
    with directory.staging() as staging_dir:

        def write_manifest(**manifest) -> None:
            directory.create(f"{staging_dir}/{MANIFEST_FILE}", json.dumps(manifest))
            directory.publish(f"{staging_dir}/{MANIFEST_FILE}", MANIFEST_FILE)

        lines.write.text(
            f"{directory.path}/{staging_dir}", compression="none", lineSep=line_sep
        )
        staged_files = sorted(
            directory.names(f"{staging_dir}/part-*"),
            key=lambda name: int(name.split("-")[1]),
        )
        for stale_part in directory.names(f"part-[0-9]*{suffix}")[len(staged_files) :]:
            directory.create(f"{staging_dir}/{stale_part}", "")
            staged_files.append(stale_part)
        parts = [f"part-{index:05d}{suffix}" for index in range(len(staged_files))]
        write_manifest(complete=False)
        for staged_file, part in zip(staged_files, parts):
            directory.publish(f"{staging_dir}/{staged_file}", part)
        write_manifest(complete=True, parts=parts)


def list_published_parts(spark: SparkSession, path: str) -> list[str]:
    """List a complete export's part files in order, or raise :class:`IncompleteExportError`."""
    directory = HadoopDirectory(spark, path)
    manifest = (
        json.loads(directory.read(MANIFEST_FILE))
        if directory.exists(MANIFEST_FILE)
        else {}
    )
    if not manifest.get("complete"):
        raise IncompleteExportError(f"the export in {path} did not finish")
    return [f"{directory.path}/{part}" for part in manifest["parts"]]


def read_csv_records(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    """Read each record of a CSV export as a 1-based ``line_no`` and its unparsed ``line``.

    A line preceded by an odd number of quotes continues a quoted field of the same record.
    """
    lines = spark.read.text(list_published_parts(spark, path), lineSep=line_sep).select(
        "value",
        F.col("_metadata.file_name").alias("part"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quote_count = F.regexp_count("value", F.lit('"'))
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    records = (
        lines.withColumn(
            "opens", 1 - (F.sum(quote_count).over(running_window) - quote_count) % 2
        )
        .withColumn("record", F.sum("opens").over(running_window))
        .groupBy("part", "record")
        .agg(F.array_join(sorted_lines, line_sep).alias("line"))
    )
    record_offset = F.sum(F.count("*")).over(Window.orderBy("part")) - F.count("*")
    part_offsets = F.broadcast(
        records.groupBy("part").agg(record_offset.alias("earlier"))
    )
    line_no = (F.col("earlier") + F.col("record")).alias("line_no")
    return records.join(part_offsets, "part").select(line_no, "line")
