"""Helpers for running this package's Arrow functions in Spark tasks on size-bounded batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.plans.scratch import new_scratch_path
from tickwarden.sources.files import HadoopDirectory

type Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = weakref.WeakSet()


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on the executors."""
    _prepare_session(df.sparkSession)

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks, so avoid retaining peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that returns one value per text. The texts must not be null."""
    _prepare_session(spark)

    def run(texts: pa.Array) -> pa.Array:
        batches = rechunk_batches([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([func(batch["text"]) for batch in batches]))

    return F.arrow_udf(run, return_type)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of about ``size`` bytes of ``column``, or one oversized row."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64
            )
            num_slices = -(-end_offsets[-1] // size)
            bounds = np.searchsorted(
                end_offsets,
                np.arange(num_slices + 1) * end_offsets[-1] // num_slices,
                side="right",
            )
            for start, stop in pairwise(np.unique(bounds).tolist()):
                yield batch.slice(start, stop - start)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and default to small Arrow batches, as the JVM and Python both hold copies."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 8 * SLICE_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package's source to the executors, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
    scratch_dir = HadoopDirectory(spark, new_scratch_path(spark, "library"))
    archive_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    scratch_dir.create(archive_name, zip_buffer.getvalue())
    sc.addPyFile(f"{scratch_dir.qualified_path}/{archive_name}")
    _contexts_with_package.add(sc)
