"""The store: a root directory containing the price, reject, run log and summary tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickwarden import schemas
from tickwarden.clock import Clock, wall_time
from tickwarden.schemas import INT, LONG, STRING, columns
from tickwarden.sources.files import HadoopDirectory
from tickwarden.sources.table import Table, TableSpec

_ZONE_FILE = "_reporting_zone"


class ReportingZoneConflictError(ValueError):
    """The requested reporting time zone differs from the one used for the store's bars."""


def _build_tick_table_spec(
    name: str, schema: StructType, *extra_required_columns: str
) -> TableSpec:
    """Build a tick table spec. Adopted ticks keep their ``id``; new ones carry a batch or poll ID."""
    return TableSpec(
        name,
        columns(*schema, batch_id=LONG, pos=INT),
        dated_by="observed_at",
        required=("symbol", "price", *extra_required_columns),
        sorted_by=schemas.TICK_KEY,
    )


PRIMARY_PRICES = _build_tick_table_spec("primary_prices", schemas.PRICES)
SECONDARY_PRICES = _build_tick_table_spec("secondary_prices", schemas.PRICES)
REJECTS = _build_tick_table_spec("quality_rejects", schemas.REJECTS, "reject_reason")
# Only ingest job runs have a poll_id. Including it in the upsert key prevents collisions with
# other collectors' runs that have the same id.
RUN_LOG = TableSpec(
    "etl_logs",
    columns(
        *schemas.RUN_LOG,
        records_skipped=INT,
        records_rejected=INT,
        symbols_missing=LONG,
        poll_id=LONG,
    ),
    dated_by="run_start",
    upsert_key=("id", "poll_id"),
)
DAILY_SUMMARY = TableSpec(
    "daily_summary",
    columns(*schemas.DAILY_SUMMARY, written_by=STRING),
    dated_by="trade_date",
    upsert_key=schemas.BAR_KEY,
    required=schemas.BAR_COLUMNS,
)
CORE_TABLES = (PRIMARY_PRICES, SECONDARY_PRICES, REJECTS, RUN_LOG, DAILY_SUMMARY)


class Store:
    """A set of tables under one root directory, on any file system accessible to all executors.

    Jobs call ``now`` for the timestamps they write, such as a tick's ``created_at``.
    """

    def __init__(
        self, spark: SparkSession, root: str, now: Callable[[], datetime] = wall_time
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.now = now
        self._tables: dict[str, Table] = {}

    @property
    def zone(self) -> str:
        """The reporting time zone of the daily summary, or UTC if none has been persisted."""
        root_dir = HadoopDirectory(self.spark, self.root)
        return root_dir.read(_ZONE_FILE) if root_dir.exists(_ZONE_FILE) else "UTC"

    def settle_zone(self, wanted: str | None = None) -> str:
        """Return the reporting time zone. The first call on a store sets it permanently."""
        root_dir = HadoopDirectory(self.spark, self.root)
        if not root_dir.exists(_ZONE_FILE):
            root_dir.create(_ZONE_FILE, Clock(self.now(), wanted or "UTC").zone)
        zone = root_dir.read(_ZONE_FILE)
        if wanted not in (None, zone):
            raise ReportingZoneConflictError(
                f"this store keeps its daily bars in {zone}, not in {wanted}"
            )
        return zone

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``. Jobs define the specs of tables only they maintain."""
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(
                self.spark, f"{self.root}/{spec.name}", spec, self.now
            )
        return self._tables[spec.name]

    def core_table(self, name: str) -> Table:
        """Look up one of the ``CORE_TABLES`` by name."""
        return self.table({spec.name: spec for spec in CORE_TABLES}[name])

    def existing_tables(self) -> list[Table]:
        """List every table that has been created or written, regardless of which job defines it."""
        paths = (
            f"{self.root}/{name}"
            for name in HadoopDirectory(self.spark, self.root).names("[!_]*")
        )
        return [table for path in paths if (table := Table.open(self.spark, path))]

    def written_tables(self) -> list[Table]:
        """List the tables modified through this instance."""
        return [table for table in self._tables.values() if table.was_written]

    def prices(self, feed: str) -> Table:
        """Return the price table for the ``primary`` or ``secondary`` feed."""
        specs = {schemas.PRIMARY: PRIMARY_PRICES, schemas.SECONDARY: SECONDARY_PRICES}
        return self.table(specs[feed])

    @property
    def primary(self) -> Table:
        return self.table(PRIMARY_PRICES)

    @property
    def secondary(self) -> Table:
        return self.table(SECONDARY_PRICES)

    @property
    def rejects(self) -> Table:
        return self.table(REJECTS)

    @property
    def run_log(self) -> Table:
        return self.table(RUN_LOG)

    @property
    def summary(self) -> Table:
        return self.table(DAILY_SUMMARY)
