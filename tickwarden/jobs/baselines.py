"""Maintain the quality gate's baseline prices in a table to avoid full price history scans."""

from pyspark.sql import DataFrame

from tickwarden.operators.feeds import latest_prices
from tickwarden.schemas import TIMESTAMP, PRICE, STRING, columns
from tickwarden.sources.store import Store
from tickwarden.sources.table import LOADS_PER_COMPACTION, Step, TableSpec

BASELINES = TableSpec(
    "baselines",
    columns(symbol=STRING, price=PRICE, observed_at=TIMESTAMP),
    upsert_key=("symbol",),
)
_PRIMARY_VERSION_KEY = "primary version"


def get_current_baselines(store: Store, ticks: DataFrame | None = None) -> DataFrame:
    """Return the latest primary price per symbol, possibly limited to the symbols in ``ticks``."""
    update_baselines(store)
    table = store.table(BASELINES)
    if ticks is None or table.load_count < 2:
        return table.read()
    return table.read_matching(ticks.select("symbol").distinct())


def update_baselines(store: Store) -> None:
    """Incrementally update the baselines, writing only symbols that have new ticks.

    Progress is tracked by price table version, so it does not matter which job wrote the ticks.
    """
    table = store.table(BASELINES)
    prices = store.primary
    last_version = table.last_step(_PRIMARY_VERSION_KEY)
    idempotency_key = Step(_PRIMARY_VERSION_KEY, prices.version)
    if last_version == idempotency_key.number:
        return
    if (new_ticks := prices.read_added(last_version)) is None:
        table.replace(latest_prices(prices.read()), idempotency_key)
        return
    existing = table.read_matching(new_ticks.select("symbol").distinct())
    table.append(
        latest_prices(existing.unionByName(new_ticks.select(*existing.columns))),
        idempotency_key,
    )
    table.compact(LOADS_PER_COMPACTION)
