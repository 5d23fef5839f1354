"""Scratch warehouses for queries that run pipeline jobs."""

from closebook.sources.landing import Landing
from closebook.storage import filesystem
from closebook.storage.dated_table import choose_partition_grain
from closebook.storage.warehouse import Warehouse


def create_empty_warehouse(landing: Landing, table_name: str) -> Warehouse:
    """Create an empty warehouse with a partition grain based on the size of a landing table."""
    size_bytes = filesystem.get_size_bytes(landing.spark, landing.path(table_name))
    return Warehouse.fresh(
        landing.spark, "warehouse", choose_partition_grain(size_bytes)
    )


def create_seeded_warehouse(landing: Landing) -> Warehouse:
    """Create a warehouse whose fact table is seeded from the `daily_trading` landing table."""
    warehouse = create_empty_warehouse(landing, "daily_trading")
    warehouse.trading.create(adopt=landing.path("daily_trading"))
    return warehouse
