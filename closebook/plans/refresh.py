"""End-to-end refresh pipeline, from raw files and payloads to the yearly report."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.paths import EXPORT_PREFIX
from closebook.functions.provenance import is_provisional
from closebook.plans.consolidate import EarlierRuns, consolidate, bootstrap_warehouse
from closebook.plans.ingest import ingest_all
from closebook.plans.load import load_archive
from closebook.plans.repair import repair_table
from closebook.plans.table import set_up_table
from closebook.reports.market import yearly_totals
from closebook.sources.object_store import ObjectStore
from closebook.storage.warehouse import Warehouse


def refresh(
    warehouse: Warehouse,
    store: ObjectStore | str,
    payloads: DataFrame,
    prefix: str = EXPORT_PREFIX,
    known_codes: DataFrame | None = None,
    earlier_runs: EarlierRuns | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Repair, consolidate, load and ingest in order, and return the yearly totals with their `provisional_rows`.

    A failed stage aborts the run. Every stage is idempotent, so rerun the whole pipeline to recover.
    """
    run_time = run_time or datetime.now(UTC)
    set_up_table(warehouse)
    repair_table(warehouse)
    if earlier_runs:
        bootstrap_warehouse(warehouse, earlier_runs)
    consolidate(warehouse, store, prefix, known_codes, run_time)
    load_archive(warehouse, known_codes=known_codes, run_time=run_time)
    ingest_all(warehouse, payloads, known_codes, run_time)
    return yearly_totals(
        warehouse.trading.read(), F.count_if(is_provisional()).alias("provisional_rows")
    )
