"""Create the fact table, and insert or upsert rows while preserving its constraints."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from closebook.operators.constraints import require_ids_and_keys, split_by_size
from closebook.operators.merge import Upsert, action_counts, blocked_by_period
from closebook.session import run_concurrently
from closebook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The highest assigned id is stored in the table metadata, so a daily merge can find it without a table scan.
_LAST_ID = "last_id"


@dataclass(frozen=True)
class MergeCounts:
    """Key counts by upsert outcome. `blocked` keys matched an official row and were skipped."""

    inserted: int = 0
    updated: int = 0
    blocked: int = 0


def set_up_table(warehouse: Warehouse, seed_rows: DataFrame | None = None) -> bool:
    """Create the fact table if it does not exist, optionally with `seed_rows`, and return whether it was created.

    Creating and seeding are one atomic step, so rerunning the setup, even after a failure, never loses or adds a row.
    """
    if warehouse.trading.exists():
        return False
    if seed_rows is None:
        return warehouse.trading.create()
    insert_rows(warehouse, seed_rows)
    return True


def insert_rows(warehouse: Warehouse, df: DataFrame) -> None:
    """Insert complete rows, with their existing ids, into the fact table.

    Rows with oversized strings or numbers go to the `table_rows` quarantine. If any id or key is null or would be
    duplicated, `ConstraintViolation` is raised and the table is left unchanged.
    """
    valid_rows, oversized_rows = split_by_size(df)
    with warehouse.trading.rewriting() as rewrite:
        written_rows, _ = run_concurrently(
            warehouse.spark,
            partial(rewrite.write, rewrite.stored.unionByName(valid_rows)),
            partial(warehouse.quarantine, "table_rows", oversized_rows),
        )
        require_ids_and_keys(written_rows)
        rewrite.notes.pop(_LAST_ID, None)


def merge_rows(
    warehouse: Warehouse,
    upsert: Upsert,
    incoming: DataFrame,
    periods: Collection[str],
    run_time: datetime | None = None,
) -> MergeCounts:
    """Upsert rows with distinct keys. `periods` lists the partitions they span; only those that change are rewritten."""
    table = warehouse.trading
    changed_periods = list(periods)
    skipped_count = 0
    if periods and not upsert.replaces_official:
        period_counts = blocked_by_period(
            table.read(periods), incoming, table.period()
        ).collect()
        changed_periods = [
            period
            for period, key_count, blocked_count in period_counts
            if blocked_count < key_count
        ]
        skipped_count = sum(
            blocked_count
            for _, key_count, blocked_count in period_counts
            if blocked_count == key_count
        )
    if not changed_periods:
        return MergeCounts(blocked=skipped_count)
    with table.rewriting(changed_periods) as rewrite:
        last_id = (
            rewrite.notes.get(_LAST_ID) or table.read().agg(F.max("id")).first()[0] or 0
        )
        source_rows = incoming.filter(rewrite.period.isin(changed_periods))
        observation = Observation()
        merged = upsert.apply(
            rewrite.stored,
            source_rows,
            last_id,
            run_time or datetime.now(UTC),
            rewrite.period,
        )
        rewrite.write(
            merged.observe(
                observation, F.max("id").alias("last_id"), *action_counts()
            ).drop("action")
        )
        metrics = observation.get
        rewrite.notes[_LAST_ID] = max(last_id, metrics["last_id"] or 0)
    counts = MergeCounts(
        metrics["inserted"], metrics["updated"], metrics["blocked"] + skipped_count
    )
    log.info("Merged into the fact table: %s", counts)
    return counts
