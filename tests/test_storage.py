"""Tests that table writes are atomic and only modify the targeted partitions."""

from datetime import date
from pathlib import Path

import pytest

from closebook.schema import TRADING_SCHEMA
from closebook.storage.dated_table import DatePartitionedTable
from tests.builders import make_df, stored
from tests.compare import collect_tuples

JANUARY = stored(1, "A")
FEBRUARY = stored(2, "A", trade_date=date(2024, 2, 1))


def ids(df):
    return sorted(row_id for (row_id,) in collect_tuples(df, "id"))


def overwrite_partitions(table, rows, periods=None):
    with table.rewriting(periods) as txn:
        txn.write(make_df(table.spark, TRADING_SCHEMA, rows))


def test_overwrite_preserves_files_in_other_partitions(warehouse):
    table = warehouse.trading
    overwrite_partitions(table, [JANUARY, FEBRUARY])
    january_files = table.read(["2024-01"]).inputFiles()
    overwrite_partitions(table, [{**FEBRUARY, "id": 3}], ["2024-02"])
    assert ids(table.read()) == [1, 3]
    assert (
        table.read_between(date(2023, 6, 1), date(2024, 1, 31)).inputFiles()
        == january_files
    )


def test_reads_have_snapshot_isolation(warehouse):
    overwrite_partitions(warehouse.trading, [JANUARY, FEBRUARY])
    snapshot_df = warehouse.trading.read()
    overwrite_partitions(warehouse.trading, [FEBRUARY])
    assert (ids(snapshot_df), ids(warehouse.trading.read())) == ([1, 2], [2])


def test_folder_is_superseded_once_all_its_partitions_are_overwritten(warehouse):
    table = warehouse.trading
    assert table.superseded() == []
    overwrite_partitions(table, [JANUARY, FEBRUARY])
    [initial_folder] = Path(table.root, "data").iterdir()
    overwrite_partitions(table, [FEBRUARY], ["2024-02"])
    assert table.superseded() == []
    overwrite_partitions(table, [JANUARY], ["2024-01"])
    assert table.superseded() == [str(initial_folder)]


def test_failure_before_commit_leaves_table_unchanged(spark, warehouse):
    overwrite_partitions(warehouse.trading, [JANUARY])
    with pytest.raises(InterruptedError), warehouse.trading.rewriting() as txn:
        txn.write(make_df(spark, TRADING_SCHEMA, [FEBRUARY]))
        raise InterruptedError
    assert ids(warehouse.trading.read()) == [1]


def test_concurrent_commit_rejects_stale_writer(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.trading.rewriting() as stale_txn:
        stale_txn.write(make_df(spark, TRADING_SCHEMA, [JANUARY]))
        overwrite_partitions(warehouse.trading, [FEBRUARY])
    assert ids(warehouse.trading.read()) == [2]


def test_rows_outside_target_partitions_are_rejected(warehouse):
    overwrite_partitions(warehouse.trading, [JANUARY])
    with pytest.raises(ValueError, match="outside the periods"):
        overwrite_partitions(warehouse.trading, [{**JANUARY, "id": 5}], ["2024-02"])
    assert ids(warehouse.trading.read()) == [1]


def test_external_files_are_read_until_partition_is_overwritten(
    spark, warehouse, tmp_path
):
    make_df(spark, TRADING_SCHEMA, [JANUARY, FEBRUARY]).write.parquet(
        str(tmp_path / "dump")
    )
    table = warehouse.trading
    assert table.create(adopt=str(tmp_path / "dump")) and not table.create()
    assert ids(table.read()) == [1, 2]
    overwrite_partitions(table, [], ["2024-02"])
    assert (
        ids(table.read())
        == ids(table.read_between(date(2024, 1, 1), date(2024, 12, 31)))
        == [1]
    )
    assert ids(table.read(["2024-02"])) == []
    assert ids(spark.read.parquet(str(tmp_path / "dump"))) == [1, 2]


@pytest.mark.parametrize(
    ("grain", "periods"),
    [("year", ["0202", "2024"]), ("day", ["0202-01-01", "2024-01-05"])],
)
def test_reopened_table_keeps_original_partition_granularity(
    spark, tmp_path, grain, periods
):
    rows = [JANUARY, stored(2, "A", trade_date=date(202, 1, 1))]
    overwrite_partitions(
        DatePartitionedTable(spark, str(tmp_path), TRADING_SCHEMA, grain), rows
    )
    reopened_table = DatePartitionedTable(spark, str(tmp_path), TRADING_SCHEMA, "month")
    assert reopened_table.periods_of(reopened_table.read()) == periods
    assert ids(reopened_table.read(periods[:1])) == [2]


def test_current_returns_latest_version(warehouse):
    folder = warehouse.manifest
    assert folder.current() is None
    for version in range(1, 20):
        version_path = folder.replace(lambda path: Path(path).mkdir(parents=True))
        assert (folder.version(), folder.current()) == (version, version_path)
