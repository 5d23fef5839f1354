"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from closebook.operators.dedupe import best_known
from closebook.queries import sql
from closebook.schema import TRADING_SCHEMA
from closebook.sources.landing import Landing
from closebook.streaming import exports, snapshots
from closebook.streaming.batches import fold, start
from tests import plain
from tests.builders import make_df, append_landing_file, make_line, payload, stored
from tests.compare import assert_same_table, connect_duckdb


@pytest.fixture
def run_in_pieces(spark, awkward, tmp_path, monkeypatch):
    """Stream the edge-case tables in three shuffled chunks, failing once between processing and committing a batch."""

    def start_and_fail(warehouse, name, stream, apply_batch, *args):
        def apply_and_fail(batch):
            apply_batch(batch)
            raise InterruptedError

        return start(warehouse, name, stream, apply_and_fail, *args)

    def run(start_stream, *tables):
        def append_chunk(chunk_index):
            for table in tables:
                rows = plain.read_landing_table(awkward, table)
                append_landing_file(
                    tmp_path,
                    table,
                    random.Random(1).sample(rows, len(rows))[chunk_index::3],
                )

        def process_available_batches():
            landing = Landing(spark, str(tmp_path))
            query = start_stream(
                *(landing.stream(table, max_bytes_per_batch=1) for table in tables)
            )
            query.awaitTermination()
            return sum(progress.numInputRows > 0 for progress in query.recentProgress)

        append_chunk(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(exports, "start", start_and_fail)
            patch.setattr(snapshots, "start", start_and_fail)
            process_available_batches()
        assert process_available_batches() == 1
        append_chunk(1)
        append_chunk(2)
        assert process_available_batches() == 2
        assert process_available_batches() == 0

    return run


@pytest.fixture
def assert_result(awkward):
    def assert_matches_sql(actual_df, query_name):
        expected = (
            connect_duckdb(awkward)
            .sql(sql.build_statement(query_name))
            .to_arrow_table()
        )
        assert_same_table(actual_df.select(expected.column_names), expected)

    return assert_matches_sql


def test_daily_totals(warehouse, run_in_pieces, assert_result):
    run_in_pieces(
        lambda lines_df: exports.total_by_day(warehouse, lines_df), "export_rows"
    )
    assert_result(exports.daily_totals_table(warehouse).read(), "stream_daily_totals")


def test_merge_snapshots(awkward, warehouse, run_in_pieces, assert_result):
    warehouse.trading.create(adopt=str(awkward / "daily_trading.parquet"))
    run_in_pieces(
        lambda payloads_df: snapshots.merge_snapshots(warehouse, payloads_df),
        "snapshot_payloads",
    )
    trading_df = warehouse.trading.read()
    assert_result(trading_df, "stream_snapshots")
    assert trading_df.select("id").dropna().distinct().count() == trading_df.count()
    invalid_payloads = [
        row
        for row in plain.read_landing_table(awkward, "snapshot_payloads")
        if not plain.parse_payload(row)
    ]
    assert warehouse.quarantined("payloads").count() == len(invalid_payloads)


def test_merge_both_feeds(warehouse, run_in_pieces, assert_result):
    run_in_pieces(
        lambda *streams: snapshots.merge_both_feeds(warehouse, *streams),
        "export_rows",
        "snapshot_payloads",
    )
    assert_result(snapshots.best_known_table(warehouse).read(), "stream_both_feeds")


def test_large_batch_respects_rows_per_task_limit(
    spark, warehouse, tmp_path, monkeypatch
):
    append_landing_file(
        tmp_path,
        "export_rows",
        [make_line(index, f"S{index % 30}", str(index)) for index in range(600)],
    )
    append_landing_file(tmp_path, "snapshot_payloads", [payload(1, [])])
    partition_sizes = []
    original_conf = spark.conf.getAll

    def best_known_spy(df):
        partition_sizes.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return best_known(df)

    monkeypatch.setattr("closebook.streaming.batches.ROWS_PER_TASK", 50, raising=False)
    monkeypatch.setattr(snapshots, "best_known", best_known_spy)
    streams = map(
        Landing(spark, str(tmp_path)).stream, ("export_rows", "snapshot_payloads")
    )
    snapshots.merge_both_feeds(warehouse, *streams).awaitTermination()
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 50
    assert snapshots.best_known_table(warehouse).read().count() == 30
    assert spark.conf.getAll == original_conf


def test_small_batch_merge_scales_shuffle_partitions_to_table_size(
    spark, warehouse, monkeypatch
):
    table, partition_counts = warehouse.trading, []
    with table.rewriting() as txn:
        txn.write(
            make_df(
                spark,
                TRADING_SCHEMA,
                [stored(index, f"S{index}") for index in range(600)],
            )
        )

    def append_batch(existing_df, incoming_df):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return existing_df.unionByName(incoming_df)

    monkeypatch.setattr("closebook.streaming.batches.ROWS_PER_TASK", 50)
    batch_df = make_df(spark, TRADING_SCHEMA, [stored(600, "NEW")])
    fold(table, batch_df, table.periods_of(batch_df), append_batch)
    assert partition_counts == [13] and table.read().count() == 601


def test_monitor_feed(warehouse, run_in_pieces, assert_result):
    run_in_pieces(
        lambda payloads_df: snapshots.monitor_feed(warehouse, payloads_df),
        "snapshot_payloads",
    )
    assert_result(warehouse.report(snapshots.FEED_HEALTH), "stream_feed_health")


def test_watch_codes(spark, awkward, warehouse, run_in_pieces, assert_result):
    known_codes_df = Landing(spark, str(awkward)).read("known_codes")
    run_in_pieces(
        lambda payloads_df: snapshots.watch_codes(
            warehouse, payloads_df, known_codes_df
        ),
        "snapshot_payloads",
    )
    assert_result(warehouse.report(snapshots.WATCH_LIST), "stream_unknown_codes")
