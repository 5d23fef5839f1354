"""Scalability tests for large and skewed data: series splitting, bounded iterations, scan pruning and query plans."""

import random
import re
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal
from io import StringIO
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from closebook.functions.provenance import FEED_PREFIX
from closebook.operators import components, similar_codes
from closebook.operators.calendar import get_prior_market_days
from closebook.operators.dedupe import fold_into_archive, deduplicate_by_traded_value
from closebook.operators.quotes import get_valid_records
from closebook.operators.revisions import build_quote_revisions
from closebook.operators.tuning import join_group_aggregates
from closebook.queries import exports, files, table
from closebook.queries.catalog import all_queries
from closebook.reports.codes import unknown_export_codes
from closebook.reports.market import rolling_trend
from closebook.reports.table_audits import stale_quotes
from closebook.schema import ARCHIVE_SCHEMA, KNOWN_CODES_SCHEMA, TRADING_SCHEMA
from closebook.session import staged, with_setting
from closebook.sources.csv_text import split_headers_and_records, text_lines
from closebook.sources.landing import Landing
from closebook.sources.snapshots import is_payload_for_date
from tests.builders import make_df, stored
from tests.compare import collect_multiset, collect_tuples


def explain_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def codes(spark, share_codes):
    return make_df(
        spark, KNOWN_CODES_SCHEMA, [{"share_code": code} for code in share_codes]
    )


@pytest.mark.parametrize("report", [rolling_trend, stale_quotes])
def test_splitting_long_series_preserves_results(spark, folder, report):
    trading_df = Landing(spark, str(folder)).read("daily_trading")
    assert collect_multiset(report(trading_df, max_series_rows=0)) == collect_multiset(
        report(trading_df)
    )


def test_splitting_hot_key_preserves_revisions(spark, folder):
    records_df = get_valid_records(
        Landing(spark, str(folder)).read("snapshot_payloads")
    )
    assert collect_multiset(
        build_quote_revisions(records_df, max_series_rows=0)
    ) == collect_multiset(build_quote_revisions(records_df))


@pytest.mark.parametrize("name", ["unknown_codes", "stream_unknown_codes"])
def test_results_match_when_known_codes_exceed_broadcast_limit(
    spark, awkward, monkeypatch, name
):
    broadcast_result = collect_multiset(all_queries()[name](spark, str(awkward)))
    monkeypatch.setattr("closebook.reports.codes.MAX_BROADCAST_CODES", 0)
    with with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert (
            collect_multiset(all_queries()[name](spark, str(awkward)))
            == broadcast_result
        )


def test_codes_are_aggregated_before_non_broadcast_anti_join(
    spark, sample, monkeypatch
):
    monkeypatch.setattr("closebook.reports.codes.MAX_BROADCAST_CODES", 0)
    landing = Landing(spark, str(sample))
    with with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = explain_plan(
            unknown_export_codes(
                landing.read("export_rows"), landing.read("known_codes")
            )
        )
    assert plan.index("LeftAnti") < plan.index("HashAggregate")


def test_join_group_aggregates_splits_skewed_partitions(spark):
    skewed_df = spark.range(90_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS group"
    )
    joined_df = join_group_aggregates(
        skewed_df, skewed_df.groupBy("group").count(), ["group"]
    )
    with (
        with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        with_setting(spark, "spark.sql.shuffle.partitions", 32),
        with_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        with_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in explain_plan(joined_df)


def test_connected_components_converges_quickly_on_long_chains(spark, monkeypatch):
    staged_calls = []
    original_staged = components.staged
    monkeypatch.setattr(
        components,
        "staged",
        lambda *args: staged_calls.append(1) or original_staged(*args),
    )
    sorted_nodes = list(range(1000))
    shuffled_nodes = random.Random(3).sample(range(1000, 2000), 1000)
    edges = [
        *zip(sorted_nodes, sorted_nodes[1:]),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (5000, 5000),
    ]
    components_df = components.connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    assert sorted(collect_tuples(components_df)) == [
        (node, node // 1000 * 1000) for node in range(2000)
    ]
    assert len(staged_calls) <= 15


def test_fuzzy_matching_scales_without_pairwise_comparison(spark):
    share_codes = [f"AB{chr(0x4E00 + offset)}" for offset in range(20_000)]
    known_df = codes(spark, share_codes[:10_000])
    unknown_df = codes(spark, share_codes[10_000:])
    suggestions_df = similar_codes.suggest_known_codes(unknown_df, known_df)
    assert collect_multiset(suggestions_df, "candidate_count", "suggestion") == {
        (10_000, share_codes[0]): 10_000
    }
    assert collect_multiset(
        similar_codes.build_alias_groups(unknown_df, known_df),
        "group_code",
        "group_size",
    ) == {(share_codes[0], 20_000): 20_000}


def test_mistyped_year_does_not_inflate_calendar(spark):
    thursday, friday, saturday, sunday, monday = (
        date(2024, 1, day) for day in (4, 5, 6, 7, 8)
    )
    mistyped_date = date(9024, 1, 9)
    feed_source = f"{FEED_PREFIX}test"
    rows = [stored(None, "AA", trade_date=day) for day in (friday, monday, None)]
    rows += [
        stored(None, "BB", source=feed_source, trade_date=day)
        for day in (thursday, friday, saturday, sunday, mistyped_date)
    ]
    trading_df = make_df(spark, TRADING_SCHEMA, rows)
    expected = [
        (saturday, friday),
        (sunday, friday),
        (monday, friday),
        (mistyped_date, monday),
    ]
    assert (
        sorted(collect_tuples(get_prior_market_days(trading_df).limit(100))) == expected
    )
    assert get_prior_market_days(trading_df.filter("share_code = 'BB'")).isEmpty()


def test_files_are_filtered_before_content_is_shuffled(spark, sample):
    store = Landing(spark, str(sample)).store()
    selected_files_df = staged(
        store.listing("historical/").orderBy("object_key").limit(2), "wanted"
    )
    with with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = explain_plan(store.contents().scan(selected_files_df))
    join_subtree = plan.split("\n\n")[0].partition("BroadcastHashJoin LeftSemi")[2]
    assert "Scan parquet" in join_subtree and not re.search(r"\bExchange", join_subtree)
    assert (
        "LessThanOrEqual(object_key," in plan
        and "GreaterThanOrEqual(modified_at," in plan
    )


def test_payload_date_filter_is_pushed_down(spark, sample):
    plan = explain_plan(
        Landing(spark, str(sample))
        .read("snapshot_payloads")
        .filter(is_payload_for_date(date(2024, 1, 5)))
    )
    assert re.search(
        r"PushedFilters: .*In\(requested_date.*GreaterThanOrEqual\(captured_at", plan
    )


def test_lookup_filters_are_pushed_down_to_parquet(spark, sample):
    assert "EqualTo(share_code,VELQOR)" in explain_plan(
        table.stock_history(spark, str(sample))
    )
    assert "GreaterThanOrEqual(trade_date,2025-10-01)" in explain_plan(
        table.date_range_slice(spark, str(sample))
    )


@pytest.mark.parametrize(
    "query",
    [
        files.list_export_files,
        files.detect_changed_files,
        files.reconcile_inventories,
        files.orphaned_sources,
    ],
)
def test_listings_prune_file_content_column(spark, sample, query, monkeypatch):
    monkeypatch.setattr(files, "staged", lambda df, _purpose: df)
    assert "file_bytes" not in explain_plan(query(spark, str(sample)))


def test_consolidation_deduplicates_before_shuffle_and_parses_cells_once(spark, sample):
    plan = explain_plan(exports.consolidate_export_rows(spark, str(sample)))
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert not re.search(r"Condition : .*RLIKE", plan)


@pytest.mark.parametrize(
    "name", ["consolidate_export_rows", "quotes_as_of", "rebuild_preview"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample, name):
    with with_setting(spark, "spark.sql.adaptive.enabled", False):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            explain_plan(all_queries()[name](spark, str(sample)), "codegen"),
        )
    assert max(map(int, method_sizes)) < 8000


def read_headers_and_records(spark, folder):
    return split_headers_and_records(
        text_lines(spark, str(folder)).withColumn(
            "object_key", F.col("_metadata.file_name")
        )
    )


def test_simple_csv_headers_need_no_extra_scan(spark, tmp_path):
    for name, content in {
        "a.csv": b"\n\r\na,b\r1,2\n\na,b\n",
        "b.csv": b'b,a\r\n"3,4",5\r\n',
    }.items():
        (tmp_path / name).write_bytes(content)
    headers_df, records_df = read_headers_and_records(spark, tmp_path)
    assert sorted(collect_tuples(headers_df)) == [
        ("a.csv", "a,b", True),
        ("b.csv", "b,a", True),
    ]
    assert sorted(collect_tuples(records_df, "object_key", "line")) == [
        ("a.csv", "1,2"),
        ("a.csv", "a,b"),
        ("b.csv", '"3,4",5'),
    ]
    assert not re.search("Scan text|ExistingRDD", explain_plan(headers_df))


def test_long_and_multiline_csv_headers_are_not_truncated(spark, tmp_path):
    expected = {
        "long.csv": "a," * 50_000,
        "wrapped.csv": 'a,"b\nc"',
        "plain.csv": "a,é😀",
    }
    for name, header in expected.items():
        (tmp_path / name).write_bytes(f"{header}\n1,2\n".encode())
    (tmp_path / "blank.csv").write_bytes(b"\n\r\n")
    headers_df, records_df = read_headers_and_records(spark, tmp_path)
    assert sorted(collect_tuples(headers_df, "object_key", "header")) == sorted(
        expected.items()
    )
    assert collect_multiset(records_df, "object_key", "line") == {
        (name, "1,2"): 1 for name in expected
    }


def test_archive_merge_breaks_ties_by_measure_order_with_nulls_last(spark):
    measure_values = list(product([None, Decimal(-1), Decimal(2)], repeat=3))
    measure_columns = ("year_high", "closing_bid", "total_shares_traded")
    trade_date = date(2024, 1, 5)
    tied_rows = [
        {
            "trade_date": trade_date,
            "share_code": str(index),
            **dict(zip(measure_columns, values)),
        }
        for index, pair in enumerate(combinations(measure_values, 2))
        for values in pair
    ]
    df = make_df(spark, ARCHIVE_SCHEMA, tied_rows)
    assert collect_multiset(fold_into_archive(df.limit(0), df)) == collect_multiset(
        deduplicate_by_traded_value(df)
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in all_queries().items()
        if query.__module__.endswith(("exports", "feed", "table"))
    ],
)
def test_reports_avoid_python_udfs_and_use_equi_joins(spark, data_root, name):
    plan = explain_plan(all_queries()[name](spark, str(data_root / "sf0.001")))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (table.yearly_summary, lambda row: row.yr),
        (table.repair_preview, lambda row: row.raw_code),
        (table.residual_dirt, lambda row: row.share_code),
        (table.trading_days_per_stock, lambda row: row.share_code),
        (table.date_range_slice, lambda row: -row.trade_date.toordinal()),
        (
            table.date_stock_lookup,
            lambda row: (-row.trade_date.toordinal(), row.share_code),
        ),
    ],
)
def test_ordered_queries_return_sorted_rows(spark, awkward, query, order):
    sort_keys = list(map(order, query(spark, str(awkward)).collect()))
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
