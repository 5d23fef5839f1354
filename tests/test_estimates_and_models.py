"""Test the error bounds of approximate aggregates and model accuracy on held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from closebook.queries import exports, table
from closebook.reports import anomalies, estimates, learned
from closebook.schema import (
    CLOSE,
    EXPORT_LINES_SCHEMA,
    KNOWN_CODES_SCHEMA,
    LINE_KEY,
    TRADING_SCHEMA,
    VALUE,
    VOLUME,
)
from closebook.sources.landing import Landing
from tests import plain
from tests.builders import make_df, make_line, stored
from tests.compare import collect_multiset, collect_tuples


def test_approx_export_profile_is_within_five_percent(spark, folder):
    rows = [
        row
        for row in map(
            plain.export_row, plain.read_landing_table(folder, "export_rows")
        )
        if row
    ]
    profiles = exports.approx_export_profile(spark, str(folder)).collect()
    assert {profile.yr: profile.row_count for profile in profiles} == Counter(
        row["trade_date"].year for row in rows
    )
    for profile in profiles:
        keys = {
            plain.key_of(row) for row in rows if row["trade_date"].year == profile.yr
        }
        days, codes = map(set, zip(*keys))
        assert profile[2:] == pytest.approx(
            (len(codes), len(days), len(keys)), rel=0.05
        )


def test_quantiles_are_input_values_within_rank_error_bound(spark):
    rng = random.Random(1)
    values_by_year = {
        2023: [Decimal(rng.randrange(1, 10**9)) / 10**4 for _ in range(30_000)],
        2024: [Decimal(rng.randrange(10**19, 10**20)) / 10**4 for _ in range(500)],
        2025: [Decimal("9999999999999999.9999")],
    }
    rows = [
        stored(0, "AA", value, trade_date=date(year, 1, 1))
        for year in range(2023, 2027)
        for value in (*values_by_year.get(year, []), 0, -1, None)
    ]
    yearly_stats = estimates.value_quantiles(
        make_df(spark, TRADING_SCHEMA, rows).repartition(7)
    ).collect()
    assert {stats.yr: stats.row_count for stats in yearly_stats} == {
        year: len(values) for year, values in values_by_year.items()
    }
    for stats in yearly_stats:
        sorted_values = sorted(values_by_year[stats.yr])
        for quantile, estimate in (
            (0.5, stats.p50),
            (0.9, stats.p90),
            (0.99, stats.p99),
        ):
            assert (
                abs(sorted_values.index(estimate) - quantile * len(sorted_values))
                <= 0.002 * len(sorted_values) + 1
            )


def test_finds_frequent_codes_in_long_tailed_data(spark):
    codes = (
        ["hot*"] * 20_000
        + ["EDGE"] * 600
        + ["UNDER"] * 299
        + [f"R{index}" for index in range(39_101)]
    )
    lines_df = make_df(
        spark,
        EXPORT_LINES_SCHEMA,
        [make_line(0, code) for code in [*codes, *["-", None] * 9000]],
    ).repartition(5)
    assert dict(
        collect_tuples(estimates.estimate_frequent_codes(lines_df))
    ) == pytest.approx({"HOT": 20_000, "EDGE": 600}, abs=60)


@pytest.mark.parametrize(
    "query",
    [
        exports.approx_heavy_codes,
        table.approx_value_quantiles,
        table.liquidity_segments,
    ],
)
def test_empty_input_produces_no_estimates(spark, empty, query):
    assert query(spark, str(empty)).isEmpty()


@pytest.mark.parametrize("landed", ["sample", "awkward"])
def test_liquidity_clustering_converges_and_is_deterministic(spark, request, landed):
    landing = Landing(spark, str(request.getfixturevalue(landed)))
    result_df = table.liquidity_segments(spark, landing.folder)
    stocks = result_df.collect()
    rows = landing.read("daily_trading").collect()
    known_codes = {code for (code,) in collect_tuples(landing.read("known_codes"))}
    assert {stock.share_code for stock in stocks} == known_codes & {
        row.share_code for row in rows
    }
    for stock in stocks:
        stock_rows = [row for row in rows if row.share_code == stock.share_code]
        assert stock.active_share == pytest.approx(
            np.mean([(row[VOLUME] or 0) > 0 for row in stock_rows])
        )
        assert stock.log_value == pytest.approx(
            math.log1p(
                sum(max(row[VALUE] or 0, 0) for row in stock_rows) / len(stock_rows)
            )
        )

    features = np.array([(stock.log_value, stock.active_share) for stock in stocks])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([stock.segment for stock in stocks])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(3)]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == segments
    ).all()

    repartitioned_df = landing.read("daily_trading").repartition(13)
    assert collect_multiset(
        learned.segment_by_liquidity(repartitioned_df, landing.read("known_codes"))
    ) == collect_multiset(result_df)


@pytest.mark.parametrize(
    ("values", "segments"),
    [
        ([7, 7, 7], [0, 0, 0]),
        ([7, 7, 7, 9], [0, 0, 0, 1]),
        ([0, 10**9, 10**9 + 1, 10**9 + 1], [0, 1, 2, 2]),
    ],
)
def test_low_cardinality_input_gets_one_segment_per_distinct_value(
    spark, values, segments
):
    rows = [stored(index, f"S{index}", value) for index, value in enumerate(values)]
    result_df = learned.segment_by_liquidity(
        make_df(spark, TRADING_SCHEMA, rows), make_df(spark, KNOWN_CODES_SCHEMA, rows)
    )
    assert [
        segment
        for _, segment in sorted(collect_tuples(result_df, "share_code", "segment"))
    ] == segments


def test_value_model_is_accurate_on_held_out_days(spark, sample):
    predictions = (
        table.fit_value_estimate(spark, str(sample)).filter("test_rows > 0").collect()
    )
    relative_errors = [
        abs(stock.predicted_value / float(stock.actual_value) - 1)
        for stock in predictions
    ]
    assert np.median(relative_errors) < 0.01


def test_detects_scale_errors_on_held_out_days(spark):
    # Simulate a market with drifting prices. Inject a scale error into one measure of every tenth held-out line.
    rng = random.Random(2)
    history = []
    lines = []
    injected_errors = {}
    for stock in range(20):
        price = 10 ** rng.uniform(-1, 3)
        for offset in range(400):
            day = date(2024, 1, 1) + timedelta(offset)
            price = price * rng.lognormvariate(0.004, 0.02)
            volume = round(rng.lognormvariate(8, 0.7))
            measures = {CLOSE: price, VOLUME: volume, VALUE: price * volume}
            if offset % 4:
                rounded_measures = {
                    name: round(Decimal(value), 4) for name, value in measures.items()
                }
                history.append(
                    stored(
                        len(history), f"S{stock}", trade_date=day, **rounded_measures
                    )
                )
                continue
            if len(lines) % 10 == 0:
                measure, factor = rng.choice(
                    [
                        (CLOSE, 10),
                        (CLOSE, 0.1),
                        (VALUE, 10),
                        (VALUE, 100),
                        (VOLUME, 1000),
                    ]
                )
                injected_errors[len(lines)] = measure
                measures[measure] *= factor
            cells = {name: f"{value:,.4f}" for name, value in measures.items()}
            lines.append(
                make_line(len(lines), f"s{stock}*", daily_date=str(day), **cells)
            )
    lines += [
        make_line(-1, "UNSEEN", "1e15"),
        make_line(-2, "S1", "0"),
        make_line(-3, "S1", "-5"),
        make_line(-4, None),
        lines[0],
    ]

    baselines = anomalies.compute_baselines(make_df(spark, TRADING_SCHEMA, history))
    flagged = collect_tuples(
        anomalies.find_anomalous_lines(
            make_df(spark, EXPORT_LINES_SCHEMA, lines), baselines
        ),
        "line_no",
        "measure",
    )
    true_positives = [
        (line_no, measure) for line_no, measure in flagged if line_no in injected_errors
    ]
    assert len(set(flagged)) == len(flagged)
    assert len(true_positives) >= 0.98 * len(injected_errors) and len(
        true_positives
    ) >= 0.98 * len(flagged)
    assert sum(
        injected_errors[line_no] == measure for line_no, measure in true_positives
    ) >= 0.95 * len(true_positives)


def test_anomaly_detection_handles_incomplete_lines_invalid_prices_and_unseen_codes(
    spark,
):
    baseline_measures = {CLOSE: 10, VOLUME: 1000}
    history = [
        stored(
            day, "AA", 10_000 + day, trade_date=date(2024, 1, day), **baseline_measures
        )
        for day in range(1, 20)
    ]
    cases = [
        ("AA", "9,000,000,000", {CLOSE: "10"}, (VALUE, "suspect")),
        ("AA", "9,000,000,000", {VOLUME: "0"}, (VALUE, "suspect")),
        ("AA", "10000", {CLOSE: "0", VOLUME: "1000"}, (CLOSE, "impossible")),
        ("AA", "10000", {CLOSE: "-10", VOLUME: "1000"}, (CLOSE, "impossible")),
        ("AA", "9,000,000", {CLOSE: "10", VOLUME: "900,000"}, None),
        (
            "NEW",
            "5000",
            {CLOSE: "5", "opening_price": "5", VOLUME: "10"},
            (VALUE, "suspect"),
        ),
        ("NEW", "50", {CLOSE: "5", VOLUME: "10"}, None),
        ("NEW", "50", {}, (VALUE, "unjudged")),
    ]
    lines = [
        make_line(line_no, code, value, **cells)
        for line_no, (code, value, cells, _) in enumerate(cases)
    ]
    flagged_df = anomalies.find_anomalous_lines(
        make_df(spark, EXPORT_LINES_SCHEMA, lines),
        anomalies.compute_baselines(make_df(spark, TRADING_SCHEMA, history)),
    )
    expected = [(line_no, *case[-1]) for line_no, case in enumerate(cases) if case[-1]]
    assert (
        sorted(collect_tuples(flagged_df, "line_no", "measure", "verdict")) == expected
    )


def test_detects_errors_injected_into_sample_lines(spark, sample):
    landing = Landing(spark, str(sample))
    rows_by_key = {
        tuple(map(row.get, LINE_KEY)): (row, plain.export_row(row))
        for row in plain.read_landing_table(sample, "export_rows")
    }
    traded_rows = [
        (row, parsed)
        for row, parsed in rows_by_key.values()
        if parsed and parsed[VALUE] and parsed[VOLUME] and parsed[CLOSE]
    ]
    # Inject one synthetic error into each line.
    error_specs = [
        (VALUE, 100, {}),
        (CLOSE, 10, {}),
        (CLOSE, -1, {}),
        (VOLUME, 1000, {}),
        (VALUE, 10**6, {VOLUME: None}),
    ]
    corrupted_lines = [
        {**row, measure: str(parsed[measure] * factor), **null_overrides}
        for (row, parsed), (measure, factor, null_overrides) in zip(
            traded_rows, error_specs * len(traded_rows)
        )
    ]
    flagged_df = anomalies.find_anomalous_lines(
        make_df(spark, EXPORT_LINES_SCHEMA, corrupted_lines),
        anomalies.compute_baselines(landing.read("daily_trading")),
    )
    assert flagged_df.filter("verdict != 'unjudged'").count() >= 0.95 * len(
        corrupted_lines
    )


def test_sample_anomaly_rate_is_below_three_percent(spark, sample):
    anomaly_counts = collect_multiset(
        exports.learned_quote_anomalies(spark, str(sample)), *LINE_KEY
    )
    assert set(anomaly_counts.values()) == {1}
    assert len(anomaly_counts) < 0.03 * len(
        plain.read_landing_table(sample, "export_rows")
    )
