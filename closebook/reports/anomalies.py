"""Detect likely data entry errors in export rows using per-stock historical baselines.

Deduplication permanently keeps the highest traded value per key, so a misplaced decimal point is best caught before
consolidation. Measures are compared on a log scale, where such an error has the same magnitude at any price level.
Medians and quartiles are used because the historical data also contains errors.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.codes import clean_code
from closebook.operators.cleaning import EXPORT_RULES
from closebook.operators.tuning import prevent_filter_pushdown
from closebook.schema import CLOSE, KEY_COLUMNS, LINE_KEY, TOTAL, VALUE, VOLUME
from closebook.session import staged

SUSPECT = "suspect"
IMPOSSIBLE = "impossible"
UNJUDGED = "unjudged"

_DAILY_PRICE_COLUMNS = [
    "prev_closing_vwap",
    "opening_price",
    "last_transaction_price",
    CLOSE,
    "closing_bid",
    "closing_offer",
]
_CHECKED_MEASURES = [*_DAILY_PRICE_COLUMNS, VOLUME, VALUE]

# Minimum number of days required to compute a baseline.
_MIN_DAYS = 5

# The tolerance is this many interquartile ranges from the median, with the factors below as lower bounds.
_TOLERANCE_MULTIPLIER = 4.0
_MIN_PRICE_FACTOR = 2.5
_MIN_VOLUME_FACTOR = 50.0


def compute_baselines(trading_df: DataFrame) -> DataFrame:
    """Return one row per stock with price, volume and value baselines, `overall` and `by_quarter` to allow for drift.

    Each baseline holds the `centre` and `tolerance` of the measure on a log scale.
    """
    quarter = F.trunc("trade_date", "quarter").alias("quarter")
    daily_df = trading_df.select(
        clean_code(F.col("share_code")).alias("share_code"),
        quarter,
        CLOSE,
        VOLUME,
        VALUE,
    )
    price = _measure_baseline(CLOSE, _MIN_PRICE_FACTOR)
    volume = _measure_baseline(VOLUME, _MIN_VOLUME_FACTOR)
    grouped = daily_df.groupingSets(
        [["share_code", "quarter"], ["share_code"]], "share_code", "quarter"
    )
    value = _measure_baseline(VALUE, _MIN_VOLUME_FACTOR)
    baselines_df = grouped.agg(
        F.struct(
            price.alias("price"), volume.alias("volume"), value.alias("value")
        ).alias("norm")
    )
    is_overall = F.col("quarter").isNull()
    return baselines_df.groupBy("share_code").agg(
        F.max(F.when(is_overall, F.col("norm"))).alias("overall"),
        F.map_from_entries(
            F.collect_list(F.when(~is_overall, F.struct("quarter", "norm")))
        ).alias("by_quarter"),
    )


def find_anomalous_lines(exports_df: DataFrame, baselines_df: DataFrame) -> DataFrame:
    """Return valid export rows that need manual review, each with a `verdict` and its most anomalous `measure`.

    - `impossible`: a measure is negative, or the close is zero.
    - `suspect`: `stated` is more than one tolerance from `expected`; `score` is that distance.
    - `unjudged`: a measure cannot be validated against history or the rest of its row.

    Prices are compared with the stock's baseline, falling back to the row's other prices. The expected value is the
    volume times that price, so a high-volume day with consistent measures is not flagged. If the volume is missing or
    implausible, the value is compared with the stock's value baseline.
    """
    quarterly_baseline = F.try_element_at(
        "by_quarter", F.trunc("trade_date", "quarter")
    )
    joined_df = EXPORT_RULES.clean(exports_df).join(
        staged(baselines_df, "norms"), "share_code", "left"
    )
    baseline_cols = {
        name: F.coalesce(quarterly_baseline[name], F.col("overall")[name])
        for name in ("price", "volume", "value")
    }
    joined_df = joined_df.withColumns(
        {
            **baseline_cols,
            "price": F.coalesce(baseline_cols["price"], _line_price_baseline()),
        }
    )

    price_baseline = F.col("price")
    volume_baseline = F.col("volume")
    value_baseline = F.col("value")
    centres = {
        **dict.fromkeys(_DAILY_PRICE_COLUMNS, price_baseline["centre"]),
        VALUE: price_baseline["centre"] + F.log(VOLUME),
    }
    scores = {
        name: F.abs(F.log(name) - centre) / price_baseline["tolerance"]
        for name, centre in centres.items()
    }

    # Low-volume days are normal, so the volume and value baselines only flag high outliers.
    def compute_signed_score(name: str, baseline: Column) -> Column:
        return (F.log(name) - baseline["centre"]) / baseline["tolerance"]

    is_consistent = scores[VALUE] <= 1
    is_volume_plausible = is_consistent | (
        scores[VALUE].isNotNull()
        & (F.zeroifnull(compute_signed_score(VOLUME, volume_baseline)) <= 1)
    )
    centres[VOLUME], scores[VOLUME] = volume_baseline["centre"], F.when(
        is_consistent, 0.0
    ).otherwise(compute_signed_score(VOLUME, volume_baseline))
    centres[VALUE] = F.when(is_volume_plausible, centres[VALUE]).otherwise(
        value_baseline["centre"]
    )
    scores[VALUE] = F.when(is_volume_plausible, scores[VALUE]).otherwise(
        compute_signed_score(VALUE, value_baseline)
    )

    def build_anomaly_struct(name: str) -> Column:
        observed = F.col(name)
        score = F.col(f"{name}_score")
        is_impossible = observed <= 0 if name == CLOSE else observed < 0
        return F.struct(
            F.when(is_impossible, 3)
            .when(score > 1, 2)
            .when((observed > 0) & score.isNull(), 1)
            .alias("gravity"),
            score.alias("score"),
            F.lit(name).alias("measure"),
            observed.cast(TOTAL).alias("stated"),
            F.exp(centres[name]).try_cast(TOTAL).alias("expected"),
        )

    scored_df = joined_df.withColumns(
        {f"{name}_score": score for name, score in scores.items()}
    )
    classified_df = prevent_filter_pushdown(
        scored_df.select(
            *LINE_KEY,
            *KEY_COLUMNS,
            F.greatest(*map(build_anomaly_struct, _CHECKED_MEASURES)).alias("worst"),
        ),
        "worst",
    )
    verdict = F.elt(
        "worst.gravity", *map(F.lit, (UNJUDGED, SUSPECT, IMPOSSIBLE))
    ).alias("verdict")
    anomalies_df = classified_df.filter(F.col("worst.gravity").isNotNull())
    detail_cols = ["worst.measure", "worst.stated", "worst.expected", "worst.score"]
    return anomalies_df.select(
        *LINE_KEY, *KEY_COLUMNS, *detail_cols, verdict
    ).dropDuplicates(LINE_KEY)


def _line_price_baseline() -> Column:
    """Build a baseline from the row's median price, or null with fewer than two prices (including value / volume)."""
    log_prices = F.sort_array(
        F.array(*map(F.log, _DAILY_PRICE_COLUMNS), F.log(VALUE) - F.log(VOLUME)),
        asc=False,
    )
    count = sum(
        F.get(log_prices, i).isNotNull().cast("int")
        for i in range(len(_DAILY_PRICE_COLUMNS) + 1)
    )
    median = F.get(log_prices, (count / 2).cast("int"))
    tolerance = F.lit(math.log(_MIN_PRICE_FACTOR))
    return F.when(
        count >= 2, F.struct(median.alias("centre"), tolerance.alias("tolerance"))
    )


def _measure_baseline(measure: str, min_factor: float) -> Column:
    """Aggregate a measure's positive values into a baseline, or null if there are fewer than `_MIN_DAYS`."""
    log_measure = F.log(measure)
    quartiles = F.percentile_approx(log_measure, [0.25, 0.5, 0.75])
    tolerance = F.greatest(
        (quartiles[2] - quartiles[0]) * _TOLERANCE_MULTIPLIER,
        F.lit(math.log(min_factor)),
    )
    return F.when(
        F.count(log_measure) >= _MIN_DAYS,
        F.struct(quartiles[1].alias("centre"), tolerance.alias("tolerance")),
    )
