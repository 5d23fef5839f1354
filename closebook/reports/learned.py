"""Models fitted on the fact table's history: calibration of the feed's value estimate and clustering of stocks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.provenance import is_provisional
from closebook.operators.clustering import fit_centres, nearest_centre
from closebook.reports.market import sum_measure
from closebook.schema import CLOSE, VALUE, VOLUME
from closebook.session import staged


def fit_value_factors(table: DataFrame, test_start_date: date) -> DataFrame:
    """Fit a least-squares `factor` per stock that predicts the official traded value from close times volume.

    Rows before `test_start_date` are the training set. The rest are the test set for `predicted_value` and `actual_value`.
    """
    samples = table.filter(
        ~is_provisional()
        & (F.col(CLOSE) > 0)
        & (F.col(VOLUME) > 0)
        & (F.col(VALUE) > 0)
    )
    estimate = F.col(CLOSE).cast("double") * F.col(VOLUME).cast("double")
    value = F.col(VALUE).cast("double")
    is_train = F.col("trade_date") < test_start_date
    factor = F.sum(F.when(is_train, estimate * value)) / F.sum(
        F.when(is_train, estimate * estimate)
    )
    stock_factors = samples.groupBy("share_code").agg(
        F.count_if(is_train).alias("train_rows"),
        factor.alias("factor"),
        F.count_if(~is_train).alias("test_rows"),
        sum_measure(F.when(~is_train, F.col(VALUE))).alias("actual_value"),
        (factor * F.sum(F.when(~is_train, estimate))).alias("predicted_value"),
    )
    return stock_factors.filter(F.col("train_rows") > 0)


def segment_by_liquidity(
    table: DataFrame, known_codes: DataFrame, num_segments: int = 3
) -> DataFrame:
    """Cluster the known stocks by trading frequency (`active_share`) and traded value (`log_value`).

    Both features are standardised and weighted equally. `segment` is numbered from 0 by ascending mean `log_value`.
    """
    mean_value = F.sum(F.greatest(VALUE, F.lit(0))).cast("double") / F.count("*")
    stock_features = table.groupBy("share_code").agg(
        (F.count_if(F.col(VOLUME) > 0) / F.count("*")).alias("active_share"),
        F.log1p(mean_value).alias("log_value"),
    )
    stock_features = staged(
        stock_features.join(known_codes, "share_code", "left_semi"), "liquidity"
    )

    scaled_cols = _standardise_features(stock_features, ["log_value", "active_share"])
    points = stock_features.withColumns(scaled_cols)
    centres = fit_centres(points, list(scaled_cols), num_segments)
    segment = nearest_centre(list(scaled_cols), centres) if centres else F.lit(0)
    return points.select(*stock_features.columns, segment.alias("segment"))


def _standardise_features(df: DataFrame, features: list[str]) -> dict[str, Column]:
    """Return expressions that scale each feature to mean 0 and variance 1, or to 0 if it is constant."""
    agg_funcs = (F.min, F.max, F.avg, F.stddev_pop)
    feature_stats = df.agg(
        *(F.array(*(agg_func(name) for agg_func in agg_funcs)) for name in features)
    ).first()

    def standardise(
        name: str, min_value: float, max_value: float, mean: float, stddev: float
    ) -> Column:
        if min_value == max_value:
            return F.lit(0.0)
        # Round the statistics because the last digits of a floating-point sum depend on row order.
        return (F.col(name) - min_value) / float(f"{stddev:.6g}") - round(
            (mean - min_value) / stddev, 3
        )

    return {
        f"scaled_{name}": standardise(name, *stats)
        for name, stats in zip(features, feature_stats)
    }
