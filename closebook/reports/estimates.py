"""Approximate aggregates from fixed-size sketches. Each task shuffles a few kilobytes regardless of input size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.cleaning import EXPORT_RULES
from closebook.schema import KEY_COLUMNS, TOTAL, VALUE
from closebook.session import staged

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error is at most 1/2000 of the row count.
_RANK_ACCURACY = 2_000

# Values below this have at most 15 digits and round-trip through a double without losing precision.
_MAX_EXACT_IN_DOUBLE = 10**11

# The frequency error is less than 0.1% of the row count.
_MAX_TRACKED_CODES = 4_096


def estimate_export_cardinality(lines: DataFrame) -> DataFrame:
    """Return each year's exact count of valid export lines and approximate distinct counts of stocks, days and keys."""

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _REGISTER_BITS)
        )

    return (
        EXPORT_RULES.clean(lines)
        .groupBy(F.year("trade_date").alias("yr"))
        .agg(
            F.count("*").alias("row_count"),
            estimate_distinct("share_code").alias("stocks"),
            estimate_distinct("trade_date").alias("trading_days"),
            estimate_distinct(*KEY_COLUMNS).alias("stock_days"),
        )
    )


def value_quantiles(table: DataFrame) -> DataFrame:
    """Return each year's count of positive traded values and the stored values that approximate p50, p90 and p99."""
    positive_values = table.filter(F.col(VALUE) > 0).select(
        F.year("trade_date").alias("yr"), VALUE
    )
    as_double = F.col(VALUE).cast("double")
    approx_quantiles = positive_values.groupBy("yr").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(as_double, list(_QUANTILES.values()), _RANK_ACCURACY).alias(
            "estimates"
        ),
    )

    # Merging sketches is nondeterministic, so materialize the result once for both uses below.
    yearly_estimates = staged(approx_quantiles, "quantiles")

    # The sketch uses doubles. An estimate too large to cast back exactly is looked up among the stored values;
    # Parquet statistics prune that scan to the few row groups containing such values.
    def find_stored_value(index: int) -> Column:
        estimate = F.col("estimates")[index]
        return F.max(F.when(as_double == estimate, F.col(VALUE)))

    large_values = positive_values.filter(F.col(VALUE) >= _MAX_EXACT_IN_DOUBLE).join(
        F.broadcast(yearly_estimates), "yr"
    )
    grouped = large_values.unionByName(
        yearly_estimates, allowMissingColumns=True
    ).groupBy(yearly_estimates.columns)
    quantiles = [
        F.coalesce(
            find_stored_value(index), F.col("estimates")[index].try_cast(TOTAL)
        ).alias(name)
        for index, name in enumerate(_QUANTILES)
    ]
    return grouped.agg(*quantiles).drop("estimates")


def estimate_frequent_codes(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return codes that make up at least `min_support` of the export lines with a share code, with their `approx_rows`.

    The threshold is 75% of `min_support`, so sketch error can neither exclude a frequent code nor include one with
    less than half that support.
    """
    threshold = 0.75 * min_support
    num_candidates = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_CODES, 16 * num_candidates)
    sketch = EXPORT_RULES.codes(lines).agg(
        F.call_function(
            "approx_top_k",
            F.col("share_code"),
            F.lit(num_candidates),
            F.lit(max_tracked),
        ).alias("top"),
        F.count("*").alias("lines"),
    )
    top_codes = sketch.select(
        "lines", F.inline("top").alias("share_code", "approx_rows")
    )
    return top_codes.filter(F.col("approx_rows") >= F.col("lines") * threshold).drop(
        "lines"
    )
