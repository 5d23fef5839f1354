"""Run reports against the published fact table, given only its catalog name or warehouse location."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import repair
from closebook.reports import estimates, market, table_audits
from closebook.storage.warehouse import Warehouse

REPORTS = {
    "yearly_summary": market.yearly_totals,
    "yearly_stock_figures": market.yearly_stock_figures,
    "daily_market_summary": market.daily_totals,
    "provisional_rows_by_date": market.provisional_counts,
    "trading_days_per_stock": market.rows_per_stock,
    "monthly_stock_bars": market.monthly_bars,
    "top_traded_stocks": market.most_traded_stocks,
    "rolling_stock_trend": market.rolling_trend,
    "date_range_slice": market.rows_between,
    "stock_history": market.rows_of_stock,
    "repair_preview": repair.dirty_spellings,
    "repair_conflicts": repair.conflicts,
    "repair_leftovers": repair.beyond_repair,
    "residual_dirt": repair.residual_dirt,
    "unsettled_provisional_rows": table_audits.passed_over_quotes,
    "measure_consistency_audit": table_audits.inconsistent_measures,
    "close_continuity_audit": table_audits.broken_close_chain,
    "coverage_gaps": table_audits.missing_runs,
    "stale_provisional_rows": table_audits.stale_quotes,
    "approx_value_quantiles": estimates.value_quantiles,
}


def run_report(
    spark: SparkSession, table: str, report_name: str, **parameters: object
) -> DataFrame:
    """Run one of the `REPORTS` with its parameters, such as a share code or date range. Nothing is written."""
    if report_name not in REPORTS:
        raise ValueError(
            f"{report_name} needs more than the fact table. Choose from: {', '.join(REPORTS)}"
        )
    return REPORTS[report_name](open_table(spark, table), **parameters)


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the fact table by catalog name or warehouse location. Raise `FileNotFoundError` if neither exists."""
    if all(
        part.isidentifier() for part in table.split(".")
    ) and spark.catalog.tableExists(table):
        return spark.table(table)
    fact_table = Warehouse(spark, table).trading
    if not fact_table.exists():
        raise FileNotFoundError(f"There is no fact table at {table}")
    return fact_table.read()
