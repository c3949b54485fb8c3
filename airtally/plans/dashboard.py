"""Dashboard metrics and trends, computed from the log files."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.numbers import cast_decimals_for_output
from airtally.operators import counters, durations, failures, figures, trends
from airtally.plans.dataset import Dataset
from airtally.sinks.store import Store
from airtally.sinks.tables import MINUTE_SUMMARY


def daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide daily totals of orders, amount, successes and recharge time."""
    return cast_decimals_for_output(
        figures.daily_totals(Dataset(spark, data_dir).tallies())
    )


def minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful recharges per minute across the network."""
    return figures.minute_successes(Dataset(spark, data_dir).tallies())


def hour_province_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed recharges per hour and province."""
    return Dataset(spark, data_dir).hourly_outcomes().drop("order_count")


def province_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes and orders per province."""
    dataset = Dataset(spark, data_dir)
    return figures.province_totals(dataset.tallies(), dataset.lookup())


def province_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by order count, with their success rates."""
    return figures.get_top_provinces(province_orders(spark, data_dir))


def hourly_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total amount of successful recharges per hour."""
    return cast_decimals_for_output(
        figures.hourly_successes(Dataset(spark, data_dir).tallies())
    )


def daily_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals using the keys and field names of the dashboard's key-value store."""
    day_counters = counters.build_day_counters(Dataset(spark, data_dir).tallies())
    return day_counters.toDF("hash_key", "field", "value")


def minute_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute trend using the keys and field names of the dashboard's key-value store."""
    minute_counters = counters.build_minute_counters(Dataset(spark, data_dir).tallies())
    return minute_counters.toDF("hash_key", "field", "value")


def minute_province_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a base aggregate for all five metrics per minute and province code, stored by day."""
    summary = figures.summarize_by_minute_and_province(
        Dataset(spark, data_dir).tallies()
    )
    return cast_decimals_for_output(
        Store.scratch(spark, "summary").save(MINUTE_SUMMARY, summary)
    )


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs by day, hour and province, with subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_for_output(trends.rollup(dataset.tallies(), dataset.lookup()))


def daily_province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten provinces by order count, with share and previous-day rank."""
    dataset = Dataset(spark, data_dir)
    return trends.rank_provinces_by_day(dataset.tallies(), dataset.lookup())


def minute_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled minute trend, with a daily running total and a moving mean."""
    return trends.fill_missing_minutes(Dataset(spark, data_dir).tallies())


def hourly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly success counts and amounts with the same hour a day and a week earlier."""
    return cast_decimals_for_output(
        trends.compare_hours(Dataset(spark, data_dir).tallies())
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of recharge time per day and province."""
    dataset = Dataset(spark, data_dir)
    return durations.compute_exact_percentiles(
        dataset.notifications(), dataset.lookup()
    )


def failure_code_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each province's failure result codes, with cumulative shares."""
    dataset = Dataset(spark, data_dir)
    return failures.rank_failure_codes(dataset.events(), dataset.lookup())


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each province's runs of consecutive hours with a failure rate of at least 50%."""
    return failures.outage_episodes(Dataset(spark, data_dir).hourly_outcomes())
