"""Line-level log reports: ingestion, parsed events, rejected lines and data quality."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.numbers import cast_decimals_for_output
from airtally.jobs.ingest import ingest
from airtally.operators import events, provinces, quality, sampling, sends
from airtally.plans.dataset import Dataset
from airtally.session import new_work_folder
from airtally.sinks.store import Store
from airtally.sinks.tables import REJECTED_LINES


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the nine known fields of every JSON object in the log into a table."""
    ingested = ingest(Dataset(spark, data_dir).log(), new_work_folder(spark, "ingest"))
    return cast_decimals_for_output(ingested.objects().drop("file_name"))


def notify_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid notification with its success flag, amount, duration and time keys."""
    fact_columns = (
        "line_id",
        "request_id",
        "province_code",
        "ok",
        "money",
        "duration_ms",
    )
    notifications = Dataset(spark, data_dir).notifications()
    return cast_decimals_for_output(
        notifications.select(*fact_columns, "day", "hour", "minute")
    )


def send_orders_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid send request as a flat row."""
    return cast_decimals_for_output(
        sends.flatten(Dataset(spark, data_dir).sends(), "line_id")
    )


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid log lines with their rejection reason."""
    rejected = events.rejected(events.classify(Dataset(spark, data_dir).log()))
    return Store.scratch(spark, "rejects").save(REJECTED_LINES, rejected)


def province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line of the province file as accepted, duplicate or malformed."""
    validated = provinces.validate_lines(Dataset(spark, data_dir).province_lines())
    return validated.selectExpr(
        "line_no", "province_code AS code", "province", "status"
    )


def unknown_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events excluded from province metrics because their code is not in the lookup."""
    dataset = Dataset(spark, data_dir)
    unmatched = provinces.unknown(dataset.events(), dataset.lookup())
    return unmatched.select("line_id", "kind", "request_id", "province_code")


def unknown_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a province for each unknown code based on its orders, to help fix the lookup."""
    dataset = Dataset(spark, data_dir)
    return quality.suggest_provinces(dataset.events(), dataset.lookup())


def clock_faults(
    spark: SparkSession, data_dir: str, longest_wait_days: int = 30
) -> DataFrame:
    """Count implausible recharge times per gateway and show their effect on its mean."""
    return quality.detect_clock_faults(
        Dataset(spark, data_dir).notifications(), longest_wait_days
    )


def log_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by outcome, to find gateways writing malformed or duplicate lines."""
    return quality.count_lines_by_file(Dataset(spark, data_dir).log())


def log_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of each event kind to detect schema drift."""
    return quality.profile_fields(Dataset(spark, data_dir).log())


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted notification sample, stratified by province and outcome."""
    dataset = Dataset(spark, data_dir)
    enriched = provinces.left_join_province(dataset.notifications(), dataset.lookup())
    lines = enriched.select("line_id", "province", "ok", "request_id", "money")
    return cast_decimals_for_output(
        sampling.stratified_sample(lines, ["province", "ok"], size, seed)
    )
