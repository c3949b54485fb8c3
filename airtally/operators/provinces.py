"""Province code-to-name lookup and the joins that use it.

The lookup is broadcast when its source file is small enough, so a province with most of the
traffic does not skew the join onto a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    split,
    struct,
    when,
)

from airtally.sizing import broadcast_if_small, fit_in_broadcast

ACCEPTED = "accepted"
DUPLICATE = "duplicate"
MALFORMED = "malformed"

_WELL_FORMED = "province_code IS NOT NULL AND province IS NOT NULL"
# Spark map lookups are linear scans, so a join is faster for larger lookups.
_MAX_INLINE_ENTRIES = 200


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line of the province file into a code, name and validation status.

    Lines missing a code or name are malformed. The first well-formed line per code is accepted,
    and later ones are marked as duplicates.
    """
    is_well_formed = expr(_WELL_FORMED)
    code_window = Window.partitionBy("province_code")
    first_line_no = F.min(when(is_well_formed, col("line_no"))).over(code_window)
    status = (
        when(~is_well_formed, MALFORMED)
        .when(col("line_no") == first_line_no, ACCEPTED)
        .otherwise(DUPLICATE)
    )
    return _parse_lines(lines).withColumn("status", status)


def lookup(lines: DataFrame) -> DataFrame:
    """Return (province_code, province) for accepted lines. Codes are unique; names may repeat."""
    if not fit_in_broadcast(lines):
        return _deduplicate_by_code(lines)
    # Coalesce to one partition to deduplicate without a shuffle.
    return broadcast(_deduplicate_by_code(lines.coalesce(1)))


def inline_lookup_if_small(province_lookup: DataFrame) -> Column | DataFrame:
    """Inline a small lookup as a column expression so ``left_join_province`` can skip the join."""
    entries = province_lookup.selectExpr("hex(province_code)", "hex(province)").take(
        _MAX_INLINE_ENTRIES + 1
    )
    if not 0 < len(entries) <= _MAX_INLINE_ENTRIES:
        return province_lookup
    pairs = ", ".join(f"X'{code}', X'{name}'" for code, name in entries)
    return expr(
        f"try_element_at(CAST(map({pairs}) AS map<string, string>), province_code)"
    )


def backfill_lookup(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the lookup, backfilling each missing code from its latest well-formed edit.

    Timestamp ties are broken by the highest ``edit_no``. Existing codes keep their names.
    """
    base_lookup = _deduplicate_by_code(lines)
    latest_name = max_by("province", struct("edited_at", "edit_no")).alias("province")
    latest_edits = (
        _parse_lines(edits)
        .filter(_WELL_FORMED)
        .groupBy("province_code")
        .agg(latest_name)
    )
    return broadcast_if_small(
        base_lookup.unionByName(unknown(latest_edits, base_lookup)), lines, edits
    )


def inner_join_province(df: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Add ``province``, dropping rows whose code is null or not in the lookup."""
    return df.join(province_lookup, "province_code")


def left_join_province(df: DataFrame, province_lookup: Column | DataFrame) -> DataFrame:
    """Add ``province``, which is null where the code is null or not in the lookup."""
    if isinstance(province_lookup, Column):
        return df.withColumn("province", province_lookup)
    return df.join(province_lookup, "province_code", "left")


def unknown(df: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Return the unmatched rows that ``inner_join_province`` drops."""
    return df.join(province_lookup, "province_code", "left_anti")


def build_name_history(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per code, with [valid_from, valid_until) intervals.

    Null bounds are open-ended. When edits share a timestamp, all but the one with the highest
    ``edit_no`` get an empty interval.
    """
    valid_edits = _parse_lines(edits).filter(_WELL_FORMED)
    versions = _deduplicate_by_code(lines).unionByName(
        valid_edits, allowMissingColumns=True
    )
    version_window = Window.partitionBy("province_code").orderBy("edited_at", "edit_no")
    intervals = versions.select(
        "province_code",
        "province",
        col("edited_at").alias("valid_from"),
        lead("edited_at").over(version_window).alias("valid_until"),
    )
    return broadcast_if_small(intervals, lines, edits)


def join_province_as_of(
    df: DataFrame, history: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add the ``province`` valid as of each row's ``timestamp_col``, or null if there is none."""
    intervals = history.withColumnRenamed("province_code", "span_code")
    join_condition = (
        (col("province_code") == col("span_code"))
        & (isnull("valid_from") | (col("valid_from") <= col(timestamp_col)))
        & (isnull("valid_until") | (col(timestamp_col) < col("valid_until")))
    )
    return df.join(intervals, join_condition, "left").select(*df.columns, "province")


def _deduplicate_by_code(lines: DataFrame) -> DataFrame:
    by_code = _parse_lines(lines).filter(_WELL_FORMED).groupBy("province_code")
    return by_code.agg(min_by("province", "line_no").alias("province"))


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Split code and name on ASCII whitespace. Consecutive separators yield an empty token."""
    tokens = split("line_text", r"\s")
    code, name = (nullif(get(tokens, index), lit("")) for index in (0, 1))
    return lines.withColumns({"province_code": code, "province": name})
