"""Root cause analysis: attribute each failure surge to slices of the traffic.

Expected failures come from baseline rates per province and result code, measured outside incidents.
Every slice (a combination of province, gateway, amount and result code) is scored on observed
versus expected failures with the expectation-based Poisson scan statistic (Neill et al., 2005).
The top-scoring slice whose excess is homogeneous across its child slices is selected as a cause.
Its orders are excluded, and the search repeats until no slice reaches the score threshold.
"""

from itertools import combinations, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from airtally.models import surges
from airtally.models.surges import EXPOSURES
from airtally.session import materialize

DIMENSIONS = (*EXPOSURES, "result_code")

_SUM_COLUMNS = ("order_count", "fail_count", "expected_failures")
_MIN_EVIDENCE = surges.MIN_LOG_LIKELIHOOD_RATIO / 2
# Score penalty for each province, gateway or amount that a slice specifies. It prevents attributing
# a surge to a value by chance, or to a value that all orders share.
_EVIDENCE_PER_EXPOSURE = 2
# Smoothing term added to the baseline failure rate, so that a result code absent from the baseline
# does not get an infinite score.
_DOUBT = 0.005
# Dispersion allowed in a homogeneous slice beyond sampling noise, as a fraction of its excess.
_HETEROGENEITY_TOLERANCE = 0.05
_Z_SCORE_THRESHOLD = 3


def explain_surges(events: DataFrame, province_names: DataFrame) -> DataFrame:
    """Return each incident's disjoint root causes, strongest first, followed by a residual row.

    In a cause, a null dimension means "any". The residual row has ``is_cause`` false and holds the
    unexplained failures. ``fail_count`` is a row's observed failures, ``expected_failures`` its
    baseline expectation, and ``excess_share`` its fraction of the incident's excess failures.
    """
    counts = materialize(surges.count_orders(events, province_names))
    incidents = materialize(surges.detect_incident_hours(counts))
    active_leaves = leaves = materialize(
        _compare_to_baseline(counts.join(incidents, "hour", "left"))
    )
    cause_tables = []
    for rank in count(1):
        # Each pass collects at most one row per incident, so the time range bounds its size.
        cause_tables.append(
            _select_top_slices(active_leaves).withColumn("place", lit(rank)).toArrow()
        )
        causes = events.sparkSession.createDataFrame(pa.concat_tables(cause_tables))
        residual_leaves = _exclude_explained_leaves(leaves, causes)
        if not cause_tables[-1].num_rows:
            return _build_report(causes, residual_leaves)
        active_leaves = residual_leaves.join(
            causes.filter(col("place") == rank), "incident", "left_semi"
        )


def _compare_to_baseline(counts: DataFrame) -> DataFrame:
    """Sum orders, failures and expected failures per incident and leaf (finest-grained slice)."""
    province_total = F.sum(F.sum("order_count")).over(Window.partitionBy("province"))
    baseline_rates = (
        counts.filter("incident IS NULL")
        .groupBy("province", "result_code")
        .agg((F.sum("order_count") / province_total).alias("rate"))
        .filter("result_code IS NOT NULL")
    )
    incident_counts = counts.filter("incident IS NOT NULL")
    keys = "incident", *DIMENSIONS
    observed = incident_counts.selectExpr(
        *keys, "order_count", "nvl2(result_code, order_count, 0)", "0D"
    )
    expected = (
        incident_counts.groupBy("incident", *EXPOSURES)
        .agg(F.sum("order_count").alias("exposed"))
        .join(baseline_rates, "province")
        .selectExpr(*keys, "0L", "0L", "exposed * rate")
    )
    return (
        observed.union(expected)
        .toDF(*keys, *_SUM_COLUMNS)
        .groupBy(*keys)
        .agg(*_sum_aggregates())
    )


def _aggregate_slices(leaves: DataFrame) -> DataFrame:
    """Aggregate leaves into every slice with failures. ``order_count`` covers all result codes."""
    grouping_sets = [
        ["incident", *subset]
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    orders_across_codes = F.max("order_count").over(
        Window.partitionBy("incident", *EXPOSURES)
    )
    return (
        leaves.groupingSets(grouping_sets, "incident", *DIMENSIONS)
        .agg(*_sum_aggregates())
        .withColumn("order_count", orders_across_codes)
        .filter("fail_count > 0")
        .select("incident", struct(*DIMENSIONS).alias("cause"), *_SUM_COLUMNS)
    )


def _select_top_slices(leaves: DataFrame) -> DataFrame:
    """Select each incident's top-scoring homogeneous slice with significant excess, if any."""
    slices = materialize(_aggregate_slices(leaves))
    observed = col("fail_count")
    expected = expr(f"expected_failures + {_DOUBT} * order_count")
    num_exposures = expr(
        " + ".join(f"int(cause.{name} IS NOT NULL)" for name in EXPOSURES)
    )
    score = F.round(
        surges.deviance(observed, expected) - _EVIDENCE_PER_EXPOSURE * num_exposures, 6
    )
    candidates = slices.filter((observed > expected) & (score >= _MIN_EVIDENCE))
    sort_key = struct(-score, isnull("cause.result_code"), "cause")
    return (
        candidates.join(
            _find_overdispersed_slices(candidates, slices),
            ["incident", "cause"],
            "left_anti",
        )
        .groupBy("incident")
        .agg(min_by(struct("cause", *_SUM_COLUMNS), sort_key).alias("best"))
        .select("incident", "best.*")
    )


def _find_overdispersed_slices(candidates: DataFrame, slices: DataFrame) -> DataFrame:
    """Find candidates whose excess is concentrated in some of their provinces, gateways or amounts.

    Dispersion is Pearson's statistic against a uniform excess rate, corrected for sampling noise.
    """
    parent_keys = (
        when(
            isnotnull(f"cause.{name}"),
            col("cause").withField(name, lit(None).cast("string")),
        )
        for name in EXPOSURES
    )
    child_slices = slices.select(
        "incident",
        struct(*_SUM_COLUMNS).alias("part"),
        posexplode(array(*parent_keys)).alias("by", "cause"),
    )
    excess = expr("fail_count - expected_failures")
    expected_if_uniform = col("part.expected_failures") + excess * expr(
        "part.order_count / order_count"
    )
    dispersion = F.sum(
        col("part.fail_count") / expected_if_uniform * (col("part.fail_count") - 1)
    )
    threshold = _Z_SCORE_THRESHOLD * sqrt(
        2 * F.count("*")
    ) + _HETEROGENEITY_TOLERANCE * F.max(excess)
    return (
        child_slices.join(candidates, ["incident", "cause"])
        .groupBy("incident", "cause", "by")
        .agg((dispersion - F.max("fail_count") > threshold).alias("is_uneven"))
        .filter("is_uneven")
    )


def _exclude_explained_leaves(leaves: DataFrame, causes: DataFrame) -> DataFrame:
    """Return the leaves that match none of their incident's causes."""
    cause_keys = causes.select(col("incident").alias("explained"), "cause")
    matches_cause_sql = " AND ".join(
        f"(cause.{name} IS NULL OR cause.{name} = {name})" for name in DIMENSIONS
    )
    return leaves.join(
        cause_keys, expr(f"incident = explained AND {matches_cause_sql}"), "left_anti"
    )


def _build_report(causes: DataFrame, residual_leaves: DataFrame) -> DataFrame:
    incident_window = Window.partitionBy("incident")
    is_cause = isnotnull("cause")
    zero_residuals = causes.select(
        "incident", *(lit(0).alias(name) for name in _SUM_COLUMNS)
    )
    residuals = (
        residual_leaves.select("incident", *_SUM_COLUMNS)
        .union(zero_residuals)
        .groupBy("incident")
        .agg(*_sum_aggregates())
    )
    excess = expr("greatest(fail_count - expected_failures, 0)")
    excess_share = coalesce(
        try_divide(excess, F.sum(excess).over(incident_window)), lit(1)
    )
    return causes.unionByName(residuals, allowMissingColumns=True).select(
        "incident.*",
        F.sum("fail_count").over(incident_window).alias("incident_failures"),
        row_number()
        .over(incident_window.orderBy(asc_nulls_last("place")))
        .alias("place"),
        is_cause.alias("is_cause"),
        "cause.*",
        "fail_count",
        F.round("expected_failures", 3).alias("expected_failures"),
        F.round(excess_share, 4).alias("excess_share"),
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]
