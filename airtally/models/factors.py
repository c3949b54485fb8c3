"""Multiplicative model of the effects of province, hour of day and day on the failure rate."""

from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtally.functions.numbers import double_array_literal
from airtally.functions.times import day_of, hour_of_day
from airtally.session import cached

FACTORS = ("province", "hour", "day")


def fit_failure_factors(hourly_outcomes: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit one multiplier per level of each factor by iterative proportional fitting.

    A notification's expected failure rate is the overall rate times its three multipliers. Each
    step aggregates the cached counts per province and hour, and collects one value per level.
    """
    spark = hourly_outcomes.sparkSession
    keys = "province", hour_of_day("hour").alias("hour"), day_of("hour")
    with cached(hourly_outcomes.select(*keys, "order_count", "fail_count")) as counts:
        levels = (
            counts.unpivot(
                ["order_count", "fail_count"], list(FACTORS), "factor", "level"
            )
            .groupBy("factor", "level")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("fail_count").alias("fail_count"),
            )
            .toArrow()
        )
        with cached(_encode_levels(counts, levels)) as cells:
            multipliers = _fit_multipliers(
                cells, levels, iterations if levels.num_rows else 0
            )
    return spark.createDataFrame(
        levels.append_column("multiplier", pa.array(multipliers))
    )


def _encode_levels(counts: DataFrame, levels: pa.Table) -> DataFrame:
    """Replace each factor level in ``counts`` with its row index in ``levels``."""
    indexed_levels = levels.append_column(
        "number", pa.array(range(levels.num_rows), pa.int32())
    )
    level_indices = counts.sparkSession.createDataFrame(indexed_levels)
    for factor in FACTORS:
        lookup = level_indices.filter(col("factor") == factor).selectExpr(
            f"level AS {factor}", "number"
        )
        counts = (
            counts.join(lookup, factor).drop(factor).withColumnRenamed("number", factor)
        )
    return counts


def _fit_multipliers(cells: DataFrame, levels: pa.Table, iterations: int) -> np.ndarray:
    orders, observed = (
        levels[name].to_numpy() for name in ("order_count", "fail_count")
    )
    multipliers = np.ones(levels.num_rows)
    for factor in FACTORS * iterations:
        current = double_array_literal(multipliers)
        weighted = col("order_count") * prod(current[col(name)] for name in FACTORS)
        for level, exposure in cells.groupBy(factor).agg(F.sum(weighted)).collect():
            if expected := exposure * observed.sum() / orders.sum():
                multipliers[level] *= observed[level] / expected
    return multipliers
