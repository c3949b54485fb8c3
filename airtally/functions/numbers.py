"""Monetary amounts, rates and sums that are deterministic across partitioning and row order."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import DecimalType

MONEY = "decimal(18,4)"
# Half of the smallest representable amount; totals that differ by less are considered equal.
MONEY_TOLERANCE = 0.00005

_MANTISSA = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PLAIN_NUMBER = _MANTISSA + r" *\z"
_SCIENTIFIC_NUMBER = _MANTISSA + r"[eE][+-]?[0-9]+ *\z"


def amount(text: Column) -> Column:
    """Parse a decimal below 10^14, rounded half away from zero to four places; null if invalid."""
    value = text.try_cast(MONEY)
    # An exponent like e-999999999 must not reach the decimal cast, which would try to expand it.
    magnitude = F.abs(text.try_cast("double"))
    return when(text.rlike(_PLAIN_NUMBER), value).when(
        text.rlike(_SCIENTIFIC_NUMBER),
        when(magnitude < 1e-5, 0).when(magnitude <= 1e14, value),
    )


def one_decimal_rate(numerator: str, denominator: str) -> Column:
    """Format the ratio of two counts to one decimal place, rounding half up: 1/4 is ``0.3``."""
    return F.round(col(numerator).cast("decimal(20,0)") / col(denominator), 1).cast(
        "string"
    )


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, giving 0 if none of them match."""
    value_col = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value_col).otherwise(0))


def stable_sum(column: str) -> Column:
    """Sum a double column as decimals to avoid order-dependent floating-point error.

    Groups with a value that does not fit the decimal type (NaN, or >= 10^20) are summed as doubles.
    """
    as_decimal = f"try_cast({column} AS decimal(38,18))"
    exact_sum = f"IF(count({as_decimal}) = count({column}), double(try_sum({as_decimal})), NULL)"
    return expr(f"coalesce({exact_sum}, sum({column}))")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal. Unlike scalars, it can change without recompiling generated code."""
    values_csv = ",".join(repr(float(value)) for value in values)
    return expr(f"CAST(split('{values_csv}', ',') AS array<double>)")


def cast_decimals_for_output(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply this last, after all aggregation.

    Decimals with a scale of 0 are cast to bigint instead and become null on overflow.
    """
    scales = {
        f.name: f.dataType.scale
        for f in df.schema
        if isinstance(f.dataType, DecimalType)
    }
    return df.withColumns(
        {
            name: col(name).try_cast("double" if scales[name] else "bigint")
            for name in scales
        }
    )
