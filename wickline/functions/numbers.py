"""Numeric column helpers. Stages store numbers as either finite values or null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept "1d", "0x1p3" and "NaN".
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null in a column or SQL expression. Relies on Spark ordering NaN above infinity."""
    if isinstance(value, str):
        return F.expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse a double from decimal or scientific notation, or an integer from an integer literal. Return null otherwise."""
    if sql_type == "double":
        return F.when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
        )
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``. The result is exact even for negative and large values."""
    return value - F.pmod(value, F.lit(step))
