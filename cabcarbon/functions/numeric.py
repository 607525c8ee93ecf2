"""Numeric helpers whose results do not depend on evaluation order or engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

# Exact type used to add up kilograms of CO2: every trip value carries at most
# six decimals, so sums in this type are exact and independent of the order in
# which partitions are combined.
KG_DECIMAL = "decimal(24,6)"


def round_half_even_int(col: Column, source_type: DataType) -> Column:
    """Convert a numeric column to ``int``; fractions round half to even (1.5 -> 2, 2.5 -> 2).

    Values that cannot be an int (NaN, out of range) become NULL.
    """
    if isinstance(source_type, (DoubleType, FloatType, DecimalType)):
        col = F.bround(col, 0)
    return col.try_cast("int")


def round_to_micro(col: Column) -> Column:
    """Round a double to 6 decimals, half away from zero, by scaling to an integer.

    ``round(x, 6)`` rounds the decimal expansion of the double, which differs
    from scaling by 10**6 and rounding for values such as 1.0000005; the
    scaled form is the conventional one for doubles.
    """
    return F.round(col * F.lit(1_000_000.0)) / F.lit(1_000_000.0)


def exact_kg(col: Column) -> Column:
    """A kilogram value as an exact decimal for order-independent sums."""
    return col.cast(KG_DECIMAL)


def canonical_double(col: Column) -> Column:
    """Map every NaN to one NaN and -0.0 to 0.0, so equal values hash equally."""
    return F.when(F.isnan(col), F.lit(float("nan"))).when(col == 0.0, F.lit(0.0)).otherwise(col)
