"""Reading the emission-factor lookup.

The lookup is hand-kept and read as text.  Only the vehicle type (kept
exactly, case and spaces included) and the grams of CO2 per mile are used.
The factor is parsed strictly: surrounding white space is removed, empty text
is NULL, and any other text that is not a number fails the job instead of
silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_factor(text: Column) -> Column:
    """Strict text -> double parse of a factor; raises on text that is not a number."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    # A cast alone would also take texts like 380d, 0x1p3 or NaN.
    parsed = F.when(trimmed.rlike(_NUMBER), trimmed.try_cast("double"))
    return (
        F.when(trimmed.isNull() | (trimmed == ""), F.lit(None).cast("double"))
        .when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit("emission factor is not a number: '"), text, F.lit("'"))).cast(
                "double"
            ),
        )
        .otherwise(parsed)
    )


def load_emission_factors(table: DataFrame) -> DataFrame:
    """``vehicle_type string, co2_grams_per_mile double``, one row per lookup row."""
    return table.select(
        F.col("vehicle_type").cast("string").alias("vehicle_type"),
        parse_factor(F.col("co2_grams_per_mile").cast("string")).alias("co2_grams_per_mile"),
    )


def read_factor_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed lookup CSV with every column as text, spaces kept; a doubled quote stands for one."""
    return spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)


def read_emission_factor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed lookup CSV as text, then parse it like :func:`load_emission_factors`."""
    return load_emission_factors(read_factor_text(spark, path))
