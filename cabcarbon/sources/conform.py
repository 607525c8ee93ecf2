"""Conform trip files of any layout to the canonical raw trip columns.

Trip files drift over the years: column names change case, types change
(``passenger_count`` is ``bigint`` in one layout and ``double`` in another),
and some monthly files lack columns altogether.  Each layout is conformed on
its own with explicit casts, and the layouts are then concatenated by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType

from cabcarbon.config import DEFAULT_FLEETS, FleetSpec
from cabcarbon.functions.numeric import round_half_even_int
from cabcarbon.schema import RAW_COLUMNS, RAW_SCHEMA

# Canonical raw column -> column name in the trip files (compared in lower case).
_SOURCE_NAMES = {
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "pu_location_id": "pulocationid",
    "do_location_id": "dolocationid",
    "payment_type": "payment_type",
    "total_amount": "total_amount",
}
_INT_COLUMNS = {"passenger_count", "pu_location_id", "do_location_id", "payment_type"}


class MissingTimestampColumn(ValueError):
    """No file of a fleet has its pickup or dropoff column."""


def _lower_map(df: DataFrame) -> dict[str, str]:
    return {name.lower(): name for name in df.columns}


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def _timestamp(df: DataFrame, name: str | None) -> Column:
    if name is None:
        return F.lit(None).cast("timestamp_ntz")
    dtype = df.schema[name].dataType
    col = _ref(name)
    if isinstance(dtype, TimestampNTZType):
        return col
    if isinstance(dtype, TimestampType):
        # A zoned timestamp is shown in the session zone, then kept as wall-clock time.
        return col.cast("timestamp_ntz")
    return col.cast("timestamp_ntz")


def conform_layout(
    df: DataFrame,
    fleet: FleetSpec,
    *,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Map one trip layout to the raw columns (see :data:`cabcarbon.schema.RAW_COLUMNS`).

    Columns are matched by name ignoring case.  A column the layout lacks is a
    typed NULL.  Counts and codes become ``int``, fractions rounding half to
    even; distances and amounts are kept as they are, NaN included.
    ``extra_columns`` (for example ``source_file``) are passed through.
    """
    names = _lower_map(df)
    cols: list[Column] = [F.lit(fleet.name).alias("cab_color")]
    cols.append(_timestamp(df, names.get(fleet.pickup_column.lower())).alias("pickup_datetime"))
    cols.append(_timestamp(df, names.get(fleet.dropoff_column.lower())).alias("dropoff_datetime"))
    for target in RAW_COLUMNS[3:]:
        source = names.get(_SOURCE_NAMES[target])
        if target in _INT_COLUMNS:
            value = (
                F.lit(None).cast("int")
                if source is None
                else round_half_even_int(_ref(source), df.schema[source].dataType)
            )
        else:
            value = F.lit(None).cast("double") if source is None else _ref(source).cast("double")
        cols.append(value.alias(target))
    for extra in extra_columns:
        source = names.get(extra.lower())
        cols.append((_ref(source) if source else F.lit(None).cast("string")).alias(extra))
    return df.select(*cols)


def require_timestamps(fleet: FleetSpec, frames: Iterable[DataFrame]) -> None:
    """Fail, naming the column, when no layout of a fleet has its pickup or dropoff column."""
    present: set[str] = set()
    for df in frames:
        present.update(_lower_map(df))
    for column in (fleet.pickup_column, fleet.dropoff_column):
        if column.lower() not in present:
            raise MissingTimestampColumn(f"no {fleet.name} trip file has the column {column}")


def conform_trips(
    layouts: Sequence[tuple[FleetSpec, DataFrame]],
    fleets: Sequence[FleetSpec] = DEFAULT_FLEETS,
    *,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Conform and concatenate every layout of every fleet into one raw trip table.

    ``layouts`` pairs each trip-file layout with its fleet.  A fleet with no
    layout contributes no rows.  The result has one row per source row.
    """
    by_fleet: dict[str, list[DataFrame]] = {}
    for fleet, df in layouts:
        by_fleet.setdefault(fleet.name, []).append(df)
    conformed: list[DataFrame] = []
    for fleet in fleets:
        frames = by_fleet.get(fleet.name, [])
        if not frames:
            continue
        require_timestamps(fleet, frames)
        conformed.extend(conform_layout(df, fleet, extra_columns=extra_columns) for df in frames)
    if not conformed:
        spark = SparkSession.active()
        fields = list(RAW_SCHEMA.fields) + [StructField(c, StringType(), True) for c in extra_columns]
        return spark.createDataFrame([], StructType(fields))
    out = conformed[0]
    for df in conformed[1:]:
        out = out.unionByName(df)
    return out
