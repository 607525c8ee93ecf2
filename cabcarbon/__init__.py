"""Carbon accounting for taxi fleets on Apache Spark.

Trip files of several layouts are conformed into one raw trip table, repeated
and implausible trips are removed, each trip is enriched with CO2, speed and
calendar features from an emission-factor lookup, and a set of emission
reports is produced per fleet.  Every step is a ``DataFrame -> DataFrame``
transformation built from Spark's own functions, so the same code runs on a
laptop and on a cluster.
"""

from cabcarbon.config import (
    DEFAULT_FLEETS,
    DEFAULT_PERIOD,
    DEFAULT_RULES,
    CleaningRules,
    FleetSpec,
    Period,
)

__all__ = [
    "DEFAULT_FLEETS",
    "DEFAULT_PERIOD",
    "DEFAULT_RULES",
    "CleaningRules",
    "FleetSpec",
    "Period",
]
