"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from cabcarbon.functions.numeric import (
    canonical_double,
    exact_kg,
    round_half_even_int,
    round_to_micro,
)
from cabcarbon.functions.time import (
    calendar_features,
    elapsed_seconds,
    ntz_literal,
    pickup_month,
    second_boundaries,
)

__all__ = [
    "calendar_features",
    "canonical_double",
    "elapsed_seconds",
    "exact_kg",
    "ntz_literal",
    "pickup_month",
    "round_half_even_int",
    "round_to_micro",
    "second_boundaries",
]
