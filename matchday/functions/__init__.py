"""Column expressions shared by the marts, reports and load jobs.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from matchday.functions.names import (
    display_name,
    first_last_name,
    raw_name,
    strip_placeholder,
    strip_placeholder_loose,
)
from matchday.functions.numbers import (
    missing_label,
    percentage_half_up,
    position_label,
    ratio_half_up,
    safe_ratio,
    spelled_int,
)

__all__ = [
    "display_name",
    "first_last_name",
    "missing_label",
    "percentage_half_up",
    "position_label",
    "ratio_half_up",
    "raw_name",
    "safe_ratio",
    "spelled_int",
    "strip_placeholder",
    "strip_placeholder_loose",
]
