"""Numeric and labelling expressions.

Ratios are rounded half-up exactly, in integer arithmetic, and stored as
``decimal(9,4)``: ``floor((2 * 10^4 * a + b) / (2 * b)) / 10^4`` for ``a >= 0``
and ``b > 0``. The integer floor division is written with ``pmod`` so that no
double or intermediate decimal rounding is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.schemas import AVG, MISSING_LABEL, POSITION_LABELS, UNKNOWN_POSITION

_WHOLE = T.DecimalType(38, 0)
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _floor_div(q: Column, d: Column) -> Column:
    """Exact floor of ``q / d`` for long ``q`` and positive long ``d``."""
    return ((q - F.pmod(q, d)).cast(_WHOLE) / d.cast(_WHOLE)).cast(T.LongType())


def ratio_half_up(num: Column, den: Column, scale: int = 4, dtype: T.DecimalType = AVG) -> Column:
    """``num / den`` rounded half-up to ``scale`` places; NULL when ``den`` is 0 or NULL.

    A value too large for ``dtype`` fails the job rather than being stored as something else.
    """
    factor = 10**scale
    q = num.cast(T.LongType()) * F.lit(2 * factor) + den.cast(T.LongType())
    d = den.cast(T.LongType()) * F.lit(2)
    scaled = _floor_div(q, d)
    value = scaled.cast(_WHOLE) / F.lit(factor).cast(_WHOLE)
    too_large = F.raise_error(F.concat(F.lit(f"does not fit {dtype.simpleString()}: "), value.cast(T.StringType())))
    return F.when((den != 0) & num.isNotNull(), F.coalesce(value.try_cast(dtype), too_large))


def percentage_half_up(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded half-up to 4 places; NULL when ``den`` is 0."""
    return ratio_half_up(num.cast(T.LongType()) * F.lit(100), den)


def safe_ratio(num: Column, den: Column) -> Column:
    """Like :func:`ratio_half_up`, but 0 when the divisor is 0 or NULL."""
    return F.coalesce(ratio_half_up(num, den), F.lit(0).cast(AVG))


def position_label(goal_keeper: Column, defender: Column, midfielder: Column, forward: Column) -> Column:
    """Label of the first position flag equal to 1, else ``Unknown``."""
    flags = (goal_keeper, defender, midfielder, forward)
    expr = None
    for flag, label in zip(flags, POSITION_LABELS):
        expr = F.when(flag == 1, F.lit(label)) if expr is None else expr.when(flag == 1, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_POSITION))


def missing_label(value: Column) -> Column:
    """The number as decimal text, or ``Data Missing`` when it is NULL."""
    return F.coalesce(value.cast(T.StringType()), F.lit(MISSING_LABEL))


def _trimmed(text: Column) -> Column:
    return F.trim(text)


def spelled_int(text: Column, dtype: T.DataType = T.IntegerType()) -> Column:
    """The integer of ``dtype`` that the text spells after trimming spaces, else NULL."""
    trimmed = _trimmed(text)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast(dtype))


def is_bad_number(text: Column, dtype: T.DataType = T.IntegerType()) -> Column:
    """True when non-blank text does not spell an integer of ``dtype``."""
    trimmed = _trimmed(text)
    return F.coalesce(trimmed != F.lit(""), F.lit(False)) & spelled_int(text, dtype).isNull()
