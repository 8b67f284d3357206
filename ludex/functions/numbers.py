"""Lenient reading of numbers held as text.

Raw exports carry numbers as text with padding, comma decimals, words and
``NaN``. Under ANSI mode a plain cast would fail the job, so every read goes
through ``try_cast``: text is trimmed and read as a decimal number, anything
unreadable (including ``NaN``) becomes NULL, and integer columns keep the
integer part (``'2.7'`` gives 2, ``'2019.0'`` gives 2019).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A decimal number, with an exponent if need be. Casts also read ``7f``, ``0x1p3`` and ``inf``.
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(c: str | Column) -> Column:
    """Text to double; unreadable text and NaN give NULL."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def read_int(c: str | Column) -> Column:
    """Text to int, keeping the integer part; out-of-range values give NULL."""
    return read_number(c).try_cast("int")


def clamp(c: Column, lo: int, hi: int) -> Column:
    """Clamp to ``[lo, hi]``; NULL becomes ``lo`` because ``greatest`` skips NULL."""
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def min_max_scale(value: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; NULL gives 0 and a constant range gives 0.5."""
    return (
        F.when(value.isNull(), F.lit(0.0))
        .when(hi == lo, F.lit(0.5))
        .otherwise((value - lo) / (hi - lo))
    )
