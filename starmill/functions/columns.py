"""Scalar column helpers used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_before(c: Column | str, sep: str = "-") -> Column:
    """Text before the first ``sep``: the whole value without one, empty if it
    starts with one, NULL for NULL. Equal to ``split(c, sep)[0]``."""
    return F.substring_index(_col(c), sep, 1)


def model_category(model_id: Column | str = "Model_ID") -> Column:
    """A model's category: the text of its ID before the first hyphen."""
    return prefix_before(model_id, "-")


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0,
    in ANSI mode or not."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def to_text(c: Column | str) -> Column:
    """A number as decimal text (NULL stays NULL)."""
    return _col(c).cast("string")


# A decimal number after trimming spaces: optional sign, digits with an
# optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def whole_number_text(c: Column | str) -> Column:
    """Integer part of a decimal text (fraction dropped toward zero) as text,
    or NULL when the trimmed text is not a decimal number. Cast the result
    with ``try_cast`` to detect values out of the target type's range."""
    t = F.trim(_col(c))
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(DECIMAL_PATTERN), whole)
