"""Text cleaning and number-to-text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text, or text of white space only, becomes NULL; other text is unchanged."""
    c = _col(c)
    return F.when(c.rlike(r"\S"), c)


def clean_text(c: Column | str, width: int | None = None) -> Column:
    """Blank text to NULL, and text longer than ``width`` characters cut to its first ``width``."""
    c = blank_to_null(c)
    return c if width is None else F.substring(c, 1, width)


def nonempty(c: Column | str) -> Column:
    """True for text that is neither NULL nor empty."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def digits_to_bigint(c: Column | str) -> Column:
    """A text id such as a userId to bigint; empty or blank text gives NULL."""
    return F.trim(_col(c)).try_cast("bigint")


def whole_number_text(c: Column | str) -> Column:
    """A double code written as a whole number (101.0 gives '101'); a fraction gives its plain text."""
    c = _col(c)
    is_whole = ~F.isnan(c) & (F.abs(c) < F.lit(9.0e18)) & (c == F.floor(c))
    return F.when(is_whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))


def plain_number_text(c: Column | str) -> Column:
    """A double as plain decimal text, without exponent; whole numbers have no fraction.

    Values between 1e-3 and 1e7 use the shortest text that reads back as the same
    double; other values use a fixed-point form with up to 18 decimals.  NaN and the
    infinities keep their names; values too large for the fixed-point form keep
    Spark's own text.
    """
    c = _col(c)
    a = F.abs(c)
    special = F.isnan(c) | (a == F.lit(float("inf")))
    short = c.cast("string")
    fixed = F.regexp_replace(F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", "")
    text = (
        F.when(special, short)
        .when((c == F.floor(c)) & (a < F.lit(9.0e18)), c.cast("bigint").cast("string"))
        .when((a >= F.lit(1e-3)) & (a < F.lit(1e7)), short)
        .otherwise(F.coalesce(fixed, short))
    )
    return F.when(c.isNotNull(), F.regexp_replace(text, r"\.0$", ""))
