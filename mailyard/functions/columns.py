"""Column expressions shared by the staging, fact and mart jobs.

Every helper returns a JVM-side ``Column`` built from ``pyspark.sql.functions``,
so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text patterns that decide what counts as a well-formed value.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PLAIN_DIGITS_PATTERN = r"^[0-9]+$"
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
SIGNED_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null; everything else passes through."""
    c = col_or_name(c)
    return F.when(c != F.lit(""), c)


def iso_date_or_null(c: Column | str) -> Column:
    """A ``yyyy-mm-dd`` date, or null for any other text or an impossible day."""
    c = col_or_name(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def long_month_date_or_null(c: Column | str) -> Column:
    """A date written with the full month name, as ``March 3, 2024``; else null."""
    c = col_or_name(c)
    shaped = c.rlike(r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$")
    return F.when(shaped, F.try_to_date(c, "MMMM d, yyyy"))


def plain_double_or_null(c: Column | str) -> Column:
    """Text that is a plain decimal number as a double; ``4,7``, ``n/a`` or empty give null."""
    c = col_or_name(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double"))


def plain_int_or_null(c: Column | str) -> Column:
    """Text made only of digits as an int (null on overflow); separators give null."""
    c = col_or_name(c)
    return F.when(c.rlike(PLAIN_DIGITS_PATTERN), c.try_cast("int"))


def strict_int(c: Column | str, what: str) -> Column:
    """Integer text as an int; null stays null; any other text fails the job."""
    c = col_or_name(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .otherwise(
            F.coalesce(
                F.when(c.rlike(SIGNED_INTEGER_PATTERN), F.trim(c).try_cast("int")),
                F.raise_error(F.concat(F.lit(f"not an integer in range in {what}: "), c)).cast("int"),
            )
        )
    )


def yes_no_boolean(c: Column | str) -> Column:
    """``true``/``yes`` and ``false``/``no`` in any letter case; anything else is null."""
    low = F.lower(col_or_name(c))
    return F.when(low.isin("true", "yes"), F.lit(True)).when(low.isin("false", "no"), F.lit(False))


def normalised_address(c: Column | str) -> Column:
    """Address as staged: surrounding spaces removed, lower case, empty to null."""
    return blank_to_null(F.lower(F.trim(col_or_name(c))))


def pipe_key(*parts: Column | str) -> Column:
    """Lower-case hex md5 of the parts joined with ``|``; null when any part is null."""
    cols = [col_or_name(p) for p in parts]
    joined = cols[0]
    for p in cols[1:]:
        joined = F.concat(joined, F.lit("|"), p)
    return F.md5(joined)


def token(tokens: Column, position: int) -> Column:
    """The 1-based token of an array, or null past its end."""
    return F.try_element_at(tokens, F.lit(position))


def iso_week_label(day: Column | str) -> Column:
    """ISO year and week of a date as ``YYYY-Www`` (2027-01-01 is ``2026-W53``)."""
    d = col_or_name(day)
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    return F.trunc(col_or_name(day), "week")


def midnight(day: Column | str) -> Column:
    """A date as the timestamp (without zone) of its first instant."""
    return col_or_name(day).cast("timestamp_ntz")


def half_up_ratio(numerator: Column | str, denominator: Column | str, places: int = 4) -> Column:
    """``numerator / denominator`` rounded half-up to ``places`` decimals, exactly.

    Uses integer arithmetic on non-negative counts, so no binary rounding leaks in.
    Null when the denominator is 0 or null.
    """
    n = col_or_name(numerator).cast("long")
    d = col_or_name(denominator).cast("long")
    scale = 10**places
    top = n * F.lit(2 * scale) + d
    bottom = F.greatest(d, F.lit(1)) * F.lit(2)
    rounded = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    return F.when(d > 0, rounded.cast("double") / F.lit(float(scale)))


def count_where(condition: Column) -> Column:
    """Number of rows where the condition holds (never null)."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def wall_clock(ts) -> Column:
    """A timestamp-without-zone literal from a Python datetime, read as wall-clock text.

    Going through text keeps the value independent of the session and process time
    zones, which a ``datetime`` literal is not.
    """
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
