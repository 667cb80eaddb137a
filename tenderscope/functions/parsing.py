"""Column expressions that type raw contract text without failing on bad cells.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  ANSI mode stays on: every cast is a ``try_cast`` behind a
strict pattern.  Each expression names its parts as rarely as it can: the code
generated for a scan repeats them, and the JVM never compiles a method that has
grown beyond 8,000 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional point and fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A plain integer, possibly written with a zero fraction such as 12.0.
INTEGER_PATTERN = r"^[+-]?[0-9]+([.]0*)?$"
# The three accepted date layouts.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
DOTTED_DATE_PATTERN = r"^([0-9]{2})[.]([0-9]{2})[.]([0-9]{4})$"

_INF = float("inf")


def _written_number(s: Column) -> Column:
    """The double written in a trimmed text, infinite if it is too large for one."""
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_number(text: Column) -> Column:
    """The finite double written in ``text``, else null (NaN, inf, '12 500,00', 'n/a')."""
    parsed = _written_number(F.trim(text))
    return F.when(F.abs(parsed) < F.lit(_INF), parsed)


def parse_whole(text: Column) -> Column:
    """The whole number written in ``text`` as a bigint, else null.

    Leading zeros and a zero fraction (``12.0``) are accepted; ``12.5``, junk and
    values outside the bigint range are null.  Plain integers are cast exactly,
    without a detour through double precision.
    """
    s = F.trim(text)
    integer_part = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    number = _written_number(s)
    return (
        F.when(s.rlike(INTEGER_PATTERN), integer_part.try_cast("bigint"))
        .when(number % 1 == 0, number.try_cast("bigint"))
    )


def parse_date(text: Column) -> Column:
    """``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or day-first ``DD.MM.YYYY`` as TIMESTAMP_NTZ.

    Impossible calendar dates and times (31.02.2023, 2023-13-01, 24:00:00) are null.
    """
    s = F.trim(text)
    iso = F.when(s.rlike(ISO_DATE_PATTERN), s)
    dotted = F.when(s.rlike(DOTTED_DATE_PATTERN), F.regexp_replace(s, DOTTED_DATE_PATTERN, "$3-$2-$1"))
    return F.coalesce(iso, dotted).try_cast("timestamp_ntz")
