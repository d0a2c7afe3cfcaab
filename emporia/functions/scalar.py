"""Scalar column functions used by the staging, silver and gold models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

ColumnOrName = Column | str

# A milestone text that parses: a day, optionally followed by a space or T,
# a clock time with up to six fraction digits and an optional UTC offset.
# The offset is dropped so that the shop's wall time is kept.
TIMESTAMP_TEXT = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:?\d{2})?)?\z"
)

# A plain decimal number: optional sign, digits, optional fraction.
# NaN, exponents, empty text and anything else are not numbers here.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"

# Private-use character marking where a word starts after a delimiter other
# than a plain space; never present in real text.
_WORD_MARK = "\ue000"

# Characters after which a new word starts besides a space: any other
# whitespace or Unicode separator, and any punctuation except the apostrophe.
_WORD_DELIMITERS = r"([\p{P}\p{Z}\s&&[^' ]])"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_field(v: ColumnOrName, name: str, data_type: str | DataType) -> Column:
    """Read one top-level field of a variant with a strict cast.

    A missing field or JSON null gives NULL; a value that does not convert
    raises an error (use ``F.try_variant_get`` for a lenient read).
    """
    type_name = data_type if isinstance(data_type, str) else data_type.simpleString()
    return F.variant_get(_col(v), f"$.{name}", type_name)


def safe_timestamp(text: ColumnOrName) -> Column:
    """Parse shop wall-time text leniently into ``timestamp_ntz``.

    ``2018-01-02T23:04:05-03:00`` gives 2018-01-02 23:04:05 (the offset is
    dropped, the wall time kept); ``NaN``, empty text, ``DD/MM/YYYY`` forms
    and impossible dates give NULL instead of failing.
    """
    s = _col(text).cast("string")
    day = F.regexp_extract(s, TIMESTAMP_TEXT, 1)
    clock = F.regexp_extract(s, TIMESTAMP_TEXT, 2)
    literal = F.when(
        day != "",
        F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock)),
    )
    return literal.try_cast("timestamp_ntz")


def safe_number(text: ColumnOrName, precision: int = 38, scale: int = 0) -> Column:
    """Parse numeric text to ``decimal(precision, scale)``.

    Rounds half away from zero to the scale; text that is not a plain
    decimal number, or a value that does not fit, gives NULL.
    """
    s = _col(text).cast("string")
    return F.when(s.rlike(PLAIN_NUMBER), s).try_cast(DecimalType(precision, scale))


def safe_whole_number(text: ColumnOrName) -> Column:
    """Parse numeric text to a ``bigint`` rounded half away from zero.

    Counts can arrive as ``40.0``; going through a decimal keeps them
    (``40.0`` gives 40, ``40.5`` gives 41).
    """
    return safe_number(text, 38, 0).try_cast("bigint")


def title_case(text: ColumnOrName) -> Column:
    """Lower-case, then upper-case the first letter of each word.

    A word starts at the beginning, after whitespace, or after punctuation
    other than an apostrophe: ``MOGI-AÇU`` gives ``Mogi-Açu`` and
    ``são joão d'oeste`` gives ``São João D'oeste``. Spaces are kept as
    they are. Built-in ``initcap`` only starts words after a space, so a
    marked space is inserted after every other delimiter and removed again.
    """
    marked = F.regexp_replace(F.lower(_col(text)), _WORD_DELIMITERS, f"$1{_WORD_MARK} ")
    return F.replace(F.initcap(marked), F.lit(f"{_WORD_MARK} "), F.lit(""))


def day_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end`` (date boundaries crossed)."""
    return F.datediff(_col(end), _col(start))


def date_of(ts: ColumnOrName) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(ts))


def null_default(c: ColumnOrName, value) -> Column:
    """Replace NULL with a default value."""
    return F.coalesce(_col(c), value if isinstance(value, Column) else F.lit(value))


def round_measure(c: ColumnOrName, scale: int = 2) -> Column:
    """Round half away from zero (``F.round``, not banker's rounding)."""
    return F.round(_col(c), scale)


def convert_currency(amount: ColumnOrName, rate: ColumnOrName,
                     rate_scale: int = 6) -> Column:
    """Convert a decimal amount at a floating rate, exactly, to cents.

    The rate is first taken to ``rate_scale`` decimal places; the product is
    computed in decimal arithmetic and rounded half away from zero. The rate
    type is kept narrow (below a million) so that a ``decimal(20,2)`` amount
    times the rate fits 38 digits with every decimal kept: a wider type makes
    Spark trim the product before the final rounding.
    """
    exact_rate = _col(rate).cast(DecimalType(6 + rate_scale, rate_scale))
    return F.round(_col(amount) * exact_rate, 2).cast(DecimalType(38, 2))


def audit_stamp(at: dt.datetime | None = None) -> Column:
    """The run time as a load-time value; a fixed ``at`` makes runs repeatable."""
    if at is None:
        return F.current_timestamp()
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def threshold_tier(c: ColumnOrName, bands: Sequence[tuple[object, str]],
                   default: str) -> Column:
    """Label a measure by the first band it reaches (``>=``); NULL gets the default."""
    value = _col(c)
    expr = None
    for threshold, label in bands:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
