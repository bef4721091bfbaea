"""Cleansing rules for the raw bank feed and the campaign table.

Every rule is a ``Column -> Column`` function built from Spark's own
expressions, so it runs inside whole-stage code generation, costs nothing to
compose and gives the same answer whether ANSI mode is on or off (only
``try_*`` forms are used for conversions that can fail).

Two families exist. The default rules reproduce what the original job's code
did (including its quirks, such as reading a packed time of day as epoch
seconds). The ``*_documented`` rules follow the written source-to-target
mapping instead and are offered as options.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient integer text, without its surrounding white space: a signed whole
# part with an optional fraction that is cut ("12.7" is 12), or a bare
# fraction ("-.5" is 0). Digits before the point make it an integer.
NUMERIC_CORE_PATTERN = r"^\s*([+-]?\d*(?:\.\d*)?)\s*$"
# day/month/year with one or two digit day and month and a 1-4 digit year;
# anything after the year must start with a non-digit. "d/M/y" is captured
# as one group and split.
SHORT_DATE_CORE_PATTERN = r"^\s*(\d{1,2}/\d{1,2}/\d{1,4})(?:\D.*)?$"
# A signed decimal or exponent number, or the NaN / Infinity words in any case.
FLOAT_TEXT_PATTERN = (
    r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"
)
# A plain signed decimal number, no exponent.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# Two-digit years below the pivot are 20yy, the others 19yy.
DEFAULT_CENTURY_PIVOT = 45
# Dates in a year after this one are treated as bad data.
DEFAULT_MAX_YEAR = 2025

# One-letter gender codes of the feed and their warehouse words.
GENDER_CODES = {"M": "Male", "F": "Female", "T": "Other"}
# Codes the written mapping recognises; everything else becomes its default.
DOCUMENTED_GENDER_CODES = {"M": "Male", "F": "Female"}
DOCUMENTED_GENDER_DEFAULT = "Other"
# Values the warehouse CHECK constraint on customers.gender accepts.
GENDER_DOMAIN = ("Male", "Female", "Other")

SECONDS_PER_DAY = 86400
DAYS_PER_YEAR = 365


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit integer the way a non-ANSI cast does.

    The fraction is cut (never rounded), a bare fraction is 0, and junk or a
    value outside the 32-bit range is NULL. One pattern match extracts the
    trimmed numeric text; the rest is cheap string arithmetic on it.
    """
    c = _col(c)
    core = F.regexp_extract(c, NUMERIC_CORE_PATTERN, 1)
    whole = F.substring_index(core, ".", 1)
    digits = F.translate(whole, "+-", "")
    return (
        F.when(F.length(digits) > 0, whole.try_cast("int"))
        .when(core.contains("."), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def strip_currency(c: Column | str) -> Column:
    """Replace every dollar sign with one space, as the original code does."""
    return F.replace(_col(c), F.lit("$"), F.lit(" "))


def remove_currency(c: Column | str) -> Column:
    """Remove every dollar sign, as the written mapping says."""
    return F.replace(_col(c), F.lit("$"), F.lit(""))


def currency_int(c: Column | str) -> Column:
    """Campaign balance as the code computes it: ``$`` to space, lenient int."""
    return lenient_int(strip_currency(c))


def currency_int_documented(c: Column | str) -> Column:
    """Campaign balance as documented: ``$`` removed, then lenient int."""
    return lenient_int(remove_currency(c))


def floor_divide(c: Column | str, divisor: int) -> Column:
    """Integer division rounding toward minus infinity (``-1 // 365 == -1``)."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("int")


def duration_in_years(c: Column | str) -> Column:
    """Whole years in a call duration given in days, floored."""
    return floor_divide(c, DAYS_PER_YEAR)


def short_date_parts(c: Column | str, pivot: int = DEFAULT_CENTURY_PIVOT):
    """Return (year, month, day) integer columns of a ``d/M/yy`` text.

    A year of exactly two digits is placed in a fixed century window: below
    ``pivot`` means 20yy, otherwise 19yy. Other year lengths are literal.
    One pattern match captures ``d/M/y``; splitting it is cheap.
    """
    parts = F.split(F.regexp_extract(_col(c), SHORT_DATE_CORE_PATTERN, 1), "/")
    day, month, year_text = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    year = year_text.try_cast("int")
    year = F.when(
        F.length(year_text) == 2,
        F.when(year < pivot, year + 2000).otherwise(year + 1900),
    ).otherwise(year)
    return year, month.try_cast("int"), day.try_cast("int")


def parse_short_date_raw(c: Column | str, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """Parse ``d/M/yy`` text to a date; impossible calendar dates give NULL."""
    year, month, day = short_date_parts(c, pivot)
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def parse_short_date(
    c: Column | str,
    pivot: int = DEFAULT_CENTURY_PIVOT,
    max_year: int = DEFAULT_MAX_YEAR,
) -> Column:
    """The code's date rule: parse, then blank out years after ``max_year``."""
    d = parse_short_date_raw(c, pivot)
    return F.when(F.year(d) <= max_year, d)


def parse_short_date_documented(
    c: Column | str,
    pivot: int = DEFAULT_CENTURY_PIVOT,
    max_year: int = DEFAULT_MAX_YEAR,
) -> Column:
    """The documented date rule: a year after ``max_year`` moves back a century."""
    d = parse_short_date_raw(c, pivot)
    return F.when(F.year(d) > max_year, F.add_months(d, -1200)).otherwise(d)


def _hms(h: Column, m: Column, s: Column) -> Column:
    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat_ws(":", two(h), two(m), two(s))


def epoch_time_of_day(c: Column | str) -> Column:
    """Read text as seconds since the epoch and format the UTC time of day.

    Pure arithmetic, so no session time zone is involved: 143207 gives
    ``15:46:47`` and -1 gives ``23:59:59``.
    """
    secs = F.pmod(lenient_int(c), F.lit(SECONDS_PER_DAY))
    # The digits HHMMSS after a leading 1. Nothing here is conditional, so the text is read once.
    digits = (F.lit(1_000_000) + secs + F.floor(secs / 60) * 40 + F.floor(secs / 3600) * 4000).cast("string")
    return F.concat(F.substring(digits, 2, 2), F.lit(":"), F.substring(digits, 4, 2), F.lit(":"), F.substring(digits, 6, 2))


def packed_time_of_day(c: Column | str) -> Column:
    """Read text as packed HHMMSS digits (143207 is ``14:32:07``).

    Values that are not a possible time of day give NULL.
    """
    n = lenient_int(c)
    hh = F.floor(n / 10000)
    mm = F.pmod(F.floor(n / 100), F.lit(100))
    ss = F.pmod(n, F.lit(100))
    ok = (n >= 0) & (n <= 235959) & (hh < 24) & (mm < 60) & (ss < 60)
    return F.when(ok, _hms(hh, mm, ss))


def round_amount(c: Column | str) -> Column:
    """Money text to a whole number through a 32-bit float, as the code does.

    The nearest float is rounded half away from zero; NaN stays NaN, anything
    that is not a number is NULL.
    """
    c = _col(c)
    as_float = F.when(c.rlike(FLOAT_TEXT_PATTERN), c.try_cast("float"))
    return F.round(as_float, 0).cast("double")


def decimal_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Money text to a decimal keeping cents, as the written mapping asks."""
    c = _col(c)
    return F.when(
        c.rlike(DECIMAL_TEXT_PATTERN), F.trim(c).try_cast(f"decimal({precision},{scale})")
    )


def recode(c: Column | str, mapping: dict[str, str], default: Column | None = None) -> Column:
    """Exact, case-sensitive recoding; unmatched values fall to ``default``.

    With no default the value passes through unchanged (NULL included).
    """
    c = _col(c)
    out = None
    for key, value in mapping.items():
        out = (F.when if out is None else out.when)(c == F.lit(key), F.lit(value))
    return out.otherwise(c if default is None else default)


def recode_gender(c: Column | str) -> Column:
    """The code's gender rule: M, F, T become words, anything else unchanged."""
    return recode(c, GENDER_CODES)


def recode_gender_documented(c: Column | str) -> Column:
    """The documented gender rule: M and F become words, all else ``Other``."""
    return recode(c, DOCUMENTED_GENDER_CODES, F.lit(DOCUMENTED_GENDER_DEFAULT))


def text_over_limit(c: Column | str, max_chars: int) -> Column:
    """True when text, trailing spaces removed, exceeds ``max_chars`` characters.

    NULL never violates, so the result is false for NULL.
    """
    c = _col(c)
    return F.coalesce(F.char_length(F.rtrim(c)) > max_chars, F.lit(False))


def arrival_date(file_name: Column | str) -> Column:
    """The yyyymmdd date embedded in a drop-file name."""
    digits = F.regexp_extract(_col(file_name), r"(\d{8})", 1)
    return F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
