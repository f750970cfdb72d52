"""Lenient parsers for numbers, money and dates held as text.

A value that does not parse becomes NULL; nothing raises, so one bad cell
never fails a job over a whole table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.functions.text import _col, trim_ws

# A decimal number with an optional sign, fraction and exponent.
LENIENT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_number(c) -> Column:
    """Double from text, NULL unless the text is a decimal number."""
    c = _col(c)
    return F.when(c.rlike(LENIENT_NUMBER), c.try_cast("double"))


def parse_whole(c) -> Column:
    """Integer from text: whole values only, so '12.0' is 12 and '12.5' NULL."""
    d = parse_number(c)
    return F.when(d % 1 == 0, d.try_cast("int"))


def parse_decimal(c, precision=18, scale=2) -> Column:
    """Exact decimal from a lenient number."""
    c = _col(c)
    return F.when(c.rlike(LENIENT_NUMBER), c.try_cast(f"decimal({precision},{scale})"))


def parse_money(c) -> Column:
    """Money from display text: every character but digits, '.' and '-' is
    removed first, so '$1,234.50' is 1234.50. Unparseable text is NULL."""
    return parse_decimal(F.regexp_replace(_col(c), r"[^0-9.\-]", ""))


def parse_timestamp(c, day_first=True) -> Column:
    """Timestamp without zone from yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or, when
    `day_first`, d/M/yyyy. Impossible calendar dates are NULL."""
    c = _col(c)
    out = F.when(c.rlike(ISO_DATE) | c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))
    if day_first:
        iso = F.regexp_replace(c, "^([0-9]+)/([0-9]+)/([0-9]+)$", "$3-$2-$1")
        out = out.when(c.rlike(SLASH_DATE), iso.try_cast("timestamp_ntz"))
    return out


def parse_date(c, day_first=True) -> Column:
    """Date from the accepted formats of `parse_timestamp`."""
    return parse_timestamp(c, day_first).cast("date")


def parse_month(c) -> Column:
    """Activity month: yyyy-MM-dd, optionally followed by a time part."""
    return parse_date(c, day_first=False)


def is_valid_date_text(c) -> Column:
    """True when the text is a real calendar date in an accepted format."""
    return parse_timestamp(c).isNotNull()


def parse_display_value(c):
    """Split a reported KPI display string into (number, text).

    Everything from the first '(' on is dropped, then '$', ',', '%', '+' and
    white space are removed. A plain number left over becomes the number, and a
    percent keeps its shown size ('27.9%' is 27.9); anything else is kept as
    the trimmed original text.
    """
    raw = trim_ws(c)
    head = F.substring_index(raw, "(", 1)
    bare = F.regexp_replace(head, r"[$,%+\s]", "")
    numeric = bare.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
    number = F.when(numeric, bare.try_cast("double"))
    text = F.when(raw.isNotNull() & ~numeric, raw)
    return number, text
