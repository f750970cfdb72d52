"""Text helpers: null tokens, white-space trimming, casing and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" in the exports; matched exactly, before trimming.
NULL_TOKENS = ["", "n/a", "N/A", "NA", "null", "None"]

# Optional sign, digits, optional decimal point followed by digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def map_null_tokens(c) -> Column:
    """NULL for a value that is exactly one of the null tokens."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


# Characters removed by trimming: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_ws(c) -> Column:
    """Strip leading and trailing white space, tabs and line breaks included."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def title_case(c) -> Column:
    """First letter of each word upper case, the rest lower case."""
    return F.initcap(F.lower(_col(c)))


def is_plain_number(c) -> Column:
    """True when the trimmed text is a plain decimal number (no exponent,
    currency symbol or thousands separator)."""
    return trim_ws(c).rlike(PLAIN_NUMBER)


def _escape(c) -> Column:
    """The text without NUL characters, in the same order."""
    return F.replace(F.replace(c, F.lit("\x01"), F.lit("\x01\x02")), F.lit("\x00"), F.lit("\x01\x01"))


def _unescape(c) -> Column:
    return F.replace(F.replace(c, F.lit("\x01\x01"), F.lit("\x00")), F.lit("\x01\x02"), F.lit("\x01"))


def descending_text_key(c) -> Column:
    """Bytes whose ascending order is the descending code-point order of `c`.

    Each UTF-8 byte is replaced by its complement, and a terminator above all of
    them is appended so that a prefix sorts after its extensions. Used to pick the
    latest text inside a min() aggregate, which Spark combines map-side before shuffling.
    """
    h = F.hex(F.encode(_escape(_col(c)), "UTF-8"))
    return F.unhex(F.concat(F.translate(h, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("FF")))


def pack_text(columns: list) -> Column:
    """Text columns as one string, which sorts like the columns one after another
    (ascending, NULL last). It takes a fraction of the room of a struct of them."""
    return F.concat_ws("\x00", *[F.coalesce(F.concat(F.lit("0"), _escape(_col(c))), F.lit("1")) for c in columns])


def _unpacked(field) -> Column:
    return F.when(field != "1", _unescape(F.substr(field, F.lit(2))))


def packed_text(packed, place: int) -> Column:
    """The text at one place, from 0, of those given to `pack_text`."""
    return _unpacked(F.split(_col(packed), "\x00", -1)[place])


def unpack_text(packed) -> Column:
    """The texts given to `pack_text`, as an array."""
    return F.transform(F.split(_col(packed), "\x00", -1), _unpacked)
