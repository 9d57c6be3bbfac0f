"""Column functions that type the feed's text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The one accepted instant form, always in UTC: yyyy-MM-ddTHH:mm:ss.SSSZ.
INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"

# A bare JSON number used as an object member value; the leading '{' or ','
# guarantees the match is structure, since a string cannot hold an unescaped quote.
_JSON_MEMBER_NUMBER = (
    r'([{,]\s*"[^"\\]*"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    r"(?=\s*[,}\]])"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_is_readable(price_text: Column | str) -> Column:
    """True when the trimmed text is a decimal number (NaN and junk are not)."""
    return F.trim(_col(price_text)).rlike(DECIMAL_TEXT)


def price_value(price_text: Column | str) -> Column:
    """Trimmed decimal text rounded to a 32-bit float; null when unreadable."""
    text = F.trim(_col(price_text))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("float"))


def instant_is_valid(date_text: Column | str) -> Column:
    """True for a real calendar instant written exactly as yyyy-MM-ddTHH:mm:ss.SSSZ."""
    c = _col(date_text)
    return c.rlike(INSTANT_TEXT) & c.try_cast("timestamp").isNotNull()


def epoch_seconds(date_text: Column | str) -> Column:
    """Whole epoch seconds of a UTC instant text, as a double; null when invalid.

    The 'Z' is parsed as a zone offset, so the result does not depend on the
    session time zone.
    """
    c = _col(date_text)
    return F.when(c.rlike(INSTANT_TEXT), F.unix_seconds(c.try_cast("timestamp")).cast("double"))


def quote_json_numbers(json_text: Column | str) -> Column:
    """Rewrite bare numeric member values as JSON strings holding their literal text.

    Spark's JSON reader renders numbers in its own canonical form when a field
    is declared as a string (1e-05 becomes 1.0E-5); quoting them first keeps
    the feed's text exactly as sent.
    """
    return F.regexp_replace(_col(json_text), _JSON_MEMBER_NUMBER, '$1"$2"')


def hash_bucket(*parts: Column | str, modulus: int = 100) -> Column:
    """A bucket in [0, modulus) from the first 32 bits of md5 over '|'-joined parts.

    It depends only on the row's values, so a split built on it is the same for
    any data order or partitioning.
    """
    digest = F.md5(F.concat_ws("|", *[_col(p) for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(modulus)


def json_is_object(text: Column | str) -> Column:
    """True when the whole text is one JSON object; text after its closing brace doesn't count as JSON."""
    v = _col(text)
    alone = F.size(F.from_json(F.concat(F.lit("["), v, F.lit("]")), "array<string>")) == 1
    return F.coalesce(F.json_object_keys(v).isNotNull() & alone, F.lit(False))


def json_data(text: Column | str) -> Column:
    """The elements of a JSON object's data array, each as JSON text; null without such an array.

    JSON numbers are quoted first, so they keep their literal text. Elements are
    read as text, so one odd element doesn't spoil the others.
    """
    v = _col(text)
    return F.when(json_is_object(v), F.from_json(quote_json_numbers(v), "data array<string>")["data"])
