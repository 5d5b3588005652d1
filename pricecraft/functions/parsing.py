"""Built-in column expressions for the raw text in price files and requests.

All of these stay inside the JVM (regular expressions, ``try_cast``,
``substring_index``), so they fuse into whole-stage code generation and never
ship rows to Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII decimal text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Full-width digits, thousands separators,
# hex and words such as NaN or inf do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A day written exactly YYYY-MM-DD; whether it exists is checked by parsing.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Plain text of a number from 0 on that is surely below 2^63. Its floor is what stands before the point.
PLAIN_TEXT = r"^[0-9]{1,18}(\.[0-9]*)?\z"

# Magnitude bound of a 64-bit signed integer.
_LONG_BOUND = Decimal(2**63)
_EXACT_TYPE = "decimal(38,18)"
# The decimal places that such a decimal has no room for, in text without an exponent.
EXCESS_PLACES = r"^([^.eE]*\.[0-9]{18})[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text: Column | str) -> Column:
    """Parse trimmed ASCII decimal text to a finite double, else NULL."""
    t = F.trim(_col(text))
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, value)


def clean_volume(text: Column | str, missing: int | None = -1) -> Column:
    """Volume text to a whole number of shares, floored.

    Values that are not ASCII decimals, or whose magnitude is not below 2^63,
    become ``missing`` (the -1 sentinel by default, or NULL with ``None``).
    Negative values that parse are kept, floored (-2.5 gives -3). The value is
    taken as a decimal of 18 places, further ones being cut off, so whole
    numbers beyond the precision of a double stay exact.

    Nearly all volumes are plain numbers, which take a short way to the same result.
    """
    t = F.trim(_col(text))
    plain = F.when(t.rlike(PLAIN_TEXT), F.substring_index(t, ".", 1).try_cast("bigint"))
    rough = decimal_or_null(t)
    # Values near 0 may have any number of places; their floor is known without them.
    exact = F.regexp_replace(t, EXCESS_PLACES, "$1").try_cast(_EXACT_TYPE)
    small = F.abs(rough) < 0.5
    whole = F.when(small, F.floor(rough)).when(F.abs(exact) < F.lit(_LONG_BOUND), F.floor(exact).cast("bigint"))
    return F.coalesce(plain, F.when(F.abs(rough) <= F.lit(float(_LONG_BOUND)), whole), F.lit(missing).cast("bigint"))


def parse_trade_date(text: Column | str) -> Column:
    """Date text written exactly as an existing YYYY-MM-DD day, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def date_status(text: Column | str) -> Column:
    """'ok' for a valid day, 'missing' for NULL text, 'invalid' otherwise."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(parse_trade_date(t).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def nan_to_null(c: Column | str) -> Column:
    """Turn a NaN double into NULL so that counts and frames skip it."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def file_stem(path: Column | str) -> Column:
    """The last path element without its final '.csv'."""
    name = F.substring_index(_col(path), "/", -1)
    return F.regexp_replace(name, r"\.csv$", "")


def sec_type_from_path(path: Column | str) -> Column:
    """The folder just before the file name: 'stocks' or 'etfs'."""
    return F.substring_index(F.substring_index(F.concat(F.lit("/"), _col(path)), "/", -2), "/", 1)


def symbol_from_path(path: Column | str) -> Column:
    """The whole file stem, every character and the case kept."""
    return file_stem(path)


def legacy_symbol(symbol: Column | str) -> Column:
    """The symbol an older file-name rule gives: the longest suffix of word
    characters followed by at most one '#'. 'BB.C' gives 'C' and 'ABC+' the
    empty string, so different securities can collide."""
    return F.regexp_extract(_col(symbol), r"([A-Za-z0-9_]*#?)$", 1)
