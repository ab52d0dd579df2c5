"""Column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and is safe under ANSI mode: casts use ``try_cast`` and divisions
use ``try_divide``, so a bad value gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A year written as a decimal number, with optional surrounding white space:
# "2021", " 2021 ", "2021.0". The first group is the integer part.
YEAR_TEXT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def is_missing(column: str, data_type: T.DataType) -> Column:
    """True where a value is missing: NULL, the empty string for text, NaN for floats.

    The test is chosen by type, because comparing a number with ``''`` or calling
    ``isnan`` on text fails under ANSI mode. The result is never NULL.
    """
    c = F.col(column)
    if isinstance(data_type, T.StringType):
        return c.isNull() | (c == F.lit(""))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def valid_number(column: str, data_type: T.DataType) -> Column:
    """The column's value where it is a usable number (not NULL, not NaN), else NULL."""
    c = F.col(column)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    return c


def parse_year_text(column: Column | str) -> Column:
    """Integer part of a year written as text; NULL for anything that is not a number.

    ``"2021"``, ``" 2021 "`` and ``"2021.0"`` give 2021; ``""``, ``"n/a"``,
    ``"unknown"`` and NULL give NULL. Out-of-range values give NULL.
    """
    c = F.col(column) if isinstance(column, str) else column
    integer_part = F.regexp_extract(c.cast("string"), YEAR_TEXT_PATTERN, 1)
    return F.when(integer_part != F.lit(""), integer_part.try_cast("int")).cast("int")


def truncate_to_int(value: float) -> int:
    """Truncate toward zero, the way a fill value is fitted into an integer column."""
    return int(value)


def percent_error(prediction: str = "prediction", label: str = "price") -> Column:
    """Signed percent error ``(prediction - label) / label * 100``.

    NULL when the label is NULL or 0 or the prediction is NULL; NaN when the
    prediction is NaN and the label is usable.
    """
    diff = F.col(prediction).cast("double") - F.col(label).cast("double")
    return F.try_divide(diff, F.col(label).cast("double")) * F.lit(100.0)


def hash_bucket(key: Column | str, seed: int | str, buckets: int = 100) -> Column:
    """A seeded, partitioning-independent bucket of a key.

    The md5 digest of ``'<seed>:<key>'``; its first 8 hex digits read as an unsigned
    number, modulo ``buckets``. Copies of a row share the key and so the bucket.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets)).cast("int")
