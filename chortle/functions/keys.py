"""Keys and text renderings: pair keys, CSV quoting, report numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pair_key(a: Column | str, b: Column | str) -> Column:
    """Direction-free key: the greater term (binary order), '|', the lesser term."""
    return F.concat(F.greatest(_c(a), _c(b)), F.lit("|"), F.least(_c(a), _c(b)))


def csv_quote(s: Column | str) -> Column:
    """``s`` in double quotes with every double quote inside doubled."""
    return F.concat(F.lit('"'), F.replace(_c(s), F.lit('"'), F.lit('""')), F.lit('"'))


def quoted_list(arr: Column | str) -> Column:
    """Every element CSV-quoted, in order, joined by commas; an empty list gives ``""``."""
    quoted = F.transform(_c(arr), lambda f: csv_quote(f))
    return F.when(F.size(_c(arr)) == 0, F.lit('""')).otherwise(F.array_join(quoted, ","))


def single_quoted(s: Column | str) -> Column:
    """``s`` in single quotes, each backslash or single quote inside preceded by a backslash."""
    escaped = F.regexp_replace(_c(s), r"([\\'])", r"\\$1")
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def short_decimal(x: Column | str) -> Column:
    """A double already rounded to 6 places in plain decimal, shortest form.

    One to six digits after the point and no exponent: 0.0, -1.0, 0.831522.
    Negative zero prints as 0.0.
    """
    fixed = F.format_string("%.6f", _c(x) + F.lit(0.0))
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
