"""Text cleaning expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens that extracts use to mean "missing", compared trimmed and upper-cased.
NULL_SENTINELS = ("NA", "NOT APPL", "UNKNOWN")


def sentence_case(c: Column) -> Column:
    """First character upper case, all others lower case; nothing trimmed."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def is_sentinel(c: Column, tokens: tuple[str, ...] = NULL_SENTINELS) -> Column:
    """True for non-null text that, without surrounding white space and
    upper-cased, is a null token."""
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    return c.isNotNull() & F.upper(stripped).isin(*tokens)


def null_if_equal(c: Column, token: str) -> Column:
    """Null where the value equals ``token`` exactly."""
    return F.when(c == F.lit(token), F.lit(None).cast(T.StringType())).otherwise(c)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def leading_digits(c: Column) -> Column:
    """The leading run of decimal digits as a long, null when there is none."""
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast(T.LongType()))


def slice_scan_date(c: Column) -> Column:
    """Scan date from a slice name shaped ``<mrn>.<month>.<day>.<year>...``.

    Null when the name does not continue after the leading digits with three
    dot-separated digit runs, or when they name no calendar date.
    """
    pattern = r"^[0-9]+\.([0-9]+)\.([0-9]+)\.([0-9]+)"
    month = F.regexp_extract(c, pattern, 1)
    day = F.regexp_extract(c, pattern, 2)
    year = F.regexp_extract(c, pattern, 3)
    text = F.concat_ws("-", year, month, day)
    return F.when(c.rlike(pattern), F.try_to_date(text, "y-M-d"))


def snake_case(name: str) -> str:
    """Header to snake case: lower case words joined by single underscores."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    if not s:
        s = "x"
    if s[0].isdigit():
        s = "x" + s
    return s


def unique_snake_case(names: list[str]) -> list[str]:
    """Snake-case headers, numbering repeats ``name``, ``name_2``, ..."""
    out: list[str] = []
    for n in names:
        base = name = snake_case(n)
        k = 1
        while name in out:
            k += 1
            name = f"{base}_{k}"
        out.append(name)
    return out
