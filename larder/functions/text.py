"""Text helpers: Unicode-aware stripping, tag flattening and category tokens."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every character for which Python's str.isspace() is true (29 characters), in code point order.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(c: Column) -> Column:
    """Remove Unicode white space from both ends; a blank text becomes ''."""
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def fill_then_strip(c: Column, default: str) -> Column:
    """Null becomes `default`, then both ends are stripped of white space."""
    return strip_space(F.coalesce(c, F.lit(default)))


def flatten_tags(c: Column) -> Column:
    """A JSON array of strings becomes its elements joined by ', '; other text stays; null gives ''."""
    value = F.try_parse_json(c)
    # The parser ignores what follows a complete value.
    strings = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>") & strip_space(c).endswith("]")
    return F.coalesce(F.when(strings, F.array_join(F.try_variant_get(value, "$", "array<string>"), ", ")), c, F.lit(""))


def main_category(categories: Column) -> Column:
    """Text before the first comma, stripped; null gives ''."""
    first = F.split_part(categories, F.lit(","), F.lit(1))
    return F.coalesce(strip_space(first), F.lit(""))


def route_label(origin: Column, dest: Column) -> Column:
    return F.concat(origin, F.lit(" -> "), dest)


@F.pandas_udf(StringType())
def casefold_collapsed(s: pd.Series) -> pd.Series:
    """Case-folded text with every run of white space turned into one space and ends stripped."""
    return s.map(lambda v: None if v is None else " ".join(v.casefold().split()), na_action="ignore")


@F.pandas_udf(StringType())
def strip_casefold(s: pd.Series) -> pd.Series:
    """White space stripped at both ends, then case-folded."""
    return s.map(lambda v: None if v is None else v.strip().casefold(), na_action="ignore")
