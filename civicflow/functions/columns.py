"""Column-level helpers: calendar keys, labels and name normalisation.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; only :func:`normal_name_udf` runs Python, and it is applied to
tables of distinct names, never to event rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """A column by exact name, even when it holds dots or is a number."""
    return F.col("`" + name.replace("`", "``") + "`")


def day_key(ts) -> Column:
    """Calendar day of a timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(col_(ts), "yyyy-MM-dd")


def with_year_month(df: DataFrame, ts, year: str = "year", month: str = "mth") -> DataFrame:
    """Adds the calendar year and month number (1-12) of ``ts``."""
    return df.withColumn(year, F.year(col_(ts))).withColumn(month, F.month(col_(ts)))


def wall_clock_micros(ts) -> Column:
    """Microseconds since 1970 on the wall clock of a timestamp without zone; the session's zone plays no part."""
    t = col_(ts)
    minutes = (F.hour(t) * 60 + F.minute(t)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), t)
    return F.unix_date(F.to_date(t)) * F.lit(86_400_000_000) + minutes * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def month_abbrev(mth) -> Column:
    """Month number 1-12 to its English three-letter name ('Jan' ... 'Dec')."""
    return F.date_format(F.make_date(F.lit(2000), col_(mth), F.lit(1)), "MMM")


def round_half_even_1(x) -> Column:
    """Round to one decimal, ties to even, on the double's value (as pandas does)."""
    return F.rint(col_(x) * 10.0) / 10.0


def percent_label(pct) -> Column:
    """A percentage as text with one decimal and '%', ties rounded to even.

    ``80.65 -> '80.6%'``; NULL stays NULL.
    """
    rounded = round_half_even_1(pct)
    # format_string renders NULL as text, so NULL is passed through explicitly.
    return F.when(rounded.isNotNull(), F.format_string("%.1f%%", rounded))


def filter_present(df: DataFrame, column: str, blanks=(" ",)) -> DataFrame:
    """Drops NULL and placeholder values; by default only exactly one space.

    Two spaces, lower case or trailing spaces count as real values: values are
    compared as exact text.
    """
    c = F.col(column)
    cond = c.isNotNull()
    if blanks:
        cond = cond & ~c.isin(*blanks)
    return df.where(cond)


def filter_date_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Keeps ``start <= column < end``; the range reaches the Parquet scan."""
    from civicflow.sources.tables import ts_lit

    c = F.col(column)
    return df.where((c >= ts_lit(start)) & (c < ts_lit(end)))


def normal_name(text: str | None) -> str | None:
    """Normal form used to reconcile typed names: NFC, trimmed, single spaces, case-folded."""
    if text is None:
        return None
    s = unicodedata.normalize("NFC", text)
    s = re.sub(r"\s+", " ", s.strip())
    return unicodedata.normalize("NFC", s.casefold())


@F.pandas_udf(T.StringType())
def normal_name_udf(names: pd.Series) -> pd.Series:
    """Vectorised :func:`normal_name`; apply it to distinct names only."""
    return names.map(normal_name, na_action="ignore")


def normalize_column_name(header: str) -> str:
    """Header text to a column name: lower-cased, trimmed, whitespace runs as '_'.

    Punctuation is kept: ``" Case  Name "`` gives ``case_name`` and
    ``"Amt (x.y)"`` gives ``amt_(x.y)``.
    """
    return "_".join(header.lower().split())


def normalized_names(headers) -> list[str]:
    """Normalises a header; two headers that collapse to one name are an error."""
    seen: dict[str, str] = {}
    out = []
    for h in headers:
        n = normalize_column_name(h)
        if n in seen:
            raise ValueError(
                f"header names {seen[n]!r} and {h!r} both normalise to {n!r}"
            )
        seen[n] = h
        out.append(n)
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Renames every column to its normalised form (see :func:`normalize_column_name`)."""
    return df.toDF(*normalized_names(df.columns))
