"""Text expressions: entity unescaping, white space, title case, slugs, rounding.

Everything here is a Spark SQL expression except :func:`unescape_html`, which
decodes HTML character references with Python's HTML5 table inside an
Arrow-batched pandas UDF; rows without an ``&`` are passed through untouched.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Unicode white space as Python's str.isspace() sees it (no-break space and
# the information separators included).
WS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS + "+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c) -> Column:
    """Every white-space run becomes one space; leading and trailing space is cut."""
    spaced = F.regexp_replace(_col(c), WS_RUN, " ")
    return F.regexp_replace(spaced, r"^ | $", "")


def _unescape_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


_unescape_udf = F.pandas_udf(_unescape_series, StringType())


def unescape_html(c) -> Column:
    """HTML5 character references decoded once (named, decimal, hex, legacy forms)."""
    return _unescape_udf(_col(c))


def clean_text(c) -> Column:
    """Unescape entities, collapse white space, trim; null becomes ''."""
    return F.coalesce(collapse_ws(unescape_html(c)), F.lit(""))


def clean_plain(c) -> Column:
    """White-space cleaning only, for text already free of entities; null becomes ''."""
    return F.coalesce(collapse_ws(c), F.lit(""))


def nonempty(c) -> Column:
    """The value, or null when it is null or ''."""
    return F.nullif(_col(c), F.lit(""))


def slug(c) -> Column:
    """Lower-cased name with runs outside a-z0-9 as '_', trimmed of '_'."""
    s = F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def title_case(c) -> Column:
    """Each run of letters gets an upper-case first letter and lower-case rest.

    Spark's ``initcap`` splits on spaces only; here every maximal letter run is
    a word, so '3rd' gives '3Rd' and "o'neil" gives "O'Neil".
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.array_join(fixed, "")


def round_half_even(c, places: int = 2) -> Column:
    """Round a double the way Python's ``round`` does: half to even on the exact binary value.

    ``format_number`` rounds the exact binary expansion half-even; valid for
    magnitudes under 1,000 (no grouping separator).
    """
    return F.when(_col(c).isNull(), F.lit(None).cast("double")).otherwise(
        F.format_number(_col(c), places).cast("double")
    )


def joined_text(*cols) -> Column:
    """Columns joined by single spaces, null read as ''."""
    return F.concat_ws(" ", *[F.coalesce(_col(c), F.lit("")) for c in cols])


def _unescape_lists(s: pd.Series) -> pd.Series:
    return s.map(lambda xs: None if xs is None else [html.unescape(v) if isinstance(v, str) and "&" in v else v for v in xs])


_unescape_list_udf = F.pandas_udf(_unescape_lists, ArrayType(StringType()))


def unescape_html_array(c) -> Column:
    """HTML character references decoded once in every element of a string array."""
    return _unescape_list_udf(_col(c))
