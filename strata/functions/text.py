"""Text normalisation and parsing expressions.

Everything here is a Column expression evaluated inside the JVM, except Unicode
NFC composition, which Spark lacks: it runs as an Arrow-batched pandas UDF that
passes pure-ASCII values through untouched.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A number in decimal or exponent notation, the only text a coordinate parses from.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _compose(value):
    if value is None or value.isascii():
        return value
    return unicodedata.normalize("NFC", value)


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value, so decomposed accents equal composed ones."""
    return values.map(_compose, na_action="ignore")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """The value without leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def tidy_text(c) -> Column:
    """NFC, trimmed, inner white-space runs as one space, '' as null; case is kept."""
    v = strip_space(F.regexp_replace(nfc(_col(c)), r"\s+", " "))
    return F.when(v != "", v)


def normal_text(c) -> Column:
    """Normal value: tidy text in lower case."""
    return F.lower(tidy_text(c))


def normal_key(c) -> Column:
    """NFC, trimmed and lower case, without collapsing inner white space; '' as null."""
    v = F.lower(strip_space(nfc(_col(c))))
    return F.when(v != "", v)


def is_blank(c) -> Column:
    """True when the value is null or empty after trimming white space."""
    return _col(c).isNull() | (strip_space(c) == "")


def parse_number(c) -> Column:
    """The text as a double when it is a decimal or exponent number, else null.

    Surrounding white space is ignored. Words such as 'NaN' or 'inf', comma
    decimals and type suffixes give null rather than an error.
    """
    t = strip_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def phone_digits(c) -> Column:
    """The ten-digit phone number: digits only, a leading country code 1 dropped."""
    d = F.regexp_replace(_col(c), "[^0-9]", "")
    d = F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)
    return F.when(F.length(d) == 10, d)


def website_host(c) -> Column:
    """Host of a URL: between '://' and the next '/', lower case, without a leading 'www.'.

    Null when the URL is null or has no '://'.
    """
    u = _col(c)
    after = F.element_at(F.split(u, "://", 2), 2)
    host = F.lower(F.substring_index(after, "/", 1))
    return F.when(F.instr(u, "://") > 0, F.regexp_replace(host, r"^www\.", ""))


#: Columns that hold few different spellings, however many rows there are.
VOCABULARIES = {"brewery_type", "state"}


def with_normal_lookup(df: DataFrame, cols, normal=normal_text, prefix: str = "n_", spellings: DataFrame | None = None) -> DataFrame:
    """Add `<prefix><col>` holding the normal form of each column, computed per distinct value.

    The normal form is computed once for each distinct raw value and joined
    back, so Unicode composition runs over the (small) set of spellings rather
    than over every row. The lookup of a type or state goes to every task, so the
    rows stay where they are; for other columns Spark decides by its size.
    `spellings` is a table holding all raw values, if they are cheaper to read there.
    """
    out = df
    for c in cols:
        lookup = (df if spellings is None else spellings).select(F.col(c).alias("__raw")).distinct().where(F.col("__raw").isNotNull())
        lookup = lookup.select("__raw", normal(F.col("__raw")).alias(f"{prefix}{c}"))
        if c in VOCABULARIES:
            lookup = F.broadcast(lookup)
        out = out.join(lookup, out[c] == lookup["__raw"], "left").drop("__raw")
    return out
