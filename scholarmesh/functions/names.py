"""Name normalisers as Column expressions.

Three normalisers exist on purpose and must not be merged:

* ``ascii_name_key``   -- DOI linking: lower-case ASCII tokens, '_' kept.
* ``unicode_name_key`` -- profile discovery: letters and digits of every script.
* ``fold_accents``     -- the surname check: accents removed, punctuation kept.

All regular-expression steps run in the JVM.  Spark has no Unicode
normalisation function, so the NFKD/NFD step is one vectorised pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java regex: (?U) makes \s and \w follow Unicode, so tabs and non-breaking
# spaces count as white space and accented letters count as letters.
_OUTER_WS = r"(?U)^\s+|\s+$"
_WS_RUN = r"(?U)\s+"


@F.pandas_udf(StringType())
def nfkd(s: pd.Series) -> pd.Series:
    """Compatibility decomposition (NFKD) of each string; null stays null."""
    return s.map(lambda v: unicodedata.normalize("NFKD", v) if isinstance(v, str) else None)


@F.pandas_udf(StringType())
def nfd(s: pd.Series) -> pd.Series:
    """Canonical decomposition (NFD) of each string; null stays null."""
    return s.map(lambda v: unicodedata.normalize("NFD", v) if isinstance(v, str) else None)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim only removes blanks)."""
    return F.regexp_replace(c, _OUTER_WS, "")


def collapse_ws(c: Column) -> Column:
    return F.regexp_replace(c, _WS_RUN, " ")


def ascii_name_key(c: Column) -> Column:
    """DOI-linking key: '' for null; trim; lower; dashes to blanks; drop punctuation
    (keeping letters of any script, digits, '_' and white space); collapse white
    space; NFKD; drop every non-ASCII character.  No final trim, never null."""
    x = strip_ws(F.coalesce(c, F.lit("")))
    x = F.lower(x)
    x = F.regexp_replace(x, r"[-\u2010\u204E]", " ")
    x = F.regexp_replace(x, r"(?U)[^\p{L}\p{N}_\s]", "")
    x = collapse_ws(x)
    x = nfkd(x)
    return F.regexp_replace(x, r"[^\x00-\x7F]", "")


def unicode_name_key(c: Column) -> Column:
    """Discovery key: trim; lower; NFKD; drop combining marks; dashes to blanks;
    keep letters and digits of any script and white space; collapse white space.
    No final trim; null stays null."""
    x = F.lower(strip_ws(c))
    x = nfkd(x)
    x = F.regexp_replace(x, r"\p{M}", "")
    x = F.regexp_replace(x, r"[-\u2010]", " ")
    x = F.regexp_replace(x, r"(?U)[^\p{L}\p{N}\s]", "")
    return collapse_ws(x)


def fold_accents(c: Column) -> Column:
    """Surname-check form: NFD, drop category Mn, lower-case.  Nothing is trimmed."""
    return F.lower(F.regexp_replace(nfd(c), r"\p{Mn}", ""))


def tokens(key: Column) -> Column:
    """Distinct non-empty blank-separated tokens of a key, in first-seen order."""
    return F.array_distinct(F.filter(F.split(key, " "), lambda t: t != F.lit("")))


def token_list(key: Column) -> Column:
    """Non-empty blank-separated tokens of a key, in written order, repeats kept."""
    return F.filter(F.split(F.coalesce(key, F.lit("")), " "), lambda t: t != F.lit(""))
