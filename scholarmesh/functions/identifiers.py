"""Identifier forms, cleaned institution names, search names and file-name parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarmesh.functions.names import fold_accents, strip_ws

# URL prefixes of catalog author profiles and of DOIs.
CATALOG_AUTHOR_PREFIX = "https://catalog.example.org/A"
CATALOG_WORK_PREFIX = "https://catalog.example.org/W"
DOI_URL_PREFIX = "https://doi.org/"

_BRACKETED = r"\([^)]*\)"


def catalog_author_url(author_id: Column) -> Column:
    """Numeric catalog author ID -> profile URL (null stays null)."""
    return F.concat(F.lit(CATALOG_AUTHOR_PREFIX), author_id.cast("string"))


def digits_after_last(c: Column, marker: str) -> Column:
    """The leading digits after the final ``marker`` as text, null when there are none."""
    tail = F.when(F.instr(c, marker) > 0, F.substring_index(c, marker, -1))
    digits = F.regexp_extract(tail, r"^([0-9]+)", 1)
    return F.when(digits != F.lit(""), digits)


def url_number(c: Column, marker: str = "A") -> Column:
    """Digits after the final ``marker`` of a catalog URL as BIGINT, null if none."""
    return digits_after_last(c, marker).try_cast("bigint")


def index_identifier(c: Column) -> Column:
    """``PREFIX:123`` -> ``123``; text without ':' is kept whole; null or empty -> null."""
    part = F.substring_index(c, ":", -1)
    return F.when(part != F.lit(""), part)


def doi_url(doi: Column) -> Column:
    return F.concat(F.lit(DOI_URL_PREFIX), F.trim(doi))


def coerce_author_link(url: Column) -> Column:
    """A prefilled author link -> BIGINT author ID, null when malformed.

    Take the text after the last '/', drop one leading 'A' or 'a', and accept a
    decimal number whose fractional part is only zeros ('12', '12.0')."""
    tail = F.regexp_replace(F.substring_index(url, "/", -1), "^[Aa]", "")
    number = F.regexp_extract(tail, r"^([0-9]+)(\.0+)?$", 1)
    return F.when(number != F.lit(""), number.try_cast("bigint"))


def blank_to_null(c: Column) -> Column:
    """Null when the text is null or only white space."""
    return F.when(strip_ws(c) != F.lit(""), c)


def trimmed_key(c: Column) -> Column:
    """Join key for DOIs: outer blanks removed, case kept, blank -> null."""
    t = F.trim(c)
    return F.when(t != F.lit(""), t)


def drop_bracketed(c: Column) -> Column:
    return F.regexp_replace(c, _BRACKETED, "")


def catalog_institution_key(c: Column) -> Column:
    """Employer text for catalog search: no bracketed parts, cut at the first
    ',', '/' or '-', outer white space trimmed."""
    return strip_ws(F.regexp_replace(drop_bracketed(c), r"(?s)[,/\-].*$", ""))


def index_institution_key(c: Column) -> Column:
    """Employer text for index search: no bracketed parts, cut at the first ',', trimmed."""
    return strip_ws(F.regexp_replace(drop_bracketed(c), r"(?s),.*$", ""))


def catalog_query(given: Column, surname_1: Column) -> Column:
    """Given name and first surname joined by one blank; null when both are null."""
    return F.when(given.isNotNull() | surname_1.isNotNull(), F.concat_ws(" ", given, surname_1))


def index_name_part(*parts: Column) -> Column:
    """Bracketed text removed from each part, parts trimmed, empty ones skipped,
    joined by one blank; null when nothing is left."""
    cleaned = [strip_ws(drop_bracketed(p)) for p in parts]
    joined = F.concat_ws(" ", *[F.when(c != F.lit(""), c) for c in cleaned])
    return F.when(joined != F.lit(""), joined)


def file_stem(file_name: Column) -> Column:
    """File name without the text from its last '.' on."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def parse_list_file_name(file_name: Column) -> Column:
    """Struct of (researcher_key, researcher_label, index_author_id, surnames) from a
    publication-list file name ``<Label pieces>_<index id>.<ext>``; all fields null
    when the stem has no '_'.  Surnames are the label's last two pieces when it has
    more than two, else its last one, accent-folded and lower-cased, blanks kept."""
    stem = file_stem(file_name)
    pieces = F.split(stem, "_")
    folded = F.split(fold_accents(stem), "_")
    n = F.size(pieces)
    ok = n >= 2
    n_label = n - 1
    surnames = F.when(n_label > 2, F.slice(folded, n_label - 1, 2)).otherwise(
        F.slice(folded, n_label, 1))
    return F.struct(
        F.when(ok, stem).alias("researcher_key"),
        F.when(ok, F.array_join(F.slice(pieces, 1, n_label), "_")).alias("researcher_label"),
        F.when(ok, F.element_at(pieces, -1)).alias("index_author_id"),
        F.when(ok, surnames).alias("surnames"),
    )


def export_label(file_name: Column) -> Column:
    """Researcher label of an export: stem without its last '_' piece, slashes as '_'."""
    stem = file_stem(file_name)
    label = F.regexp_replace(stem, r"_[^_]*$", "")
    return F.translate(label, "/\\", "__")


def decimal_text(value: Column) -> Column:
    """A DOUBLE as plain decimal text with at least one fractional digit
    ('11.0', '0.00055'): Spark's shortest text form, with its exponent
    notation ('5.5E-4', '1.2E7') expanded."""
    s = value.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).try_cast("int")
    neg = mant.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(mant, "-", ""), r"\.", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    int_part = F.rpad(F.substring(digits, 1, exp + 1), exp + 1, "0")
    frac = F.substring(digits, exp + 2, 400)
    large = F.concat(int_part, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    body = F.when(exp < 0, small).otherwise(large)
    body = F.regexp_replace(body, r"(\.[0-9]*?[0-9])0+$", "$1")
    expanded = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body)
    return F.when(F.instr(s, "E") > 0, expanded).otherwise(s)
