"""Index author lists: the nested array as sent, or a single-quoted literal text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AUTHOR_STRUCT = "array<struct<authid:string,attr_seq:string,seq:string>>"


def parse_literal_author_list(text: Column) -> Column:
    """Parse ``[{'authid': '1', '@seq': '2'}, ...]`` into ``array<map<string,string>>``.

    Single-quoted keys and values are read by the JSON parser; a bare ``None``
    value becomes JSON null.  Text that is not such a list gives null."""
    as_json = F.regexp_replace(text, r"([:\[,{]\s*)None(\s*[,}\]])", "$1null$2")
    return F.from_json(as_json, "array<map<string,string>>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def literal_to_author_structs(text: Column) -> Column:
    """Literal author-list text as the struct array of the nested form.

    The text form carries only one position, taken from '@seq' else 'seq'; it
    is returned as ``seq`` with ``attr_seq`` null."""
    parsed = parse_literal_author_list(text)
    return F.transform(parsed, lambda m: F.struct(
        F.try_element_at(m, F.lit("authid")).alias("authid"),
        F.lit(None).cast("string").alias("attr_seq"),
        F.coalesce(F.try_element_at(m, F.lit("@seq")), F.try_element_at(m, F.lit("seq"))).alias("seq")))


def paper_authors(author: Column, author_text: Column) -> Column:
    """The paper's author list: the nested array, or the parsed text when it is null."""
    return F.coalesce(author, literal_to_author_structs(author_text))


def position_of(element: Column) -> Column:
    """Author position of a list element: ``attr_seq`` as INT, else ``seq``; null if not an integer."""
    raw = F.coalesce(F.when(element["attr_seq"] != F.lit(""), element["attr_seq"]), element["seq"])
    return F.trim(raw).try_cast("int")
