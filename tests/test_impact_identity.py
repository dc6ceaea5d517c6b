"""Impact, cohort and identity jobs on small tables with made-up rows."""

import pytest

from scholarmesh.plans import identity
from scholarmesh.sources.tables import Tables

LISTED = "researcher_id bigint, author_id bigint, work_id bigint, publication_year int, type string, cited_by_count bigint"


def test_titles_resolve_unknown_dois(spark):
    works = spark.createDataFrame([(1, "10.1/a", "Known"), (2, None, "Café  society"), (3, "10.1/c", "Twice"), (4, None, "TWICE"), (5, None, None)],
                                  "work_id bigint, doi string, title string")
    lists = spark.createDataFrame([("f", 1, "10.1/a", None, None, "Known"), ("f", 2, None, " ", "cafe society ", None), ("f", 3, "10.9/x", None, None, "Twice"),
                                   ("f", 4, None, None, None, None)],
                                  "file_name string, row_no bigint, doi string, prism_doi string, dc_title string, title string")
    got = sorted(map(tuple, identity.resolve_papers_by_title(Tables(spark, "unused", {"works": works, "publication_lists": lists})).collect()))
    assert got == [("f", 2, None, "cafe society ", 1, 2, None), ("f", 3, "10.9/x", "Twice", 2, None, None), ("f", 4, None, None, 0, None, None)]


def test_index_authors_meet_catalog_authors(spark):
    el = "array<struct<authid:string,attr_seq:string,seq:string>>"
    papers = spark.createDataFrame([(" 10.1/a", [("i1", "1", None), ("i2", "", "2"), ("", "1", None)], None)] * 2 + [("10.1/b", [("i1", "1", "9")], None), ("", [("i1", "1", None)], None)],
                                   f"prism_doi string, author {el}, author_text string")
    works = spark.createDataFrame([(4, "10.1/a"), (6, "10.1/a"), (5, "10.1/b")], "work_id bigint, doi string")
    auth = spark.createDataFrame([(4, 11, 1), (4, None, 2), (6, 13, 1), (5, 12, 1)], "work_id bigint, author_id bigint, author_seq int")
    t = Tables(spark, "unused", {"index_papers": papers, "works": works, "authorships": auth})
    assert sorted(map(tuple, identity.index_catalog_author_map(t).collect())) == [("i1", 11, 1, 2, 0.5), ("i1", 12, 1, 2, 0.5)]
