"""Crosswalk steps on hand-built tables (all names and identifiers are made up for the test)."""

from scholarmesh.plans.crosswalk import align_positions, build_crosswalk, index_position_shifts
from scholarmesh.sources.tables import Tables

AUTHOR = "array<struct<authid:string,attr_seq:string,seq:string>>"


def _tables(spark):
    lists = spark.createDataFrame([
        ("Ana_Ruiz_91.csv", 1, "10.1/a", None, None, "Paper A"),
        ("Ana_Ruiz_91.csv", 2, "", " 10.1/B ", "Paper B", None),
        ("Ana_Ruiz_91.csv", 3, "10.1/c", None, None, "Paper C"),
        ("Ana_Ruiz_91.csv", 4, "10.1/a", None, None, "Paper A again"),
        ("91.csv", 1, "10.1/a", None, None, "no label"),
    ], "file_name string, row_no bigint, doi string, prism_doi string, dc_title string, title string")
    papers = spark.createDataFrame([
        ("A", "10.1/a", [("90", "1", "1"), ("91", "2", "2")], None),
        ("B", "10.1/B", None, "[{'authid': '91', '@seq': '3'}, {'authid': '92', '@seq': None}]"),
        ("C", "10.1/c", [("91", None, "0")], None),
    ], f"dc_title string, prism_doi string, author {AUTHOR}, author_text string")
    works = spark.createDataFrame([(1, "10.1/a"), (2, "10.1/B"), (3, "10.1/c")], "work_id bigint, doi string")
    auth = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (2, 20, 1), (2, 21, 2), (2, 22, 3), (3, 30, 1)],
                                 "work_id bigint, author_id bigint, author_seq int")
    authors = spark.createDataFrame([(10, "X Otro"), (11, "Ana Ruíz"), (20, "Zoe Vega"), (21, "A. Ruiz"),
                                     (22, "Eva Sol"), (30, "Ana Ruiz")], "author_id bigint, display_name string")
    return Tables(spark, "unused", {"publication_lists": lists, "index_papers": papers, "works": works,
                                    "authorships": auth, "authors": authors})


def test_alignment_and_flags(spark):
    t = _tables(spark)
    got = {(r.row_no, r.author_seq, r.work_id, r.author_id, r.first_appearance) for r in build_crosswalk(t).collect()}
    # Row 3 has position 0, which never matches a catalog author.
    assert got == {(1, 2, 1, 11, True), (2, 3, 2, 22, True), (3, 0, 3, None, True), (4, 2, 1, 11, False)}


def test_position_shift(spark):
    t = _tables(spark)
    got = {(r.row_no, r.shift, r.suggested_author_id) for r in index_position_shifts(t, align_positions(t)).collect()}
    # Row 2: the author at index position 3 fails, the one before passes.
    # Row 3: index position 0 against 1-based catalog positions, the next one passes.
    assert got == {(2, -1, 21), (3, 1, 30)}
