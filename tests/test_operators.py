"""Operators on small hand-built tables, including rows with nulls and repeats."""

from scholarmesh.operators.joins import backfill, expand_to_authorships
from scholarmesh.operators.search import containment_hits, first_hits
from scholarmesh.plans.analytics import researcher_h_index
from scholarmesh.plans.crosswalk import flag_first_appearance


def test_backfill_never_replaces_values(spark):
    base = spark.createDataFrame([(1, "A1"), (2, None), (3, None)], "k int, v string")
    upd = spark.createDataFrame([(1, "A2"), (2, "A2"), (3, None)], "k int, v string")
    got = dict(backfill(base, upd, "k", ["v"]).collect())
    assert got == {1: "A1", 2: "A2", 3: None}


def test_expand_keeps_rows_without_authors(spark):
    rows = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 30)], "r int, work_id bigint")
    auth = spark.createDataFrame([(10, 7), (10, 8), (10, 8), (30, None)], "work_id bigint, author_id bigint")
    got = sorted(tuple(x) for x in expand_to_authorships(rows, auth).select("r", "author_id").collect())
    assert got == sorted([(1, 7), (1, 8), (1, 8), (2, None), (3, None), (4, None)], key=repr)


def test_first_appearance_with_null_ids(spark):
    df = spark.createDataFrame([("f", 1, 7), ("f", 2, 7), ("f", 3, None), ("f", 4, 8), ("f", 5, None)],
                               "file string, row_no int, author_id bigint")
    got = [r.first_appearance for r in flag_first_appearance(df, "file", "author_id", "row_no").orderBy("row_no").collect()]
    assert got == [True, False, True, True, False]


def test_containment_equals_brute_force(spark):
    queries = spark.createDataFrame([(1, ["ana", "ruiz"]), (2, ["luis"]), (3, [])], "q int, qt array<string>")
    names = spark.createDataFrame([(10, ["ana", "ruiz", "pena"]), (11, ["ana"]), (12, ["luis", "ruiz"]),
                                   (13, ["ruiz", "ana"])], "n int, nt array<string>")
    got = sorted(tuple(r) for r in containment_hits(queries, ["q"], "qt", names, "nt")
                 .select("q", "n", "extra_tokens").collect())
    brute = sorted((q, n, len(set(nt) - set(qt))) for q, qt in [(1, ["ana", "ruiz"]), (2, ["luis"]), (3, [])]
                   for n, nt in [(10, ["ana", "ruiz", "pena"]), (11, ["ana"]), (12, ["luis", "ruiz"]),
                                 (13, ["ruiz", "ana"])] if qt and set(qt) <= set(nt))
    assert got == brute


def test_first_hits_are_the_best_of_all_hits(spark):
    queries = [(1, ["ana", "ruiz"]), (2, ["ruiz", "ana"]), (3, ["luis"]), (3, ["ana", "pena"]), (4, []), (5, ["eva"])]
    names = [(i, ["ana", "ruiz"], i % 7 or None) for i in range(40)]  # namesakes
    names += [(i, ["ruiz", "ana", "pena"], i % 7 or None) for i in range(20, 60)] + [(70, ["luis", "pena"], 1), (71, ["luis"], None)]
    got = first_hits(spark.createDataFrame(queries, "q int, qt array<string>"), "q", "qt",
                     spark.createDataFrame(names, "n int, nt array<string>, cited int"), "n", "nt", ["cited"], 25)
    expected = []
    for q in {q for q, _ in queries}:
        best = {}
        for tokens in [set(qt) for key, qt in queries if key == q and qt]:
            for n, nt, cited in names:
                if tokens <= set(nt):
                    best[n] = min(best.get(n, (9,)), (len(set(nt) - tokens), cited is None, -(cited or 0), n))
        expected += [(q, row[3], row[0], rank) for rank, row in enumerate(sorted(best.values())[:25], 1)]
    assert sorted(tuple(r) for r in got.select("q", "n", "extra_tokens", "search_rank").collect()) == sorted(expected)
    # Names are cut down before they meet the queries.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("WindowGroupLimit") >= 3


def test_h_index(spark):
    rows = [(1, 100 + i, c) for i, c in enumerate([10, 8, 5, 4, 3])] + [(2, 200, 0), (2, 201, None), (1, 100, 10)]
    df = spark.createDataFrame(rows, "researcher_id bigint, work_id bigint, cited_by_count bigint")
    got = {r.researcher_id: (r.n_works, r.total_citations, r.h_index) for r in researcher_h_index(df).collect()}
    assert got == {1: (5, 30, 4), 2: (2, 0, 0)}
