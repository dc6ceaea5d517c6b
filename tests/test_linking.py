"""DOI and name links, their run log and match probabilities on small tables with made-up rows."""

import pytest
from scholarmesh.plans import linking, probabilities
from scholarmesh.plans.probabilities import FLAGS, fit_shares
from scholarmesh.sources.stored_keys import store_by_key
from scholarmesh.sources.tables import Tables

PEOPLE = {1: "Ana Ruiz", 2: "Ruiz Ana", 3: "Bo Chen", 4: None, 5: "Carl Stone", 6: "abcdefghijklmnopqrst", 7: "abcdefghijklmnopqxyz", 8: "Dora Lind"}
WORKS = [(10, "10.1/a"), (11, "10.1/a"), (12, " 10.1/b"), (13, "10.1/none"), (14, "10.1/null"), (15, "10.1/near"), (16, "10.1/far"), (17, "10.1/alias")]
AUTHORSHIPS = [(10, 2, "first", 1), (11, 1, "last", 4), (11, 1, "middle", 2), (11, 3, "first", 1), (12, 3, "first", 1), (14, None, "first", 1),
               (15, 6, "first", 1), (16, 7, "first", 1), (17, 5, "first", 1), (17, 5, "first", 1)]


def tables(spark, roster):
    return Tables(spark, "unused", {
        "roster": spark.createDataFrame(roster, "researcher_id bigint, full_name string, doi string, author_url string, author_position string"),
        "works": spark.createDataFrame(WORKS, "work_id bigint, doi string"),
        "authorships": spark.createDataFrame(AUTHORSHIPS, "work_id bigint, author_id bigint, author_position string, author_seq int"),
        "authors": spark.createDataFrame(list(PEOPLE.items()), "author_id bigint, display_name string"),
        "author_aliases": spark.createDataFrame([(5, "Lind, Eva"), (5, None), (3, "B. Chen")], "author_id bigint, alias string")})


def test_filled_roster_and_run_log(spark):
    own = "https://catalog.example.org/A"
    t = tables(spark, [(1, "Ana Ruiz", "10.1/a", None, None), (2, "Eva Lind", "10.1/alias", None, None), (2, "Eva Lind", "10.1/alias", None, "last"),
                       (3, "Bo Chen", "10.1/b", "", None), (4, "Nobody Known", None, None, None), (None, "Bo Chen", "10.1/b", None, None),
                       (5, "Bo Chen", "10.1/b", own + "3", None)])
    filled = linking.linked_roster(t)
    assert sorted(((r.researcher_id or 0, r.author_url, r.author_position, r.outcome, r.position_filled) for r in filled.collect()), key=repr) == sorted([
        (0, None, None, "no_id", False), (1, own + "1", "middle", "by_name", True), (2, own + "5", "first", "by_doi", True), (2, own + "5", "last", "by_doi", False),
        (3, "", None, "kept", False), (4, None, None, "open", False), (5, own + "3", "first", "kept", True)], key=repr)
    assert {tuple(r) for r in linking.run_counts(filled).collect()} == {("no_id", 1, 0, 0), ("kept", 2, 2, 1), ("by_name", 1, 1, 1), ("by_doi", 2, 1, 1), ("open", 1, 1, 0)}
    assert {tuple(r)[1:] for r in linking.run_counts(filled.limit(0)).collect()} == {(0, 0, 0)}


def test_no_author_goes_to_two_researchers(spark):
    """Both researchers would get author 1 alone; the first in order does, the other gets the next best."""
    t = tables(spark, [(1, "Ana Ruiz", "10.1/a", None, None), (2, "Ana Ruiz", "10.1/a", None, None), (3, "Ana Ruiz", "10.1/a", None, None), (4, "Bo Chen", "10.1/none", None, None)])
    assert sorted(map(tuple, linking.conflict_free_links(t).collect())) == [(1, 1, 1, 100), (2, 1, 2, 100), (3, 1, None, None)]


def test_shares_equal_weighing_every_pair():
    pairs = [(True, True, True)] * 9 + [(True, False, False)] * 30 + [(False, False, False)] * 50 + [(True, True, False)] * 4 + [(False, False, True)] * 2
    share, matches, others = 0.1, [0.9] * 3, [0.1] * 3
    for _ in range(100):
        weights = [probabilities._probability(p, share, matches, others) for p in pairs]
        share = sum(weights) / len(pairs)
        matches = [sum(w for w, p in zip(weights, pairs) if p[i]) / sum(weights) for i in range(3)]
        others = [sum(1 - w for w, p in zip(weights, pairs) if p[i]) / (len(pairs) - sum(weights)) for i in range(3)]
    got = fit_shares({p: pairs.count(p) for p in set(pairs)})
    assert got[0] == pytest.approx(share) and got[1] == pytest.approx(matches) and got[2] == pytest.approx(others)
    assert fit_shares({}) == (0.1, [0.9] * len(FLAGS), [0.1] * len(FLAGS))
    assert 0.9 < fit_shares({(True, True, True): 5})[0] <= 1  # nothing to tell apart


def test_joins_on_a_stored_key_do_not_shuffle_it(spark, tmp_path):
    table = spark.createDataFrame([(k, i) for k in range(50) for i in range(200 if k == 7 else 3)] + [(None, 1)], "k long, v int")
    stored = store_by_key(table, "k", str(tmp_path / "t"), buckets=4, busy_rows=100)
    assert {r.k for r in stored.busy.collect()} == {7}
    rows = spark.createDataFrame([(7, "a"), (8, "b"), (99, "c"), (None, "d")], "k long, name string")
    assert sorted(map(tuple, stored.join(rows).collect())) == sorted(map(tuple, rows.join(table, "k").collect()))
    plan = rows.hint("merge").join(stored.bucketed, "k")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
