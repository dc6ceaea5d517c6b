"""Totals kept current, and the options of counting and alias scoring, on made-up rows."""

import pytest

from scholarmesh.plans.bibliography import bibliography_summary
from scholarmesh.plans.linking import alias_name_scores, link_by_doi
from scholarmesh.plans.totals import refresh_totals
from tests.test_linking import tables

MATCHES = [(1, 10), (1, 11), (2, 11), (3, 12), (4, None), (None, 10), (1, 10)]
AUTHORSHIPS = [(10, 100), (11, 100), (10, 101), (10, 101), (11, 102), (12, 103), (99, 104), (None, 100), (10, None), (10, 105)]


def _full_count(matches, works):
    """The same totals by plain loops."""
    cited = {w: c or 0 for w, c in works if w is not None}
    return {r: (len(mine), sum(cited[w] for w in mine)) for r in {r for r, a in matches if r and a}
            for mine in [{w for a, w in AUTHORSHIPS if (r, a) in matches and w in cited}]}


def test_refreshed_totals_equal_a_full_count(spark, tmp_path):
    links = spark.createDataFrame(AUTHORSHIPS, "author_id bigint, work_id bigint")

    def run(matches, works):
        rows = refresh_totals(spark.createDataFrame(matches, "researcher_id bigint, author_id bigint"), links,
                              spark.createDataFrame(works, "work_id bigint, cited_by_count bigint"), str(tmp_path / "totals")).collect()
        assert len({r.researcher_id for r in rows}) == len(rows)
        assert {r.researcher_id: (r.works, r.citations) for r in rows} == _full_count(matches, works)
        return {r.researcher_id: (r.old_works, r.old_citations) for r in rows}

    first = [(100, 5), (101, None), (102, 7), (104, 1), (None, 9)]
    assert run(MATCHES, first) == {1: (0, 0), 2: (0, 0), 3: (0, 0)}
    # 100 is cited more, 101 is withdrawn, 103 and 105 are new, 102 is repeated.
    second = [(100, 6), (102, 7), (102, 7), (103, 2), (104, 1), (105, None)]
    assert run(MATCHES, second) == {r: _full_count(MATCHES, first)[r] for r in (1, 2, 3)}
    assert run(MATCHES, second) == _full_count(MATCHES, second)
    # Researcher 2 has another profile, 3 has none left, 5 is new.
    assert run([(1, 10), (1, 11), (2, 10), (5, 12)], second) == {**{r: _full_count(MATCHES, second)[r] for r in (1, 2)}, 5: (0, 0)}
    run(MATCHES, [])


@pytest.mark.parametrize("distinct, expected", [(False, (3, 11)), (True, (2, 6))])
def test_shared_works_count_per_profile_or_once(spark, distinct, expected):
    checked = spark.createDataFrame([("a", 1, "Ana", 1, True), ("a", 2, "A", 2, True)], "researcher_key string, author_id bigint, display_name string, first_row_no int, passed boolean")
    works = spark.createDataFrame([("a", 1, 7, 5), ("a", 2, 7, 5), ("a", 2, 8, 1)], "researcher_key string, author_id bigint, work_id bigint, cited_by_count bigint")
    row = bibliography_summary(checked, works, distinct_works=distinct).first()
    assert (row.works_count, row.cited_by_count) == expected


def test_aliases_whole_or_split(spark):
    """'Lind, Eva' is an alias of author 5: whole it does not fit another Lind, its part 'Lind' does."""
    t = tables(spark, [(1, "Otto Lind", "10.1/alias", None, None)])
    whole, split = alias_name_scores(t).first(), alias_name_scores(t, split_aliases=True).first()
    assert whole.best_score < 90 and (split.best_name, split.best_score) == ("Lind", 100)
    assert link_by_doi(t).first().author_id is None and link_by_doi(t, split_aliases=True).first().author_id == 5
