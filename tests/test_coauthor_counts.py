"""Co-author counts against plain loops, with namesakes that share their profiles and busy works."""

from scholarmesh.plans.analytics import coauthor_counts
from scholarmesh.sources.tables import Tables

ON_WORKS = {1: [10, 11, 12, 13, 14, None], 2: [10, 20], 3: [30], 4: [30, 12, 13, 14, 15], 5: [10, 30], 6: [40, 41], None: [10, 99]}
PROFILES = {1: [10], 2: [10], 3: [10, 30], 4: [30, 10], 5: [40], 6: [77], 7: [None], 8: [10, 30, 41]}


def expected():
    out = {}
    for researcher, profiles in PROFILES.items():
        own = {p for p in profiles if p is not None}
        others = [{a for a in authors if a is not None} - own for work, authors in ON_WORKS.items() if work is not None and own & set(authors)]
        if own:
            out[researcher] = (len(set().union(*others)), sum(map(bool, others)))
    return out


def test_namesakes_and_busy_works(spark):
    pairs = [(work, author) for work, authors in ON_WORKS.items() for author in authors] * 2
    t = Tables(spark, "unused", {"authorships": spark.createDataFrame(pairs, "work_id long, author_id long")})
    matches = spark.createDataFrame([(r, p) for r, own in PROFILES.items() for p in own], "researcher_id long, author_id long")
    for hub_authors in (3, 5, 1000):
        assert {r: (c, w) for r, c, w in coauthor_counts(t, matches, hub_authors).collect()} == expected()
