"""Alignment of author lists: against all possible alignments, and on papers with known answers. All names are made up."""

import random
from itertools import combinations

from scholarmesh.plans.author_lists import align_author_lists, best_alignment
from scholarmesh.sources.tables import Tables


def test_best_alignment_equals_trying_all():
    rng = random.Random(1)
    for _ in range(300):
        cells = [(i, j) for i in range(4) for j in range(5)]
        pairs = sorted((i, j, rng.randint(90, 93)) for i, j in rng.sample(cells, rng.randint(0, 9)))
        fitting = [c for n in range(5) for c in combinations(pairs, n) if all(a[0] < b[0] and a[1] < b[1] for a, b in zip(c, c[1:]))]
        best = max(sum(s for *_, s in c) for c in fitting)
        partners = lambda c: [next((j for i, j, _ in c if i == place), 9) for place in range(4)]
        assert best_alignment(pairs) == list(min((c for c in fitting if sum(s for *_, s in c) == best), key=partners))


def test_missing_added_and_shifted_authors(spark):
    people = {1: "Ana Ruiz", 2: "Bo Chen", 3: "Carla Díaz Mora", 4: "Dev Patel", 5: "Eva Stone"}
    authors = spark.createDataFrame(list(people.items()) + [(9, None)], "author_id bigint, display_name string")
    index = [(f"i{n}", *name.rsplit(" ", 1)) for n, name in people.items()] + [("i3", "Carl", "Other")]
    index_authors = spark.createDataFrame(
        [(("AUTHOR_ID:" + i, f"u{k}", None, None, None), ((given, surname), (None,), (((None,),),))) for k, (i, given, surname) in enumerate(index)],
        "coredata struct<dc_identifier:string,prism_url:string,document_count:string,cited_by_count:string,citation_count:string>, "
        "author_profile struct<preferred_name:struct<given_name:string,surname:string>,publication_range:struct<start:string>,"
        "affiliation_current:struct<affiliation:struct<ip_doc:struct<afdispname:string>>>>")
    listed = lambda *ids: [(i, str(k), None) for k, i in enumerate(ids, 1)]
    papers = spark.createDataFrame([("10.1/a", listed("i1", "i3", "i4", "i7"), None), (" 10.1/a", listed("i1", "i3", "i4", "i7"), None),
                                    ("10.1/b", listed("i2", "i1"), None), ("10.1/c", None, "unreadable"), ("10.1/x", listed("i1"), None)],
                                   "prism_doi string, author array<struct<authid:string,attr_seq:string,seq:string>>, author_text string")
    works = spark.createDataFrame([(10, "10.1/a"), (11, "10.1/a"), (20, "10.1/b"), (30, "10.1/c")], "work_id bigint, doi string")
    auth = spark.createDataFrame([(10, 1, 1), (10, 2, 2), (10, 3, 3), (10, 4, 4), (10, 4, 4), (10, None, 5), (20, 1, 1), (20, 2, 2), (20, 9, 3), (30, 1, 1)],
                                 "work_id bigint, author_id bigint, author_seq int")
    t = Tables(spark, "unused", {"authors": authors, "index_authors": index_authors, "index_papers": papers, "works": works, "authorships": auth})
    got = sorted(map(tuple, align_author_lists(t).collect()), key=repr)
    assert got == sorted([(10, 1, "i1", 1, 1, 100), (10, 2, "i3", 3, 3, 100), (10, 3, "i4", 4, 4, 100), (10, 4, "i7", None, None, None), (10, None, None, 2, 2, None),
                          (20, 1, "i2", 2, 2, 100), (20, 2, "i1", None, None, None), (20, None, None, 1, 1, None), (20, None, None, 3, 9, None)], key=repr)
