"""Alignment of the ordered author lists that the index and the catalog hold of one paper.

The lists may lack authors, have others or be shifted.  Authors pair by name, never crosswise,
so that the total name score is highest.  Names are compared within their paper only;
an alignment then sees only the places that could pair."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmesh.functions.authorlists import paper_authors
from scholarmesh.functions.identifiers import trimmed_key
from scholarmesh.functions.names import ascii_name_key
from scholarmesh.operators.joins import probably_wanted
from scholarmesh.operators.similarity import similar_names_within
from scholarmesh.plans.index_harvest import flatten_index_authors
from scholarmesh.plans.linking import LINK_THRESHOLD
from scholarmesh.session import materialize
from scholarmesh.sources.tables import Tables


def best_alignment(pairs: list[tuple]) -> list[tuple]:
    """Those of ``pairs`` (place, partner, score; sorted) that never cross and have the highest total score.

    Among equals, the first place gets the earliest partner (none is last), then the second, and so on."""
    partners = sorted({partner for _, partner, _ in pairs})
    tree = [0] * (len(partners) + 1)  # highest totals that start after a partner, as a binary indexed tree

    def after(rank: int) -> int:
        best, i = 0, len(partners) - rank
        while i > 0:
            best, i = max(best, tree[i]), i & (i - 1)
        return best

    total, rank = {}, {partner: i for i, partner in enumerate(partners, 1)}
    rows = [list(row) for _, row in groupby(pairs, key=lambda pair: pair[0])]
    for row in reversed(rows):
        for place, partner, score in row:
            total[place, partner] = score + after(rank[partner])
        for place, partner, _ in row:
            i = len(partners) + 1 - rank[partner]
            while i <= len(partners):
                tree[i] = max(tree[i], total[place, partner])
                i += i & -i
    chosen, last, left = [], 0, after(0)
    for row in rows:
        for place, partner, score in row[bisect_right([rank[p] for _, p, _ in row], last):]:
            if total[place, partner] == left:
                chosen.append((place, partner, score))
                last, left = rank[partner], left - score
                break
    return chosen


def _aligned(pairs: DataFrame) -> DataFrame:
    """Chosen pairs of each list (``list_id``, ``list_place``, ``author_seq``, ``author_id``, ``score``)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row["list_id"], row["list_place"], (row["author_seq"], row["author_id"]), row["score"]) for batch in batches for row in batch.to_pylist())
        for list_id, group in groupby(rows, key=lambda row: row[0]):
            found = best_alignment([row[1:] for row in group])
            yield pa.RecordBatch.from_pylist([{"list_id": list_id, "list_place": place, "author_seq": seq, "author_id": author, "score": score}
                                              for place, (seq, author), score in found], pairs_schema)

    pairs_schema = pa.schema([("list_id", pa.int64()), ("list_place", pa.int32()), ("author_seq", pa.int32()), ("author_id", pa.int64()), ("score", pa.int32())])
    return (pairs.select(*pairs_schema.names).repartition("list_id").sortWithinPartitions("list_id", "list_place", "author_seq", "author_id")
            .mapInArrow(align, "list_id long, list_place int, author_seq int, author_id long, score int"))


def align_author_lists(t: Tables) -> DataFrame:
    """Who is who in the author lists that both sources hold of each paper.

    One row for each index author, with the catalog author it pairs with or nulls, and one for each
    catalog author left over.  A DOI stands for its smallest catalog work.  Different index lists of one
    work are aligned apart; repeated ones count once; papers without a readable list are left out."""
    works = (t.works.select(trimmed_key(F.col("doi")).alias("doi"), "work_id").where("doi is not null")
             .groupBy("doi").agg(F.min("work_id").alias("work_id")))
    authids = F.transform(paper_authors(F.col("author"), F.col("author_text")), lambda a: a["authid"])
    papers = t.index_papers.select(trimmed_key(F.col("prism_doi")).alias("doi"), authids.alias("authids")).where("doi is not null and authids is not null")
    lists = materialize(papers.join(works, "doi").select("work_id", "authids").distinct()
                        .withColumn("list_id", F.monotonically_increasing_id()), "author-lists")

    index_names = flatten_index_authors(t).where("index_author_id is not null").groupBy("index_author_id").agg(
        F.min_by(F.struct("given_name", "surname"), F.struct(F.col("url").isNull(), "url", "given_name", "surname")).alias("n"))
    index_names = index_names.select(F.col("index_author_id").alias("authid"), F.trim(ascii_name_key(F.concat_ws(" ", "n.given_name", "n.surname"))).alias("index_key"))
    listed = materialize(lists.select("list_id", "work_id", F.posexplode("authids").alias("place", "authid"))
                         .withColumn("list_place", F.col("place") + 1).drop("place").join(index_names, "authid", "left"), "listed-authors")

    wanted = lists.select("work_id").distinct()
    placed = (probably_wanted(t.authorships.select("work_id", "author_seq", "author_id"), wanted, "work_id")
              .where("author_seq is not null and author_id is not null").join(wanted, "work_id", "left_semi").distinct())
    catalog_names = t.authors.select("author_id", F.trim(ascii_name_key(F.col("display_name"))).alias("catalog_key"))
    placed = materialize(placed.join(catalog_names, "author_id", "left"), "placed-authors")

    near = similar_names_within(listed.select("work_id", F.col("index_key").alias("key")), placed.select("work_id", F.col("catalog_key").alias("key")),
                                "work_id", LINK_THRESHOLD)
    near = near.select("work_id", F.col("left_key").alias("index_key"), F.col("right_key").alias("catalog_key"), "score")
    pairs = listed.join(near, ["work_id", "index_key"]).join(placed, ["work_id", "catalog_key"])
    chosen = materialize(_aligned(pairs), "aligned-authors")

    mine = listed.join(chosen, ["list_id", "list_place"], "left").select("work_id", "list_place", "authid", "author_seq", "author_id", "score")
    null = lambda kind: F.lit(None).cast(kind)
    others = (lists.select("list_id", "work_id").join(placed, "work_id").join(chosen, ["list_id", "author_seq", "author_id"], "left_anti")
              .select("work_id", null("int").alias("list_place"), null("string").alias("authid"), "author_seq", "author_id", null("int").alias("score")))
    return mine.union(others)
