"""Near-duplicate documents: Jaccard join on five-word shingles.

Links are found by T-occurrence search: a document's shingles name the inverted
lists of an index, and a partner must occur in a required number of them.  The
longest lists are set aside and only probed by binary search (DivideSkip); the
short ones are merged through a heap.

To search on many machines, documents that could link are first brought
together.  Each distinct shingle set gets minhash bands; sets that share a band,
directly or through others, form a block.  A pair at the least similarity misses
all bands with odds of one to a billion.  Blocks are searched whole; large ones
are cut into chunks and every two chunks are searched together, so no task holds
more than two chunks.  Only a spanning forest of the links leaves a task."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import log2
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmesh.llm.words import as_batches, lower_words, shingles, word_hashes
from scholarmesh.operators.graph import edge_components
from scholarmesh.operators.joins import probably_wanted
from scholarmesh.session import materialize, udf_partitions

PERCENT = 80          # least similarity
BANDS, ROWS = 68, 6   # (1 - 0.8^6)^68 = 1e-9
CHUNK = 1 << 18       # shingles of a chunk of a block
FILTER_BITS = 1 << 24  # bits of the filter that finds texts again: 2 MB at any input size
PROBE_COST = 0.0085   # cost of a binary probe against a step of the heap, as published for DivideSkip


def _merged(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different entries of sorted lists, in order, and how many lists hold each.

    A heap gives the two shortest lists, which are merged into one, until one is left."""
    heap = [(len(x), i, x) for i, x in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, i, other = heap[0]
        both = np.concatenate((one, other))
        both.sort(kind="stable")  # two sorted runs: a merge
        heapq.heapreplace(heap, (len(both), i, both))
    merged = heap[0][2]
    first = np.flatnonzero(np.diff(merged, prepend=-1))
    return merged[first], np.diff(first, append=len(merged))


class OverlapIndex:
    """Inverted lists of sets, searched for those with a required overlap."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        values = np.concatenate([sets[i] for i in members])
        owners = np.repeat(members, [len(sets[i]) for i in members])
        order = np.argsort(values, kind="stable")
        self.keys, starts = np.unique(values[order], return_index=True)
        self.bounds, self.owners = np.append(starts, len(values)), owners[order]
        self.sizes = np.zeros(len(sets), np.int64)
        self.sizes[members] = [len(sets[i]) for i in members]

    def search(self, query: np.ndarray, skip: np.ndarray) -> list[int]:
        """Members similar to ``query``, without those marked in ``skip``."""
        required = -(-PERCENT * len(query) // 100)
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        lists = at[self.keys[at] == query]
        if len(lists) < required:
            return []
        lengths = self.bounds[lists + 1] - self.bounds[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        aside = min(required - 1, int(required / (PROBE_COST * log2(max(2, lengths.max())) + 1)))
        short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
        owners, overlap = _merged([self.owners[self.bounds[i]:self.bounds[i + 1]] for i in short])
        found = (overlap >= required - aside) & ~skip[owners]
        owners, overlap = owners[found], overlap[found]
        for left, i in zip(range(aside, 0, -1), long):
            able = overlap + left >= required
            owners, overlap = owners[able], overlap[able]
            if not len(owners):
                break
            postings = self.owners[self.bounds[i]:self.bounds[i + 1]]
            spot = np.minimum(np.searchsorted(postings, owners), len(postings) - 1)
            overlap += postings[spot] == owners
        union = len(query) + self.sizes[owners] - overlap
        return owners[100 * overlap >= PERCENT * union].tolist()


def linked(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that span the groups of similar sets, at most one for each set.

    A set that a link has reached is searched for further ones but leaves the
    index, which is rebuilt whenever half of it has left: a large group of near
    copies costs little more than its size."""
    reached = np.zeros(len(sets), bool)
    index, indexed, left = OverlapIndex(sets, np.arange(len(sets))), len(sets), 0
    for start in range(len(sets)):
        if reached[start]:
            continue
        reached[start], left, queue = True, left + 1, [start]
        while queue and left < len(sets):
            if 2 * (len(sets) - left) < indexed:
                rest = np.flatnonzero(~reached)
                index, indexed = OverlapIndex(sets, rest), len(rest)
            one = queue.pop()
            for other in index.search(sets[one], reached):
                reached[other], left = True, left + 1
                queue.append(other)
                yield one, other


def _set_key(values: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(values.tobytes()) - (1 << 63)


def _document_sets(docs: DataFrame) -> DataFrame:
    """Size and key of each document's shingle set; bands where a task first meets a set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(20)
        factors, mix = (random.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1) for n in (BANDS * ROWS, ROWS))
        number = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes, met = word_hashes(), set()
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch["text"].to_pylist():
                values = shingles(lower_words(text), hashes)
                key, band = (_set_key(values), None) if len(values) else (None, None)
                if key is not None and key not in met:
                    met.add(key)
                    least = np.min([(values[i:i + 1024, None] * factors).min(axis=0) for i in range(0, len(values), 1024)], axis=0)
                    band = ((least.reshape(BANDS, ROWS) * mix).sum(axis=1) + number).view(np.int64)
                sizes.append(len(values))
                keys.append(key)
                bands.append(band)
            yield as_batches({"doc_id": (pa.int64(), batch["doc_id"]), "row": (pa.int64(), batch["row"]), "n_shingles": (pa.int64(), sizes),
                              "node": (pa.int64(), keys), "bands": (pa.list_(pa.int64()), bands)})

    return docs.mapInArrow(describe, "doc_id long, row long, n_shingles long, node long, bands array<long>")


def _search_blocks(texts: DataFrame) -> DataFrame:
    """Links within each search (``block``, ``first``, ``second``) of (``node``, ``text``) rows."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[name].to_pylist() for name in ("block", "first", "second", "node", "text")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, out = word_hashes(), []
        for _, members in groupby(rows(batches), itemgetter(0, 1, 2)):
            sets: dict[int, np.ndarray] = {}
            for *_, node, text in members:
                values = shingles(lower_words(text), hashes)
                if _set_key(values) == node:  # else another text with the same hash
                    sets[node] = values
            nodes = list(sets)
            out += ((nodes[a], nodes[b]) for a, b in linked(list(sets.values())))
            if len(out) > 50_000:
                yield links(out)
                out = []
        if out:
            yield links(out)

    def links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*pairs)
        return as_batches({"a": (pa.int64(), a), "b": (pa.int64(), b)})

    task = ["block", "first", "second"]
    return texts.repartition(udf_partitions(texts.sparkSession), *task).sortWithinPartitions(*task).mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Near-duplicate group of every document.

    One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` that links lead to, itself included.  Words are split at
    ASCII white space, A-Z in lower case; a text of fewer than five words is one
    shingle.  Two documents link when their sets are at least 80 % alike.  A text
    that is null or has no words links with nothing.  Equal sets are searched once.
    Rows may share an id; null ids never name a group unless all its ids are null.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))  # finds a text again, with or without an id
    sets = materialize(_document_sets(rows), "shingle-sets")
    banded = sets.where("bands is not null").select("node", "n_shingles", F.explode("bands").alias("band"))
    hub = F.first("node").over(Window.partitionBy("band").orderBy("node"))
    shared = banded.select("node", hub.alias("hub")).where("node != hub").distinct()
    blocks = edge_components(shared.select(F.col("hub").alias("a"), F.col("node").alias("b")))

    nodes = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"))
    nodes = materialize(nodes, "distinct-sets")
    members = materialize(nodes.join(blocks, "node").withColumnRenamed("component", "block"), "blocks")
    chunks = members.groupBy("block").agg(F.ceil(F.sum("n_shingles") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda i: (F.col("chunks") == 1) | (i != F.col("own")))
    searches = (members.join(chunks, "block").withColumn("own", own)
                .select("row", "node", "block", "own", F.explode(others).alias("other"))
                .select("row", "node", "block", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")))
    found = _search_blocks(probably_wanted(rows.select("row", "text"), members, "row", FILTER_BITS).join(searches, "row"))
    groups = edge_components(found)

    rooted = nodes.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = materialize(rooted.join(least, "root").select("node", "component_id"), "near-duplicates")
    return (sets.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
