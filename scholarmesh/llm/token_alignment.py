"""Alignment of two tokenizers over a corpus.

Tokens of both cut a text at the byte offsets where both end.  Two tokens are
linked where their bytes overlap.  How many documents hold a pair of linked
tokens tells usual partners from chance ones:

1. Every task aligns its documents and hands on how many of them hold each pair.
2. The distinct pairs get a minimal perfect hash function, in slices of bounded
   size.  Dense vectors of counts, indexed by it, are added up in a tree.
3. A second pass aligns the documents again and looks the counts up; the pair kept
   beside each count is compared, so a foreign pair never gets one.
"""

from __future__ import annotations

import io
import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from scholarmesh.llm.perfect_hash import PerfectHash
from scholarmesh.llm.token_counts import PIECES, byte_letters
from scholarmesh.llm.token_files import shared_store
from scholarmesh.llm.words import as_batches
from scholarmesh.session import materialize, udf_partitions, work_dir

SLICE = 50_000  # pairs that share one hash function
BRANCHES = 16  # partial sums of each slice
TEXTS = 100  # texts that are aligned at once
WORDS = re.compile(r"\s*\S+|\s+")
RARE_WORDS = re.compile(r"(?<=\S)(?=[ \n])")
FIRST = " ."


@dataclass(frozen=True)
class Vocabularies:
    """Contents of a byte-level vocabulary file (A) and of a sentencepiece model (B)."""

    a: str
    b: bytes


def byte_level_encoding(vocabulary: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """Encoder and tokens of a byte-level vocabulary whose ids follow its merges.

    Strings of special tokens are ordinary text."""
    spec, letters = json.loads(vocabulary), byte_letters()
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    made = [spec["model"]["vocab"]["".join(m)] for m in merges]
    if made != sorted(made):
        raise ValueError("ids of the vocabulary don't follow its merges")
    tokens = [b""] * (max(spec["model"]["vocab"].values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}), tokens


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorts in place."""
    values.sort()
    return values[np.flatnonzero(np.diff(values, prepend=-1))]


class Aligner:
    """Aligns texts word by word, a word being white space and the signs after it.

    No token of either tokenizer begins before a word and ends inside it, so each
    distinct word is encoded once and a text is the sum of its words. ``weigh``
    gives numbers for each link, which are added up by word: one column each."""

    def __init__(self, vocabularies: Vocabularies, weigh: Callable | None = None, capacity: int = 200_000):
        self.a, self.bytes_a = byte_level_encoding(vocabularies.a)
        self.b = SentencePieceProcessor(model_proto=vocabularies.b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.lengths = [np.array(list(map(len, known)), np.int64) for known in (self.bytes_a, self.bytes_b)]
        # Each id as text with the sign after it: inside a group, and at the end of its part of one.
        self.ids = np.array([f"{i}{sign}" for known, end in ((self.bytes_a, "|"), (self.bytes_b, ";"))
                             for i in range(len(known)) for sign in (",", end)], object)
        self.id_lengths = np.array(list(map(len, self.ids)))
        # Signs of white space that a piece may hold after others: words aren't cut before them.
        self.joined = {c for p in pieces for c in re.findall(r"(?<=\S)\s", p.replace("▁", " "))}
        if self.joined & {" ", "\n"}:
            raise ValueError("pieces of the model reach over blanks")
        self.weigh, self.capacity = weigh, capacity
        self._forget()

    def _forget(self) -> None:
        """Word 0 stands for words that one of the tokenizers does not give back."""
        self.numbers: dict[str, int] = {}
        self.known, self.groups = 1, [""]
        self.links, self.link_starts = np.empty(0, np.int64), np.zeros(2, np.int64)
        self.sums = np.zeros((1, 4 + (2 if self.weigh else 0)), np.int64)

    def _split(self, text: str) -> list[str]:
        if any(c in text for c in self.joined):
            return RARE_WORDS.split(" " + text)
        return WORDS.findall(" " + text)

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one string; a word that ends in white space only at the end of it."""
        closed = [w for w in words if not w[-1].isspace()]
        if closed:
            self._encode(closed)
        for word in words:
            if word[-1].isspace():
                self._encode([word])

    def _encode(self, words: list[str]) -> None:
        spelt = [FIRST.encode(), *map(str.encode, words)]
        data = b"".join(spelt)
        a = self.a.encode_ordinary(data.decode())
        b = self.b.encode(data[1:].decode())
        if b"".join(map(self.bytes_a.__getitem__, a)) != data or b"".join(map(self.bytes_b.__getitem__, b)) != data:
            if len(words) == 1:
                self.numbers[words[0]] = 0
            else:
                self._encode(words[:len(words) // 2])
                self._encode(words[len(words) // 2:])
            return
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]) - 1, np.cumsum(self.lengths[1][b]) - 1
        ends = np.zeros((2, len(data)), bool)
        ends[0, ends_a] = ends[1, ends_b] = True
        # Between two neighbouring ends lies one token of each kind, and no two such stretches have the same two.
        numbers, stretches, closed = np.cumsum(ends, axis=1), ends[0] | ends[1], ends[0] & ends[1]
        last = np.cumsum(list(map(len, spelt))) - 1
        every = np.flatnonzero(stretches)
        links = a[numbers[0, every] - ends[0, every]] << 32 | b[numbers[1, every] - ends[1, every]]
        link_ends = np.cumsum(stretches)[last]
        sums = [np.diff(numbers[0, last]), np.diff(numbers[1, last]), np.diff(np.cumsum(closed)[last]), np.diff(link_ends)]
        if self.weigh:
            sums += [np.add.reduceat(weights, link_ends[:-1]) for weights in self.weigh(links)]
        self.sums = np.concatenate((self.sums, np.stack(sums, axis=1)))
        self.link_starts = np.concatenate((self.link_starts, link_ends[1:] - link_ends[0] + len(self.links)))
        self.links = np.concatenate((self.links, links[link_ends[0]:]))
        self.numbers.update(zip(words, range(self.known, self.known + len(words))))
        self.known += len(words)
        if self.weigh:
            self.groups += self._written(a, b, ends_a, ends_b, closed, last)

    def _written(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, closed: np.ndarray, last: np.ndarray) -> list[str]:
        """Groups of each word as text: ids of A, then those of B, up to each offset where both end."""
        group = np.cumsum(closed) - closed
        signs = np.concatenate((2 * a + closed[ends_a], 2 * (b + len(self.bytes_a)) + closed[ends_b]))
        # The last token of A in a group ends with the group, and so does that of B.
        order = np.argsort(np.concatenate((2 * group[ends_a], 2 * group[ends_b] + 1)), kind="stable")
        text = "".join(self.ids[signs[order]].tolist())
        sizes = np.bincount(np.concatenate((ends_a, ends_b)), self.id_lengths[signs], len(closed))
        cuts = np.cumsum(sizes)[last].astype(np.int64).tolist()
        return [text[i:j - 1] for i, j in zip(cuts, cuts[1:])]

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, and how many each text has: none without tokens."""
        split = [self._split(text) if text else [] for text in texts]
        different = set().union(*split)
        new = different.difference(self.numbers)
        if len(self.numbers) + len(new) > self.capacity:
            self._forget()
            new = different
        if new:
            self._learn(sorted(new))
        read = [list(map(self.numbers.__getitem__, words)) for words in split]
        read = [[] if 0 in words else words for words in read]
        return np.array([n for words in read for n in words], np.int64), np.array(list(map(len, read)), np.int64)

    def pairs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked pairs and the number of ``texts`` that hold each."""
        numbers, counts = self.read(texts)
        held = _distinct(np.repeat(np.arange(len(texts)), counts) * self.known + numbers)
        owner, word = held // self.known, held % self.known
        starts, sizes = self.link_starts[word], self.link_starts[word + 1] - self.link_starts[word]
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        kinds, code = np.unique(self.links[places], return_inverse=True)
        held = _distinct(np.repeat(owner, sizes) * max(len(kinds), 1) + code)
        return kinds, np.bincount(held % max(len(kinds), 1), minlength=len(kinds))


@lru_cache(maxsize=1)
def _aligner(vocabularies: Vocabularies, counts: PairCounts | None = None) -> Aligner:
    """The aligner of a worker process, which later tasks find with its words learnt."""
    return Aligner(vocabularies, counts and counts.weigh)


def _added(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    kinds, place = np.unique(np.concatenate(codes), return_inverse=True)
    total = np.zeros(len(kinds), np.int64)
    np.add.at(total, place, np.concatenate(counts))
    return kinds, total


def _pair_runs(texts: DataFrame, vocabularies: Vocabularies, room: int = 1 << 18) -> DataFrame:
    """Pairs with the number of documents that hold them, as sorted lists: a few of each task."""

    def run(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        kinds, total = _added(*map(list, zip(*held)))
        lists = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([kinds], lists), pa.array([total], lists)], names=["codes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held, size = _aligner(vocabularies), [], 0
        for rows in (batch.slice(i, TEXTS) for batch in batches for i in range(0, batch.num_rows, TEXTS)):
            held.append(aligner.pairs(rows["text"].to_pylist()))
            size += len(held[-1][0])
            if size > 4 * room:
                held = [_added(*map(list, zip(*held)))]
                size = len(held[0][0])
                if size > room:
                    yield run(held)
                    held, size = [], 0
        if size:
            yield run(held)

    return materialize(texts.mapInArrow(count, "codes array<long>, counts array<long>"), "pair-runs")


def _save(path: str, arrays: dict[str, np.ndarray]) -> None:
    store, inner = shared_store(path)
    data = io.BytesIO()
    np.savez(data, **arrays)
    with store.open_output_stream(inner) as out:
        out.write(data.getvalue())


@lru_cache(maxsize=128)
def _slice(path: str) -> tuple[PerfectHash, np.ndarray, np.ndarray | None]:
    """Hash function, keys at their places and, if they are known, the counts at the same places."""
    store, inner = shared_store(path)
    with store.open_input_file(inner) as source, np.load(io.BytesIO(source.read())) as held:
        ends = np.cumsum(held["sizes"])
        cells = np.unpackbits(held["cells"], count=int(ends[-1]) if len(ends) else 0).astype(bool)
        return PerfectHash(np.split(cells, ends[:-1]) if len(ends) else []), held["keys"], held.get("counts")


@dataclass(frozen=True)
class PairCounts:
    """Files with the counts of all pairs, by slice, and each A token's highest count.

    A process keeps the slices it used last, so its memory does not grow with the
    number of pairs. The two tuples hold one entry for each slice and for each A token."""

    paths: tuple[str, ...]
    highest: tuple[int, ...]

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Documents that hold each pair, 0 for a pair that none holds."""
        found, part = np.zeros(len(codes), np.int64), codes % max(len(self.paths), 1)
        order = np.argsort(part, kind="stable")
        parts, starts = np.unique(part[order], return_index=True)
        for number, rows in zip(parts.tolist(), np.split(order, starts[1:])):
            if path := self.paths[number]:
                function, keys, counts = _slice(path)
                places = function(codes[rows])
                found[rows] = np.where((places >= 0) & (keys[places] == codes[rows]), counts[places], 0)
        return found

    def weigh(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each link's count, and whether it is the highest of its A token."""
        counts = self.counts(codes)
        return counts, (counts == self._highest[codes >> 32]).astype(np.int64)

    @cached_property
    def _highest(self) -> np.ndarray:
        return np.array(self.highest, np.int64)


def count_pairs(texts: DataFrame, vocabularies: Vocabularies) -> PairCounts:
    """Number of documents of ``texts`` (``text``) that hold each pair of linked tokens."""
    spark = texts.sparkSession
    tasks, folder = udf_partitions(spark), work_dir(spark, "pair-counts")
    store, inner = shared_store(folder)
    store.create_dir(inner, recursive=True)
    runs = _pair_runs(texts, vocabularies)
    pairs = materialize(runs.select(F.explode("codes").alias("code")).distinct(), "pairs")
    slices = pairs.count() // SLICE + 1

    def build(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        codes = group["code"].to_numpy()
        function = PerfectHash.of(codes)
        keys = np.empty_like(codes)
        keys[function(codes)] = codes
        path = f"{folder}/keys-{key[0].as_py()}-{uuid.uuid4().hex}"
        _save(path, {"keys": keys, "sizes": np.array(list(map(len, function.taken)), np.int64),
                     "cells": np.packbits(np.concatenate(function.taken))})
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int64()), "path": [path]})

    # One row for each slice of pairs, whose number the two vocabularies bound.
    functions = dict(map(tuple, pairs.groupBy((F.col("code") % slices).alias("slice"))
                         .applyInArrow(build, "slice long, path string").collect()))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, counts in zip(batch["codes"], batch["counts"]):
                codes, counts = codes.values.to_numpy(), counts.values.to_numpy()
                branch = int(codes.sum() % BRANCHES)
                part = codes % slices
                order = np.argsort(part, kind="stable")
                parts, starts = np.unique(part[order], return_index=True)
                rows = np.split(order, starts[1:])
                yield as_batches({"slice": (pa.int64(), parts), "branch": (pa.int32(), [branch] * len(parts)),
                                  "codes": (pa.binary(), [codes[r].tobytes() for r in rows]),
                                  "counts": (pa.binary(), [counts[r].tobytes() for r in rows])})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the rows of each slice and branch, which follow one another, in one dense vector."""
        now, total = None, None
        for batch in batches:
            for part, branch, codes, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if (part, branch) != now:
                    if now:
                        yield dense(now, total)
                    now, (function, keys, _) = (part, branch), _slice(functions[part])
                    total = np.zeros(len(keys), np.int64)
                counts = np.frombuffer(counts, np.int64)
                if codes is None:
                    total += counts
                else:
                    total[function(np.frombuffer(codes, np.int64))] += counts
        if now:
            yield dense(now, total)

    def dense(now: tuple[int, int], total: np.ndarray) -> pa.RecordBatch:
        return as_batches({"slice": (pa.int64(), now[:1]), "branch": (pa.int32(), [0]), "codes": (pa.binary(), [None]),
                           "counts": (pa.binary(), [total.tobytes()])})

    def store_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                function, keys, _ = _slice(functions[part])
                counts = np.frombuffer(counts, np.int64)
                path = f"{folder}/counts-{part}-{uuid.uuid4().hex}"
                _save(path, {"keys": keys, "counts": counts, "sizes": np.array(list(map(len, function.taken)), np.int64),
                             "cells": np.packbits(np.concatenate(function.taken))})
                tokens, place = np.unique(keys >> 32, return_inverse=True)
                highest = np.zeros(len(tokens), np.int64)
                np.maximum.at(highest, place, counts)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([path]), pa.array([tokens], pa.list_(pa.int64())),
                                                  pa.array([highest], pa.list_(pa.int64()))], names=["slice", "path", "tokens", "highest"])

    row = "slice long, branch int, codes binary, counts binary"
    sums = runs.mapInArrow(scatter, row)
    for keys in (["slice", "branch"], ["slice"]):
        sums = sums.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInArrow(add, row)
    stored = materialize(sums.mapInArrow(store_counts, "slice long, path string, tokens array<long>, highest array<long>"), "pair-counts")
    paths = dict(map(tuple, stored.select("slice", "path").collect()))
    # One row for each A token that occurs.
    highest = dict(map(tuple, stored.select(F.explode(F.map_from_arrays("tokens", "highest")).alias("token", "n"))
                       .groupBy("token").agg(F.max("n")).collect()))
    return PairCounts(tuple(paths.get(i) for i in range(slices)), tuple(highest.get(i, 0) for i in range(max(highest, default=-1) + 1)))


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of every text under a byte-level vocabulary (A) and a sentencepiece model (B).

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  A text is encoded
    with a blank before it and without special tokens.  Returns for each row ``doc_id``,
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (token pairs whose bytes overlap),
    ``n_best`` (links that the most documents share among those of their A token, ties
    included), ``count_sum`` (documents that share each link, summed over the links) and
    ``groups`` (``a1,a2|b1;a3|b2,b3``: ids up to each offset where both kinds end).

    A null or empty text, and one that either tokenizer does not give back byte for
    byte, has zeros and an empty ``groups`` and counts nowhere.  Repeated rows count
    as documents of their own.  An empty table gives no rows."""
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        vocabularies = Vocabularies(a.read(), b.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = count_pairs(texts.select("text"), vocabularies)
    names = ["n_a", "n_b", "n_groups", "n_links", "count_sum", "n_best"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabularies, counts)
        for rows in (batch.slice(i, TEXTS) for batch in batches for i in range(0, batch.num_rows, TEXTS)):
            words, sizes = aligner.read(rows["text"].to_pylist())
            sums = np.zeros((len(sizes), len(names)), np.int64)
            ends = np.cumsum(sizes)
            if len(words):
                sums[sizes > 0] = np.add.reduceat(aligner.sums[words], (ends - sizes)[sizes > 0])
            groups, words = aligner.groups, words.tolist()
            joined = [";".join([groups[w] for w in words[end - size:end]]) for end, size in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, sums.T), pa.array(joined, pa.string())],
                                             names=["doc_id", *names, "groups"])

    found = texts.mapInArrow(align, "doc_id long, " + ", ".join(f"{n} long" for n in names) + ", groups string")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
