"""Benchmark decontamination: passages of test items in documents, up to a few edits.

An item that occurs with at most k edits contains, when it is cut into k + 1
pieces, at least one piece unchanged.  So exact piece hits (Aho-Corasick) give
every candidate place, and Myers' bit-parallel edit distance verifies it.  Short
items would also turn up inside longer words, so they must be whole words of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarmesh.llm.words import as_batches

ERROR_SHARE = 0.05      # edits allowed for each character of an item
SHORT_CHARS = 40        # shorter items count only between word boundaries
BLOCK_CHARS = 8_000_000  # characters of test items searched for at once

# Thai to Burmese, Khmer, kana and Han are written without blanks: any place next to such a letter may be a boundary.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")

Item = tuple[int, str, int]  # id, text, allowed edits


def plain_text(text: str | Column) -> Column:
    """Text as it is compared: lower case, one blank for all between letters and digits."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def pieces(text: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of near-equal length, with their offsets."""
    cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def is_boundary(text: str, place: int) -> bool:
    """Whether a word may begin or end before the letter at ``place`` of a plain text."""
    around = text[max(0, place - 1):place + 1]
    return place in (0, len(text)) or " " in around or UNSPACED.search(around) is not None


def passage_distance(item: str, masks: dict[str, int], text: str, whole: bool = False) -> int:
    """Fewest edits between ``item`` and any passage of ``text``, or the ``whole`` text (Myers' bit vectors).

    ``masks`` holds for each letter the bits of its places in the item."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance, least = full, 0, len(item), len(item)  # rises and falls down the column
    for letter in text:
        match = masks.get(letter, 0)
        across = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(across | up) & full, up & across
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
            least = min(least, distance)
        rise = rise << 1 | whole
        up, down = (fall << 1 | ~(across | rise)) & full, rise & across & full
    return distance if whole else least


def word_distance(item: str, masks: dict[str, int], text: str, errors: int, start: int, stop: int) -> int:
    """Fewest edits between ``item`` and a passage between ``start`` and ``stop`` that begins and ends
    at word boundaries; more than ``errors`` if there is none within them."""
    least, stop = errors + 1, min(stop, len(text))
    for a in range(max(0, start), stop):
        if text[a] != " " and is_boundary(text, a):
            for b in range(max(a + 1, a + len(item) - errors), min(a + len(item) + errors, stop) + 1):
                if text[b - 1] != " " and is_boundary(text, b):
                    least = min(least, passage_distance(item, masks, text[a:b], whole=True))
                    if not least:
                        return 0
    return least


class ItemSearch:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[Item]):
        self.items, self.masks = items, {}
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, errors) in enumerate(items):
            for offset, piece in pieces(text, errors):
                places.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in places.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def leaks(self, text: str) -> Iterator[tuple[int, int]]:
        """(item id, edits) for every item that occurs within its allowed edits."""
        spans: dict[int, list[list[int]]] = {}
        for end, (length, uses) in self.automaton.iter(text):
            for number, offset in uses:
                _, item, errors = self.items[number]
                start = end + 1 - length - offset - errors
                stop = start + len(item) + 2 * errors
                known = spans.setdefault(number, [])
                if known and start <= known[-1][1]:  # overlapping places are verified once
                    known[-1] = [min(start, known[-1][0]), max(stop, known[-1][1])]
                else:
                    known.append([start, stop])
        for number, places in spans.items():
            item_id, item, errors = self.items[number]
            if number not in self.masks:
                masks = self.masks[number] = {}
                for i, letter in enumerate(item):
                    masks[letter] = masks.get(letter, 0) | 1 << i
            if len(item) < SHORT_CHARS:
                distance = min(word_distance(item, self.masks[number], text, errors, a, b) for a, b in places)
            else:
                distance = min(passage_distance(item, self.masks[number], text[max(0, a):b]) for a, b in places)
            if distance <= errors:
                yield item_id, distance


def _blocks(benchmark: DataFrame, item_id: str, text: str, error_share: float) -> Iterator[list[Item]]:
    """Usable items in blocks of bounded size; the driver holds one partition of them at a time."""
    rows = benchmark.select(F.col(item_id).cast("long").alias("i"), plain_text(text).alias("t"))
    block, size = [], 0
    for key, value in rows.where(F.length("t") > 0).distinct().toLocalIterator():
        if block and size + len(value) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((key, value, int(len(value) * error_share)))
        size += len(value)
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Test items found in documents: ``doc_id``, ``item_id``, ``distance`` (edits of
    the nearest passage), one row for each document row and item found in it.

    Case, punctuation and white space do not count.  An item may differ by one edit
    for every 20 characters.  Items of fewer than 40 characters count only as whole
    words, so an item of one common word is found in every document that uses it.
    Null or empty texts leak nothing.  Items are searched in blocks, each in one pass over whole
    texts, so neither table has a size limit.  Null ids are kept as they are."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), plain_text(text).alias("text"))

    def search(items: list[Item]) -> DataFrame:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemSearch(items) if items else None
            for batch in batches:
                found = [(key, item, distance) for key, value in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                         for item, distance in (finder.leaks(value) if finder and value else ())]
                if found:
                    keys, ids, distances = zip(*found)
                    yield as_batches({"doc_id": (pa.int64(), keys), "item_id": (pa.int64(), ids), "distance": (pa.int32(), distances)})

        return rows.mapInArrow(task, "doc_id long, item_id long, distance int")

    leaks = None
    for block in _blocks(benchmark, item_id, item_text, error_share):
        leaks = search(block) if leaks is None else leaks.unionByName(search(block))
    return leaks
