"""Token counts of texts under a byte-level byte-pair vocabulary.

Only the number of tokens is wanted, so no identifiers are made: a piece of n
bytes that takes m merges has n - m tokens.  Merges run over a heap of adjacent
pairs and a linked list of symbols, which keeps long pieces (encoded data,
unbroken scripts) at O(n log n)."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarmesh.llm.words import BoundedCache

# Split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that a vocabulary file writes for each byte: printable Latin-1
    bytes stand for themselves, the others for the code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeCounter:
    """Counts the tokens of one text by the merge list of a vocabulary file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        self.ranks: dict[tuple[bytes, bytes], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[bytes(letters[c] for c in left), bytes(letters[c] for c in right)] = rank
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(PIECES)
        self.cache = BoundedCache(self.piece_tokens)

    def piece_tokens(self, piece: str) -> int:
        """Initial symbols minus merges, always merging the lowest-ranked pair, leftmost first."""
        ranks, data = self.ranks, piece.encode()
        size = len(data)
        symbols: list[bytes | None] = [data[i:i + 1] for i in range(size)]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (rank := ranks.get(pair)) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if right >= size or (symbols[left], symbols[right]) != pair:
                continue  # one of the two has merged meanwhile
            symbols[left], symbols[right] = pair[0] + pair[1], None
            merges += 1
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                changed = (symbols[left], symbols[following])
                if (rank := ranks.get(changed)) is not None:
                    heapq.heappush(heap, (rank, left, changed))
            if (previous := before[left]) >= 0:
                changed = (symbols[previous], symbols[left])
                if (rank := ranks.get(changed)) is not None:
                    heapq.heappush(heap, (rank, previous, changed))
        return size - merges

    def text_tokens(self, text: str) -> int:
        """Tokens of a whole text; a special string inside it is one token."""
        if self.special is None or not self.special.search(text):
            return sum(map(self.cache.__getitem__, self.pieces.findall(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.cache.__getitem__, self.pieces.findall(p))) for p in parts)


def token_count(text: Column | str, vocabulary_file: str) -> Column:
    """Column with the number of tokens of ``text``, as the vocabulary's own
    library counts them without begin, end or padding tokens.

    A null or empty text has 0 tokens; texts of any length are counted whole.
    The file is read once where the query is built and travels with it."""
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = MergeCounter(vocabulary)
        for series in texts:
            yield pd.Series([counter.text_tokens(t) if t else 0 for t in series], dtype="int64")

    return F.pandas_udf(counts, "long")(text)
