"""Winnowing against a plain version that hashes every gram by itself. All texts are made up."""

import random

import numpy as np

from scholarmesh.llm.fingerprints import GRAM, WINDOW, winnow


def points(text):
    return np.array(list(map(ord, text)), np.uint32)


def test_equals_plain_winnowing():
    rng = random.Random(6)
    for length in [*range(100), *range(100, 400, 23)]:
        text = "".join(rng.choice("ab ") for _ in range(length))
        grams = [text[i:i + GRAM] for i in range(max(len(text) - GRAM, 0) + 1)] if text else []
        hashes = [int(winnow(points(gram))[0][0]) for gram in grams]
        width = min(WINDOW, len(hashes))
        kept = {min(range(i, i + width), key=lambda k: (hashes[k], -k)) for i in range(len(hashes) - width + 1)} if hashes else set()
        found, places = winnow(points(text))
        assert list(zip(places.tolist(), found.tolist())) == [(i, hashes[i]) for i in sorted(kept)]


def test_short_texts_differ():
    rng = random.Random(7)
    texts = {"".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 20))) for _ in range(3000)}
    assert len({tuple(winnow(points(t))[0].tolist()) for t in texts}) > len(texts) - 3
