"""Spelling variants against a comparison of all word pairs. All texts are made up."""

import random
import re
from collections import Counter

from scholarmesh.llm.spelling import spelling_variants
from scholarmesh.session import ship_package


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    words = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 5)
    words = {w: n for w, n in words.items() if n >= 3}
    beside = {w: sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= 2 * words[w] else None for w, v in beside.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(beside[w]), words.get(form[w], 0)) for w, n in words.items())


def test_equals_all_pairs(spark):
    ship_package(spark)
    rng = random.Random(2)
    stems = ["aabbab", "letter", "leter", "lettter", "étude", "etude", "ÀÈÌòù", "a" * 6, "a" * 7, "a" * 5, "grammar"]
    words = []
    for stem in stems:
        for _ in range(40):
            i, kind = rng.randrange(len(stem)), rng.randrange(4)
            words += [stem[:i] + ["", rng.choice("abé"), stem[i] + rng.choice("abt"), stem[i]][kind] + stem[i + 1:]] * rng.choice([1, 3, 9, 40])
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "four 12345 ____", "LETTER-Letter;letter"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(docs).collect())
    assert got == expected(texts)
    assert any(root not in (word, form) for word, form, root, *_ in got)


def test_no_words(spark):
    ship_package(spark)
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).collect() == []
