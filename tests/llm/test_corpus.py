"""Corpus operators against brute-force versions, round trips and held-out labels.

All texts here are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scholarmesh.llm import chat_format, decontamination, fingerprints, mixing, quality, sharding, token_counts, token_files, url_filters
from scholarmesh.llm.ngram_join import near_duplicates
from scholarmesh.session import materialize, ship_package

DOCS = "doc_id long, text string, source string, shard int, record string, target double"


def words(rng, n):
    return " ".join("".join(rng.choice("abdeiou") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a repeated row, odd texts and null cells; extra columns clash with results."""
    rng = random.Random(3)
    texts = [words(rng, rng.randint(1, 120)) for _ in range(60)]
    base = words(rng, 100).split()
    for _ in range(25):
        near = list(base)
        for _ in range(rng.randint(0, 5)):
            near[rng.randrange(len(near))] = words(rng, 1)
        texts.append(" ".join(near))
    texts += [texts[0]] * 9 + [None, "", " \n\t ", "One two", "ONE  two", words(rng, 9000), "é <|endoftext|> Σ ½ x y"]
    out = [(i, t, rng.choice(["a", "b", "c", None]), 1, "x", 0.5) for i, t in enumerate(texts)]
    return [*out, out[5], (None, "without an id", "a", 1, "x", 0.5)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    ship_package(spark)
    return materialize(spark.createDataFrame(rows, DOCS), "test-docs")


@pytest.fixture(scope="module")
def empty(spark):
    return materialize(spark.createDataFrame([], DOCS), "test-docs")


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = []
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == want
    assert near_duplicates(empty).count() == 0


def test_token_counts_and_files_equal_the_library(docs, rows, empty):
    folder = os.environ["TOKENIZER_DIR"]
    byte, word = (Tokenizer.from_file(f"{folder}/{n}") for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    got = docs.select("doc_id", token_counts.token_count("text", f"{folder}/byte_bpe_50k.json")).collect()
    ids = lambda t, text: t.encode(text or "", add_special_tokens=False).ids
    assert Counter(map(tuple, got)) == Counter((r[0], len(ids(byte, r[1]))) for r in rows)

    manifest = token_files.write_token_files(docs, f"{folder}/word_bpe_49k.json", sequence_length=64)
    stored = token_files.read_token_files(manifest).orderBy("start").collect()
    encode = lambda text: b"".join(i.to_bytes(4, "little") for i in [*ids(word, text), 1])
    assert Counter((r.doc_id, bytes(r.ids)) for r in stored) == Counter((r[0], encode(r[1])) for r in rows)
    order = [-1 if r.doc_id is None else r.doc_id for r in stored]
    assert order == sorted(order)
    assert [r.start for r in stored] == [sum(len(x.ids) // 4 for x in stored[:i]) for i in range(len(stored))]
    assert token_files.write_token_files(empty, f"{folder}/word_bpe_49k.json").count() == 0


def test_leaks_equal_plain_edit_distance(spark, docs):
    rng = random.Random(5)
    item, other = words(rng, 30), words(rng, 30)
    edited = item.replace(item[40:43], "zz", 1)
    texts = [(1, f"so {item.upper()}! then"), (2, f"x {edited} y"), (3, other[: len(other) // 2]), (4, None), (5, ""),
             (6, "".join(reversed(item))), (None, other)]
    bench = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()}
    assert set(found) == {(1, 7), (2, 7), (None, 8)}
    assert found[1, 7] == 0 < found[2, 7] <= 3
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0

    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    for _ in range(300):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(low, 20))) for low in (1, 0))
        masks = {c: sum(1 << i for i, x in enumerate(a) if x == c) for c in a}
        assert decontamination.passage_distance(a, masks, b) == plain(a, b)


def test_short_items_leak_as_whole_words(spark):
    items = [(1, "What is the capital of France?"), (2, "法国的首都是哪里？"), (3, "Art"), (4, "?!")]
    texts = ["Q: what is the capital of france - Paris", "so what is the capitol of France", "what is the capital of francesca", "请问法国的首都是哪里呢",
             "a party starts", "modern ART.", "somewhat is the capital of France", "what was the capitol of France", "art art"]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0), (1, 1, 1), (3, 2, 0), (5, 3, 0), (8, 3, 0)]


def test_shards_hold_every_record_once(docs, rows, empty):
    for limit in (32 << 20, 2000):
        out = sharding.shuffle_into_shards(docs, shards=7, bucket_bytes=limit).collect()
        assert Counter((r.record.doc_id, r.record.text, r.record.shard) for r in out) == Counter((r[0], r[1], r[3]) for r in rows)
        slots = [sorted(r.slot for r in out if r.shard == s) for s in range(7)]
        assert all(s == list(range(len(s))) for s in slots)
        assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.shuffle_into_shards(empty).count() == 0


def plain_targets(sizes, weights, share, most):
    """Targets by handing the excess on until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-6 and open_:
        total, given = sum(weight[s] for s in open_), left
        left = 0.0
        for s in list(open_):
            target[s] += given * weight[s] / total
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_mix_meets_targets(spark, docs, rows, empty):
    out = mixing.mix_sources(docs).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = {s: sum(size(r[1]) for r in rows if r[2] == s) for s in {r[2] for r in rows}}
    target = plain_targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert Counter((r.document.doc_id, r.size) for r in out) == Counter((r[0], size(r[1])) for r in rows)
    for source, words_ in sizes.items():
        own = [r for r in out if r.document.source == source]
        assert own[0].source_size == words_ and own[0].target == pytest.approx(target[source])
        assert abs(sum(r.size * r.copies for r in own) - target[source]) <= max(r.size for r in own)
        assert {r.copies for r in own} <= {0, 1, 2}
    less = {r.document.doc_id: r.copies for r in mixing.mix_sources(docs, share=1.2, weights=(1,)).collect()}
    more = {r.document.doc_id: r.copies for r in mixing.mix_sources(docs, share=1.6, weights=(1,)).collect()}
    assert all(less[i] <= more[i] for i in less)
    assert mixing.mix_sources(empty).count() == 0


def test_fingerprints_follow_the_next_document(spark, docs, rows, empty):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    out = {r.doc_id: r for r in fingerprints.fingerprint_edits(unique).collect()}
    texts = [t or "" for _, t in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda x: x[0])]
    import hashlib
    for i, text in enumerate(texts):
        k, following = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[:len(text) - k] + following[:k]
        assert out[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert out[i].n_chars == len(text)
        assert (out[i].near_edited == 1.0) == (out[i].fingerprint == out[i].edited_fingerprint) or out[i].near_edited > 0.9
    assert out[0].fingerprint == out[85].fingerprint
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_winnowing_keeps_a_hash_of_every_window():
    import numpy as np
    points = np.random.default_rng(1).integers(0, 3, 3000).astype(np.uint32)
    _, places = fingerprints.winnow(points)
    assert np.diff(places.astype(int), prepend=-1).max() <= fingerprints.WINDOW
    shared = fingerprints.GRAM + fingerprints.WINDOW - 1
    other = np.concatenate((points[:5] + 9, points[700:700 + shared], points[:5] + 9))
    assert set(fingerprints.winnow(other)[0].tolist()) & set(fingerprints.winnow(points)[0].tolist())


def test_url_verdicts(spark):
    ship_package(spark)
    urls = ["http://WWW.Example.ORG/es/1", "https://example.org/en/12?x", "https://a.org/de/1", "http://x.com/de/9#t", "x.com/de", None,
            "http://notexample.org/es/1", "http://org/", "http://x.org"] + [f"https://s{i}.com/de/{i}" for i in range(40)] + \
           [f"https://s{i}.com/fr/{i}" for i in range(40)] + ["https://new.net/de/7", "https://new.net/fr/7"]
    pages = spark.createDataFrame([(i, u, "host") for i, u in enumerate(urls)], "page_id long, url string, host string")
    out = {r.page.page_id: r for r in url_filters.judge_urls(pages).collect()}
    assert len(out) == len(urls)
    got = [(out[i].host, out[i].path, out[i].rule, out[i].verdict) for i in range(9)]
    assert got == [("www.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
                   ("a.org", "/de/1", "org/", "allow"), ("x.com", "/de/9", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
                   ("notexample.org", "/es/1", "org/", "allow"), ("org", "/", "org/", "allow"), ("x.org", "", None, out[8].verdict)]
    assert [out[i].verdict for i in (89, 90)] == ["block", "allow"]  # by the mined rules
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def test_every_part_of_an_address_can_decide(spark):
    deep = "/".join(f"part{c}" for c in "abcdefghijklmnopqrstuvwxyz")
    urls = [f"https://{'m' if i % 2 else 'www'}.{('casino', 'garden')[i % 2]}.s{i}.net/{('x', 'y')[i // 2 % 2]}/{deep}/{i}" for i in range(80)]
    rules = tuple((f"s{i}.net/", ("block", "allow")[i % 2]) for i in range(80))
    asked = ["http://a.casino.new.org/", "http://a.garden.new.org/"]
    pages = spark.createDataFrame(list(enumerate(urls + asked)), "page_id long, url string")
    out = {r.page.page_id: r.verdict for r in url_filters.judge_urls(pages, rules).collect()}
    assert [out[80], out[81]] == ["block", "allow"]


def test_only_maximal_conversations_stay(spark):
    """Logged turns made up for the test."""
    full = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    logs = {1: full[:2], 2: full, 3: full, 4: full[:1], 5: [("user", "hi"), ("assistant", "other")], 6: [("user", "x")] * 3000}
    rows = [(c, i, r, t, "z") for c, turns in logs.items() for i, (r, t) in enumerate(turns)] + [(2, 0, "user", "hi", "z"), (None, 0, "user", "lost", "z")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    out = {(r.conv_id, r.part): r for r in chat_format.format_chats(chats).collect()}
    assert set(out) == {(2, 0), (5, 0), (6, 0)}
    assert out[2, 0].text == "<|user|>\nhi\n<|end|>\n<|assistant|>\nhello\n<|end|>\n<|user|>\n\n<|end|>\n<|unknown|>\nbye\n<|end|>\n"
    assert out[6, 0].n_turns == 3000
    lines = [r[3] for r in sorted(r for r in rows if r[0] == 6)]
    assert out[6, 0].text.split("\n")[1::3] == lines
    assert chat_format.format_chats(chats.limit(0)).count() == 0


def test_quality_on_held_out_labels(spark, docs, empty):
    rng = random.Random(8)
    texts = [words(rng, 40) if i % 3 else words(rng, 40).upper().replace(" ", "!! ") for i in range(600)] + [None, ""]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = made.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as quality").where("doc_id < 600")
    model = quality.fit_quality_model(made, labels)
    scored = made.select("doc_id", quality.held_out("doc_id").alias("h"), quality.quality_score("text", model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scored) and len(scored) == 602
    assert all(r.h == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    held = [r for r in scored if r.h and r.doc_id < 600]
    assert sum((r.s >= 0.5) == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)
    bare = quality.fit_quality_model(empty, labels.limit(0))
    assert docs.select(quality.quality_score("text", bare)).first()[0] == pytest.approx(0.5)


def test_quality_tells_words_with_equal_endings_apart(spark, docs):
    rng = random.Random(9)
    stems = [[words(rng, 1) for _ in range(200)] for _ in range(2)]
    texts = [" ".join(rng.choice(stems[i % 2]) + "ino" for _ in range(40)) for i in range(600)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.fit_quality_model(made, made.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality"))
    held = made.where(quality.held_out("doc_id")).select("doc_id", quality.quality_score("text", model).alias("s")).collect()
    assert sum((r.s >= 0.5) == (r.doc_id % 2 > 0) for r in held) >= 0.97 * len(held)


def test_words_of_every_letter_have_the_library_ids():
    import sys
    import unicodedata
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    encoder, library = token_files.WordEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    signs = [chr(c) for c in range(min(1 << 16, sys.maxunicode)) if unicodedata.category(chr(c)) != "Cs"]
    texts = [f"a{c}b {c}{c} 1{c}" for c in signs]
    ids = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [c for c, got, want in zip(signs, encoder.encode([t.encode() for t in texts]), ids) if got.tolist() != want] == []


def test_near_duplicates_without_ids(spark):
    ship_package(spark)
    texts = [words(random.Random(i // 2), 40) for i in range(1000)]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(7, texts[0]), (8, texts[2])], "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert got == {(7, 7): 1, (8, 8): 1, (None, 7): 2, (None, 8): 2, (None, None): 996}
