"""Token alignment against a plain version that encodes whole texts. All texts are made up."""

import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scholarmesh.llm.perfect_hash import PerfectHash
from scholarmesh.llm.token_alignment import align_tokenizers
from scholarmesh.llm.token_counts import byte_letters
from scholarmesh.session import ship_package

TEXTS = ["The cat sat on the mat.", "  two  blanks ", "line one\nline two\n\n  end\t\tx \t y", "func();\r\nnext;\r end\r",
         None, "", " ", "\n", "naïve café – „Größe“ 12345 日本語のテキスト 🙂", "a▁b stands for a blank", "<|endoftext|> <s> </s> <0x41>",
         "it's they'll x" + "ab" * 3000, "no break wide　space \u0085 \x1c y", "nul\0 byte", "The cat sat on the mat.", "cat cats"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts, files):
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = byte_letters()
    rows, held = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
        links = [(i, j) for i, e, n in zip(ids_a, ends_a, map(len, bytes_a)) for j, f, m in zip(ids_b, ends_b, map(len, bytes_b))
                 if e - n < f and f - m < e]
        common = sorted(set(ends_a) & set(ends_b))
        groups = [",".join(str(i) for i, e in zip(ids_a, ends_a) if begin < e <= end) + "|"
                  + ",".join(str(i) for i, e in zip(ids_b, ends_b) if begin < e <= end) for begin, end in zip([0, *common], common)]
        rows.append((ids_a, ids_b, groups, links))
        held.update(set(links))
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [(len(x), len(y), len(g), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), ";".join(g))
            for x, y, g, links in rows]


def test_equals_whole_text_alignment(spark, files):
    ship_package(spark)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    got = sorted(map(tuple, align_tokenizers(docs, *files).collect()))
    assert [row[1:] for row in got] == expected(TEXTS, files)
    assert [row[0] for row in got] == list(range(len(TEXTS)))


def test_no_rows_and_no_tokens(spark, files):
    ship_package(spark)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(empty, *files).collect() == []
    blank = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in align_tokenizers(blank, *files).collect()} == {(0, 0, 0, 0, 0, 0, "")}


@pytest.mark.parametrize("count", [0, 1, 2, 30_000])
def test_perfect_hash_fills_every_place_once(count):
    keys = np.random.default_rng(1).choice(1 << 40, count, replace=False).astype(np.int64)
    assert sorted(PerfectHash.of(keys)(keys).tolist()) == list(range(count))
