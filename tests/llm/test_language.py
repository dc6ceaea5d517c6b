"""Language identification: gradients against differences, held-out accuracy, odd texts. All texts are made up."""

import random

import numpy as np

from scholarmesh.llm import language
from scholarmesh.session import ship_package

SOUNDS = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "er", "ei"], "cc": ["é", "que", "oi", "le"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_gradients_equal_differences():
    random_ = np.random.default_rng(0)
    layer = language.Direction(*(random_.normal(0, 0.5, shape) for shape in ((3, 256, language.HIDDEN), (3, language.HIDDEN, language.HIDDEN))))
    windows, pull = random_.integers(0, 256, (3, 5)).astype(np.uint8), random_.normal(size=(5, 3, language.HIDDEN))

    def loss():
        return sum((p * h).sum() for p, (*_, h) in zip(pull, layer.read(windows)))

    slopes = layer.gradients(windows, list(layer.read(windows)), pull)
    for values, slope in ((layer.inputs, slopes[0]), (layer.state, slopes[1])):
        for place in [np.unravel_index(abs(slope).argmax(), slope.shape), (0, int(windows[0, 0]) % values.shape[1], 1), (1, 0, 2)]:
            kept, ends = values[place], []
            for step in (1e-3, -1e-3):
                values[place] = kept + step
                ends.append(loss())
            values[place] = kept
            assert abs((ends[0] - ends[1]) / 2e-3 - slope[place]) < 2e-3


def test_held_out_accuracy_and_odd_texts(spark):
    ship_package(spark)
    rng = random.Random(4)
    rows = [(i, text(rng, lang, rng.randint(15, 60)), lang, 0.0) for i, lang in enumerate(rng.choices(list(SOUNDS), k=400))]
    odd = [(1000, None, "aa", 0.0), (1001, "", None, 0.0), (1002, "123 --- \n", "aa", 0.0), (1003, text(rng, "bb", 40_000), None, 0.0),
           (None, text(rng, "cc", 30), "cc", 0.0), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = language.fit_language_model(docs)
    assert model.languages == sorted(SOUNDS)
    held = {r.doc_id for r in docs.where(language.held_out("doc_id")).collect()}
    found = [(r.doc_id, r.lang_pred, r.score) for r in language.identify_language(docs, model).collect()]
    assert len(found) == len(rows) + len(odd) and all(0 <= score <= 1 for *_, score in found)
    named = dict((i, lang) for i, lang, _ in found)
    truth = {i: lang for i, _, lang, _ in rows if i in held}
    assert np.mean([named[i] == lang for i, lang in truth.items()]) > 0.95
    assert [named[i] for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "bb", "cc"]


def test_windows_of_a_text_are_read_alike_in_any_company():
    rng = random.Random(5)
    windows = np.frombuffer("".join(text(rng, "aa", 99)[:128] for _ in range(9)).encode()[:1024], np.uint8).reshape(-1, 64)
    model = language.fit_network(windows, np.arange(len(windows)) % 2, ["x", "y"], steps=3)
    texts = [text(rng, lang, n).encode() for lang in SOUNDS for n in (1, 7, 300)]
    together = model.text_probabilities(texts)
    assert np.allclose(together, np.concatenate([model.text_probabilities([t]) for t in texts]), atol=1e-5)
    assert np.allclose(together.sum(axis=1), 1, atol=1e-5)


def test_nothing_to_learn_from(spark):
    ship_package(spark)
    docs = spark.createDataFrame([(3, "some text", None)], "doc_id long, text string, lang string")
    assert language.fit_language_model(docs) is None
    assert [tuple(r) for r in language.identify_language(docs, None).collect()] == [(3, "und", 0.0)]
