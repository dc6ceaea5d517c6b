"""Text quality classifier on random-indexing word vectors.

Every word has a fixed random vector, made of a sparse one of the whole word and
those of its character n-grams.  A word's context vector is the sum of its neighbours'
random vectors over the whole corpus, so words used alike get like vectors without
training or a vocabulary.  A document is the mean of its words' context vectors and of
their random vectors, which also describe words that are new or rare, with a few counts.
A two-layer network whose probabilities are calibrated by a temperature scores it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarmesh.llm.words import summed_over_tasks

BUCKETS, DIMENSIONS, NONZERO = 1 << 16, 32, 4
WIDTH = 2 * DIMENSIONS + 4  # inputs of the network
TRAINING_ROWS = 20_000  # the network learns from at most so many labelled documents
HIDDEN = 32
TEXTS, WORDS = 50, 1 << 16  # texts and words that are described at once


CODES = 1 << 14
_RANDOM = np.random.default_rng(7)
# Each code's random vector: its places other than 0, doubled, with one added where it holds 1 and not -1.
PLACES = (2 * _RANDOM.random((CODES, DIMENSIONS)).argsort(axis=1)[:, :NONZERO] + _RANDOM.integers(0, 2, (CODES, NONZERO)))


def _summed(owners: np.ndarray, codes: np.ndarray, count: int) -> np.ndarray:
    """Sums of the random vectors of ``codes``, one for each of ``count`` owners."""
    cells = owners[:, None] * (2 * DIMENSIONS) + PLACES[codes]
    signs = np.bincount(cells.ravel(), minlength=count * 2 * DIMENSIONS).reshape(count, DIMENSIONS, 2)
    return signs[:, :, 1] - signs[:, :, 0]


def _read(texts: list[bytes | None]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each text as numbers of its words, and the bucket and random vector of each number.

    Case and signs count. The n-grams are runs of three bytes, a blank before and after the word included."""
    kinds: defaultdict[bytes, int] = defaultdict()
    kinds.default_factory = kinds.__len__
    split = [(text or b"").split() for text in texts]
    numbers = [np.fromiter(map(kinds.__getitem__, words), np.int64, len(words)) for words in split]
    if not kinds:
        return numbers, np.empty(0, np.int64), np.empty((0, DIMENSIONS), np.int32)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, kinds), np.uint64, len(kinds))
    lengths = np.fromiter(map(len, kinds), np.int64, len(kinds))
    spelt = np.frombuffer(b" %b " % b" ".join(kinds), np.uint8).astype(np.uint32)
    grams = (spelt[:-2] | spelt[1:-1] << 8 | spelt[2:] << 16) * np.uint32(0x9E3779B1) >> 18
    grams = grams[spelt[1:-1] != ord(" ")]
    owners = np.arange(len(kinds))
    whole = _summed(owners, codes >> np.uint64(50), len(kinds))
    spelling = _summed(np.repeat(owners, lengths), grams, len(kinds)) / lengths[:, None]
    return numbers, (codes % np.uint64(BUCKETS)).astype(np.int64), np.rint(16 * whole + 32 * spelling).astype(np.int32)


def context_vectors(texts: DataFrame) -> np.ndarray:
    """Unit context vectors of all word buckets, from every text of ``texts``."""

    def add(total: np.ndarray, batch: pa.RecordBatch) -> None:
        sums = total.reshape(BUCKETS, DIMENSIONS)
        for start in range(0, batch.num_rows, TEXTS):
            numbers, buckets, random = _read(batch["text"].slice(start, TEXTS).to_pylist())
            # A gap between texts keeps their words from being neighbours.
            gap = len(buckets)
            buckets, random = np.append(buckets, BUCKETS), np.append(random, np.zeros((1, DIMENSIONS), np.int32), axis=0)
            line = np.concatenate([[gap], *(np.append(words, gap) for words in numbers)])
            for a in range(1, len(line) - 1, WORDS):
                b = min(a + WORDS, len(line) - 1)
                order = np.argsort(buckets[line[a:b]], kind="stable") + a
                into = buckets[line[order]]
                first = np.flatnonzero(np.diff(into, prepend=-1))
                near = np.add.reduceat(random[line[order - 1]] + random[line[order + 1]], first, axis=0)
                known = into[first] < BUCKETS
                sums[into[first][known]] += near[known]

    vectors = summed_over_tasks(texts, add, BUCKETS * DIMENSIONS).reshape(BUCKETS, DIMENSIONS).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def document_vectors(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """One row for each text: its mean context vector and random vector, the share of different
    words, of words that repeat the one before, and the logarithms of its words and of their length."""
    out = np.zeros((len(texts), WIDTH), np.float32)
    for start in range(0, len(texts), TEXTS):
        part = texts[start:start + TEXTS]
        numbers, buckets, random = _read(part)
        described = np.concatenate((vectors[buckets], random / np.float32(16)), axis=1, dtype=np.float32)
        for row, text, words in zip(out[start:], part, numbers):
            if count := len(words):
                kinds, counts = np.unique(words, return_counts=True)
                row[:-4] = counts.astype(np.float32) @ described[kinds] / count
                row[-4:] = (len(kinds) / count, np.mean(words[1:] == words[:-1]) if count > 1 else 0,
                            np.log1p(count) / 5, np.log(len(text) / count))
    return out


@dataclass
class QualityModel:
    """Network weights with the vectors that its inputs are made of."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((rows - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(rows) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_network(rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray, steps: int = 4000) -> QualityModel:
    """Train on four fifths of the rows and calibrate the temperature on the rest.

    With labels of one kind only, or none, every score is their mean (one half)."""
    centre, scale = (rows.mean(0), rows.std(0) + 1e-3) if len(rows) else (0.0, 1.0)
    random = np.random.default_rng(11)
    layers = [random.normal(0, np.sqrt(2 / WIDTH), (WIDTH, HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, 1)), np.zeros(1)]
    model = QualityModel(vectors, centre, scale, layers)
    if len(set(labels.tolist())) < 2:
        mean = float(labels.mean()) if len(labels) else 0.5
        layers[2][:], layers[3][:] = 0, np.log((mean + 1e-3) / (1 - mean + 1e-3))
        return model
    order = random.permutation(len(rows))
    held, used = order[: len(order) // 5], order[len(order) // 5:]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    queue = np.empty(0, int)
    for step in range(1, steps + 1):
        if len(queue) < 128:
            queue = np.concatenate((queue, random.permutation(used)))
        batch, queue = queue[:128], queue[128:]
        x = (rows[batch] - centre) / scale
        hidden = np.maximum(x @ layers[0] + layers[1], 0)
        error = (_sigmoid(hidden @ layers[2] + layers[3]) - labels[batch, None]) / len(batch)
        back = error @ layers[2].T * (hidden > 0)
        for w, (m, v), g in zip(layers, moments, (x.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
            g = g + 1e-3 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        # Platt's targets, short of 0 and 1, keep separable labels from driving every score to an extreme.
        logits, good = model.logits(rows[held]), labels[held] > 0
        truth = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
        loss = {t: np.mean(np.logaddexp(0, logits / t) - truth * logits / t) for t in np.geomspace(0.25, 16, 49)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: one in five by its id, and those without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Word vectors from all texts of ``docs`` (``doc_id``, ``text``); network from
    ``labels`` (``doc_id``, ``quality`` 0 or 1) that are not held out.

    Of more than ``training_rows`` labels, those with the smallest hash of their id
    are used.  Other label values, and labels without a document, are ignored."""
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    vectors = context_vectors(texts)
    sample = (labels.where(~held_out("doc_id") & F.col("quality").isin(0, 1))
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = document_vectors(batch["text"].to_pylist(), vectors)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array([row.tobytes() for row in rows], pa.binary())],
                                             names=["doc_id", "quality", "row"])

    # The sample has at most ``training_rows`` rows of 12 bytes.
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).join(
        F.broadcast(sample), "doc_id").select("doc_id", "text", "quality")
    found = sorted(map(tuple, known.mapInArrow(describe, "doc_id long, quality int, row binary").limit(2 * training_rows).collect()))
    rows = np.frombuffer(b"".join(row for *_, row in found), np.float32).reshape(-1, WIDTH)
    return fit_network(rows, np.array([q for _, q, _ in found], np.float32), vectors)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability that a text is good; a null text is scored as an empty one."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.probabilities(document_vectors(texts.to_pylist(), model.vectors)), pa.float64())

    column = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(score, "double")(column.cast("binary"))
