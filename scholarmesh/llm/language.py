"""Language identification with a bidirectional gated recurrent network over bytes.

A text is read in windows of equal length.  One network reads each window forwards,
another backwards; together they give every byte a probability for each language.  A
document's probabilities are the mean over all its bytes.  The network is trained by
backpropagation through time, on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, HIDDEN = 64, 16
TEXTS_OF_A_LANGUAGE = 1000  # the network learns from about so many documents at most of each language
WINDOWS_OF_A_TEXT = 8  # and from so many windows of each, spread over the whole text
TOGETHER = 1024  # windows that are read at once
UNKNOWN = "und"


@dataclass
class Direction:
    """A gated recurrent layer: what each byte and the state add to the keep gate, the reset gate and the new state."""

    inputs: np.ndarray  # 3 x 256 x HIDDEN
    state: np.ndarray  # 3 x HIDDEN x HIDDEN

    def read(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Old state, the state's share, gates, candidate and new state for each column of ``windows``."""
        h = np.zeros((len(windows), HIDDEN), np.float32)
        for column in windows.T:
            share, sums = h @ self.state, self.inputs.take(column, axis=1)
            gates, new = sums[:2], sums[2]
            gates += share[:2]
            np.negative(gates, out=gates)
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            new += gates[1] * share[2]
            np.tanh(new, out=new)
            old, h = h, h - new
            h *= gates[0]
            h += new
            yield old, share, gates, new, h

    def gradients(self, windows: np.ndarray, steps: list[tuple[np.ndarray, ...]], errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``inputs`` and ``state``, where ``errors`` are those of each step's new state."""
        back, by_state = np.zeros_like(errors[0]), np.zeros_like(self.state)
        by_input = np.empty((3, len(steps), *back.shape), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            old, share, (keep, reset), new, _ = steps[t]
            back = back + errors[t]
            to_new = back * (1 - keep) * (1 - new * new)
            by_input[:, t] = (back * (old - new) * keep * (1 - keep), to_new * share[2] * reset * (1 - reset), to_new)
            to_share = by_input[:, t].copy()
            to_share[2] *= reset
            by_state += old.T @ to_share
            back = back * keep + (to_share @ self.state.transpose(0, 2, 1)).sum(axis=0)
        seen = windows.T.ravel()
        sums = [np.bincount(seen, column, 256) for part in by_input for column in part.reshape(-1, HIDDEN).T]
        return [np.stack(sums, axis=1).reshape(256, 3, HIDDEN).transpose(1, 0, 2), by_state]


@dataclass
class LanguageModel:
    """Both directions and the weights from their states to the languages."""

    languages: list[str]
    forwards: Direction
    backwards: Direction
    out: np.ndarray  # 2 HIDDEN x languages
    bias: np.ndarray

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for every byte: position x window x language."""
        scores = np.stack([h @ self.out[:HIDDEN] for *_, h in self.forwards.read(windows)])
        for row, (*_, h) in zip(scores[::-1], self.backwards.read(windows[:, ::-1])):
            row += h @ self.out[HIDDEN:]
        return _softmax(scores + self.bias)

    def text_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each language for whole, not empty texts."""
        total = np.zeros((len(texts), len(self.languages)))
        lengths = np.array(list(map(len, texts)))
        counts = -(-lengths // WINDOW)
        data = b"".join(text.ljust(count * WINDOW, b"\0") for text, count in zip(texts, counts.tolist()))
        windows = np.frombuffer(data, np.uint8).reshape(-1, WINDOW)
        owners = np.repeat(np.arange(len(texts)), counts)
        filled = np.full(len(windows), WINDOW)
        filled[np.cumsum(counts) - 1] = lengths - (counts - 1) * WINDOW
        for start in range(0, len(windows), TOGETHER):
            part = slice(start, start + TOGETHER)
            found = self.position_probabilities(windows[part])
            found *= (np.arange(WINDOW)[:, None] < filled[part])[..., None]
            np.add.at(total, owners[part], found.sum(axis=0))
        return total / lengths[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis. States lie within 1, so scores are small enough for exp as they are."""
    np.exp(np.minimum(scores, 80, out=scores), out=scores)
    scores /= (scores @ np.ones((scores.shape[-1], 1), scores.dtype))
    return scores


def fit_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600, batch: int = 128) -> LanguageModel:
    """Train on ``windows`` of bytes and the place of each one's language in ``languages``.

    Every byte of a window is a training example of its language. Languages are drawn equally often."""
    random = np.random.default_rng(5)

    def weights(*shape: int) -> np.ndarray:
        return random.normal(0, 0.25, shape).astype(np.float32)

    model = LanguageModel(languages, *(Direction(weights(3, 256, HIDDEN), weights(3, HIDDEN, HIDDEN)) for _ in range(2)),
                          weights(2 * HIDDEN, len(languages)), np.zeros(len(languages), np.float32))
    parameters = [model.forwards.inputs, model.forwards.state, model.backwards.inputs, model.backwards.state, model.out, model.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    places = [np.flatnonzero(labels == i) for i in range(len(languages))]
    for step in range(1, steps + 1):
        kinds = random.integers(0, len(languages), batch)
        rows = windows[[places[k][random.integers(len(places[k]))] for k in kinds]]
        ahead, behind = list(model.forwards.read(rows)), list(model.backwards.read(rows[:, ::-1]))
        states = np.stack([np.concatenate((a[-1], b[-1]), axis=1) for a, b in zip(ahead, behind[::-1])])
        errors = _softmax(states @ model.out + model.bias)
        errors[:, np.arange(batch), kinds] -= 1
        errors /= batch * WINDOW
        down = errors @ model.out.T
        slopes = [*model.forwards.gradients(rows, ahead, down[..., :HIDDEN]),
                  *model.backwards.gradients(rows[:, ::-1], behind, down[::-1, :, HIDDEN:]),
                  np.einsum("tbi,tbj->ij", states, errors), errors.sum(axis=(0, 1))]
        norm = np.sqrt(sum(float((s * s).sum()) for s in slopes))
        for p, (m, v), slope in zip(parameters, moments, slopes):
            slope = slope * min(1, 1 / max(norm, 1e-9))
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            p -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: one in three by its id, and those without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def fit_language_model(docs: DataFrame) -> LanguageModel | None:
    """Learn the languages of ``docs`` (``doc_id``, ``text``, ``lang``) that are not held out.

    Of a language with more documents than TEXTS_OF_A_LANGUAGE, about that many are used: those
    whose id has a hash below the share wanted. Documents without a language or of less than a
    window's length are not used. None if nothing is left."""
    docs = docs.where(~held_out("doc_id") & F.col("lang").isNotNull())
    shares = docs.groupBy("lang").agg((F.lit(TEXTS_OF_A_LANGUAGE) / F.count("*")).alias("share"))  # one row for each language
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    data, last = F.col("text").cast("binary"), F.octet_length("text") - WINDOW
    windows = [F.substring(data, (last * i / max(WINDOWS_OF_A_TEXT - 1, 1)).cast("int") + 1, F.lit(WINDOW)) for i in range(WINDOWS_OF_A_TEXT)]
    known = docs.join(F.broadcast(shares), "lang").where((place <= F.col("share")) & (last >= 0))
    rows = sorted(known.select("lang", F.array(*windows).alias("windows")).collect())
    languages = sorted({row["lang"] for row in rows})
    if not rows:
        return None
    read = np.frombuffer(b"".join(w for row in rows for w in row["windows"]), np.uint8).reshape(-1, WINDOW)
    labels = np.repeat([languages.index(row["lang"]) for row in rows], WINDOWS_OF_A_TEXT)
    return fit_network(read, labels, languages)


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Most likely language of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred`` and ``score``, its probability. A text without a letter
    (null and empty ones too) is ``und`` with a score of 0, and so is every text without a model.
    Repeated rows are scored alike; other columns are not read."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _portions(batch):
                texts = rows["text"].to_pylist()
                lettered = [i for i, text in enumerate(texts) if text] if model else []
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if lettered:
                    found = model.text_probabilities([texts[i] for i in lettered])
                    scores[lettered] = found.max(axis=1)
                    for i, place in zip(lettered, found.argmax(axis=1)):
                        names[i] = model.languages[place]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(names), pa.array(np.minimum(scores, 1))],
                                                 names=["doc_id", "lang_pred", "score"])

    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(name, "doc_id long, lang_pred string, score double")


def _portions(batch: pa.RecordBatch, room: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``room`` bytes of text, or one longer text."""
    begin, size = 0, 0
    for i, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
        if size and size + (length or 0) > room:
            yield batch.slice(begin, i - begin)
            begin, size = i, 0
        size += length or 0
    yield batch.slice(begin)
