"""Winnowed document fingerprints.

Every ``GRAM`` characters in a row are hashed; from every ``WINDOW`` hashes in a
row the smallest is kept, the rightmost of equal ones.  Two texts that share
GRAM + WINDOW - 1 characters in a row therefore share a kept hash."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmesh.llm.words import as_batches
from scholarmesh.session import udf_partitions

GRAM, WINDOW = 16, 64  # powers of two, as hashes and minima are built by doubling
_BASE = 0x9E3779B97F4A7C15


def winnow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) kept for a text given as code points, in text order.

    A text shorter than a gram is one gram; an empty text keeps nothing."""
    if len(points) == 0:
        return np.empty(0, np.uint32), np.empty(0, np.uint32)
    rolling, factor, width = points.astype(np.uint64) + np.uint64(1), _BASE, 1
    while width < min(GRAM, len(points)):
        step = min(width, len(points) - width)  # two stretches overlap at the end of a short text
        rolling = rolling[:-step] * np.uint64((factor + 2 * (width - step)) % (1 << 64)) + rolling[step:]
        factor, width = factor * factor % (1 << 64), width + step
    rolling ^= rolling >> np.uint64(29)
    rolling *= np.uint64(0xBF58476D1CE4E5B9)
    # The low half counts down, so that among equal hashes the rightmost is the smallest.
    keys = (rolling & np.uint64(0xFFFFFFFF00000000)) | np.arange(0xFFFFFFFF, 0xFFFFFFFF - len(rolling), -1, dtype=np.uint64)
    grams, width = len(keys), 1
    while width < min(WINDOW, grams):
        step = min(width, grams - width)
        keys, width = np.minimum(keys[:-step], keys[step:]), width + step
    kept = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return (kept >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two fingerprints (Dice): 1 for equal ones, empty ones included."""
    a, b = set(a.tolist()), set(b.tolist())
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0


def fingerprint_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def _points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)


RESULT = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
          "positions": pa.list_(pa.int64()), "edited_fingerprint": pa.string(), "near_edited": pa.float64(),
          "near_next": pa.float64()}
SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, positions array<long>, "
          "edited_fingerprint string, near_edited double, near_next double")


def _compare(doc_id: int | None, points: np.ndarray, kept: tuple, following: np.ndarray, next_kept: tuple) -> tuple:
    """Result row of a document and the one after it."""
    changed = len(points) // 4
    edited = np.concatenate((points[:len(points) - changed], following[:changed]))
    edited_kept = winnow(edited)
    return (doc_id, len(points), hashlib.sha256(edited.tobytes().decode("utf-32-le").encode()).hexdigest(),
            fingerprint_text(kept[0]), kept[1].tolist(), fingerprint_text(edited_kept[0]),
            likeness(kept[0], edited_kept[0]), likeness(kept[0], next_kept[0]))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return as_batches({name: (kind, column) for (name, kind), column in zip(RESULT.items(), zip(*rows))})


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, whose last quarter
    gives way to the start of the next document (ascending ``doc_id``, nulls
    first; the last is followed by the first).

    One row per document: ``fingerprint`` and ``edited_fingerprint`` (kept hashes
    in text order, as hexadecimal digits), ``positions`` (where they start),
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the next
    document).  A null text is an empty one.  Rows that share an id stand in the
    order of a hash of their text.  A single document follows itself.

    ``spark.sql.exchange.reuse`` must stay on, as it is by default."""
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    # Both passes below read this one shuffle. A stated number of partitions keeps them from being
    # merged differently for each when executors come or go, which would lose or repeat documents.
    placed = rows.repartitionByRange(udf_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)

    def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All but a partition's last document, whose next one is elsewhere."""
        last = None
        for batch in batches:
            out = []
            for key, value in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                points = _points(value)
                kept = winnow(points)
                if last:
                    out.append(_compare(*last, points, kept))
                last = key, points, kept
            if out:
                yield _batch(out)

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([_compare(key, p := _points(value), winnow(p), q := _points(following), winnow(q))
                          for key, value, following in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "following")))])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """First and last row of a partition."""
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first or batch.slice(0, 1), batch.slice(batch.num_rows - 1, 1)
        if first:
            yield pa.RecordBatch.from_arrays([*last.columns, first["text"]], names=["doc_id", "text", "first"])

    # Two documents for each partition: a small table at any input size.
    edge = placed.mapInArrow(ends, "doc_id long, text binary, first binary").withColumn("part", F.spark_partition_id())
    by_part = Window.orderBy("part")
    edge = edge.select("doc_id", "text", F.coalesce(
        F.lead("first").over(by_part),
        F.first("first").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("following"))
    return placed.mapInArrow(inner, SCHEMA).unionByName(edge.mapInArrow(outer, SCHEMA))
