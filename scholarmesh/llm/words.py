"""Small text helpers that run inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

_SHINGLE_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                             0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


class BoundedCache(dict):
    """A dict that computes missing values and starts afresh when it is full, so
    that a task's memory does not grow with the vocabulary it meets."""

    def __init__(self, compute: Callable, capacity: int = 400_000):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key):
        if len(self) >= self.capacity:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def word_hashes(capacity: int = 400_000) -> BoundedCache:
    return BoundedCache(xxhash.xxh3_64_intdigest, capacity)


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: split at ASCII white space, A-Z in lower case."""
    return text.lower().split() if text else []


def shingles(words: list[bytes], hashes: BoundedCache) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all five-word shingles; of the whole
    sequence if it is shorter; none without words."""
    width = len(_SHINGLE_FACTORS)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(codes) == 0:
        return codes
    if len(codes) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    count = len(codes) - width + 1
    total = codes[:count] * _SHINGLE_FACTORS[0]
    for k in range(1, width):
        total += codes[k:count + k] * _SHINGLE_FACTORS[k]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def as_batches(columns: dict[str, tuple[pa.DataType, list | np.ndarray]]) -> pa.RecordBatch:
    """A record batch of named, typed columns."""
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for kind, values in columns.values()],
                                      names=list(columns))


def summed_over_tasks(frame, add: Callable[[np.ndarray, pa.RecordBatch], None], length: int) -> np.ndarray:
    """Sum a fixed-length array of counts over all rows of ``frame``.

    ``add(total, batch)`` adds a batch to a task's array.  Tasks hand on slices
    of their arrays, which are added up in parallel; only the sum, whose size
    does not depend on the data, comes to the driver."""
    width = 1 << 14

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            add(total, batch)
        if total.any():
            starts = [s for s in range(0, length, width) if total[s:s + width].any()]
            yield as_batches({"part": (pa.int32(), [s // width for s in starts]),
                              "counts": (pa.binary(), [total[s:s + width].tobytes() for s in starts])})

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield as_batches({"part": (pa.int32(), list(sums)),
                              "counts": (pa.binary(), [v.tobytes() for v in sums.values()])})

    schema = "part int, counts binary"
    rows = frame.mapInArrow(partial, schema).repartition("part").mapInArrow(reduce, schema).collect()
    total = np.zeros(length, np.int64)
    for part, counts in rows:
        total[part * width:(part + 1) * width] = np.frombuffer(counts, np.int64)
    return total
