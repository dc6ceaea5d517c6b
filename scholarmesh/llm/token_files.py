"""Token files: encoded texts packed into equal-length sequences.

A file is in the Arrow file format, so a memory-mapped reader reaches any
sequence without copying or decoding.  Each row is one sequence:

* ``ids``: fixed-size list of token ids, uint16 if the vocabulary allows it, else uint32;
* ``mask``: fixed-size list of boolean, false for the padding at the end of a file;
* ``documents`` and ``ends``: ids of the documents that end in the sequence, in
  order, and where in it they end.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scholarmesh.llm.words import as_batches
from scholarmesh.session import is_local_fs, local_path, materialize, work_dir

MANIFEST = "part int, path string, n_tokens long, n_documents long"


def shared_store(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a shared folder's URI."""
    if is_local_fs(path):
        return pafs.LocalFileSystem(use_mmap=True), os.path.normpath(local_path(path))
    return pafs.FileSystem.from_uri(path)


# Letters, single digits, other signs, as the vocabulary splits lower-cased text.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def _unlike() -> re.Pattern:
    """Characters that Python's classes or lower case may treat otherwise than the
    vocabulary: letter-like numbers, separators, controls, the capital sigma, those
    that Python doesn't know yet and all beyond the basic plane."""
    kinds = {"No", "Nl", "Zs", "Zl", "Zp", "Cc", "Cf", "Cn"}
    found = [chr(c) for c in range(1 << 16) if unicodedata.category(chr(c)) in kinds]
    return re.compile("[\u03a3\U00010000-\U0010ffff" + "".join(map(re.escape, set(found) - set(" \t\n\v\f\r"))) + "]")


class WordEncoder:
    """Encodes texts under a vocabulary that lower-cases, ends every word with a
    marked token and never joins words.

    So each word has its ids once for all. The library encodes the new words of
    several texts in one call, and texts with unusual characters whole."""

    def __init__(self, vocabulary: str, capacity: int = 1_000_000):
        self.tokenizer, self.capacity = Tokenizer.from_str(vocabulary), capacity
        size = self.tokenizer.get_vocab_size()
        self.kind = np.uint16 if size <= 1 << 16 else np.uint32
        self.ends = np.zeros(size, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.special = tuple(token["content"] for token in json.loads(vocabulary)["added_tokens"])
        self.unlike, self.known = _unlike(), {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind)

    def _learn(self, texts: list[list[str]]) -> None:
        """Keep the ids of all words in ``texts``."""
        new = [word for word in set().union(*texts) if word not in self.known]
        if len(self.known) + len(new) > self.capacity:
            self.known, new = {}, list(set().union(*texts))
        ids = self._encode(" ".join(new))
        data, cuts, begin = ids.tobytes(), (np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize, 0
        for word, end in zip(new, cuts.tolist(), strict=True):
            self.known[word], begin = data[begin:end], end

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        plain: dict[int, list[str]] = {}
        out: list = [None] * len(texts)
        for i, text in enumerate((t or b"").decode() for t in texts):
            if (any(token in text for token in self.special) or self.unlike.search(text)
                    or not unicodedata.is_normalized("NFC", text)):
                out[i] = self._encode(text)
            else:
                plain[i] = WORDS.findall(text.lower())
        self._learn(list(plain.values()))
        for i, words in plain.items():
            out[i] = np.frombuffer(b"".join(map(self.known.__getitem__, words)), self.kind)
        return out


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a worker process, which later tasks find with its words learnt."""
    return WordEncoder(vocabulary)


class _SequenceWriter:
    """Packs documents into sequences and writes them in batches of bounded size."""

    def __init__(self, path: str, length: int, kind: type, rows: int = 256):
        self.length, self.room = length, length * rows
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("documents", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32()))])
        store, inner = shared_store(path)
        store.create_dir(os.path.dirname(inner), recursive=True)
        self.stream = store.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.stream, self.schema)
        self.ids = np.zeros(self.room, kind)
        self._start()

    def _start(self) -> None:
        rows = self.room // self.length
        self.used, self.documents, self.ends = 0, [[] for _ in range(rows)], [[] for _ in range(rows)]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        done = 0
        while done < len(ids):
            take = min(len(ids) - done, self.room - self.used)
            self.ids[self.used:self.used + take] = ids[done:done + take]
            self.used, done = self.used + take, done + take
            if done == len(ids):
                row, place = divmod(self.used - 1, self.length)
                self.documents[row].append(doc_id)
                self.ends[row].append(place)
            if self.used == self.room:
                self._flush()

    def _flush(self) -> None:
        if rows := -(-self.used // self.length):
            flat = rows * self.length
            self.ids[self.used:flat] = 0
            self.writer.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(self.ids[:flat]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(flat) < self.used), self.length),
                pa.array(self.documents[:rows], pa.list_(pa.int64())), pa.array(self.ends[:rows], pa.list_(pa.int32()))],
                schema=self.schema))
        self._start()

    def close(self) -> None:
        self._flush()
        self.writer.close()
        self.stream.close()


def write_token_files(docs: DataFrame, vocabulary_file: str, end_id: int = 1, sequence_length: int = 2048,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and write the token files; returns their manifest with one
    row per file (``part`` orders the files, ``path``, ``n_tokens``, ``n_documents``).

    Files hold the documents in ascending ``doc_id``, nulls first; rows with the
    same id stand in the order of a hash of their text.  A null or empty text is
    the end id alone.  An empty table gives no files.  Other columns are not read.

    Each task writes a new file below the shared checkpoint folder and reports it
    when it is complete, so a repeated task leaves at most an unlisted file."""
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    folder = work_dir(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(vocabulary), TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        end, writer, tokens, documents = np.array([end_id], encoder.kind), None, 0, 0
        for rows in (batch.slice(i, 200) for batch in batches for i in range(0, batch.num_rows, 200)):
            writer = writer or _SequenceWriter(path, sequence_length, encoder.kind)
            for key, ids in zip(rows["doc_id"].to_pylist(), encoder.encode(rows["text"].to_pylist())):
                writer.add(key, np.append(ids, end))
                tokens, documents = tokens + len(ids) + 1, documents + 1
        if writer:
            writer.close()
            yield as_batches({"part": (pa.int32(), [part]), "path": (pa.string(), [path]),
                              "n_tokens": (pa.int64(), [tokens]), "n_documents": (pa.int64(), [documents])})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    order = ["doc_id", F.xxhash64("text")]  # the hash lets rows that share an id go to several files
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(placed.mapInArrow(write, MANIFEST), "token-manifest")


def stored_documents(path: str) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, tokens before it in the file, its ids as little-endian uint32) of a token file."""
    store, inner = shared_store(path)
    with store.open_input_file(inner) as source:
        reader = pa.ipc.open_file(source)
        start, pieces = 0, []
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            ids, length = batch["ids"].flatten().to_numpy(), batch.schema.field("ids").type.list_size
            rows = np.repeat(np.arange(batch.num_rows), batch["ends"].value_lengths().to_numpy())
            ends = rows * length + batch["ends"].flatten().to_numpy() + 1
            begin = 0
            for doc_id, end in zip(batch["documents"].flatten().to_pylist(), ends.tolist()):
                data = np.concatenate([*pieces, ids[begin:end]]).astype("<u4").tobytes()
                yield doc_id, start, data
                start, begin, pieces = start + len(data) // 4, end, []
            pieces.append(ids[begin:])  # a document that goes on; after the last one, padding


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of the files in ``manifest``: ``doc_id``, ``start`` (ids of all
    documents before it) and ``ids`` (little-endian uint32), one task per file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                held, size = [], 0
                for doc_id, start, data in stored_documents(path):
                    held.append((doc_id, before + start, data))
                    size += len(data)
                    if size > 1 << 23:
                        yield _documents(held)
                        held, size = [], 0
                if held:
                    yield _documents(held)

    # One row per file: the running sum over them is small at any input size.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.select("path", before.alias("before")).repartitionByRange(max(manifest.count(), 1), "before")
    return files.mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    return as_batches({"doc_id": (pa.int64(), doc_ids), "start": (pa.int64(), starts), "ids": (pa.binary(), ids)})


def token_file_digest(documents: DataFrame) -> DataFrame:
    """Position, length and checksum of each document read from token files."""
    return documents.select("doc_id", "start", F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))
