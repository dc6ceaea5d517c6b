"""Corpus jobs over a folder of tables: ``job(spark, root) -> DataFrame``.

``root`` holds ``documents``, ``benchmark``, ``labels``, ``pages`` and
``conversations`` as ``<root>/<table>.parquet``.  Vocabulary files are read from
the folder that the environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarmesh.llm.chat_format import format_chats
from scholarmesh.llm.decontamination import find_leaks
from scholarmesh.llm.fingerprints import fingerprint_edits
from scholarmesh.llm.language import fit_language_model, identify_language
from scholarmesh.llm.language import held_out as kept_from_languages
from scholarmesh.llm.mixing import mix_sources
from scholarmesh.llm.ngram_join import near_duplicates
from scholarmesh.llm.quality import fit_quality_model, held_out, quality_score
from scholarmesh.llm.sharding import shuffle_into_shards
from scholarmesh.llm.token_alignment import align_tokenizers
from scholarmesh.llm.token_counts import token_count
from scholarmesh.llm.token_files import read_token_files, token_file_digest, write_token_files
from scholarmesh.llm.url_filters import judge_urls
from scholarmesh.session import ship_package
from scholarmesh.sources.tables import table_scan

CONTEXT_TOKENS = 1024
GOOD_ENOUGH = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return table_scan(spark, root, name)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with their edit distance."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context window."""
    counted = _table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", vocabulary("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in 16 shuffled shards, with its size and checksum."""
    stored = shuffle_into_shards(_table(spark, root, "documents"))
    text = F.coalesce("record.text", F.lit(""))
    return stored.select("record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Documents as read back from token files: place, length and checksum."""
    return _tokens(_table(spark, root, "documents"))


def _tokens(docs: DataFrame) -> DataFrame:
    return token_file_digest(read_token_files(write_token_files(docs, vocabulary("word_bpe_49k.json"))))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    return mix_sources(_table(spark, root, "documents")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return near_duplicates(_table(spark, root, "documents"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited form, with their likeness."""
    return fingerprint_edits(_table(spark, root, "documents")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return judge_urls(_table(spark, root, "pages").select("page_id", "url")).select("page.page_id", "host", "path", "rule", "verdict")


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Training text of every conversation that no longer one repeats."""
    return format_chats(_table(spark, root, "conversations"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document by a classifier trained on four fifths of the labels."""
    return _scored(_table(spark, root, "documents"), _table(spark, root, "labels")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies meet in each document; groups are given as a checksum."""
    aligned = align_tokenizers(_table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    return aligned.withColumn("groups_sha256", F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))).drop("groups")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document by a network trained on two thirds of the labelled ones."""
    docs = _table(spark, root, "documents")
    held = kept_from_languages("doc_id").alias("held_out")
    return identify_language(docs, fit_language_model(docs)).select("doc_id", held, "lang_pred", "score")


def _scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return docs.select("doc_id", quality_score("text", fit_quality_model(docs, labels)).alias("score"))


# Stages of the corpus pipeline: (spark, docs, root) -> documents that stay, with their columns.

def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality_model(docs, _table(spark, root, "labels"))
    return docs.where(quality_score("text", model) >= GOOD_ENOUGH)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Ids are expected
    to be unique: rows that share that id all stay, and so do rows without an id."""
    ship_package(spark)
    groups = near_duplicates(docs)
    kept = groups.where("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept"]), "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark. Id and text together name a document
    here, so one without an id, or with another's, is judged by its own text."""
    named = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    leaks = find_leaks(named, _table(spark, root, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["leak"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    taken = mix_sources(docs).where("copies > 0")
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the documents; returns what they hold."""
    ship_package(spark)
    return _tokens(docs)
