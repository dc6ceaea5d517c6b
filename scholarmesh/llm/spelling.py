"""Groups the spelling variants of a corpus's words.

Two words are near when one inserted, deleted or replaced letter turns one into the
other.  A word with an end mark is turned so that it starts after each of its letters in
turn; left out that letter, the rotation is the same for all words that differ in it
only.  It is also a whole rotation of the word that lacks the letter.  So near words lie
side by side once all rotations are sorted, and no two words need to be compared."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmesh.llm.words import as_batches
from scholarmesh.session import materialize

LETTERS = "a-zÀ-ÿ"


def word_counts(texts: DataFrame, min_length: int = 5) -> DataFrame:
    """Distinct words (``word``, ``n``) of at least ``min_length`` letters in all of ``texts`` (``text``).

    A word is a run of Latin letters; A to Z are lower-cased. Null and empty texts have none."""
    find = re.compile(f"[{LETTERS}]{{{min_length},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                held.update(find((text or b"").lower().decode()))
                if len(held) > 500_000:
                    yield rows(held)
                    held.clear()
        if held:
            yield rows(held)

    def rows(held: Counter[str]) -> pa.RecordBatch:
        return as_batches({"word": (pa.string(), list(held)), "n": (pa.int64(), list(held.values()))})

    found = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Each word of ``words`` (``word``, ``n``, without repeats) that has near words, with their
    number (``n_near``) and the one with the largest ``n`` (``near``, ``near_n``; ties: the first in code-point order).

    At most one word for each letter of the alphabet shares a place of the sorted rotations."""
    turned = words.select("word", (-F.col("n")).alias("rank"), F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    before = F.expr("substring(word, 1, i)")
    whole = turned.select("word", "rank", F.lit(True).alias("whole"), F.lit(True).alias("first"),
                          F.concat(F.expr("substring(word, i + 1)"), F.lit("$"), before).alias("rotation"))
    # Of equal letters in a row only the first counts as left out: each shorter word is reached once.
    first = F.expr("i = 0 or substring(word, i + 1, 1) != substring(word, i, 1)")
    lacking = turned.where(F.col("i") < F.length("word")).select(
        "word", "rank", F.lit(False), first, F.concat(F.expr("substring(word, i + 2)"), F.lit("$"), before))
    rotations = whole.union(lacking)
    member = F.struct("rank", "word", "whole", "first")
    groups = rotations.groupBy("rotation").agg(F.sort_array(F.collect_list(member)).alias("members")).where("size(members) > 1")
    # A whole word meets those with one letter more; the others also meet each other.
    near = F.expr("""filter(members, m -> m.word != member.word and if(m.whole, member.first, if(member.whole, m.first, true)))""")
    met = groups.select("members", F.explode("members").alias("member")).select("member.word", near.alias("near")).where("size(near) > 0")
    best = met.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"),
                                   F.min(F.struct(F.expr("near[0].rank"), F.expr("near[0].word"))).alias("best"))
    return best.select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.rank")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where ``form`` leads to from each ``word`` in the end. Every round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Words of ``docs`` (``text``) with the more usual word that each is probably a variant of.

    Words have at least ``min_length`` letters and occur ``min_count`` times or more.  Returns
    ``word``, ``form`` (its most frequent near word, if that occurs at least ``ratio`` times as
    often, which must be 2 or more; else null), ``root`` (where forms lead to from the word; the
    word itself without one), ``n`` (its occurrences), ``n_near`` (near words, 0 if none) and
    ``form_n``.  Of equally frequent near words the first in code-point order counts.
    Repeated rows count again; other columns are not read; an empty table gives no rows."""
    words = materialize(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    near = near_words(words)
    usual = F.col("near_n") >= ratio * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
