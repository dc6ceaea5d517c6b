"""Chat transcripts for training from cumulative conversation logs.

Chat services often log the whole conversation again after every turn.  A log
whose turns begin a longer conversation adds nothing, so only maximal ones are
rendered.  Rolling hashes of turn prefixes find them without comparing texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarmesh.session import materialize

SEGMENT = 1024  # turns of a conversation that are put together at once
TEXT_BYTES = 1 << 28  # a row of a table can't hold texts without limit


def _turn_hash(seed: int) -> Column:
    """Hash of a turn at its place; nulls differ from empty strings."""
    return F.xxhash64(F.lit(seed), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per (``conv_id``, ``turn``): the hash pair of all turns up to it, and whether it is the last.

    The hash of a prefix is the XOR of its turns' hashes.  It is built per segment and
    then carried over the segments before, so a long conversation is spread over tasks."""
    pair = [F.bit_xor(c).alias(c) for c in ("h1", "h2")]
    hashed = (turns.select("conv_id", "turn", _turn_hash(1).alias("h1"), _turn_hash(2).alias("h2")).distinct()
              .groupBy("conv_id", "turn").agg(*pair).withColumn("segment", F.floor(F.col("turn") / SEGMENT)))
    hashed = materialize(hashed, "turn-hashes")
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("conv_id")
    carried = (hashed.groupBy("conv_id", "segment").agg(*pair)
               .select("conv_id", "segment", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("h1", "h2")),
                       (F.col("segment") == F.max("segment").over(later)).alias("ends")))
    inside = Window.partitionBy("conv_id", "segment").orderBy("turn")
    running = hashed.select("conv_id", "segment", "turn", *(F.bit_xor(c).over(inside).alias(c) for c in ("h1", "h2")),
                            F.lead("turn").over(inside).isNull().alias("closes"))
    return running.join(carried, ["conv_id", "segment"]).select(
        "conv_id", "turn", *(F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in ("h1", "h2")),
        (F.col("ends") & F.col("closes")).alias("last"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids (``conv_id``) of conversations that begin no longer one; of equal ones, the smallest id."""
    prefixes = materialize(_prefix_hashes(turns), "turn-prefixes")
    whole = prefixes.where("last").groupBy("h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("not last").select("h1", "h2").distinct()
    return whole.join(begun, ["h1", "h2"], "left_anti").select("conv_id")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Rendered maximal conversations: ``conv_id``, ``part``, ``n_turns`` and ``text``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read.  Turns stand in ascending order as ``<|role|>``, the text and ``<|end|>`` on
    lines of their own.  A conversation is one text, whatever its number of turns; one of more
    than 256 MB goes on in a further ``part``, as no table row could hold it.
    Repeated rows count once; different rows for one turn all stay, by role and text.
    Rows without a conversation id are left out, a null turn stands before the first, a null
    role is ``unknown`` and a null text empty."""
    turns = (conversations.where("conv_id is not null")
             .select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), "role", "text"))
    kept = turns.join(maximal_conversations(turns), "conv_id").distinct()
    line = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    segments = (kept.groupBy("conv_id", F.floor(F.greatest("turn", F.lit(0)) / SEGMENT).alias("segment"))
                .agg(F.sort_array(F.collect_list(line)).alias("turns")))
    rendered = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n")))
    segments = materialize(segments.select("conv_id", "segment", F.size("turns").alias("n_turns"), F.array_join(rendered, "").alias("text"))
                           .withColumn("bytes", F.octet_length("text").cast("long")), "chat-segments")
    # Only sizes are put in order; the texts of a part meet afterwards.
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("bytes").over(earlier), F.lit(0))
    parts = segments.select("conv_id", "segment", F.floor(before / TEXT_BYTES).cast("int").alias("part"))
    texts = F.sort_array(F.collect_list(F.struct("segment", "text")))["text"]
    return (segments.join(parts, ["conv_id", "segment"]).groupBy("conv_id", "part")
            .agg(F.sum("n_turns").cast("int").alias("n_turns"), F.array_join(texts, "").alias("text")))
