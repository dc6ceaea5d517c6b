"""Similar names and one-to-one links against plain versions. All names are made up."""

import random

import pytest
from scholarmesh.operators.joins import probably_wanted

WORDS = ["jose", "maria", "garcia", "lopez", "hernandez", "li", "wu", "ana", "o", "de la", "smith", "jon", "john", "aa", "aaa", "aaaa", "x", "1"]


def typo(rng, name):
    for _ in range(rng.randint(0, 3)):
        i = rng.randrange(len(name) + 1)
        name = name[:i] + rng.choice(["", "a", "e", " ", "z"]) + name[i + rng.randint(0, 1):]
    return name.strip() or "a"


def names(rng, count):
    return [typo(rng, " ".join(rng.choices(WORDS, k=rng.randint(1, 7)))) for _ in range(count)]


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    big = spark.range(100_000).withColumnRenamed("id", "work_id")
    keys = spark.createDataFrame([(i * 97,) for i in range(1000)] + [(None,)], "work_id long")
    kept = {r.work_id for r in probably_wanted(big, keys, "work_id", bits=1 << 16).collect()}
    assert kept >= {i * 97 for i in range(1000)} and len(kept) < 5000
    assert probably_wanted(big, keys.limit(0), "work_id").count() == 0
