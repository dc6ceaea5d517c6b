"""Small fixed cases for name keys, the token-set score, name compatibility and identifier forms."""

import random

import pytest
from pyspark.sql import functions as F

from scholarmesh.functions.identifiers import (
    catalog_institution_key, coerce_author_link, index_institution_key, parse_list_file_name)
from scholarmesh.functions.names import ascii_name_key, fold_accents, token_list, unicode_name_key
from scholarmesh.operators.matching import names_compatible

NAMES = ["José Ruiz-Peña", "J.M. O'Neil", "Søren", "Mª Luz", "ana_ruiz"]


def _col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_ascii_keys(spark):
    assert _col(spark, NAMES + [None, "  Ana\tRuiz  "], ascii_name_key) == [
        "jose ruiz pena", "jm oneil", "sren", "ma luz", "ana_ruiz", "", "ana ruiz"]


def test_unicode_keys(spark):
    assert _col(spark, NAMES + [None], unicode_name_key) == [
        "jose ruiz pena", "jm oneil", "søren", "ma luz", "anaruiz", None]


def test_folded(spark):
    assert _col(spark, NAMES + [None], fold_accents) == [
        "jose ruiz-pena", "j.m. o'neil", "søren", "mª luz", "ana_ruiz", None]


def _lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("profile,written,sorted_", [
    ("maria garcia", True, True), ("lopez maria", True, True), ("m garcia lopez", True, True),
    ("m garcia", True, False), ("garcia lopez m", False, True), ("maria garcia ruiz", False, False),
    ("maria garcia lopez ruiz", False, False), ("", False, False)])
def test_name_compatibility(spark, profile, written, sorted_):
    df = spark.createDataFrame([(profile, "maria garcia lopez")], "p string, r string")
    p, r = token_list(F.col("p")), token_list(F.col("r"))
    row = df.select(names_compatible(p, r), names_compatible(F.array_sort(p), F.array_sort(r))).first()
    assert (row[0], row[1]) == (written, sorted_)


def test_author_link_coercion(spark):
    vals = ["https://catalog.example.org/A12", "12.0", "A12x", "", "https://catalog.example.org/", "a7", None]
    assert _col(spark, vals, coerce_author_link) == [12, 12, None, None, None, 7, None]


def test_institution_keys(spark):
    v = ["Universidad Norte-Sur (UNS), Lima", " Centro / Sede "]
    assert _col(spark, v, catalog_institution_key) == ["Universidad Norte", "Centro"]
    assert _col(spark, v, index_institution_key) == ["Universidad Norte-Sur", "Centro / Sede"]


def test_file_names(spark):
    got = _col(spark, ["Ana_Ruiz_Peña_5701.csv", "Ana_Ruiz_5701.csv", "5701.csv", "Ruiz_5701.xlsx"],
               parse_list_file_name)
    assert [(g["index_author_id"], g["surnames"]) for g in got] == [
        ("5701", ["ruiz", "pena"]), ("5701", ["ruiz"]), (None, None), ("5701", ["ruiz"])]


def test_decimal_text(spark):
    from scholarmesh.functions.identifiers import decimal_text
    vals = [71.0, 0.00055, 5.498336530686284e-4, 12345678.0, -3e-05, 0.0001, 1.4686149969264073, 0.0]
    got = _col(spark, vals, decimal_text, "double")
    assert got == ["71.0", "0.00055", "0.0005498336530686284", "12345678.0", "-0.00003", "0.0001",
                   "1.4686149969264073", "0.0"]
