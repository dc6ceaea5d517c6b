"""File readers, stored outputs and null cases on small tables.

All names, titles and identifiers here are made up for the tests."""

import csv

import pytest
from pyspark.sql import functions as F

from scholarmesh import jobs
from scholarmesh.operators.graph import edge_components
from scholarmesh.operators.joins import expand_to_authorships
from scholarmesh.plans import analytics, linking, quality
from scholarmesh.sources import files
from scholarmesh.sources.sinks import overwrite_table, read_current
from scholarmesh.sources.tables import Tables


def _write(path, lines):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows(lines)


def test_list_files_with_quotes_line_breaks_and_any_column_order(spark, tmp_path):
    _write(tmp_path / "Ana Ruíz_1.csv", [["title", "note", "doi"], ['A "hot", new topic', "x", "10.1/a"], ["two\nlines", "", ""]])
    (tmp_path / "notes.txt").write_text("not a list")
    got = files.scan_publication_files(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [tuple(r) for r in got] == [("Ana Ruíz_1.csv", 1, "10.1/a", None, None, 'A "hot", new topic'),
                                       ("Ana Ruíz_1.csv", 2, None, None, None, "two\nlines")]


def test_crosswalk_files_pick_their_own_id_column(spark, tmp_path):
    wide = [f"c{i}" for i in range(20)]
    _write(tmp_path / "a.csv", [["Researcher: A"], [], [*wide, files.CROSSWALK_FLAG, "author_id"], [*wide, "true", "https://x/A7"], [*wide, "no", "A8"]])
    _write(tmp_path / "b.csv", [["catalog_author_id", "author_id", f" {files.CROSSWALK_FLAG} "], ["A5", "A6", "1"], ["", "A6", "1.0"]])
    _write(tmp_path / "c.csv", [[files.CROSSWALK_FLAG.upper()], ["TRUE"]])
    rows = files.flagged_rows(files.crosswalk_cells(spark, str(tmp_path))).collect()
    assert sorted(map(tuple, rows)) == [("a.csv", 1, 7), ("b.csv", 1, 5)]


def test_current_version_holds_the_last_run_only(spark, tmp_path):
    for n in (3, 2):
        overwrite_table(spark.range(n), f"{tmp_path}/t")
    assert read_current(spark, f"{tmp_path}/t").count() == 2


def test_second_lookup_run_appends_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first, second = ({tuple(r) for r in jobs.refresh_institution_lookup(spark, root).collect()} for _ in range(2))
    assert first == second
    stored = spark.read.parquet(jobs._snapshot_output(spark, root, "institution_lookup"))
    assert stored.count() == len(first)


def test_exports_of_two_snapshots_stay_apart(spark, data_dir):
    small = jobs.build_crosswalk(spark, f"{data_dir}/sf0.001").count()
    odd = jobs.build_crosswalk(spark, f"{data_dir}/odd").select("researcher_key")
    assert jobs.build_crosswalk(spark, f"{data_dir}/sf0.001").count() == small
    listed = Tables(spark, f"{data_dir}/odd").publication_lists.select(F.regexp_replace("file_name", r"\.[^.]*$", "").alias("researcher_key"))
    assert odd.join(listed, "researcher_key", "left_anti").count() == 0


def test_best_name_of_researchers_without_a_full_name(spark):
    t = Tables(spark, "unused", {
        "roster": spark.createDataFrame([(1, None, "10.1/a")], "researcher_id bigint, full_name string, doi string"),
        "works": spark.createDataFrame([(5, "10.1/a")], "work_id bigint, doi string"),
        "authorships": spark.createDataFrame([(5, 9, "first", 1)], "work_id bigint, author_id bigint, author_position string, author_seq int"),
        "authors": spark.createDataFrame([(9, "Ana Ruiz")], "author_id bigint, display_name string"),
        "author_aliases": spark.createDataFrame([], "author_id bigint, alias string")})
    row, = linking.alias_name_scores(t).collect()
    assert (row.researcher_id, row.author_id, row.best_name, row.best_score) == (1, 9, "Ana Ruiz", 0)


def test_doi_reject_reasons(spark):
    dois = ["10.1/a", "10.1/a ", None, " ", "x", "10.1/B", "10.1/c"]
    works = spark.createDataFrame(list(enumerate(dois)), "work_id bigint, doi string")
    got = {r.work_id: r.reason for r in quality.catalog_doi_rejects(Tables(spark, "unused", {"works": works})).collect()}
    assert got == {0: "shared", 1: "shared", 2: "no_doi", 3: "no_doi", 4: "bad_doi", 5: "not_lower"}


def test_h_index(spark):
    works = spark.createDataFrame([(1, w, c) for w, c in enumerate([5, 4, 4, 1, None])] + [(1, 0, 5), (2, 9, 0)],
                                  "researcher_id bigint, work_id bigint, cited_by_count bigint")
    works = works.withColumn("publication_year", F.lit(2020))
    assert sorted(map(tuple, analytics.researcher_h_index(works).collect())) == [(1, 5, 14, 3), (2, 1, 0, 0)]


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(150)] + [(900, 901), (3, 3), (None, 1)], "a bigint, b bigint")
    got = {r.node: r.component for r in edge_components(edges).collect()}
    assert got == dict.fromkeys(range(151), 0) | {900: 900, 901: 900}


@pytest.mark.parametrize("busy", ["expand"])
def test_busy_work_is_split(spark, tmp_path, busy):
    """One work with most authorships: its join partition is dealt to several tasks."""
    keep = {k: spark.conf.get(k, None) for k in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "spark.sql.adaptive.skewJoin.skewedPartitionFactor")}
    try:
        for key, value in zip(keep, ("-1", "-1", "16k", "16k", "1.5")):
            spark.conf.set(key, value)
        big = spark.range(60_000).select(F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("work_id"), F.col("id").alias("author_id"))
        big.repartition(16).write.parquet(f"{tmp_path}/a")
        rows = spark.range(2000).select(F.col("id").alias("work_id"), F.lit("x").alias("r"))
        out = expand_to_authorships(rows, spark.read.parquet(f"{tmp_path}/a"))
        out.write.format("noop").mode("overwrite").save()
        assert out.count() > 40_000
        seen = out.agg(F.sum("author_id"))  # the rows keep their size: authorships of unwanted works are left out before the join
        seen.collect()
        assert "skew=true" in seen._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in keep.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
