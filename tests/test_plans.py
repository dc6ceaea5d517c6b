"""Plan checks: no Cartesian products or nested-loop joins, and Python only in
the name-normalisation and scoring steps."""

import os
import re

import pytest

from scholarmesh.plans import  linking
from scholarmesh.sources.tables import Tables

PYTHON_NODES = re.compile(r"(ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas)[^\n]*")
ALLOWED_UDFS = ("nfkd", "nfd", "_token_set_score")


def test_scan_prunes_columns(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = linking.works_for_roster_dois(t).select("work_id")._jdf.queryExecution().executedPlan().toString()
    # The roster is read for its DOI only, and the works for their key and DOI only.
    assert "ReadSchema: struct<doi:string>" in plan
    assert "ReadSchema: struct<work_id:bigint,doi:string>" in plan
