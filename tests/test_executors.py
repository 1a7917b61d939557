"""Jobs run where executors cannot import the package, and joins keep hot and missing keys right."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from revlens.operators.skew import hot_key_join
from revlens.sources.xlsx import number_text, serial_text
from tests.conftest import data_dir

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from revlens.plans import jobs
print("ROWS", jobs.read_workbooks(spark, {data!r}).count())
"""


def test_workers_need_no_installed_package(scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = SCRIPT.format(root=root, data=data_dir("sf0.001"))
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=200)
    assert "ROWS" in done.stdout, done.stderr[-2000:]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_and_missing_keys_join_like_a_plain_join(spark, how):
    big = spark.range(3000).selectExpr("id", "case when id % 3 = 0 then 7 when id % 3 = 1 then null else id end as key")
    other = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key long, name string")
    got = hot_key_join(big, other, "key", how, min_rows=500, rows_per_salt=100)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, big.join(other, "key", how).collect()))


def test_cell_numbers_have_no_exponent():
    assert number_text(0.00001) == "0.00001"
    assert serial_text(1e12, False) == "1000000000000"
