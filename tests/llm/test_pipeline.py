"""The whole corpus pipeline over the smallest sample tables."""

from __future__ import annotations

import glob
import os
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from revlens.sources.tables import read_table
from tests.conftest import data_dir


def test_pipeline_packs_what_its_stages_keep(spark):
    location = data_dir("sf0.001")
    documents = {r.doc_id for r in read_table(spark, location, "documents").select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, location).collect()
    kept = {p.doc_id for p in pieces}
    assert kept < documents and len(kept) > len(documents) / 4
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for runs in (*by_document.values(), *by_sequence.values()):
        end = 0
        for start, length in sorted(runs):
            assert start == end
            end += length
    assert all(sum(length for _, length in runs) <= 2048 for runs in by_sequence.values())


def test_stages_keep_columns_of_any_name(spark):
    location = data_dir("sf0.001")
    names = ["row", "n_words", "matches", "n_removed", "component_id"]
    docs = read_table(spark, location, "documents").withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, location)
        assert kept.columns == docs.columns
        rows = kept.select("doc_id", *names).collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)


def test_other_splits_drop_the_same_documents(spark, scratch_dir):
    """Executors may come or go between the search for copies and their removal, and Spark then splits files anew."""
    texts = [f"invented text number {i % 60} of this test, " * 20 for i in range(460)]
    rows = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(4)
    rows.write.parquet(f"{scratch_dir}/documents")
    docs = spark.read.parquet(f"{scratch_dir}/documents")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    largest = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        left = [r.text for r in kept.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", largest)
    assert len(left) == len(set(left)) > 0


def test_runs_leave_only_their_result_behind(spark):
    def folders() -> set[str]:
        return set(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "revlens-runs", "*", "*")))

    before = folders()
    packed = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert packed.count() > 0
    new = folders() - before
    assert len(new) == 1 and "/packing/" in new.pop()
