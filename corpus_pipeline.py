"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, with the same columns; the last returns the place of every
piece in the training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import contamination, quality, repeated_text, simhash
from revlens.llm.jobs import packed
from revlens.llm.storage import remove, saved, written_tables
from revlens.sources.tables import read_table


def with_other_columns_aside(change: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """``change`` applied to ``docs``, whose columns but doc_id and text have neutral names meanwhile."""
    neutral = [c if c in ("doc_id", "text") else f"other_{i}" for i, c in enumerate(docs.columns)]
    return change(docs.toDF(*neutral)).select(*neutral).toDF(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, location, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked.

    Rows are told apart by numbers that are written once, so that repeated rows and rows without an id count too.
    """

    def drop_copies(docs: DataFrame) -> DataFrame:
        rows = saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
        groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
        copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row"))
        return rows.join(copies, "row", "left_anti")

    return with_other_columns_aside(drop_copies, docs)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut out passages that an earlier document holds; documents of which nothing is left go."""

    def cut(docs: DataFrame) -> DataFrame:
        clean = repeated_text.remove_repeats(docs, as_text=True).where("n_removed = 0 or text != ''")
        if size is None:
            return clean
        chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(size))
        return clean.withColumn(size, chars.cast(docs.schema[size].dataType))

    size = f"other_{docs.columns.index('n_chars')}" if "n_chars" in docs.columns else None
    return with_other_columns_aside(cut, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the documents without passages of the benchmark."""
    benchmark = read_table(spark, location, "benchmark")
    return with_other_columns_aside(lambda docs: contamination.decontaminate(docs, benchmark), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pack the tokens of all remaining documents into training sequences."""
    return packed(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", remove_repeated_text),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents of ``location``, each written and read again by the next.

    What a stage wrote on the way, and what it read, is deleted once its result is written.
    """
    docs = read_table(spark, location, "documents")
    kept: list[str] = []
    for name, stage in STAGES:
        with written_tables() as written:
            docs = saved(stage(spark, docs, location), name)
        remove(spark, kept + written[:-1])
        kept = written[-1:]
    return docs
