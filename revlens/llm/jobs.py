"""Corpus jobs: each reads tables of a location and returns a report with one row per document, page or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    contamination,
    language_id,
    language_model,
    neighbours,
    packing,
    quality,
    repeated_text,
    sharding,
    simhash,
    toxicity,
    warc,
)
from revlens.llm.storage import saved
from revlens.session import work_dir
from revlens.sources.tables import read_table


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to web archives, read them back and list the records: page, payload size and digest, revisits."""
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, location, "pages"), path)
    scanned = saved(warc.read_archives(spark, path, payload=False), "archive-records")
    warc.log_gaps(scanned)
    records = warc.with_revisited_sizes(scanned.where("record_type != 'gap'"))
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(.*)>$", 1), F.lit("")).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "file",
        "offset",
    )


def pack_documents(spark: SparkSession, location: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack all tokenised documents into sequences of ``capacity`` tokens; one row per piece with its place.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return packed(read_table(spark, location, "documents"), tokenizer, capacity)


def packed(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, tokenizer, capacity)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def contaminated_documents(spark: SparkSession, location: str, window: int = 10) -> DataFrame:
    """Per document, how many words stand in passages of the benchmark, and the items these come from."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    found = contamination.find_matches(docs, read_table(spark, location, "benchmark"), window)
    items = F.array_distinct(F.filter(F.col("matches.item"), lambda i: i.isNotNull())).cast("array<string>")
    return found.select(
        "doc_id",
        "n_words",
        contamination.matched_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )


def shard_documents(spark: SparkSession, location: str, shards: int = 24) -> DataFrame:
    """Spread all documents over ``shards`` of equal row counts, by a hash ring with bounded loads."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = read_table(spark, location, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.shard_rows(rows, "doc_id", shards)
    return placed.withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))


def nearest_vectors(spark: SparkSession, location: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest vectors, by inner product, of each vector whose id is divisible by ``every``."""
    index = neighbours.build_index(read_table(spark, location, "embeddings"))
    return neighbours.search(index, index.where(F.col("vec_id") % every == 0), k)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """The probability that each document is of good quality, learnt from the labels of two thirds of the ids."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return quality.classify(docs, read_table(spark, location, "labels"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """The probability that each document is toxic and its toxic passages, learnt from the labels of most ids."""
    return toxicity.classify(read_table(spark, location, "documents"), read_table(spark, location, "labels"))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, location, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is under a language model of the other documents."""
    return language_model.score_documents(read_table(spark, location, "documents"))


def document_languages(spark: SparkSession, location: str, vocabulary: str | None = None) -> DataFrame:
    """The language of each document, learnt from three quarters of the ids; ``vocabulary`` as in ``language_id``."""
    return language_id.identify(read_table(spark, location, "documents"), vocabulary)


def repeated_text_report(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document repeats earlier ones, and the digest of what remains."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    clean = repeated_text.remove_repeats(docs)
    return clean.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")
