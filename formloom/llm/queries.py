"""Queries that run each operator with its production settings on a folder of Parquet tables.

The tables are `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `quality`), `embeddings`
(`vec_id`, `embedding`) and `pages` (`page_id`, `url`, `html`). Results contain digests instead of
texts, so two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.llm import warc
from formloom.llm.classifier import fit_quality_classifier
from formloom.llm.fertility import apply_quality_rules
from formloom.llm.minhash import find_near_duplicates
from formloom.llm.packing import pack_documents
from formloom.llm.pieces import encode_and_verify
from formloom.llm.range_join import find_similar_vectors
from formloom.llm.repeats import remove_duplicate_spans
from formloom.llm.sharding import assign_shards
from formloom.llm.tasks import materialize
from formloom.sources.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
MIN_QUALITY = 0.3
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(id_column: str) -> Column:
    """Return a predicate for the deterministic 20% of ids held out from training."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4, min_percent=80
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size. Identical texts share a shard.

    Null text is treated as empty. `grown_shard` only applies to key-based layouts and is null here.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_sizes = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    sharded = assign_shards(doc_sizes, N_SHARDS, F.col("size"), F.col("text_hash"))
    layout_exprs = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharded.selectExpr("doc_id", "size", "text_crc32", *layout_exprs)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece in training sequences of 4,096 tokens."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), WORD_VOCABULARY, END_ID
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report bytes removed per document by deduplicating 50-byte spans against earlier ones."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, folder, "documents"), 50, whole_characters=False
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(remainder) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remainder, 256) AS kept_sha256",
    )


def quality_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition counts, tokenizer fertility and whether it is kept."""
    return apply_quality_rules(
        read_table(spark, folder, "documents"), PIECE_MODEL, BYTE_VOCABULARY
    )


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality `score` from a classifier trained without the held-out labels."""
    train_labels = labels.filter(~is_held_out("doc_id")).select(
        "doc_id", F.col("quality").alias("label")
    )
    return fit_quality_classifier(documents, train_labels).score(documents)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    tables = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return score_quality(*tables).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether decoding them restores its text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_and_verify(documents, PIECE_MODEL)
    return encoded.selectExpr("doc_id", "ids", "bigint(size(ids)) AS n_ids", "restored")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches and cluster at a cosine similarity threshold of 0.95."""
    return find_similar_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.95
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and report each payload as read back from the archives."""
    archive_path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_path)
    records = warc.read_records(spark, archive_path, with_payload=False)
    page_id = F.regexp_extract(
        F.col("metadata")[0]["fields"], r"page-id: (-?\d+)", 1
    ).cast("long")
    captures = warc.assemble_captures(records).select(
        "capture_id", "response", page_id.alias("page_id")
    )
    lookup_columns = [
        F.col(x)
        for x in ("page_id", "response.payload_bytes", "response.payload_digest")
    ]
    return warc.resolve_revisits(
        materialize(captures, "captures"), *lookup_columns
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, response.payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, response.payload_digest) AS payload_digest",
        "response.record_type",
        "original.page_id AS refers_to",
    )
