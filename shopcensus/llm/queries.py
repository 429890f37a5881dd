"""Queries that run each operator on a corpus directory with its production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, size, try_sum

from shopcensus.llm import packing, token_store
from shopcensus.llm.decontamination import flag_leaks
from shopcensus.llm.filter_audit import audit_filters
from shopcensus.llm.language_id import train_identifier
from shopcensus.llm.licences import train_scanner
from shopcensus.llm.line_dedup import remove_duplicate_lines
from shopcensus.llm.neighbours import nearest_neighbours
from shopcensus.llm.quality import evaluate_quality
from shopcensus.llm.simhash import near_duplicate_clusters
from shopcensus.llm.vector_codes import train_quantizer
from shopcensus.operators.joins import lookup_join
from shopcensus.sources.scratch import materialize, scratch_path

STORED_END_ID = 2
QUERY_SAMPLE_INTERVAL = 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as `documents`, `labels`, `embeddings` or `benchmark`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% that are not `held_out`."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, corpus_dir, "documents").withColumn("held_out", held_out)
    predictions = train_identifier(docs.filter("NOT held_out")).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "accepted", "entropy"
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    return evaluate_quality(_read_texts(spark, corpus_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "ratio"),
        *("n_chunks", "n_repetitive_chunks", "n_incompressible_chunks"),
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate lines from each document and report the earlier lines they match."""
    deduplicated = remove_duplicate_lines(_read_texts(spark, corpus_dir))
    return deduplicated.withColumn("n_removed", size("removed_lines"))


def document_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return near_duplicate_clusters(_read_texts(spark, corpus_dir))


def document_licences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching paragraphs."""
    docs = _read_texts(spark, corpus_dir)
    return train_scanner(docs).scan(docs).drop("text")


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the leaked items."""
    flagged = flag_leaks(
        _read_texts(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), "leaks"
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing.assign_pieces_to_sequences(
        packing.tokenize_and_split(_read_texts(spark, corpus_dir))
    )


def stored_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and return its manifest."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(_read_texts(spark, corpus_dir), path, STORED_END_ID)
    return token_store.token_manifest(spark, path)


def embedding_codes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's hex code and error, its label's total error, and the codebook hash."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    quantizer = train_quantizer(vectors)
    encoded = quantizer.encode(vectors).select("vec_id", "label", "code", "error")
    encoded = materialize(encoded, "codes")
    label_errors = encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        *("error", "label_error"),
        lit(quantizer.digest()).alias("codebooks_sha256"),
    )


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the nearest neighbours of vectors whose id is a multiple of `QUERY_SAMPLE_INTERVAL`."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def filter_interactions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report what each of the five standard filters removes, per language and filter order."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels)
