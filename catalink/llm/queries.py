"""Jobs over the corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm import decontamination, html_text, near_duplicates as near, packing, personal_data, phrases
from catalink.llm import repeated_passages as passages, token_store as store, top_scores, toxicity, vector_codes
from catalink.session import scratch_path, table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def word_tokenizer() -> str:
    """Path of the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """Path of the byte-level vocabulary, which keeps every character."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), word_tokenizer())


def token_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to a compressed token store and read every one back."""
    path = scratch_path(spark, "token_store")
    store.write_token_store(_table(spark, base_dir, "documents"), path, word_tokenizer())
    return store.read_token_store(spark, path, with_ids=False)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose five-word shingles overlap by 85 percent."""
    return near.near_duplicates(_table(spark, base_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a quarter of all ids, by checksum."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, base_dir, "pages")).select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of all documents that occurred in an earlier document or place."""
    return passages.repeated_passages(_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of pattern matches, and all spans."""
    found = _table(spark, base_dir, "documents").select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(matched, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    matched = F.filter("found", lambda s: s["pattern"])
    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(matched), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    return decontamination.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with what they lose."""
    return vector_codes.compress_vectors(_table(spark, base_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    return top_scores.top_scores(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, base_dir, "documents"))
