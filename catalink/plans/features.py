"""Jobs that turn records into matching features: TF-IDF terms, vocabulary
and vectors, stand-in and model-based dense vectors, and dense similarity
joins over the shared embedding table.

Every feature of a record depends only on its match text.  TF-IDF weights are
computed once per distinct text and joined back to records by a two-hash text
key.  Terms and dense vectors are longer than the text itself, so they are
computed where the record lies and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalink.functions.keys import key_cols
from catalink.functions.text import counted_terms
from catalink.functions.vectors import with_pooled_vector, with_sentence_vector
from catalink.operators import dense, inference, tfidf
from catalink.operators.matches import passes
from catalink.operators.prepare import seller_match_records, tech_match_records
from catalink.session import cut_lineage
from catalink.sources import tables


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source, record_id, text, tk1, tk2`` for every row of both sources."""
    a = tech_match_records(tables.tech_products(spark, base_dir)).select(
        F.lit("a").alias("source"), "record_id", "text"
    )
    b = seller_match_records(tables.seller_products(spark, base_dir)).select(
        F.lit("b").alias("source"), "record_id", "text"
    )
    return tfidf.with_text_key(a.unionByName(b))


def _per_record(records: DataFrame, per_text: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Attach per-text rows to every record carrying that text."""
    return records.select("source", "record_id", *key_cols()).join(per_text, key_cols()).select(
        "source", "record_id", *cols
    )


def tfidf_terms(spark: SparkSession, base_dir: str, stop_words: Sequence[str] = ()) -> DataFrame:
    """Terms (words and adjacent word pairs) with counts per record."""
    return _records(spark, base_dir).select("source", "record_id", F.inline(counted_terms("text", stop_words)))


def _vocabulary(spark: SparkSession, base_dir: str, stop_words: Sequence[str] = ()):
    tech = tables.tech_products(spark, base_dir)
    a_rec = tfidf.with_text_key(tech_match_records(tech))
    a_texts = tfidf.distinct_texts(a_rec)
    a_counts = tfidf.term_counts(a_texts, stop_words)
    max_terms = tables.setting(spark, base_dir, "tfidf").get("max_terms") or 5000
    return cut_lineage(tfidf.fit_vocabulary(a_texts, a_counts, n_docs=tech.count(), max_terms=max_terms))


def tfidf_vocabulary(spark: SparkSession, base_dir: str, stop_words: Sequence[str] = ()) -> DataFrame:
    """The vocabulary fitted on source A: top terms by total count, with idf."""
    return _vocabulary(spark, base_dir, stop_words)


def tfidf_vectors(spark: SparkSession, base_dir: str, stop_words: Sequence[str] = ()) -> DataFrame:
    """Unit-length TF-IDF weights per record of both sources (A's vocabulary)."""
    vocab = _vocabulary(spark, base_dir, stop_words)
    recs = _records(spark, base_dir)
    counts = tfidf.term_counts(tfidf.distinct_texts(recs), stop_words)
    weights = tfidf.transform(counts, vocab)
    return _per_record(recs, weights, ["term", "weight"])


def _dense_per_record(spark: SparkSession, base_dir: str, encode) -> DataFrame:
    """A vector per record.

    Texts are moved instead of vectors, which are much longer.  Records of one text
    lie together, so that a model can encode it once for all of them in a batch; a
    text of very many records is shared by several tasks.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*key_cols(), "source", "record_id"]
    recs = _records(spark, base_dir).repartitionByRange(n, *order).sortWithinPartitions(*order)
    return encode(recs).select("source", "record_id", "vector")


def hashed_sentence_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in sentence vector (64-dimension signed hashed bag) per record."""
    return _dense_per_record(spark, base_dir, lambda t: with_sentence_vector(t, "text", "vector"))


def pooled_token_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in mean-pooled token vector per record."""
    return _dense_per_record(spark, base_dir, lambda t: with_pooled_vector(t, "text", "vector"))


def sentence_embeddings(
    spark: SparkSession, base_dir: str, encoder: Callable | None = None
) -> DataFrame:
    """Unit vector per record from a sentence-encoder factory.

    The default factory is a hashed stand-in; pass a factory that loads a
    pretrained encoder to use one.
    """
    factory = encoder or inference.hashed_sentence_encoder()
    return _dense_per_record(spark, base_dir, lambda t: inference.encode_sentences(t, factory))


def pooled_encoder_embeddings(
    spark: SparkSession, base_dir: str, encoder: Callable | None = None
) -> DataFrame:
    """Mean-pooled token-encoder vector per record from an encoder factory."""
    factory = encoder or inference.hashed_token_encoder()
    return _dense_per_record(spark, base_dir, lambda t: inference.encode_pooled(t, factory))


# ----------------------------------------------------- embedding table joins


def _embedding_sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    emb = tables.embeddings(spark, base_dir)
    even = emb.where(F.pmod("vec_id", F.lit(2)) == 0).select("vec_id", F.lit(0).alias("k2"), "embedding")
    odd = emb.where(F.pmod("vec_id", F.lit(2)) == 1).select("vec_id", F.lit(0).alias("k2"), "embedding")
    return (
        dense.usable_vectors(even, "vec_id", "k2", "embedding"),
        dense.usable_vectors(odd, "vec_id", "k2", "embedding"),
    )


def embedding_topk_join(
    spark: SparkSession, base_dir: str, k: int = 10, threshold: float = 0.8
) -> DataFrame:
    """For each even vector, its ``k`` most similar odd vectors reaching
    ``threshold`` (ties to the smaller id)."""
    a, b = _embedding_sides(spark, base_dir)
    scored = dense.cosine_tiles(a, b, threshold, k)
    w = Window.partitionBy("l1").orderBy(F.desc(F.round("score", 9)), F.asc("r1"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.where(passes(F.col("score"), threshold, ">=")).select(
        F.col("l1").alias("vec_id_a"), F.col("r1").alias("vec_id_b"), "rank", "score"
    )


def embedding_threshold_join(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Every even/odd vector pair whose cosine exceeds ``threshold``."""
    a, b = _embedding_sides(spark, base_dir)
    scored = dense.cosine_tiles(a, b, threshold)
    return scored.where(passes(F.col("score"), threshold, ">")).select(
        F.col("l1").alias("vec_id_a"), F.col("r1").alias("vec_id_b"), "score"
    )
