"""Corpus jobs: each reads the tables of a folder and returns one result table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import language, leaks, long_matches, near_copies, packing, pitman_yor, repeats, secrets, top_k, url_filter, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _share(parts: int) -> Column:
    """Number from 0 to ``parts - 1`` that a document id falls on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", F.coalesce(_share(4) == 2, F.lit(False)).alias("held_out"))
    profiles = language.fit_profiles(docs.where(_share(4) != 2))
    return language.identify(docs.select("doc_id", "text", "held_out"), profiles).select("doc_id", "held_out", "lang_pred", "score")


SITE_RULES = (
    url_filter.site_rule("allow", "org", "/"),
    url_filter.site_rule("block", "example.org", "/es/"),
    url_filter.site_rule("block", "example.org", "/en/1"),
    url_filter.site_rule("allow", "com", "/fr/"),
    url_filter.site_rule("block", "com", "/de/"),
)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by rules on its address."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), [*SITE_RULES, *url_filter.TRACKER_RULES])


def _finite(vector: str) -> Column:
    return ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest inner product with every 50th embedding.

    Components are first cut to steps of 1/256. Vectors that are null or hold a
    null or non-finite component are left out.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = _table(spark, folder, "embeddings").where(_finite("embedding")).select("vec_id", steps.alias("vector"))
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight leading components of all, each scaled to variance 1.

    Entries are first cut to steps of 1/1024, which keeps sums exact. Vectors that
    are null or hold a null or non-finite entry are left out.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    vectors = _table(spark, folder, "embeddings").where(_finite("embedding")).select("vec_id", steps.alias("vector"))
    return whitening.whiten(vectors, k=8).withColumn("deviation", F.col("deviation").cast("long"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    parts = packing.token_pieces(_table(spark, folder, "documents"), packing.tokenizer_file())
    return packing.pack(parts.checkpoint())


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_components(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat an earlier passage, and a digest of those kept."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def remove_long_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document in stretches of 200 that occur elsewhere too, and a digest of the rest."""
    kept = long_matches.remove_long_matches(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a language model of four fifths of them."""
    scores = pitman_yor.score_texts(_table(spark, folder, "documents"), _share(5) != 1)
    return scores.withColumn("held_out", F.coalesce(_share(5) == 1, F.lit(False))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, word for word or paraphrased."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("row_key")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and their places."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(listed(F.filter("spans", lambda x: x["kind"].isin(base))), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))
