"""Jobs over a folder of corpus tables: each takes ``(spark, root)`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import contamination, language, language_model, licenses, near_duplicates, packing, quality, repeats, toxicity, wavelet
from wardwatch.llm.text import fold, read_documents
from wardwatch.llm.tokens import read_tokenizer


def unrepeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document after removing strings of 100 bytes that stand earlier in the corpus."""
    return repeats.remove_repeated_bytes(read_documents(spark, root)).drop("kept")


def unrepeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document after removing passages of 50 words that earlier documents hold."""
    return repeats.remove_repeated_words(read_documents(spark, root)).drop("kept")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of them from training."""
    docs = read_documents(spark, root)
    model = toxicity.fit_toxicity(docs.where(fold("doc_id", 5) != 0), read_documents(spark, root, "labels"))
    docs = docs.select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    return toxicity.score_toxicity(docs, model, ["doc_id", "held_out"])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contamination.find_items(read_documents(spark, root), read_documents(spark, root, "benchmark"))


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """Encode the corpus into wavelet-matrix shards and read every document's ids back from them."""
    docs = read_documents(spark, root)
    return wavelet.read_shards(wavelet.write_shards(docs, read_tokenizer("word_bpe_49k.json"), end_id=1))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the corpus into training sequences of 1024 tokens."""
    return packing.pack_documents(read_documents(spark, root), read_tokenizer("byte_bpe_50k.json"), end_id=0)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Identify every document's language, holding out a quarter of them from training."""
    docs = read_documents(spark, root)
    model = language.fit_languages(docs, fold("doc_id", 4) != 2)
    docs = docs.select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    return language.identify_languages(docs, model, ["doc_id", "held_out"])


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(read_documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by fixed rules and by trees trained on labelled quality."""
    docs = read_documents(spark, root)
    return quality.rate_quality(docs, quality.fit_quality(docs, read_documents(spark, root, "labels")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of the corpus, holding out a seventh of it from training."""
    docs = read_documents(spark, root).withColumn("held_out", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)))
    return language_model.score_texts(docs, ~F.col("held_out"), ["doc_id", "held_out"])


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which licenses every document names or carries a notice of."""
    found = licenses.find_licenses(read_documents(spark, root), ["doc_id"])
    labels = F.array_union("phrase_labels", F.transform("notices", lambda n: n["label"]))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["containment"])), F.lit(0.0)).alias("score"))
