"""Turns a table of raw documents into packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as Parquet and read again as
the next stage's ``docs``. ``root`` is the folder of all tables. All stages but the last return documents with
the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import contamination, language, near_duplicates, packing, repeats
from wardwatch.llm.text import prepare, read_documents
from wardwatch.llm.tokens import read_tokenizer
from wardwatch.session import Materializer

#: Below this share of the probability, no language is taken to be the text's.
LEAST_LANGUAGE_SCORE = 0.5


def identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the corpus is labelled with. Null texts and those without letters go."""
    prepare(spark)
    rows = docs.select(F.struct("*").alias("row"), "text")
    rated = language.identify_languages(rows, language.fit_languages(docs), ["row"])
    return rated.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def deduplicated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    prepare(spark)
    groups = near_duplicates.group_near_duplicates(docs).where("kept").groupBy("doc_id", "text_md5").count()
    groups = Materializer(spark, "kept-documents").save(groups, "kept")
    # Each document travels whole in one column, so that its own columns may have any name.
    named = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.coalesce(F.md5("text"), F.lit("")).alias("md5"))
    kept = named.join(groups, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("md5") == F.col("text_md5")), "left_semi")
    if not groups.where("count > 1").isEmpty():  # rows that the table repeats whole
        kept = kept.dropDuplicates(["id", "md5"])
    return kept.select("row.*")


def unrepeated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the strings of 100 bytes that stand earlier. Those with nothing left go."""
    prepare(spark)
    rest = repeats.remove_repeated_bytes(docs, keep=tuple(docs.columns))
    rest = rest.select("row.*", F.col("kept").alias("_rest")).where(F.col("_rest").rlike(r"\S"))
    changed = {"text": F.col("_rest"), "n_chars": F.length("_rest").cast("long")}
    return rest.select([changed[c].alias(c) if c in changed else c for c in docs.columns])


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    prepare(spark)
    # Ids may be null or come again, so a hash of the text goes with them.
    named = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("mark")).alias("doc_id"), "text")
    leaks = contamination.find_items(named.select("doc_id", "text"), read_documents(spark, root, "benchmark"))
    leaks = leaks.select(F.col("doc_id.doc_id").alias("leak_id"), F.col("doc_id.mark").alias("leak_mark")).distinct()
    leaked = F.col("doc_id.doc_id").eqNullSafe(F.col("leak_id")) & (F.col("doc_id.mark") == F.col("leak_mark"))
    return named.join(leaks, leaked, "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token sequences that the documents fill."""
    prepare(spark)
    return packing.pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("language_id", identified),
    ("near_dedup", deduplicated),
    ("suffix_array_dedup", unrepeated),
    ("decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, work = read_documents(spark, root), Materializer(spark, "corpus")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, root), name)
    return docs
