"""Prepare a corpus of documents for training, stage by stage.

``run`` passes the table ``documents`` through the stages in ``STAGES``. Each
stage is a function of (session, documents, corpus folder), and its result is
written as Parquet and read again, so a lost executor never costs more than
the stage at work. All stages but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policlinica.llm import bpe, language, minhash, mixing
from policlinica.llm.queries import tokenizer_file
from policlinica.session import work_dir

# A language must be more probable than all others together.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in a language that the corpus labels, and leave out those without letters.

    If no document has a label, all documents with letters stay.
    """
    work_dir(spark)
    model = language.fit_pieces(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored = language.identify_language(docs, model, prediction="_language", score="_score")
    return scored.where((F.col("_language") != language.UNDETERMINED) & (F.col("_score") >= LEAST_SCORE)).select(
        *docs.columns)


def _distinct_rows(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id`` and text, numbered in ``_row``. Rows without an id stay as they are.

    The number is the ``doc_id``. Where one stands for several texts, all but
    one of them get a high number made from a hash.
    """
    lot = F.xxhash64("doc_id", "text")
    repeated = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(
        F.count("*").alias("_n"), F.min(lot).alias("_first")).where("_n > 1").drop("_n").checkpoint()
    if repeated.isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    other = F.shiftrightunsigned(lot, 1).bitwiseOR(F.lit(1 << 62))
    rows = docs.join(repeated, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "_row", F.when(F.col("_first") != lot, other).otherwise(F.col("doc_id")))
    single, several = rows.where("_id IS NULL"), rows.where("_id IS NOT NULL").dropDuplicates(["_row"])
    return single.unionByName(several).drop("_id", "_first")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates.

    A row that was delivered several times stays once. Different texts under
    one ``doc_id`` are documents of their own.
    """
    work_dir(spark)
    rows = _distinct_rows(docs)
    copies = minhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("NOT kept")
    return rows.join(copies.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of the words.

    Documents without an id cannot be chosen and are left out.
    """
    work_dir(spark)
    # Each row carries its own count, so rows that share an id do not multiply.
    rows = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.array("source").alias("_sources"), mixing.word_count().alias("_size"),
        F.struct(*docs.columns).alias("_document"))
    mixed, _, _ = mixing.mix_documents(rows, "_sources", "_size")
    # A document at a source's border is taken whole.
    times = F.ceil(F.col("taken") / F.col("_size")).cast("int")
    return mixed.where("taken > 0").select("_document", F.explode(F.sequence(F.lit(1), times))).select("_document.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document that is left."""
    work_dir(spark)
    return bpe.encode_texts(docs.select("doc_id", "source", "text"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("mix", weighted_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pass the documents of ``sf_dir`` through all stages and return the last one's result."""
    target = work_dir(spark, f"corpus-{spark.sparkContext.applicationId}-{os.urandom(6).hex()}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
