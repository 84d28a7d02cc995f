"""The operators of this package over the tables of a corpus folder.

Every function takes a session and the folder that holds ``documents``,
``embeddings`` and ``pages`` as ``<name>.parquet``, works on the whole table and
returns one DataFrame. Tokenizer files come from the folder in the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policlinica.llm import (
    bpe,
    embeddings,
    html_text,
    language,
    minhash,
    mixing,
    secrets,
    sharding,
    token_counts,
    token_files,
    topk,
)
from policlinica.session import work_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    work_dir(spark)  # operators cut lineage in the session's shared folder
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components among vectors with equal labels and a cosine of at least 0.98."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False)))
    model = language.fit_pieces(docs.where("NOT held_out"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return language.identify_language(docs.drop("lang"), model).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", topk.scaled_cells(256).alias("cells"))
    return topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal counts."""
    return sharding.shard_documents(_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", F.array("source").alias("sources"), mixing.word_count().alias("size"))
    mixed, sizes, targets = mixing.mix_documents(docs.checkpoint(), "sources", "size")
    table = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                  "_source string, source_size bigint, target double")
    return mixed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", "taken")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, with documents encoded as a whole."""
    return token_counts.section_token_counts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and read their places and checksums back."""
    docs = _table(spark, folder, "documents")
    tokens = work_dir(spark, f"tokens-{spark.sparkContext.applicationId}-{os.urandom(6).hex()}")
    token_files.write_token_files(docs, tokens, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.id_checksums(token_files.read_token_files(spark, tokens)).drop("ids")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a checksum of what the plain patterns find."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    plain = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]),
                        F.sha2(secrets.written_spans(plain), 256).alias("base_sha256"),
                        secrets.written_spans(F.col("spans")).alias("spans"))
