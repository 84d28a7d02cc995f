"""Token ids on disk: Parquet list columns that can be read selectively.

A token file holds one row per document in ascending ``doc_id`` order:
``doc_id``, ``n_tokens``, ``file_start`` (tokens of the file before it) and the
list ``ids``. Metadata columns are read without touching the ids, and row
groups and page indexes let a reader of some documents skip the others.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policlinica.llm.batches import LARGE_SLICE, add_columns, kept_in_worker
from policlinica.llm.bpe import id_lists, list_rows
from policlinica.llm.byte_tokens import SliceEncoder

ENCODINGS = {
    # Few distinct ids per row group: one table of them, then bit-packed numbers.
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(4 << 20)},
    # Differences to the value before, bit-packed.
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      encoding: str = "dictionary", row_group_bytes: int = 32 << 20,
                      page_rows: int = 2_000) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write token files to ``folder``.

    ``end_id`` follows each document's ids; a null or empty text is that id
    alone. Texts are dealt out by ranges of ``doc_id``, so the files, taken by
    ``file_no``, hold the documents in ascending order (a null id first,
    repeated ids side by side). An empty table writes a folder without rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        encoder = kept_in_worker(SliceEncoder, spec.value)
        end = np.int32(end_id)
        written = 0

        def encode(texts):
            nonlocal written
            ids = [np.append(x, end) for x in encoder.encode_all(texts)]
            sizes = np.array([len(x) for x in ids], np.int64)
            starts = written + np.cumsum(sizes) - sizes
            written += int(sizes.sum())
            return [pa.array(sizes), pa.array(starts), id_lists(ids)]

        return encode

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    tokens = add_columns(in_order, ["text"], "n_tokens bigint, file_start bigint, ids array<int>", make,
                         rows=LARGE_SLICE, bounded_by="text")
    (tokens.select(F.spark_partition_id().alias("file_no"), "doc_id", "n_tokens", "file_start", "ids")
     .write.options(**ENCODINGS[encoding])
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(folder))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and, if wanted, ``ids``.

    Filters on ``doc_id`` reach the files, so only pages with such documents are
    read. The totals that ``start`` needs are one row per file.
    """
    rows = spark.read.parquet(folder)
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_no", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(files), "file_no").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", *["ids"] * with_ids)


def id_checksums(tokens: DataFrame, name: str = "ids_crc32") -> DataFrame:
    """Add the CRC-32 of each row's ``ids`` as little-endian unsigned 32-bit integers."""
    def make():
        return lambda lists: [pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in list_rows(lists)], pa.int64())]

    return add_columns(tokens, ["ids"], f"`{name}` bigint", make)
