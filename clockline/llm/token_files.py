"""Token-id tables: texts encoded once and kept as Parquet lists that readers can pick from.

Layout of a token table: rows in ascending document id, `tokens` as a list
column (dictionary pages, packed to 16 bits for a 50k vocabulary), `doc_id`,
`n_tokens` and `block_start` delta-encoded, row groups of bounded size, and
Parquet's page index, so a reader can fetch counts without tokens and single
id ranges without whole files.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clockline.llm.arrays import list_column, slices, text_bytes
from clockline.llm.vocabulary import byte_bpe_ids, with_end

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def _encode(batches: Iterator[pa.RecordBatch], model: bytes, end_id: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    block, before = TaskContext.get().partitionId(), 0
    for batch in slices(batches, "text"):
        data, starts = text_bytes(batch.column("text"))
        ids, counts = with_end(*byte_bpe_ids(model, data, starts), end_id)
        begin = before + np.cumsum(counts) - counts
        before += int(counts.sum())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.full(len(counts), block, np.int32)), pa.array(begin), pa.array(counts), list_column(ids, counts)],
            ["doc_id", "block", "block_start", "n_tokens", "tokens"],
        )


def write_token_table(docs: DataFrame, path: str, model: bytes, end_id: int) -> None:
    """Encode `text` of (doc_id, text, ...) and write the token table to `path`.

    A null text is an empty one and holds the end id alone. Repeated and null
    ids stay as rows of their own (null first, repeats in text order). Other
    columns are ignored. An empty table gives an empty token table.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    tokens = ordered.mapInArrow(
        partial(_encode, model=model, end_id=end_id),
        "doc_id long, block int, block_start long, n_tokens long, tokens array<int>",
    )
    options = {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size": PAGE_BYTES,
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#n_tokens": "false",
        "parquet.enable.dictionary#block_start": "false",
    }
    tokens.write.options(**options).parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a token table with `start`: the number of ids in all documents before (doc_id, start, n_tokens, tokens).

    Only the sizes of the blocks (one per written partition) are summed in order.
    """
    rows = spark.read.parquet(path)
    blocks = rows.groupBy("block").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    # One row per written partition: small enough for every task, and the tokens stay where they are.
    return rows.join(F.broadcast(blocks), "block").select("doc_id", (F.col("base") + F.col("block_start")).alias("start"), "n_tokens", "tokens")
