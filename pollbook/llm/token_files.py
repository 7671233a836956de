"""Writes the token ids of documents to compressed files and reads them back.

The files hold blocks of whole documents in ascending order of doc_id. Each block is coded on
its own (see ``range_coder``) and carries its documents' ids and lengths, so any block can be
read alone and a damaged one is noticed. They are Parquet files, one row for each block, so
they live wherever Spark can write.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollbook.llm.range_coder import decode, encode
from pollbook.llm.rows import row_id, text_hash, whole_text
from pollbook.llm.tokens import encode_all, encoder

BLOCK_IDS = 1 << 20
BLOCKS = "part long, start long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
DOCUMENTS = "doc_id long, part long, start long, ids binary"
_DOC_IDS, _LENGTHS = pa.list_(pa.int64()), pa.list_(pa.int64())


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes every text, appends ``end_id`` and writes all ids to a new folder ``path``.

    A NULL or empty text gives its end id alone. Rows without a doc_id come last, repeated rows
    are written each, and other columns are left out. An empty table gives no blocks.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        vocabulary = max(encoder(tokenizer_path).tokenizer.get_vocab_size(), end_id + 1)
        held: list[np.ndarray] = []
        names: list[int | None] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            values = [[part], [start], [len(ids)], pa.array([names], _DOC_IDS), pa.array([[len(x) for x in held]], _LENGTHS),
                      pa.array([encode(ids, vocabulary)], pa.binary())]
            return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for v in values],
                                              [c.split()[0] for c in BLOCKS.split(", ")])

        size = 0
        for batch in batches:
            texts = (x.as_py() for x in batch.column(1))
            for name, ids in zip(batch.column(0).to_pylist(), encode_all(tokenizer_path, texts, end_id)):
                held.append(ids)
                names.append(name)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    start += size
                    size = 0
                    held.clear()
                    names.clear()
        if held:
            yield block()

    rows = docs.select("doc_id", whole_text().alias("text"), row_id().alias("order"), text_hash().alias("key"))
    ordered = rows.repartitionByRange("order", "key").sortWithinPartitions("order", "key").select("doc_id", "text")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian unsigned 32-bit) of every document."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each file part; its window runs over that few rows.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, _, names, lengths, block = (c[row].as_py() for c in batch.columns)
                ids = decode(block)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(np.full(len(names), part)), pa.array(starts + start),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    [c.split()[0] for c in DOCUMENTS.split(", ")])

    found = blocks.mapInArrow(run, DOCUMENTS)
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")
