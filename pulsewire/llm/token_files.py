"""Write token ids as ORC files, in document order, and read them back.

ORC stores integers in run-length encoded stripes. Row indexes and a Bloom filter
on the document id let a reader skip stripes, and stripes can be read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.llm.words import json_encoder
from pulsewire.llm.workers import read_corpus, text_slices, tokenizer_file
from pulsewire.session import run_folder

END_ID = 1
#: Rows that go to an Arrow batch of token lists.
BATCH_IDS = 1_000_000

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}


def tokenize_in_order(docs: DataFrame, model: bytes, end_id: int = END_ID) -> DataFrame:
    """(doc_id, part, part_start, ids) sorted by doc_id, each document closed by ``end_id``.

    ``part`` numbers the ranges of document ids in ascending order, ``part_start``
    counts the ids of the documents before in that range.
    """
    end = np.array([end_id], np.int32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = json_encoder(model), TaskContext.get().partitionId(), 0
        for doc_ids, texts in text_slices(batches):
            encoded = [encoder.encode(text) + end for text in texts]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in encoded])])
            ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                           pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([part] * len(doc_ids), pa.int32()),
                 pa.array(start + offsets[:-1], pa.int64()), ids],
                names=["doc_id", "part", "part_start", "ids"])
            start += int(offsets[-1])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(run, "doc_id long, part int, part_start long, ids array<int>")


def write_token_files(docs: DataFrame, model: bytes, path: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs`` to ORC files below ``path``.

    Null or empty text gives the end id alone, repeated rows are written each, and
    no rows give an empty table. Columns besides doc_id and text are ignored.
    """
    tokenize_in_order(docs, model, end_id).write.options(**ORC_OPTIONS).orc(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in files written here.

    ``start`` counts the ids of all documents before, over all files.
    """
    files = spark.read.schema("doc_id long, part int, part_start long, ids array<int>").orc(path)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    # One row per file range, however many documents there are.
    lengths = files.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lengths.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("before"))
    rows = files.mapInArrow(checksums, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids in id order to a run folder and index them from there."""
    path = f"{run_folder(spark, 'token-files')}/ids"
    write_token_files(read_corpus(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), path)
    return read_token_index(spark, path)
