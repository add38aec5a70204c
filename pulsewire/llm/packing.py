"""Pack tokenized documents into training sequences of a fixed length.

Harmonic packing: a piece of length n belongs to class k = capacity // n, and k
pieces of that class fill one sequence. Each task fills its own sequences, so
nothing is shuffled. Pieces that would leave much padding are cut first, so that
what is cut off has a length of exactly capacity // k.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pulsewire.llm.words import json_encoder
from pulsewire.llm.workers import read_corpus, text_slices, tokenizer_file

CAPACITY = 2048
END_ID = 1
#: Share of a sequence that may be padding before a piece is cut instead.
MAX_WASTE = 0.02

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_ARROW = pa.schema([(name, pa.int64()) for name in
                    ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def cut_lengths(n: int, capacity: int = CAPACITY, max_waste: float = MAX_WASTE) -> Iterator[int]:
    """Lengths of the pieces that ``n`` tokens are cut into, in order.

    Each fills a sequence together with others of its class up to ``max_waste``.
    """
    while n:
        if n >= capacity:
            piece = capacity
        elif (capacity // n) * n >= (1 - max_waste) * capacity:
            piece = n
        else:
            piece = capacity // (capacity // n + 1)
        yield piece
        n -= piece


class HarmonicPacker:
    """Fills sequences from a stream of documents, holding less than one per class."""

    def __init__(self, first_sequence: int = 0, capacity: int = CAPACITY, max_waste: float = MAX_WASTE):
        self.capacity, self.max_waste = capacity, max_waste
        self.sequence = first_sequence
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        """Cut a document's ids (4 bytes each) into pieces and place them."""
        total, start = len(ids) // 4, 0
        for length in cut_lengths(total, self.capacity, self.max_waste):
            piece = (doc_id, start, ids[4 * start:4 * (start + length)], total)
            start += length
            k = self.capacity // length
            self.open[k].append(piece)
            if len(self.open[k]) == k:
                self._close(self.open.pop(k))

    def finish(self) -> None:
        """Join the pieces left in unfilled sequences, cutting them where one is full."""
        left, room = [], self.capacity
        for k in sorted(self.open):
            for doc_id, start, ids, total in self.open[k]:
                while ids:
                    taken = ids[:4 * room]
                    left.append((doc_id, start, taken, total))
                    ids, start, room = ids[4 * room:], start + len(taken) // 4, room - len(taken) // 4
                    if not room:
                        self._close(left)
                        left, room = [], self.capacity
        if left:
            self._close(left)
        self.open.clear()

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.sequence, offset))
            offset += length
        self.sequence += 1

    def take(self) -> pa.RecordBatch:
        """The rows placed since the last call."""
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [[]] * len(_ARROW)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_ARROW)


def pack(docs: DataFrame, model: bytes, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document's token ids, with its sequence and offset there.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is the end id alone; repeated rows are packed each. No rows give
    no pieces. Sequence ids are unique, not consecutive: the high bits name the task.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(model)
        packer = HarmonicPacker(TaskContext.get().partitionId() << 40, capacity)
        for ids, texts in text_slices(batches):
            for doc_id, text in zip(ids, texts):
                packer.add(doc_id, encoder.encode(text) + end)
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    return pack(read_corpus(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
