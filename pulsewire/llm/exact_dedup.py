"""Find documents with equal texts by their chunk recipes.

A text is cut where its content says so: after any place where a rolling hash of the
last bytes has its low bits clear. Equal stretches give equal chunks wherever they
stand. A chunk's identifier is the SHA-256 digest of its bytes, so equal identifiers
mean equal chunks, and a text is the ordered list of its chunks' identifiers. Only
these lists are shuffled and compared; the texts stay where they were read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.workers import read_corpus, text_slices

MIN_CHUNK = 2_048
MAX_CHUNK = 65_536
#: A chunk ends, on average, this many bytes after its least size.
CUT_EVERY = 4_096
_WINDOW = 32
_GEAR = np.random.default_rng(20240609).integers(0, 2**32, 256, np.uint32)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def cut_places(text: bytes) -> np.ndarray:
    """Where the rolling hash of the last 32 bytes allows a cut."""
    values, width = _GEAR[np.frombuffer(text, np.uint8)], 1
    while width < _WINDOW:
        longer = values.copy()
        longer[width:] += values[:-width] << np.uint32(width)
        values, width = longer, 2 * width
    return np.flatnonzero(values >> np.uint32(20) == 0) + 1


def chunks(text: bytes) -> Iterator[bytes]:
    """The content-defined chunks of a text, in order; an empty text has none."""
    start = 0
    if len(text) > MIN_CHUNK:
        places = cut_places(text)
        while len(text) - start > MIN_CHUNK:
            i = np.searchsorted(places, start + MIN_CHUNK)
            end = min(int(places[i]) if i < len(places) else len(text), start + MAX_CHUNK)
            yield text[start:end]
            start = end
    if start < len(text):
        yield text[start:]


def recipes(docs: DataFrame) -> DataFrame:
    """(doc_id, recipe, text_sha256) of every document, of its text with A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_slices(batches):
            lists, digests = [], []
            for text in texts:
                lower = text.encode("utf-8", "surrogatepass").translate(_LOWER)
                lists.append([hashlib.sha256(chunk).digest() for chunk in chunks(lower)])
                digests.append(hashlib.sha256(lower).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(lists, pa.list_(pa.binary())), pa.array(digests, pa.string())],
                names=["doc_id", "recipe", "text_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, recipe array<binary>, text_sha256 string")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z. The greatest doc_id
    of a group stays. Null counts as empty, and empty texts are a group like others.
    Rows that repeat a doc_id and text count each. Other columns are ignored.
    """
    listed = recipes(docs)
    groups = listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents with equal texts and mark the one of each group that stays."""
    return exact_duplicates(read_corpus(spark, tables_dir))
