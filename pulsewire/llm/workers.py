"""Set-up shared by the corpus operators: shipped code, table reads, byte helpers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import pulsewire

#: Characters of text that one task handles at a time.
SLICE_CHARS = 2_000_000


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per session.

    Tasks then import it by name, so what a worker process remembers (a loaded
    tokenizer, the ids of frequent words) lasts from one task to the next.
    """
    context = spark.sparkContext
    if getattr(context, "_pulsewire_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(pulsewire.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="pulsewire-code-"), "pulsewire.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    context._pulsewire_shipped = True


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and make the package known to the workers."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's bytes; ``folder`` defaults to TOKENIZER_DIR.

    The bytes travel with the task, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def text_slices(batches: Iterator[pa.RecordBatch], chars: int = SLICE_CHARS) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of a two-column stream, about ``chars`` characters at a time; null text is empty."""
    for batch in batches:
        ids, texts, held = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            value = text.as_py() or ""
            ids.append(doc_id)
            texts.append(value)
            held += len(value)
            if held >= chars:
                yield ids, texts
                ids, texts, held = [], [], 0
        if ids:
            yield ids, texts
