"""Find collocations: phrases whose words occur together far more often than apart.

Every word of a piece of text opens one window of the longest phrase length, padded
with empty words at the end of the piece. A phrase of any length is the beginning of
exactly those windows that its occurrences open. So only the longest windows are counted,
and the counts of shorter phrases are sums over these: a ROLLUP adds up ever shorter
beginnings, without another pass over the texts.

Most windows are rare. Before the ROLLUP, they are cut to their longest beginning that is
frequent enough to be reported, which leaves few different ones and all sums as they are.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.workers import read_corpus
from pulsewire.operators.topk import top_k_per_group
from pulsewire.session import materialize

UNKNOWN = "und"
#: Marks and line ends between pieces; no phrase crosses them.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
SPACES = " \t"
#: Characters whose windows are counted at a time. Longer texts are cut at piece ends.
SLICE_CHARS = 14_000_000
#: Tasks that share the windows with a common beginning of two words or more.
SPREAD = 2
_PIECE_END = re.compile(f"[{PIECE_ENDS}]")
_ENDS, _APART = np.zeros(256, bool), np.zeros(256, bool)
_ENDS[list(PIECE_ENDS.encode())] = True
_APART[list((PIECE_ENDS + SPACES).encode())] = True


def stretches(text: str) -> Iterator[str]:
    """The text in parts that end between pieces, each little over half a slice long."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        end = _PIECE_END.search(text, start + SLICE_CHARS // 2)
        stop = end.end() if end else len(text)
        yield text[start:stop]
        start = stop
    yield text[start:]


def count_windows(texts: list[str], longest: int) -> tuple[pa.Array, np.ndarray]:
    """The different windows of some texts, each word after a tab, and how often each occurs.

    A-Z count as a-z. Words are found and numbered with array operations over all texts at once.
    """
    data = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode().lower(), np.uint8)
    apart = _APART[data]
    edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    piece = np.searchsorted(np.flatnonzero(_ENDS[data]), starts)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~apart])])
    coded = words.dictionary_encode()
    # Words are numbered in their order, so that windows leave sorted: neighbours have long beginnings
    # in common and take less room when compressed.
    order = pc.array_sort_indices(coded.dictionary).to_numpy()
    numbers = np.empty(len(order), np.int64)
    # Word numbers from 1; a place beyond the piece's end has number 0.
    numbers[order] = np.arange(1, len(order) + 1)
    own = numbers[coded.indices.to_numpy()]
    columns, window, size = [own], own, len(order) + 1
    for k in range(1, longest):
        then = np.zeros_like(own)
        then[:-k] = np.where(piece[k:] == piece[:-k], own[k:], 0)
        if len(window) and int(window.max()) * size > 2**62:
            window = np.unique(window, return_inverse=True)[1]
        window = window * size + then
        columns.append(then)
    _, first, counts = np.unique(window, return_index=True, return_counts=True)
    named = pa.concat_arrays([pa.array([""]), coded.dictionary.take(pa.array(order))])
    return pc.binary_join_element_wise("", *[named.take(pa.array(column[first])) for column in columns], "\t"), counts.astype(np.int64)


def windows(docs: DataFrame, longest: int) -> DataFrame:
    """(window, n): the language and the words from each word on, a tab before each, counted in each slice.

    As one text, the many different windows take the least room on their way between tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                found, counts = count_windows(texts, longest)
                yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(lang, found, ""), pa.array(counts)], names=["window", "n"])

        held, chars = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in stretches(text.as_py() or ""):
                    held[lang].append(part)
                    chars += len(part)
                    if chars >= SLICE_CHARS:
                        yield from counted()
                        held, chars = defaultdict(list), 0
        yield from counted()

    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)), "text").mapInArrow(run, "window string, n long")


def without_last(found: pa.Array, k: int) -> pa.Array:
    """Windows without their last ``k`` words."""
    return pc.replace_substring_regex(found, rf"(?:\t[^\t]*){{{k}}}$", "") if k else found


def starts(keys: pa.Array) -> np.ndarray:
    """Where keys begin that differ from the one before."""
    differs = np.ones(len(keys), bool)
    if len(keys) > 1:
        differs[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(differs)


def summed(found: pa.Array, counts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Equal neighbours as one row."""
    first = starts(found)
    return (found, counts) if len(first) == len(counts) else (found.take(pa.array(first)), np.add.reduceat(counts, first))


def cut_rare(counted: DataFrame, longest: int, k: int, least: int) -> DataFrame:
    """Sum up equal windows, and cut those whose first ``k`` words occur less than ``least`` times before the k-th.

    Rows are dealt by these words and read in their order, so a task holds one beginning's
    windows at a time. A frequent one comes as a row for each task before, not for each use.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts = pa.array([], pa.string()), np.array([], np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                found = pa.concat_arrays([found, batch.column(0)])
                counts = np.concatenate([counts, batch.column(1).to_numpy()])
            if not len(counts):
                continue
            found, counts = summed(found, counts)
            groups = starts(without_last(found, longest - k))
            # The last beginning may go on in the next batch.
            done = len(counts) if batch is None else groups[-1]
            if not done:
                continue
            rare = np.repeat(np.add.reduceat(counts, groups) < least, np.diff(groups, append=len(counts)))[:done]
            cut = pc.binary_join_element_wise(without_last(found[:done], longest - k + 1), "\t" * (longest - k + 1), "")
            whole, n = summed(pc.if_else(pa.array(rare), cut, found[:done]), counts[:done])
            found, counts = found[done:], counts[done:]
            yield pa.RecordBatch.from_arrays([whole, pa.array(n)], names=["window", "n"])

    words = lambda count: F.substring_index("window", "\t", count + 1)
    # Windows that are cut to the same two words or more should meet early, but a frequent pair not in one task.
    dealt = [words(k - 1), F.pmod(F.xxhash64(words(k)), F.lit(SPREAD))] if k > 2 else [words(k)]
    return counted.repartition(*dealt).sortWithinPartitions("window").mapInArrow(run, "window string, n long")


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, words, f): how often each phrase of up to ``longest`` words occurs, if ``least`` times.

    A phrase of no words stands for all words of its language.
    """
    counted = windows(docs, longest)
    for k in range(longest, 0, -1):
        counted = cut_rare(counted, longest, k, least)
    words = [f"w{k + 1}" for k in range(longest)]
    parts = counted.select(F.split("window", "\t").alias("parts"), "n").select(
        F.array_join(F.slice("parts", F.lit(1), F.size("parts") - longest), "\t").alias("lang"),
        *[F.element_at("parts", k - longest).alias(word) for k, word in enumerate(words)], "n")
    # Nulls stand for words that a row sums over, empty words for the ends of pieces and cuts.
    sums = parts.rollup("lang", *words).agg(F.sum("n").alias("f"))
    return (sums.select("lang", F.array_compact(F.array(*words)).alias("words"), "f")
                .where(F.col("lang").isNotNull() & ~F.array_contains("words", "")))


def joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, k: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``k`` strongest collocations of each language.

    ``docs`` has ``text`` and ``lang``; a null text is empty, a null lang is ``und``, and
    other columns are ignored. Repeated rows count again. Phrases have 2 to ``longest``
    words and occur ``least`` times or more (``a``). Cut in two, the first part occurs ``l``
    times and the rest ``r`` times; the score is 1,000,000 a² / (l r), rounded down, at the
    cut where it is lowest. ``n`` is the number of words in the language. A phrase is left
    out if a longer one has it and occurs at least ``inside`` percent as often. Ties go to
    the more frequent phrase, then to the one first in byte order. No words give no rows.
    """
    counts = materialize(phrase_counts(docs, longest, least), "phrase-counts")
    of = counts.select("lang", joined(F.col("words")).alias("phrase"), "f")
    candidates = counts.where(F.size("words") > 1).select("lang", "words", joined(F.col("words")).alias("phrase"), F.col("f").alias("a"))

    at = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = candidates.select("lang", "phrase", "a", "words", at).select(
        "lang", "phrase", "a", "cut", joined(F.slice("words", F.lit(1), F.col("cut"))).alias("first"),
        joined(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("rest"))
    parts = (cuts.join(of.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
                 .join(of.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    # Decimals hold the products whole; a count has up to 15 digits.
    score = F.expr("(1000000 * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    scored = (parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
                   .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))

    lengths = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")
    longer = candidates.where(F.size("words") > 2).select("a", "lang", "words", lengths).select(
        "a", "lang", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
    around = (longer.groupBy("lang", joined(F.slice("words", F.col("start"), F.col("size"))).alias("phrase"))
                    .agg(F.max("a").alias("longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
                  .where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a"))))
    ranked = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], k)
    totals = of.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language of the documents."""
    return collocations(read_corpus(spark, tables_dir))
