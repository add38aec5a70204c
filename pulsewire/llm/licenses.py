"""Find license notices in texts by patience alignment.

Two word lists are aligned on the words that occur once in both: the longest run of
them in the same order is kept, and the gaps between are aligned in the same way.
The share of a notice's words that the text has in place is its coverage.

Words that tell a license from its neighbours (name, variant, version) must all be
there, with nothing among them. Of notices that share their words, the longest counts.

A text is only aligned where it can hold a notice: at the first of the telling words or,
in a notice without any, at one of a few words, so many that not all may be missing.

SPDX-License-Identifier tags are read as they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulsewire.llm.license_texts import NOTICES
from pulsewire.llm.workers import read_corpus, text_slices

MIN_COVERAGE = 0.8
#: The "v" of "v2" is a word of its own.
_WORD = re.compile(r"\b[vV](?=\d)|[^\W_]+")
_ID = r"(?:\([ \t]*)*[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?(?:[ \t]*\))*"
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH|and|or|with)[ \t]+{_ID})*)")

SCHEMA = "doc_id long, license string, coverage double, matched_words long, start long, end long"


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing run in ``values``, by stacking cards."""
    tops, top_at, before = [], [], []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(top_at[pile - 1] if pile else -1)
        tops[pile:pile + 1], top_at[pile:pile + 1] = [value], [i]
    run, i = [], top_at[-1] if top_at else -1
    while i >= 0:
        run.append(i)
        i = before[i]
    return run[::-1]


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, increasing in both lists."""
    pairs, stretches = [], [(0, len(text), 0, len(notice))]
    while stretches:
        a, b, c, d = stretches.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        left, right = Counter(text[a:b]), Counter(notice[c:d])
        place = {word: i for i, word in enumerate(text[a:b], a) if left[word] == 1}
        anchors = [(place[word], j) for j, word in enumerate(notice[c:d], c) if right[word] == 1 and word in place]
        kept = [anchors[i] for i in longest_increasing([i for i, _ in anchors])]
        pairs += kept
        if kept:
            edges = [(a - 1, c - 1), *kept, (b, d)]
            stretches += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def telling(words: list[str]) -> list[str]:
    """The words without those for "version", which many leave out."""
    return [word for word in words if word not in ("version", "v")]


class Notice:
    """A notice's words, the runs of telling ones, and those of which every good match has at least one."""

    def __init__(self, name: str, text: str, min_coverage: float):
        self.name, self.words, self.runs = name, [], []
        for i, part in enumerate(re.split(r"[\[\]]", text.lower())):
            start = len(self.words)
            self.words += _WORD.findall(part)
            if i % 2:
                self.runs.append((start, len(self.words)))
        self.needed = -int(-min_coverage * len(self.words) // 1)
        self.signs: dict[str, list[int]] = {}
        if self.runs:
            self.signs[self.words[self.runs[0][0]]] = [self.runs[0][0]]
            return
        counts = Counter(self.words)
        covered = 0
        for word in sorted(counts, key=lambda w: (counts[w], -len(w), w)):
            if covered > len(self.words) - self.needed:
                break
            self.signs[word] = [i for i, w in enumerate(self.words) if w == word]
            covered += counts[word]

    def told(self, words: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether all runs of telling words stand in ``words`` with nothing among them."""
        for first, end in self.runs:
            at = [i for i, j in pairs if first <= j < end]
            if not at or telling(words[at[0]:at[-1] + 1]) != telling(self.words[first:end]):
                return False
        return True

    def find(self, words: list[str], hits: list[int]) -> Iterator[list[int]]:
        """The places of the matched words for each time that ``words`` hold this notice; signs are at ``hits``."""
        slack, done = len(self.words) - self.needed, 0
        for i in hits:
            for place in self.signs[words[i]] if i >= done else ():
                start = max(done, i - place - slack)
                window = words[start:i - place + len(self.words) + slack]
                pairs = align(window, self.words)
                if len(pairs) >= self.needed and self.told(window, pairs):
                    done = start + pairs[-1][0] + 1
                    yield [start + i for i, _ in pairs]
                    break


@lru_cache(maxsize=8)
def known_notices(min_coverage: float) -> tuple[list[Notice], dict[str, list[int]]]:
    """The notices of this library, the longest first, and for each sign the numbers of its notices."""
    notices = sorted((Notice(name, text, min_coverage) for name, text in NOTICES.items()), key=lambda n: -len(n.words))
    signs: dict[str, list[int]] = {}
    for number, notice in enumerate(notices):
        for word in notice.signs:
            signs.setdefault(word, []).append(number)
    return notices, signs


def tags(text: str) -> Iterator[tuple[str, float, int, int, int]]:
    """The license expression of each SPDX tag, in the form of :func:`scan`."""
    for tag in _TAG.finditer(text):
        expression = tag[1]
        while expression.count(")") > expression.count("("):
            expression = expression[:expression.rindex(")")].rstrip()
        if expression.upper() not in ("NONE", "NOASSERTION"):
            yield expression, 1.0, len(_WORD.findall(expression)), tag.start(), tag.start(1) + len(expression)


def scan(text: str, min_coverage: float = MIN_COVERAGE) -> Iterator[tuple[str, float, int, int, int]]:
    """(license, coverage, matched words, start, end) of each notice in a text, places in characters."""
    yield from tags(text)
    notices, signs = known_notices(min_coverage)
    words = [word.lower() for word in _WORD.findall(text)]
    hits: dict[int, list[int]] = {}
    if not signs.keys().isdisjoint(words):
        for i, word in enumerate(words):
            for number in signs.get(word, ()):
                hits.setdefault(number, []).append(i)
    places, taken = None, set()
    for number in sorted(hits):
        notice = notices[number]
        for matched in notice.find(words, hits[number]):
            if 2 * len(taken.intersection(matched)) >= len(matched):
                continue
            taken.update(matched)
            places = places or [m.span() for m in _WORD.finditer(text)]
            yield (notice.name, len(matched) / len(notice.words), len(matched),
                   places[matched[0]][0], places[matched[-1]][1])


def find_licenses(docs: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row for each license notice found in each document.

    Columns: doc_id, license, coverage (share of the notice's words found in order),
    matched_words, start and end (in characters). Null and empty texts have none;
    repeated rows are scanned each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_slices(batches):
            rows = [(doc_id, *found) for doc_id, text in zip(doc_ids, texts) for found in scan(text, min_coverage)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "license", "coverage", "matched_words", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All license notices in all documents."""
    return find_licenses(read_corpus(spark, tables_dir))
