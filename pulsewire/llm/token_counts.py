"""Count a text's tokens with a finite-state machine built from a BPE vocabulary.

The machine reads bytes. Each transition says by how many tokens the encoding of
what was read so far grows or shrinks, so a count is a sum over transitions and no
token list is made. States and transitions are worked out when first needed.

A text can be counted in chunks: a chunk maps the state before it to the state
after it and a number of tokens. Past the first word boundary in a chunk nothing
depends on the state before, so a map is three values (:class:`ChunkMap`). Maps
compose associatively, and a text's count is their scan.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain, filterfalse
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.words import cut_words
from pulsewire.llm.workers import read_corpus, text_slices, tokenizer_file

#: Characters in a chunk, states the machine keeps and words whose counts it keeps.
CHUNK = 100_000
STATES = 250_000
WORDS = 1_200_000
MAX_TOKENS = 1024
_PLAIN_WORD = re.compile(r" ?[A-Za-z]+")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, the others for code points from 256 up.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class CountingMachine:
    """A deterministic transducer from bytes to changes of the token count.

    A state lists the encodings that can still matter: for each place in what was
    read where an unfinished token may start, the last token before it, the bytes
    since and how many tokens fewer that encoding has. Of these, one closes with
    every byte; it is the encoding of all that was read.
    """

    def __init__(self, tokens: set[bytes], merges: dict[tuple[bytes, bytes], int]):
        self.tokens, self.merges = tokens, merges
        self.prefixes = {token[:n] for token in tokens for n in range(1, len(token))}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first."""
        self.states: dict[tuple, dict] = {}
        self.start = self._state(((b"", b"", 0),))

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        if len(self.states) > STATES:
            self.reset()
        state, total = self.start, 0
        for byte in word:
            step = state.get(byte)
            if step is None:
                step = state[byte] = self._step(state[-1], byte)
            state, change = step
            total += change
        return total

    def _state(self, encodings: tuple) -> dict:
        return self.states.setdefault(encodings, {-1: encodings})

    def _step(self, encodings: tuple, byte: int) -> tuple[dict, int]:
        closed, live = None, []
        for last, pending, fewer in encodings:
            pending += bytes([byte])
            if closed is None and pending in self.tokens and self._compatible(last, pending):
                closed = pending, 1 - fewer
            if pending in self.prefixes:
                live.append((last, pending, fewer))
        token, change = closed
        return self._state((*((last, pending, fewer + change) for last, pending, fewer in live), (token, b"", 0))), change

    def _compatible(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens can stand side by side: merging their bytes gives them again."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > WORDS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def merge(self, text: bytes) -> list[bytes]:
        """Tokens of a few bytes by merging pairs, the earliest learned first."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranks = [self.merges.get(pair, len(self.merges)) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.merges):
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


class ChunkMap(NamedTuple):
    """What a chunk does to the state before it.

    ``head`` is read on from that state up to the first word boundary, ``inner`` counts
    the words after it, and ``tail`` leads to the state at the end. A chunk without a
    boundary is all ``head`` and has no ``tail``.
    """

    head: str
    inner: int
    tail: str | None


class TokenCounter:
    """Token counts of whole texts for a byte-level BPE file of ``tokenizers``."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        described = json.loads(model)
        letters = byte_letters()
        spell = lambda piece: bytes(map(letters.__getitem__, piece))
        merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        self.special = [t["content"] for t in described["added_tokens"]]
        tokens = {spell(piece) for piece in described["model"]["vocab"] if piece not in self.special}
        self.machine = CountingMachine(tokens, {(spell(a), spell(b)): i for i, (a, b) in enumerate(merges)})
        self.letters = letters
        self.pre_tokenizer = Tokenizer.from_str(model.decode()).pre_tokenizer
        self.split = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.words: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of a text; special strings inside it are one token each."""
        parts = self.split.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        maps = (self.chunk_map(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK))
        for last in accumulate(chain([ChunkMap("", 0, "")], maps), self.compose):
            pass
        return last.inner + self._count_word(last.head) + self._count_word(last.tail or "")

    def chunk_map(self, text: str) -> ChunkMap:
        """The map of one chunk, which may begin and end inside a word."""
        first, *parts = cut_words(text)
        if not first and parts:
            # What stands before decides whether the chunk's first character begins a word.
            first, *parts = parts
        if not parts:
            return ChunkMap(first, 0, None)
        return ChunkMap(first, self._count_words(parts[:-1]), parts[-1])

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if first.tail is None:
            return ChunkMap(first.head + second.head, second.inner, second.tail)
        if second.tail is None:
            return ChunkMap(first.head, first.inner, first.tail + second.head)
        across = self._count_words(cut_words(first.tail + second.head))
        return ChunkMap(first.head, first.inner + across + second.inner, second.tail)

    def _count_words(self, parts: list[str]) -> int:
        fresh = set(filterfalse(self.words.__contains__, parts))
        if len(self.words) + len(fresh) > WORDS:
            self.words, fresh = {}, set(parts)
        for part in fresh:
            self.words[part] = self._count_word(part)
        return sum(map(self.words.__getitem__, parts))

    def _count_word(self, part: str) -> int:
        if _PLAIN_WORD.fullmatch(part):
            return self.machine.count(part.encode())
        return sum(self.machine.count(bytes(map(self.letters.__getitem__, word)))
                   for word, _ in self.pre_tokenizer.pre_tokenize_str(part))


@functools.lru_cache(maxsize=2)
def token_counter(model: bytes) -> TokenCounter:
    """The counter of a vocabulary, kept by a worker process from task to task."""
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model: bytes, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document's whole text.

    Null and empty texts have no tokens. Repeated rows are counted each; columns
    besides doc_id and text are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model)
        for doc_ids, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([counter.count(t) for t in texts], pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of all documents and mark those over 1,024."""
    return count_tokens(read_corpus(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
