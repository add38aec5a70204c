"""Encode and decode text with a SentencePiece BPE vocabulary.

BPE merges neighbouring symbols, best piece first. The same result can be read
from left to right: take the longest piece that starts here (an Aho-Corasick pass
finds them all), keep it if merging its text with the token before gives just
these two tokens again, and step back where nothing fits. A field of failed
positions stops any position from being tried twice.

Models with identity normalisation and a dummy prefix are supported; characters
without a piece become byte tokens, or the unknown id if the model has none.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulsewire.llm.words import WordEncoder, cut_words
from pulsewire.llm.workers import read_corpus, text_slices, tokenizer_file

SPACE = "▁"
#: Pairs of tokens whose compatibility is remembered.
PAIRS = 1_000_000
_BEFORE_SPACES = re.compile(r"(?<=[^ ])(?= )")

# The library writes one replacement character for every byte that isn't part of a character.
codecs.register_error("replace-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Exact encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.begin, self.end, self.unknown = vocabulary.bos_id(), vocabulary.eos_id(), vocabulary.unk_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces: list[bytes] = []
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_control(i):
                self.surfaces.append(b"")
            elif vocabulary.is_unknown(i):
                self.surfaces.append(" ⁇ ".encode())
            elif vocabulary.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.surfaces.append(bytes([int(piece[3:-1], 16)]))
            else:
                self.ids[piece] = i
                self.scores[piece] = vocabulary.get_score(i)
                self.surfaces.append(piece.replace(SPACE, " ").encode())
        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.pairs: dict[tuple[str, str], bool] = {}
        inner_space = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        inner_mark = any(re.search(r"\w[.,\n]", piece) for piece in self.ids)
        self.cut = (lambda text: [text]) if inner_space else self._cut_at_spaces if inner_mark else self._cut
        self.words = WordEncoder(lambda part: array("I", self.encode_part(part.replace(" ", SPACE))).tobytes(), self.cut)

    def encode(self, text: str) -> bytes:
        """Ids of a text without begin and end, 4 bytes each."""
        return self.words.encode(" " + text.replace(SPACE, " ")) if text else b""

    def decode(self, ids: bytes) -> str:
        """The text of ids (4 bytes each); the space before the first word goes."""
        text = b"".join(map(self.surfaces.__getitem__, memoryview(ids).cast("I")))
        return text.removeprefix(b" ").decode("utf-8", "replace-each-byte")

    @staticmethod
    def _cut_at_spaces(text: str) -> list[str]:
        return _BEFORE_SPACES.split(text)

    @staticmethod
    def _cut(text: str) -> list[str]:
        parts = cut_words(text)
        return parts if "  " not in text else _BEFORE_SPACES.split(text)

    def encode_part(self, text: str) -> list[int]:
        """Ids of a text in which spaces are already written as pieces write them."""
        if self.characters.issuperset(text):
            return self._encode_known(text)
        ids, start = [], 0
        for i, character in enumerate(text):
            if character not in self.characters:
                ids += self._encode_known(text[start:i])
                ids += ([self.byte_ids[b] for b in character.encode()] if self.byte_ids else [self.unknown])
                start = i + 1
        return ids + self._encode_known(text[start:])

    def _encode_known(self, text: str) -> list[int]:
        if SPACE * 2 in text:
            # Pieces of spaces alone tie in score, so which merge comes first depends on the place.
            return [self.ids[piece] for piece in self.merge(text)]
        starts: list[list[str]] = [[] for _ in text]
        for last, piece in self.matcher.iter(text):
            starts[last + 1 - len(piece)].append(piece)
        failed = bytearray(len(text) + 1)
        tokens: list[str] = []
        at = 0
        while at < len(text):
            for piece in reversed(starts[at]):
                if not failed[at + len(piece)] and (not tokens or self.compatible(tokens[-1], piece)):
                    tokens.append(piece)
                    at += len(piece)
                    break
            else:
                failed[at] = 1
                at -= len(tokens.pop())
        return [self.ids[piece] for piece in tokens]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two tokens gives these two again."""
        key = left, right
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            known = self.pairs[key] = self.merge(left + right) == [left, right]
        return known

    def merge(self, text: str) -> list[str]:
        """Pieces of ``text`` by merging: highest score first, then the leftmost."""
        parts: list[str] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        scores = self.scores
        queue = [(-scores[pair], i, pair) for i, pair in enumerate(map("".join, zip(parts, parts[1:])))
                 if pair in scores]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(parts) or not parts[i] or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j] = pair, ""
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
                longer = pair + parts[after[i]]
                if longer in scores:
                    heapq.heappush(queue, (-scores[longer], i, longer))
            if before[i] >= 0:
                longer = parts[before[i]] + pair
                if longer in scores:
                    heapq.heappush(queue, (-scores[longer], before[i], longer))
        return [part for part in parts if part]


@functools.lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    """The codec of a model, kept by a worker process from task to task."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) of every text, begin and end ids included.

    Null and empty texts give begin and end alone. Repeated rows are encoded each;
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for doc_ids, texts in text_slices(batches):
            ids = [[codec.begin, *memoryview(x).cast("I"), codec.end] for x in map(codec.encode, texts)]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                                             names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Digests of every text's ids and of the text decoded from them.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (of the text in UTF-8). Rows as in :func:`encode_documents`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        begin, end = codec.begin.to_bytes(4, "little"), codec.end.to_bytes(4, "little")
        for doc_ids, texts in text_slices(batches):
            lengths, id_digests, text_digests = [], [], []
            for tokens in map(codec.encode, texts):
                ids = begin + tokens + end
                lengths.append(len(ids) // 4)
                id_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents with the 32,000-piece vocabulary."""
    return round_trip(read_corpus(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
