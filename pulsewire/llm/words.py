"""Encode long texts word by word, remembering the ids of words already met.

A tokenizer works on stretches between certain boundaries, so a text can be cut
there and the ids of the parts joined. Words repeat, and most of the work is then
a dictionary lookup.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator

CUT = "\x1f"
# Where cuts before single marks would not be boundaries for sure.
_MARK_AFTER_MARK = re.compile(r"[.,](?<=[\W_].)")
_WHITE_SPACE_RUN = re.compile(r"\s(?=\s)")
_SPACE_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
_PLAIN_WORD = re.compile(r" ?[A-Za-z]+")


def cut_words(text: str) -> list[str]:
    """Parts of ``text`` that a word-splitting tokenizer encodes independently.

    Cuts stand before a space, line end, comma or full stop that follows a word.
    Texts with runs of white space or punctuation are cut only between words.
    """
    if CUT in text or _MARK_AFTER_MARK.search(text) or _WHITE_SPACE_RUN.search(text):
        return _SPACE_BETWEEN_WORDS.split(text)
    return (text.replace(" ", "\x1f ").replace("\n", "\x1f\n").replace(",", "\x1f,")
                .replace(".", "\x1f.").split(CUT))


class _Known(dict):
    """Ids of parts, worked out when first asked for."""

    def __init__(self, encode_part: Callable[[str], bytes]):
        super().__init__()
        self.encode_part, self.held = encode_part, 0

    def __missing__(self, part: str) -> bytes:
        ids = self.encode_part(part)
        self.held += 200 + len(part) + len(ids)
        self[part] = ids
        return ids


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    ``encode_part`` gives the bytes of one part. About ``room`` bytes of parts and
    ids are remembered; then the memory starts anew.
    """

    def __init__(self, encode_part: Callable[[str], bytes],
                 cut: Callable[[str], list[str]] = cut_words, room: int = 280_000_000):
        self.cut, self.room = cut, room
        self.known = _Known(encode_part)

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        if self.known.held > self.room:
            self.known = _Known(self.known.encode_part)
        return b"".join(map(self.known.__getitem__, self.cut(text)))


@functools.lru_cache(maxsize=4)
def json_encoder(model: bytes) -> WordEncoder:
    """An encoder for a ``tokenizers`` file whose pre-tokenizer splits at white space.

    Special strings inside texts are encoded as the library does by default.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    merge = tokenizer.model.tokenize

    def spelled(word: str) -> str | None:
        """How the merging model reads a word of letters: one token's text if there is one."""
        normal = tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return pieces[0][0] if len(pieces) == 1 else None

    # A plain word passes the first steps unchanged but for its case and the sign for its space.
    space = (spelled(" a") or "a")[:-1]
    lower = spelled("A") == "a"

    def encode_part(part: str) -> bytes:
        if _PLAIN_WORD.fullmatch(part):
            word = part.lower() if lower else part
            return array("I", [token.id for token in merge(word.replace(" ", space))]).tobytes()
        return array("I", tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    return WordEncoder(encode_part)


def forget_words() -> None:
    """Free the encoders that this worker process keeps for its next task, for one that needs the memory itself."""
    json_encoder.cache_clear()
