"""Tokenizing operators against the libraries that own the vocabularies."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from array import array

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pulsewire.llm import packing, sentencepiece_codec, token_counts, token_files
from pulsewire.llm.words import json_encoder
from pulsewire.llm.workers import ship_package, tokenizer_file

# Made-up texts: runs of spaces and marks, other scripts, control strings, one very long word.
TEXTS = ["", " ", "  ", "a  b", " a ", "\n\n\nabc\n\n d", "x\t\ty  z.", "▁a▁▁b", "日本語テキスト 한국어", "éa ...,, !!?",
         "it's we'll 'tis ''s don't.", "a" * 3000, " " * 100 + "x" + " " * 37, "🙂🙂 ok", "<|endoftext|>a <|endoftext|>",
         "<s> </s>", "a\x1fb \x00 c", "1,234.56 ..  ,a", "ß², ²3.", "x,\n y", "The theory, then. " * 2000]
_random = random.Random(4)
TEXTS += ["".join(_random.choices("ab c.,'\ns1é  ▁日\t!Tth", k=_random.randint(1, 40))) for _ in range(800)]


def ids_of(name: str) -> list[bytes]:
    tokenizer = Tokenizer.from_str(tokenizer_file(name).decode())
    return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch(TEXTS, add_special_tokens=False)]


@pytest.fixture
def docs(spark):
    ship_package(spark)
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)] + [(len(TEXTS), None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start long").repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_the_library(name):
    encoder = json_encoder(tokenizer_file(name))
    assert [encoder.encode(text) for text in TEXTS] == ids_of(name)


@pytest.mark.parametrize("chunk", [7, 100_000])
def test_counts_equal_the_library_whatever_the_chunks(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    counter = token_counts.token_counter(tokenizer_file("byte_bpe_50k.json"))
    assert [counter.count(text) for text in TEXTS] == [len(ids) // 4 for ids in ids_of("byte_bpe_50k.json")]


def test_count_query_columns(docs):
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()}
    assert len(rows) == len(TEXTS) + 1
    assert (rows[len(TEXTS)].n_bytes, rows[len(TEXTS)].n_tokens) == (0, 0)
    assert all(r.over_limit == (r.n_tokens > 1024) for r in rows.values())
    assert rows[20].over_limit and rows[20].n_bytes == len(TEXTS[20])


def test_sentencepiece_equals_the_library(docs):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for r in sentencepiece_codec.round_trip(docs, model).collect():
        ids = [1, *library.encode((TEXTS + [""])[r.doc_id]), 2]
        assert r.n_tokens == len(ids) and r.ids_sha256 == digest(array("I", ids).tobytes())
        assert r.decoded_sha256 == digest(library.decode(ids).encode())
    broken = [3 + 0xE2, 3 + 0x82, 300]  # bytes that are no whole character
    codec = sentencepiece_codec.piece_codec(model)
    assert codec.decode(array("I", broken).tobytes()) == library.decode(broken)


def test_every_token_is_packed_once_with_little_padding(docs):
    want = [ids + b"\1\0\0\0" for ids in [*ids_of("byte_bpe_50k.json"), b""]]
    rows = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), capacity=256).collect()
    places, ends = dict.fromkeys(range(len(want)), 0), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == places[r.doc_id] and r.doc_tokens == len(want[r.doc_id]) // 4
        assert r.ids_crc32 == zlib.crc32(want[r.doc_id][4 * r.start:4 * (r.start + r.length)])
        places[r.doc_id] += r.length
    assert all(4 * places[i] == len(ids) for i, ids in enumerate(want))
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert sum(ends.values()) > 0.96 * 256 * len(ends)


def test_token_files_keep_the_order_and_every_id(spark, docs, tmp_dir):
    want = [ids + b"\1\0\0\0" for ids in [*ids_of("word_bpe_49k.json"), b""]]
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), tmp_dir + "/ids")
    assert any(name.endswith(".orc") for name in os.listdir(tmp_dir + "/ids"))
    start = 0
    for r in sorted(token_files.read_token_index(spark, tmp_dir + "/ids").collect()):
        assert tuple(r) == (r.doc_id, start, len(want[r.doc_id]) // 4, zlib.crc32(want[r.doc_id]))
        start += r.n_tokens
    assert 4 * start == sum(map(len, want))


def test_empty_tables_give_no_rows(spark, docs, tmp_dir):
    none, model = docs.where("false"), tokenizer_file("byte_bpe_50k.json")
    assert packing.pack(none, model).isEmpty() and token_counts.count_tokens(none, model).isEmpty()
    assert sentencepiece_codec.encode_documents(none, tokenizer_file("piece_bpe_32k.model")).isEmpty()
    token_files.write_token_files(none, model, tmp_dir + "/none")
    assert token_files.read_token_index(spark, tmp_dir + "/none").isEmpty()
