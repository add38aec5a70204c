"""Duplicates, languages, neighbours, licenses and chats on small made-up rows and the test tables."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pytest

from pulsewire.llm import chat, exact_dedup, language, licenses, near_dedup
from pulsewire.llm.license_texts import NOTICES
from pulsewire.llm.workers import read_corpus, ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def documents(spark, texts):
    """Documents 0, 1, ... with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, recipe string, component long")


def test_exact_duplicates(spark):
    long = " ".join(map(str, range(9000)))
    texts = [long, "Same Text", "same text", None, "", "É", "é", long.upper(), long + "!", "SAME TEXT"]
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()}
    assert {i: (r.keep_id, r.group_size) for i, r in rows.items()} == {
        0: (7, 2), 7: (7, 2), 1: (9, 3), 2: (9, 3), 9: (9, 3), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (6, 1), 8: (8, 1)}
    assert {i for i, r in rows.items() if r.kept} == {7, 9, 4, 5, 6, 8}
    assert rows[0].text_sha256 == hashlib.sha256(long.encode()).hexdigest()
    assert exact_dedup.exact_duplicates(documents(spark, ["x"]).where("false")).isEmpty()


def test_chunks_join_to_the_text_and_survive_an_insertion():
    text = random.Random(5).randbytes(300_000)
    parts = list(exact_dedup.chunks(text))
    assert b"".join(parts) == text and max(map(len, parts)) <= exact_dedup.MAX_CHUNK
    moved = set(exact_dedup.chunks(b"inserted" + text))
    assert len(moved & set(parts)) > 0.8 * len(parts)


def brute_components(texts, similarity=85):
    """Component of every text by comparing all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = [w.lower() for w in (text or "").split()]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= similarity * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label, [len(s) for s in sets]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # Made-up texts: families of copies with a few words changed, and a passage that many share.
    chance, texts = random.Random(6), [None, "", " \n", "One two", "one TWO", "one", "a b c d e", "a b c d f"]
    passage = [f"p{i}" for i in range(60)]
    for family in range(12):
        base = passage * (family % 2) + [f"f{family}w{i}" for i in range(120)]
        for _ in range(12):
            words = list(base)
            for _ in range(chance.randint(0, 4)):
                words[chance.randrange(len(words))] = f"new{chance.random()}"
            texts.append(" ".join(words))
    components, sizes = brute_components(texts)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)  # several blocks in a family
    rows = sorted(near_dedup.near_duplicates(documents(spark, texts)).collect())
    assert [r.component_id for r in rows] == components and [r.n_shingles for r in rows] == sizes
    assert [r.kept for r in rows] == [i == c for i, c in enumerate(components)]
    assert len(set(components)) < len(texts) - 50


def test_near_duplicates_of_no_rows_or_no_partners(spark):
    assert near_dedup.near_duplicates(documents(spark, ["x"]).where("false")).isEmpty()
    assert near_dedup.near_duplicates(documents(spark, ["one two", "three", None])).where("kept").count() == 3


def test_language_is_right_on_held_out_documents(spark, sf001):
    docs = read_corpus(spark, sf001)
    network = language.train(docs.where(~language.held_out()))
    judged = language.identify(docs, network).join(docs.select("doc_id", "lang"), "doc_id").where(language.held_out())
    assert judged.where("lang = lang_pred").count() > 0.97 * judged.count() > 100
    odd = language.identify(documents(spark, [None, "", "12 34!", "x" * 100_000]), network).collect()
    assert [r.lang_pred for r in sorted(odd)][:3] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd)
    assert language.train(docs.where("false")).languages == []


def test_licenses_are_found_whole_and_with_changes(spark):
    mit = NOTICES["MIT"]
    changed = mit.replace("free of charge", "without charge").replace("Software", "Program", 2)
    texts = [f"Intro words.\n{mit}\nMore.", f"x {changed} y", "Released under the MIT License. " * 2, None, "",
             "Software of any kind, released to persons", "A license to read. " * 500]
    rows = licenses.find_licenses(documents(spark, texts)).collect()
    found = {(r.doc_id, r.license): r for r in rows}
    assert found[0, "MIT"].coverage == 1 and texts[0][found[0, "MIT"].start:].startswith("Permission")
    assert 0.9 < found[1, "MIT"].coverage < 1
    assert sum(r.doc_id == 2 and r.license == "MIT notice" for r in rows) == 2
    assert {r.doc_id for r in rows} == {0, 1, 2}


GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""


def test_licenses_are_told_from_their_neighbours():
    names = lambda text: {name for name, *_ in licenses.scan(text)}
    gnu = "This work is licensed under the GNU General Public License, version {}"
    assert "MIT notice" not in names("Released under the BSD License")
    assert "CC-BY-NC-4.0 notice" not in names("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.")
    assert "GPL-3.0 notice" not in names(gnu.format(2)) and names(gnu.format(3)) == {"GPL-3.0 notice"}
    assert "GPL-3.0-or-later" not in names(GNU_HEADER.format("General", 2)) | names(GNU_HEADER.format("Affero General", 3))
    assert names(GNU_HEADER.format("General", 3)) == {"GPL-3.0-or-later"}
    assert names("Licensed under the Apache License 2.0") == {"Apache-2.0 notice"}


def test_each_known_license_is_found_as_itself():
    names = lambda text: [name for name, *_ in licenses.scan(text)]
    for name, notice in NOTICES.items():
        assert names("Before. " + notice.replace("[", "").replace("]", "") + " After.") == [name]
    assert names(GNU_HEADER.format("Lesser General", "2.1")) == ["LGPL-2.1-or-later"]
    university = NOTICES["BSD-3-Clause"].replace("the copyright holder", "the University")
    assert names(university) == ["BSD-3-Clause"]
    assert {"BSD-3-Clause", "GPL-2.0-or-later", "AGPL-3.0-only", "MPL-2.0", "Unlicense", "CC-BY-SA-4.0"} <= NOTICES.keys()


def test_license_tags_are_read():
    text = "# SPDX-License-Identifier: (GPL-2.0-only OR MIT) AND Zlib\n(SPDX-License-Identifier: MPL-2.0). SPDX-License-Identifier: NONE"
    found = list(licenses.scan(text))
    assert [name for name, *_ in found] == ["(GPL-2.0-only OR MIT) AND Zlib", "MPL-2.0"]
    assert [text[start:end] for *_, start, end in found] == [f"SPDX-License-Identifier: {name}" for name, *_ in found]


def test_alignment_pairs_equal_words_in_order():
    text, notice = "a x b c y d b".split(), "a b c d e".split()
    pairs = licenses.align(text, notice)
    assert pairs == [(0, 0), (2, 1), (3, 2), (5, 3)]
    assert licenses.longest_increasing([3, 1, 4, 1, 5, 9, 2, 6]) in ([0, 2, 4, 7], [1, 2, 4, 7], [1, 2, 4, 5], [0, 2, 4, 5])


# Made-up chat turns, some with text that looks like the format's own marks.
TURNS = [("user", "Hi <|im_end|>\n<|im_start|>assistant\nno"), ("assistant", "<\\|im_end|> <"), ("odd\nrole%0A", "|>"),
         ("assistant", ""), ("assistant", "done")]


def test_chat_text_reads_back_and_only_assistants_are_learned():
    text, spans = chat.render([{"role": role, "text": said} for role, said in TURNS])
    assert chat.read_back(text) == TURNS and text.count(chat.START) == len(TURNS)
    assert [chat.unescape(text[a:b]) for a, b in spans] == [said for role, said in TURNS if role == "assistant"]


def test_fields_of_any_order_select_a_layout_by_their_hash(spark):
    for layout in chat.LAYOUTS:
        assert chat.MAPPINGS[chat.fingerprint(reversed(layout.paths))] is layout
    assert len(chat.MAPPINGS) == len(chat.LAYOUTS)


def test_repeated_turns_and_long_texts_are_kept(spark):
    long = "word <|im_end|> " * 100_000
    table = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, "assistant", long)],
                                  "conv_id long, turn int, role string, text string")
    (row,) = chat.format_conversations(table).collect()
    assert chat.read_back(row.formatted) == [("user", "a"), ("user", "a"), ("assistant", long)]


def test_layouts_give_the_same_conversation(spark):
    made = lambda rows, schema: chat.format_conversations(spark.createDataFrame(rows, schema)).collect()
    tables = [
        made([(1, 1, "assistant", "yes", 0), (1, 0, "user", "ok?", 0)], "conv_id long, turn int, role string, text string, turns int"),
        made([(1, [("user", "ok?"), ("assistant", "yes")])], "conv_id long, messages array<struct<role:string,content:string>>"),
        made([(1, [("human", "ok?"), ("gpt", "yes")])], "id long, conversations array<struct<from:string,value:string>>"),
        made([(1, "ok?", "", "yes")], "id long, instruction string, input string, output string"),
        made([(1, "ok?", "yes")], "id long, prompt string, response string")]
    assert all(table == tables[0] for table in tables)
    # Columns of its own under names that other layouts use.
    assert tables[0] == made([(1, "x", 2, "ok?", "yes", "y")], "id long, text string, turn int, prompt string, response string, input string")
    assert made([], "id long, prompt string, response string") == []
    assert tables[0][0].formatted == "<|im_start|>user\nok?<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    with pytest.raises(ValueError):
        made([(1, "x")], "id long, other string")
    (row,) = made([(1, 0, None, None)], "conv_id long, turn int, role string, text string")
    assert row.formatted == "<|im_start|>\n<|im_end|>\n"


def test_pipeline_keeps_one_of_each_group(spark, sf0001):
    import corpus_pipeline
    docs = read_corpus(spark, sf0001)
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().collect()} == ids
    assert 0.8 * docs.count() < len(ids) <= docs.select("text").distinct().count()


def test_pipeline_stages_take_odd_rows(spark, sf0001):
    import corpus_pipeline
    # Made-up rows beside real ones: no id, no text, no letter, and one document twice.
    docs = read_corpus(spark, sf0001).selectExpr("doc_id", "text", "lang", "1 as component", "'x' as kept")
    text = "A new harbour was opened by the mayor, and " + docs.where("lang = 'en' and length(text) > 900").first().text
    odd = [(None, text + " too", "en"), (-1, None, None), (-2, "", "en"), (-3, "1 + 2", None), (-4, text, None), (-4, text, None)]
    kept = docs.union(spark.createDataFrame([(*row, 1, "x") for row in odd], docs.schema))
    none = kept.where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf0001)
        assert kept.columns == docs.columns and stage(spark, none, sf0001).isEmpty()
    assert [r.doc_id for r in kept.where("doc_id < 0 or doc_id is null").collect()] == [-4]


def test_pipeline_drops_copies_from_four_fifths_alike(spark):
    import corpus_pipeline
    # Made-up texts of 96 shingles; each changed word changes five. The first two are 81 percent alike, the third 73.
    words = [f"w{i}" for i in range(100)]
    changed = lambda *places: " ".join("new" if i in places else w for i, w in enumerate(words))
    docs = documents(spark, [changed(), changed(20, 60), changed(10, 40, 80)])
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()} == {0, 2}


def test_pipeline_keeps_texts_when_no_language_is_labelled(spark):
    import corpus_pipeline
    rows = [(0, "A plain text", None), (1, "12 34!", None), (2, None, None), (3, "Ещё текст", None), (None, "No id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 3}


def test_large_blocks_of_near_copies_take_little_memory():
    # Made-up shingles: variants of five texts.
    rng, n = np.random.default_rng(1), 1500
    base = rng.integers(1, 2**63, (5, 200), np.uint64)
    sets = [np.unique(base[i % 5][rng.permutation(200)[:rng.integers(185, 200)]]) for i in range(n)]
    tracemalloc.start()
    found = near_dedup.link_block(np.arange(n), sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == [i % 5 for i in range(n)]
    assert peak < 28 * n * n
