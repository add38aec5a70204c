"""Collocations against plain counting."""

import re
from collections import Counter

from conftest import rowset
from pulsewire.llm.phrases import collocations, count_windows


def plain_collocations(docs, longest, least, k):
    counts, total, out = Counter(), Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {key[:1] + (key[1:],): f for key, f in counts.items() if f >= least and len(key) > 2}
    for lang in total:
        scored = []
        for (own, words), a in found.items():
            if own != lang:
                continue
            holds = lambda longer: any(longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
            if any(o == lang and len(w) > len(words) and 2 * f >= a and holds(w) for (o, w), f in found.items()):
                continue
            cuts = [(1000000 * a * a // (counts[(lang, *words[:c])] * counts[(lang, *words[c:])]), c) for c in range(1, len(words))]
            score, c = min(cuts)
            scored.append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:c])], counts[(lang, *words[c:])]))
        out += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:k], 1)]
    return out


# Made-up sentences with odd spacing, marks, capitals and letters outside ASCII.
TEXTS = [("en", "New York City is big. New york city, new York!"), ("en", "the the the the\tthe"), (None, "New\x0bYork É é"),
         ("und", "x y z x y z"), ("de", None), ("de", " .,; "), ("de", ""), ("two\twords", "a a\x01 a a"), ("en", "\U0001F600 ￮ a \U0001F600 ￮ a")]


def test_small_texts(spark):
    rows = TEXTS * 3
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, w1 int")
    for longest, least, k in ((3, 2, 50), (2, 3, 2), (4, 3, 50)):
        assert rowset(collocations(table, longest, least, k=k).collect()) == rowset(plain_collocations(rows, longest, least, k))
    assert collocations(table.limit(0)).count() == 0


def test_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "text").limit(60).cache()
    expected = plain_collocations([tuple(r) for r in docs.collect()], 3, 10, 2000)
    assert expected and rowset(collocations(docs).collect()) == rowset(expected)


def test_large_counts_are_exact(spark):
    # One phrase so often that the products in its score pass 64 bits.
    often = " ".join(["a b"] * 400_000)
    rows = [("en", often), ("en", "a. b")]
    assert rowset(collocations(spark.createDataFrame(rows, "lang string, text string"), 2, k=1).collect()) == \
        rowset(plain_collocations(rows, 2, 10, 1))


def test_windows_leave_in_order():
    found, counts = count_windows(["b a c b a. a b", "c a B a"], 2)
    words = [window.split("\t")[1:] for window in found.to_pylist()]
    assert words == sorted(words) and ["b", "a"] in words
    assert sum(counts) == 11
