"""Summaries with missing, failing and working summariser functions."""

from __future__ import annotations

from pulsewire.plans import summaries


def test_digest_and_prompt(spark, sf0001):
    rows = summaries.summary_prompts(spark, sf0001).collect()
    digests = {r.source: r for r in summaries.keyword_digest(spark, sf0001).collect()}
    assert rows and len(rows) == len(digests)
    for r in rows:
        assert r.prompt.endswith(r.keywords)
        assert r.prompt[: -len(r.keywords) or None] == summaries.PROMPT_INSTRUCTION
        assert digests[r.source].digest == summaries.DIGEST_TEMPLATE % r.keywords
        assert len(r.keywords.split(", ")) <= 10


def test_no_function_gives_digest(spark, sf0001):
    for r in summaries.summaries(spark, sf0001).collect():
        assert r.origin == "digest"


def _stub(prompt: str):
    # A made-up summariser for the test: fails, returns null or pads its reply.
    words = prompt.rsplit("\n", 1)[-1]
    if words.startswith("election"):
        raise RuntimeError("service down")
    if "vote" in words.split(", ")[:2]:
        return None
    return f"  Summary: {words}  "


def test_failures_stay_per_row(spark, sf0001, tmp_dir):
    rows = summaries.summaries(spark, sf0001, _stub, tmp_dir + "/replies").collect()
    for r in rows:
        words = r.keywords
        if words.startswith("election") or "vote" in words.split(", ")[:2]:
            assert r.origin == "digest" and r.summary == summaries.DIGEST_TEMPLATE % words
        else:
            assert r.origin == "model" and r.summary == f"Summary: {words}"
    calls = []

    def counting(prompt):
        calls.append(prompt)
        return "again"
    again = summaries.summaries(spark, sf0001, counting, tmp_dir + "/replies").collect()
    model_rows = [r for r in rows if r.origin == "model"]
    assert {r.source: r.summary for r in again if r.origin == "model"} == \
        {**{r.source: r.summary for r in model_rows},
         **{r.source: "again" for r in again if r.source not in {m.source for m in model_rows}
            and r.origin == "model"}}


def test_keyword_summary(spark, sf0001):
    (row,) = summaries.keyword_summary(spark, sf0001).collect()
    assert row.origin == "digest" and row.keywords in row.summary
    (row,) = summaries.keyword_summary(spark, sf0001, lambda p: " fine ").collect()
    assert (row.origin, row.summary) == ("model", "fine")


def test_saved_replies_are_reused(spark, sf0001, tmp_dir):
    log = tmp_dir + "/calls.log"

    def logged(prompt):
        # A made-up summariser for the test that records every call.
        with open(log, "a") as f:
            f.write("x\n")
        return "reply"
    first = summaries.summaries(spark, sf0001, logged, tmp_dir + "/saved").collect()
    n_calls = len(open(log).read().split())
    assert n_calls == len({r.keywords for r in first})
    again = summaries.summaries(spark, sf0001, logged, tmp_dir + "/saved").collect()
    assert len(open(log).read().split()) == n_calls
    assert {r.source: r.summary for r in again} == {r.source: r.summary for r in first}


def test_reply_key_matches_prompt_key(spark):
    from pyspark.sql import functions as F
    text = "Keywords:\n\noil, vote, café"
    (row,) = spark.createDataFrame([(text,)], "p string").select(
        summaries.prompt_key(F.col("p")).alias("k")).collect()
    assert row.k == summaries.reply_key(text)


def test_a_failing_function_is_called_once(spark, sf0001, tmp_dir):
    log = tmp_dir + "/failed-calls.log"

    def failing(prompt):
        # A made-up summariser for the test that is always down.
        with open(log, "a") as f:
            f.write("x\n")
        raise RuntimeError("service down")
    frame = summaries.keyword_summary(spark, sf0001, failing)
    assert [r.origin for r in frame.collect() + frame.collect()] == ["digest", "digest"]
    assert open(log).read() == "x\n"
