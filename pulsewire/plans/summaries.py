"""Keyword summaries: a digest line, a summariser prompt and an optional model reply.

The summariser is any function from prompt text to reply text supplied by the
caller (for instance a client of a hosted model). It runs on executors, one
call per row, inside ``mapInPandas``; a failure or a null reply falls back to
the digest for that row only. Each reply is saved as soon as it arrives, as a
small file named by the prompt's SHA-256 in a shared reply folder, so a task
that Spark runs again (or a later run) reuses it instead of calling again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire._shipping import ship_by_value, ship_function
from pulsewire.plans.headlines import log_records
from pulsewire.plans.keywords import count_keywords, ranked_top, source_keyword_counts
from pulsewire.operators.topk import top_k_per_group
from pulsewire.session import materialize, run_folder

ship_by_value(__name__)

MAX_KEYWORDS = 15

DIGEST_TEMPLATE = "Leading headline keywords at the moment: %s."
WAITING_MESSAGE = "No headline keywords yet; the summary appears once headlines arrive."
PROMPT_INSTRUCTION = """Task: turn a list of frequent headline words into a news brief.
Length: a single paragraph, 80 words at the very most.
Content: three or more concrete stories, each told by who, where or what happened.
Form: running sentences, never bullet points.
Words:
"""

Summariser = Callable[[str], "str | None"]

_REPLY_SCHEMA = T.StructType([
    T.StructField("prompt_key", T.StringType()),
    T.StructField("reply", T.StringType()),
])


def keyword_list(words: F.Column, limit: int = MAX_KEYWORDS) -> F.Column:
    """Ranked words (an array) cut to ``limit`` and joined by ', '."""
    return F.array_join(F.slice(words, 1, limit), ", ")


def digest_text(keywords: F.Column) -> F.Column:
    return F.format_string(DIGEST_TEMPLATE, keywords)


def prompt_text(keywords: F.Column) -> F.Column:
    return F.concat(F.lit(PROMPT_INSTRUCTION), keywords)


def prompt_key(prompt: F.Column) -> F.Column:
    return F.sha2(prompt, 256)


def source_digests(records: DataFrame, k: int = 10) -> DataFrame:
    """(source, keywords, digest) from each source's top-k keywords."""
    counts = source_keyword_counts(records)
    top = top_k_per_group(counts, ["source"], [F.desc("count"), F.asc("word")], k)
    words = (top.groupBy("source")
                .agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("ranked"))
                .select("source", keyword_list(F.col("ranked.word")).alias("keywords")))
    return words.withColumn("digest", digest_text(F.col("keywords")))


def _call_each(summarise: Summariser, reply_dir: str | None
               ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = None
        if reply_dir is not None:
            from pyarrow import fs as pafs
            filesystem, root = pafs.FileSystem.from_uri(reply_dir)
            filesystem.create_dir(root, recursive=True)
            store = (filesystem, root)
        for batch in batches:
            replies = []
            for key, prompt in zip(batch["prompt_key"], batch["prompt"]):
                reply = _saved_reply(store, key)
                if reply is None:
                    try:
                        reply = summarise(prompt)
                    except Exception:
                        reply = None
                    reply = reply.strip() if isinstance(reply, str) else None
                    if reply is not None:
                        _save_reply(store, key, reply)
                replies.append(reply)
            yield pd.DataFrame({"prompt_key": batch["prompt_key"], "reply": replies})
    return run


def _saved_reply(store, key: str) -> str | None:
    if store is None:
        return None
    filesystem, root = store
    try:
        with filesystem.open_input_stream(f"{root}/{key}.txt") as f:
            return f.read().decode("utf-8")
    except (FileNotFoundError, OSError):
        return None


def _save_reply(store, key: str, reply: str) -> None:
    if store is None:
        return
    filesystem, root = store
    # Write under a unique name, then move into place, so readers never see
    # half a reply; two tasks racing write the same text.
    tmp = f"{root}/.{key}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp) as f:
        f.write(reply.encode("utf-8"))
    filesystem.move(tmp, f"{root}/{key}.txt")


def fetch_replies(spark: SparkSession, prompts: DataFrame, summarise: Summariser | None,
                  reply_dir: str | None = None) -> DataFrame:
    """(prompt_key, reply) for every distinct prompt; reply is null on failure.

    ``reply_dir`` is the shared folder replies are saved in (a path or a URI
    pyarrow understands, such as file://, hdfs:// or s3://); by default a new
    folder below the checkpoint root.
    """
    keyed = prompts.select("prompt", prompt_key(F.col("prompt")).alias("prompt_key")).distinct()
    if summarise is None:
        return keyed.select("prompt_key", F.lit(None).cast("string").alias("reply"))
    if reply_dir is None:
        reply_dir = run_folder(spark, "summary-replies")
    ship_function(summarise)
    # Written once, so that reading the result again repeats no call, failed ones included.
    return materialize(keyed.mapInPandas(_call_each(summarise, reply_dir), _REPLY_SCHEMA), "summary-answers")


def summarise_rows(spark: SparkSession, rows: DataFrame, summarise: Summariser | None,
                   reply_dir: str | None = None) -> DataFrame:
    """Add origin and summary to rows carrying prompt and digest."""
    replies = fetch_replies(spark, rows.select("prompt"), summarise, reply_dir)
    joined = rows.withColumn("prompt_key", prompt_key(F.col("prompt"))) \
                 .join(replies, "prompt_key", "left")
    return (joined.withColumn("origin", F.when(F.col("reply").isNotNull(), "model")
                                         .otherwise("digest"))
                  .withColumn("summary", F.coalesce(F.col("reply"), F.col("digest"))))


def leading_keywords(top: DataFrame) -> DataFrame:
    """One row with the ranked words of ``top`` as text, "" when there are none."""
    return (top.agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("ranked"))
               .select(F.coalesce(keyword_list(F.col("ranked.word")), F.lit("")).alias("keywords")))


# ---------------------------------------------------------------- jobs

def keyword_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: its leading keywords and the digest sentence around them."""
    return source_digests(log_records(spark, tables_dir))


def summary_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: the summariser request for its leading keywords."""
    return (source_digests(log_records(spark, tables_dir))
            .select("source", "keywords", prompt_text(F.col("keywords")).alias("prompt")))


def summaries(spark: SparkSession, tables_dir: str, summarise: Summariser | None = None,
              reply_dir: str | None = None) -> DataFrame:
    """Per source: the summariser's reply, or the digest where it is missing or fails."""
    rows = materialize(source_digests(log_records(spark, tables_dir)), "source-digests") \
        .withColumn("prompt", prompt_text(F.col("keywords")))
    out = summarise_rows(spark, rows, summarise, reply_dir)
    return out.select("source", "keywords", "origin", "summary")


def keyword_summary(spark: SparkSession, tables_dir: str, summarise: Summariser | None = None,
                    reply_dir: str | None = None, k: int = 10) -> DataFrame:
    """The dashboard's single summary of the top-k keywords.

    origin is 'empty' with a waiting message when there is no keyword,
    'model' when the summariser replied, else 'digest'. The one prompt is sent
    at most once per run.
    """
    # One row, written once; everything below reads it instead of the log.
    one = materialize(leading_keywords(ranked_top(count_keywords(log_records(spark, tables_dir)), k)), "leading-keywords")
    rows = one.withColumn("prompt", prompt_text(F.col("keywords"))) \
              .withColumn("digest", digest_text(F.col("keywords")))
    has_words = rows.where(F.col("keywords") != "")
    answered = summarise_rows(spark, has_words, summarise, reply_dir) \
        .select("keywords", "origin", "summary")
    empty = (rows.where(F.col("keywords") == "")
                 .select("keywords", F.lit("empty").alias("origin"),
                         F.lit(WAITING_MESSAGE).alias("summary")))
    return answered.unionByName(empty)


def reply_key(prompt: str) -> str:
    """The key replies are saved under (SHA-256 of the prompt)."""
    return hashlib.sha256(prompt.encode("utf-8")).hexdigest()
