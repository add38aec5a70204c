"""Keyword reports over headline titles.

A keyword is a maximal run of three or more letters a-z of the lower-cased
title that is not a stop word; every occurrence counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewire.functions.keywords import explode_keywords, keyword_set
from pulsewire.functions.times import hour_start
from pulsewire.operators.similarity_join import jaccard_self_join
from pulsewire.operators.topk import top_k_per_group
from pulsewire.plans.headlines import log_records
from pulsewire.plans.oracle import WORDS_CTE
from pulsewire.session import materialize

def _ranked() -> list:
    """Greatest count first, ties by word."""
    return [F.desc("count"), F.asc("word")]


def keyword_occurrences(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per keyword occurrence of each record. Batch or stream."""
    return explode_keywords(records.where(F.col("title").isNotNull()), "title", keep)


def count_keywords(records: DataFrame) -> DataFrame:
    """(word, count) over all occurrences. Batch or stream."""
    return keyword_occurrences(records).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def ranked_top(counts: DataFrame, k: int) -> DataFrame:
    """The k rows with the greatest count, ties by word, numbered 1..k."""
    top = counts.orderBy(*_ranked()).limit(k)
    # A k-row frame: numbering it in one partition is bounded by k.
    return (top.coalesce(1)
               .select(F.row_number().over(Window.orderBy(*_ranked())).cast("int").alias("rank"),
                       "word", "count"))


# ---------------------------------------------------------------- jobs

def keyword_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword of every record: (batch_file, line_no, pos, word)."""
    occ = keyword_occurrences(log_records(spark, tables_dir), ("batch_file", "line_no"))
    return occ.select("batch_file", "line_no", F.col("pos").cast("int"), "word")


KEYWORD_TOKENS_SQL = WORDS_CTE + """
SELECT batch_file, line_no, CAST(pos AS INTEGER) AS pos, word FROM words"""


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every keyword over all titles."""
    return count_keywords(log_records(spark, tables_dir))


KEYWORD_COUNTS_SQL = WORDS_CTE + """
SELECT word, count(*) AS count FROM words GROUP BY word"""


def top_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent keywords, ties by word, rank 1..k."""
    return ranked_top(count_keywords(log_records(spark, tables_dir)), k)


TOP_KEYWORDS_SQL = WORDS_CTE + """, c AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 10"""


def source_keyword_counts(records: DataFrame) -> DataFrame:
    """(source, word, count) over all occurrences."""
    return (keyword_occurrences(records, ("source",))
            .groupBy("source", "word").agg(F.count(F.lit(1)).alias("count")))


def source_top_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent keywords of each source (null source is its own group)."""
    counts = source_keyword_counts(log_records(spark, tables_dir))
    top = top_k_per_group(counts, ["source"], _ranked(), k)
    return top.select("source", F.col("rank").cast("int"), "word", "count")


SOURCE_TOP_KEYWORDS_SQL = WORDS_CTE + """, c AS (
  SELECT source, word, count(*) AS count FROM words GROUP BY source, word
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY count DESC, word) AS rank FROM c
)
SELECT source, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10"""


def hourly_top_keywords(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent keywords of each UTC event-time hour."""
    recs = log_records(spark, tables_dir).where(F.col("ts").isNotNull())
    counts = (keyword_occurrences(recs, ("ts",))
              .groupBy(hour_start(F.col("ts")).alias("hour"), "word")
              .agg(F.count(F.lit(1)).alias("count")))
    top = top_k_per_group(counts, ["hour"], _ranked(), k)
    return top.select("hour", F.col("rank").cast("int"), "word", "count")


HOURLY_TOP_KEYWORDS_SQL = WORDS_CTE + """, c AS (
  SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, word, count(*) AS count
  FROM words WHERE ts IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY count DESC, word) AS rank FROM c
)
SELECT hour, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 5"""


def source_hourly_digest(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per source and UTC hour: its k leading keywords, joined by ', '."""
    words = keyword_occurrences(log_records(spark, tables_dir).where(F.col("ts").isNotNull()), ("source", "ts"))
    counts = words.groupBy("source", hour_start(F.col("ts")).alias("hour"), "word").agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counts, ["source", "hour"], [F.desc("count"), F.asc("word")], k)
    return top.groupBy("source", "hour").agg(F.array_join(
        F.array_sort(F.collect_list(F.struct("rank", "word"))).getField("word"), ", ").alias("keywords"))


SOURCE_HOURLY_DIGEST_SQL = WORDS_CTE + """, c AS (
  SELECT source, date_trunc('hour', ts) AS hour, word, count(*) AS n FROM words WHERE ts IS NOT NULL GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY source, hour ORDER BY n DESC, word) AS rank FROM c)
SELECT source, hour, string_agg(word, ', ' ORDER BY rank) AS keywords FROM r WHERE rank <= 10 GROUP BY source, hour"""


def keyword_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: first event time, its hour, distinct sources and occurrences."""
    recs = log_records(spark, tables_dir).where(F.col("ts").isNotNull())
    occ = keyword_occurrences(recs, ("source", "ts"))
    return (occ.groupBy("word")
               .agg(F.min("ts").alias("first_ts"), F.count_distinct("source").alias("sources"),
                    F.count(F.lit(1)).alias("occurrences"))
               .select("word", "first_ts", hour_start(F.col("first_ts")).alias("first_hour"),
                       "sources", "occurrences"))


KEYWORD_FIRST_SEEN_SQL = WORDS_CTE + """
SELECT word, min(ts) AS first_ts, date_trunc('hour', min(ts) AT TIME ZONE 'UTC') AS first_hour,
       count(DISTINCT source) AS sources, count(*) AS occurrences
FROM words WHERE ts IS NOT NULL GROUP BY word"""


def _pairs(sets: DataFrame) -> DataFrame:
    """(word_a, word_b, count): every pair of a sorted set, weighted by ``n``."""
    ws = F.col("ws")
    pairs = F.flatten(F.transform(ws, lambda x, i: F.transform(
        F.slice(ws, i + 2, F.greatest(F.size(ws), F.lit(1))),
        lambda y: F.struct(x.alias("word_a"), y.alias("word_b")))))
    return (sets.where(F.size("ws") >= 2).select("n", F.explode(pairs).alias("p"))
                .groupBy(F.col("p.word_a").alias("word_a"), F.col("p.word_b").alias("word_b"))
                .agg(F.sum("n").alias("count")))


def top_cooccurring_pairs(records: DataFrame, k: int = 100, seed_words: int = 45) -> DataFrame:
    """The k keyword pairs shared by the most records, exactly, without pairing rare words.

    A pair cannot be shared by more records than either word appears in.
    First the pairs among the ``seed_words`` most frequent words are counted;
    the k-th best of those counts, L, is a lower bound on the true k-th best.
    Then only words appearing in at least L records are paired, which still
    covers every pair with count >= L, so the top k is exact while long
    titles no longer pair all of their rare words.
    """
    spark = records.sparkSession
    titles = materialize(
        records.where(F.col("title").isNotNull())
               .select("title", keyword_set("title").alias("ws"))
               .where(F.size("ws") >= 2)
               .groupBy("title", "ws").agg(F.count(F.lit(1)).alias("n"))
               .select("n", "ws")
               .withColumn("tid", F.monotonically_increasing_id()), "cooccurrence-titles")
    occurrences = titles.select("tid", "n", F.explode("ws").alias("w"))
    word_freq = occurrences.groupBy("w").agg(F.sum("n").alias("f"))
    # A fixed number of words (seed_words) comes to the driver.
    seeds = [r.w for r in word_freq.orderBy(F.desc("f"), "w").limit(seed_words).collect()]
    seed_sets = titles.select("n", F.array_intersect(
        "ws", F.array(*[F.lit(w) for w in seeds]) if seeds else F.array().cast("array<string>")
    ).alias("ws"))
    best = [r["count"] for r in _pairs(seed_sets).orderBy(F.desc("count")).limit(k).collect()]
    bound = best[-1] if len(best) == k else 1
    frequent = word_freq.where(F.col("f") >= bound).select("w")
    kept = (occurrences.join(frequent, "w", "left_semi")
                       .groupBy("tid", "n").agg(F.array_sort(F.collect_list("w")).alias("ws")))
    order = [F.desc("count"), F.asc("word_a"), F.asc("word_b")]
    top = _pairs(kept).orderBy(*order).limit(k).coalesce(1)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word_a", "word_b", "count")


def keyword_cooccurrence(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k keyword pairs that share the most records; each record counts a pair once.

    Pairs are formed per distinct title, weighted by how many records carry
    it, and only between words frequent enough to reach the top k.
    """
    return top_cooccurring_pairs(log_records(spark, tables_dir), k)


KEYWORD_COOCCURRENCE_SQL = WORDS_CTE + """, s AS (
  SELECT DISTINCT batch_file, line_no, word FROM words
), p AS (
  SELECT a.word AS word_a, b.word AS word_b, count(*) AS count
  FROM s a JOIN s b ON a.batch_file = b.batch_file AND a.line_no = b.line_no AND a.word < b.word
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word_a, word_b) AS INTEGER) AS rank,
       word_a, word_b, count
FROM p ORDER BY count DESC, word_a, word_b LIMIT 100"""


def titles_with_sets(records: DataFrame, min_words: int = 3) -> tuple[DataFrame, DataFrame]:
    """(title, set_id) of every distinct title with enough keywords, and (set_id, words) of every distinct set.

    Comparing sets by number keeps titles, which can be long, out of the joins.
    """
    titles = materialize(records.where(F.col("title").isNotNull())
                                .select("title", keyword_set("title").alias("words"))
                                .where(F.size("words") >= min_words).dropDuplicates(["title"]), "title-words")
    sets = materialize(titles.select("words").distinct()
                             .withColumn("set_id", F.monotonically_increasing_id()), "keyword-sets")
    return materialize(titles.join(sets, "words").select("title", "set_id"), "title-sets"), sets


def near_duplicate_headlines(spark: SparkSession, tables_dir: str,
                             threshold: float = 0.8, min_words: int = 3) -> DataFrame:
    """Pairs of distinct titles whose keyword sets have Jaccard similarity >= threshold."""
    titles, sets = titles_with_sets(log_records(spark, tables_dir), min_words)
    pairs = jaccard_self_join(sets, "set_id", "words", threshold).unionByName(
        sets.select(F.col("set_id").alias("id_a"), F.col("set_id").alias("id_b"), F.lit(1.0).alias("similarity")))
    first = titles.select(F.col("title").alias("a"), F.col("set_id").alias("id_a"))
    second = titles.select(F.col("title").alias("b"), F.col("set_id").alias("id_b"))
    return (pairs.join(first, "id_a").join(second, "id_b").where("id_a <> id_b or a < b")
                 .select(F.least("a", "b").alias("title_a"), F.greatest("a", "b").alias("title_b"), "similarity"))


NEAR_DUPLICATE_HEADLINES_SQL = WORDS_CTE + """, t AS (
  SELECT title, list_sort(list_distinct(list(word))) AS ws FROM words GROUP BY title
  HAVING len(list_distinct(list(word))) >= 3
)
SELECT a.title AS title_a, b.title AS title_b,
       len(list_intersect(a.ws, b.ws)) / (len(a.ws) + len(b.ws) - len(list_intersect(a.ws, b.ws)))::DOUBLE
         AS similarity
FROM t a JOIN t b ON a.title < b.title
WHERE len(list_intersect(a.ws, b.ws)) * 5 >= (len(a.ws) + len(b.ws) - len(list_intersect(a.ws, b.ws))) * 4"""


def coverage_runs(records: DataFrame, quiet_hours: int = 1) -> DataFrame:
    """(word, first_ts, last_ts, count, sources): each keyword's uses between quiet times of ``quiet_hours`` or more.

    Uses in one clock hour are never a quiet time apart. So each hour of a word is summed up
    first, and only these sums are put in order, however often a word is used.
    """
    used = keyword_occurrences(records.where(F.col("ts").isNotNull()), ("source", "ts"))
    hours = (used.groupBy("word", F.floor(F.unix_seconds("ts") / 3600).alias("hour"), "source")
                 .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")))
    by_hour = Window.partitionBy("word").orderBy("hour")
    before = F.max("last_ts").over(by_hour.rangeBetween(Window.unboundedPreceding, -1))
    quiet = F.unix_micros(F.min("first_ts").over(by_hour.rangeBetween(0, 0))) - F.unix_micros(before)
    begins = F.when(F.coalesce(quiet >= quiet_hours * 3_600_000_000, F.lit(True)), F.col("hour"))
    return (hours.withColumn("begins", begins).withColumn("run", F.max("begins").over(by_hour))
                 .groupBy("word", "run").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                                             F.sum("n").alias("count"), F.count_distinct("source").alias("sources")).drop("run"))


def keyword_coverage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword's runs of coverage, each ended by an hour without it."""
    return coverage_runs(log_records(spark, tables_dir))


KEYWORD_COVERAGE_RUNS_SQL = WORDS_CTE + """, g AS (
  SELECT word, source, ts,
         coalesce(ts - lag(ts) OVER (PARTITION BY word ORDER BY ts) >= INTERVAL 1 HOUR, true) AS begins
  FROM words WHERE ts IS NOT NULL
), r AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY word ORDER BY ts RANGE UNBOUNDED PRECEDING) AS run FROM g
)
SELECT word, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS count, count(DISTINCT source) AS sources
FROM r GROUP BY word, run"""


def trending(hourly: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """The k words of each hour that stand out most against the hours before it.

    ``hourly`` has (hour, word, count). ``lift`` is the count divided by the mean hourly
    count of the last ``hours`` hours plus one.
    """
    before = (Window.partitionBy("word").orderBy(F.expr("unix_seconds(hour) div 3600")).rangeBetween(-hours, -1))
    lifted = (hourly.withColumn("prior", F.coalesce(F.sum("count").over(before), F.lit(0)))
                    .withColumn("lift", hours * F.col("count") / (F.col("prior") + hours)))
    # Decimals tell apart fractions that are equal as doubles.
    exact = (F.lit(hours) * F.col("count")).cast("decimal(19,0)") / (F.col("prior") + hours).cast("decimal(18,0)")
    top = top_k_per_group(lifted.withColumn("exact", exact), ["hour"], [F.desc("exact"), *_ranked()], k)
    return top.select("hour", F.col("rank").cast("int"), "word", "count", "prior", "lift")


def trending_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keywords of each UTC hour that jump most above their level of the day before."""
    words = keyword_occurrences(log_records(spark, tables_dir).where(F.col("ts").isNotNull()), ("ts",))
    return trending(words.groupBy(hour_start(F.col("ts")).alias("hour"), "word").agg(F.count(F.lit(1)).alias("count")))


TRENDING_KEYWORDS_SQL = WORDS_CTE + """, c AS (
  SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, word, count(*) AS count
  FROM words WHERE ts IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT *, coalesce(sum(count) OVER (PARTITION BY word ORDER BY hour
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS prior FROM c
), r AS (
  SELECT *, 24 * count / (prior + 24) AS lift,
         row_number() OVER (PARTITION BY hour ORDER BY 24 * count / (prior + 24) DESC, count DESC, word) AS rank
  FROM p
)
SELECT hour, CAST(rank AS INTEGER) AS rank, word, count, prior, lift FROM r WHERE rank <= 10"""
