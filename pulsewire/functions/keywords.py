"""Headline keywords: lower-cased runs of three or more ASCII letters, minus stop words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The dashboard's keyword stop list: 144 entries, 143 distinct words ("just"
# is listed twice). Words under three letters can never match a keyword but
# stay in the list.
STOP_WORDS = (
    "the", "a", "an", "and", "or", "but", "in", "on", "at", "to", "for",
    "of", "with", "by", "from", "is", "it", "its", "as", "are", "was",
    "were", "be", "been", "being", "have", "has", "had", "do", "does",
    "did", "will", "would", "shall", "should", "may", "might", "can",
    "could", "not", "no", "nor", "so", "if", "then", "than", "that",
    "this", "these", "those", "what", "which", "who", "whom", "how",
    "when", "where", "why", "all", "each", "every", "both", "few",
    "more", "most", "other", "some", "such", "only", "own", "same",
    "too", "very", "just", "about", "above", "after", "again", "also",
    "any", "because", "before", "between", "during", "into", "over",
    "through", "under", "until", "up", "out", "off", "down", "he",
    "she", "we", "they", "me", "him", "her", "us", "them", "my", "your",
    "his", "our", "their", "says", "said", "new", "news", "get", "one",
    "two", "now", "even", "still", "much", "back", "first", "last",
    "many", "well", "way", "day", "man", "part", "long", "make",
    "like", "just", "know", "take", "come", "made", "find", "here",
    "thing", "going", "around", "year", "years", "say", "video",
)

KEYWORD_PATTERN = r"([a-z]{3,})"


def stop_words() -> list[str]:
    """The distinct stop words, in list order."""
    return list(dict.fromkeys(STOP_WORDS))


def _stop_list_sql() -> str:
    return ", ".join("'" + w + "'" for w in stop_words())


def keyword_runs(title: Column) -> Column:
    """All maximal runs of 3+ letters a-z of the lower-cased title, left to right."""
    return F.regexp_extract_all(F.lower(title), F.lit(KEYWORD_PATTERN), 1)


def is_keyword(word: str) -> Column:
    """False for stop words (and, redundantly, words under three letters).

    ``word`` names a column or lambda variable; the test is one SQL
    expression, so the 143 literals are sent to Spark in a single call.
    """
    return F.expr(f"NOT ({word} IN ({_stop_list_sql()})) AND length({word}) >= 3")


def explode_keywords(df: DataFrame, title: str = "title", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per keyword occurrence: ``keep`` columns, ``pos`` and ``word``.

    ``pos`` is the run's index among all runs of the title, stop words included.
    Null or empty titles give no rows. Works on batch and streaming frames.
    """
    return (df.select(*keep, F.posexplode(keyword_runs(F.col(title))).alias("pos", "word"))
              .where(is_keyword("word")))


def keyword_set(title: str) -> Column:
    """The distinct keywords of the title column ``title`` as a sorted array."""
    return F.expr(
        f"array_sort(array_distinct(filter(regexp_extract_all(lower(`{title}`), "
        f"'{KEYWORD_PATTERN}', 1), w -> NOT (w IN ({_stop_list_sql()})))))")
