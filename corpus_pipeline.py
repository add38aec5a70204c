"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept. Its result is written as a
table and read again, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.exact_dedup import exact_duplicates
from pulsewire.llm.language import UNKNOWN, held_out, identify, train
from pulsewire.llm.near_dedup import near_duplicates
from pulsewire.llm.packing import pack
from pulsewire.llm.workers import read_corpus, ship_package, tokenizer_file
from pulsewire.session import run_folder

#: Least probability of the predicted language for a document to stay.
MIN_SCORE = 0.35
#: Least similarity in percent for two documents to be near copies.
SIMILARITY = 80


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with the given ids, one row each, in the columns of ``docs``.

    A row without an id is no document and is left out.
    """
    return docs.join(ids.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or in none of the languages learned from the labelled ones.

    Without labels no language is learned, and every document with a letter stays.
    """
    ship_package(spark)
    network = train(docs.where(~held_out()))
    if not network.languages:
        return only(docs, docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id"))
    judged = identify(docs, network)
    return only(docs, judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE)).select("doc_id"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    ship_package(spark)
    return only(docs, exact_duplicates(docs).where("kept").select("doc_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ship_package(spark)
    return only(docs, near_duplicates(docs, SIMILARITY).where("kept").select("doc_id"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    ship_package(spark)
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
