"""Find near duplicates: documents that share most of their five-word shingles.

Each document has a MinHash signature of 64 coordinates. Two documents agree in a
coordinate with a chance equal to their Jaccard similarity, so similar ones agree in
most. Documents are posted under every coordinate-value pair, and the steps are:

1. Documents with equal shingle sets are one class, posted once.
2. A document needs MATCHES coordinates that it shares with somebody. Most documents
   share hardly any and drop out here.
3. Any two documents with that many matches also meet in the rarest few of their
   pairs. Only these prefixes are joined; the long lists of common passages are skipped.
4. Documents that meet so form a family. Within it, blocks of documents are compared
   as matrices: matches are counted on signatures, and what passes is confirmed on the
   full shingle sets. Only groupings leave a block, not pairs.
5. The groupings of all blocks give the components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.shingles import shingle_sets
from pulsewire.llm.words import forget_words
from pulsewire.llm.workers import read_corpus, text_slices
from pulsewire.operators.components import group_components
from pulsewire.session import temporary_folder

COORDINATES = 64
#: Coordinates that a pair must agree in. At a similarity of 0.85 a pair agrees in
#: 54 on average and in fewer than 36 once in about 10**8.
MATCHES = 36
#: Least similarity in percent.
SIMILARITY = 85
#: Shingles in a block, counting BLOCK_DOCUMENT more for each document.
BLOCK_SHINGLES = 600_000
BLOCK_DOCUMENT = 300
SLICE_CHARS = 400_000
_FACTORS = np.random.default_rng(20240608).integers(1, 2**63, COORDINATES, np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of the shingles under each of 64 hash functions, with the coordinate in the low bits."""
    least = np.array([(shingles * factor).min() for factor in _FACTORS])
    return (least & ~np.uint64(63) | np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_hash, signature) of every document; the signature of an empty set is null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_slices(batches, SLICE_CHARS):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(map(len, sets), pa.int64()),
                 pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_hash binary, signature array<long>")


def prefixes(classes: DataFrame) -> DataFrame:
    """(doc_id, token) for the rarest signature tokens of documents that may have a partner.

    With MATCHES common tokens out of 64, two documents share one of their
    64 - MATCHES + 1 rarest. Tokens that nobody else has come first in that order.
    """
    postings = classes.select("doc_id", F.explode("signature").alias("token"))
    shared = postings.groupBy("token").agg(F.count("*").alias("documents")).where("documents > 1")
    per_document = postings.join(shared, "token").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("documents", "token"))).alias("tokens"))
    rarest = F.slice("tokens", F.lit(1), F.size("tokens") - (MATCHES - 1))
    return (per_document.where(F.size("tokens") >= MATCHES)
                        .select("doc_id", F.explode(rarest.getField("token")).alias("token")))


def blocks(families: DataFrame, classes: DataFrame) -> DataFrame:
    """(doc_id, family, first, second, side): each family's documents dealt to pairs of blocks.

    A document takes part in as many pairs as its family has blocks.
    """
    weighed = families.join(classes.select("doc_id", "n_shingles"), "doc_id")
    count = F.ceil(F.sum(F.col("n_shingles") + BLOCK_DOCUMENT) / BLOCK_SHINGLES).cast("int")
    sizes = weighed.groupBy("component").agg(count.alias("blocks"), F.count("*").alias("documents"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (families.join(sizes.where("documents > 1"), "component").withColumn("own", own)
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select("doc_id", F.col("component").alias("family"), F.least("own", "other").alias("first"),
                            F.greatest("own", "other").alias("second"), "own"))


def link_block(ids: np.ndarray, sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """For each document of a block, the least document it is linked with through others of the block."""
    labels, signs = ids.copy(), np.stack([signature(s) for s in sets])
    matches = np.zeros((len(ids), len(ids)), np.uint8)
    for column in signs.T:
        matches += column[:, None] == column[None, :]
    near = matches >= MATCHES
    np.fill_diagonal(near, False)
    rows = np.flatnonzero(near.any(1))
    if not len(rows):
        return labels
    # Sizes of intersections as a matrix product over the shingles that at least two documents have.
    sizes = np.array([len(sets[i]) for i in rows])
    _, columns, counts = np.unique(np.concatenate([sets[i] for i in rows]), return_inverse=True, return_counts=True)
    places = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[columns]
    owners = np.repeat(np.arange(len(rows)), sizes)[places >= 0]
    places = places[places >= 0]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(places[-1]) + 1 if len(places) else 0, 2048):
        a, b = np.searchsorted(places, [start, start + 2048])
        part = np.zeros((len(rows), 2048), np.float32)
        part[owners[a:b], places[a:b] - start] = 1
        common += part @ part.T
    linked = near[np.ix_(rows, rows)]
    # The products need 64 bits. A strip of rows at a time, they take little memory.
    for start in range(0, len(rows), 128):
        strip = slice(start, start + 128)
        both = common[strip].astype(np.int64)
        linked[strip] &= 100 * both >= similarity * (sizes[strip, None] + sizes[None, :] - both)
    own = ids[rows]
    while True:
        least = np.minimum(own, np.broadcast_to(own, linked.shape).min(1, where=linked, initial=np.iinfo(np.int64).max))
        if (least == own).all():
            break
        own = least
    labels[rows] = own
    return labels


def links(docs: DataFrame, dealt: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(link, doc_id): documents with an equal link are in one component."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_slices(batches, SLICE_CHARS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()),
                 pa.array([s.view(np.int64) for s in shingle_sets(texts)], pa.list_(pa.int64()))],
                names=["doc_id", "shingles"])

    def compare(block: pa.Table) -> pa.Table:
        forget_words()
        ids = block["doc_id"].to_numpy()
        shingles = [row.values.to_numpy().view(np.uint64) for row in block["shingles"]]
        kept = [i for i, s in enumerate(shingles) if len(s)]
        found = link_block(ids[kept], [shingles[i] for i in kept], similarity)
        apart = found != ids[kept]
        link, member = found[apart], ids[kept][apart]
        return pa.table({"link": np.concatenate([link, link]), "doc_id": np.concatenate([link, member])})

    wanted = dealt.select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(
        sets, "doc_id long, shingles array<long>")
    return (dealt.join(texts, "doc_id").groupBy("family", "first", "second")
                 .applyInArrow(compare, "link long, doc_id long").distinct())


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``similarity`` percent (80 or more), and ``component_id`` is the least document
    reachable over links. Null, empty and blank texts have no shingles and are linked
    with nothing. Rows that repeat a document's id and text are each returned; ids are
    expected to name one text. Other columns are ignored, and no rows give none.
    """
    spark = docs.sparkSession
    folder = temporary_folder(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = written(signatures(docs), "signatures")
    classes = (signed.where("n_shingles > 0").groupBy("set_hash")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                          F.first("signature").alias("signature")))
    classes = written(classes, "classes")
    families = group_components(prefixes(classes), "token", "doc_id")
    dealt = written(blocks(families, classes), "blocks")
    components = group_components(links(docs, dealt, similarity), "link", "doc_id")
    of_class = classes.select("set_hash", "doc_id").join(components, "doc_id", "left").select(
        "set_hash", F.coalesce("component", "doc_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_hash").join(of_class, "set_hash", "left")
                  .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
                  .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that are at least 85 percent alike; the first of each group stays."""
    return near_duplicates(read_corpus(spark, tables_dir))
