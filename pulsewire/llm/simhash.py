"""Link near duplicates whose SimHash fingerprints differ in few bits.

A document's fingerprint has 64 bits. Each is the majority of that bit over the hashes
of all its three-word shingles, so texts that share most shingles differ in few bits.
Fingerprints at most RADIUS bits apart are found with BK-trees: a node's children hang
at their distance from it, and by the triangle inequality a search follows only the
edges within RADIUS of its own distance to the node. The steps are:

1. Documents with equal fingerprints are one class, searched once.
2. Of RADIUS + 1 bands of a fingerprint, two linked ones agree in one band at least.
   So there is a tree for each value of a band.
3. Trees are dealt to shards of a bounded size, each searched by one task. A shard with
   a common value is split, and every two of its parts meet in a task.
4. A task returns groupings, not pairs; these give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.llm.workers import read_corpus, text_slices
from pulsewire.operators.components import group_components
from pulsewire.session import temporary_folder

SHINGLE_WORDS = 3
RADIUS = 3
BITS = 64
SEED = 42
#: Fingerprints in a shard, on average; at most twice as many are in a part of one.
SHARD = 20_000
#: Characters of a text that are hashed at a time.
CHUNK = 1_000_000
#: Pairs of a fingerprint and a node that a search looks at in one step.
STEP = 2_000_000
CHILDREN = BITS + 1


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """XXH64 of each run of three words, joined by spaces."""
    text = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - SHINGLE_WORDS + 1].tolist()
    stops = (ends[SHINGLE_WORDS - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(text[a:b], SEED) for a, b in zip(starts, stops)], "<u8")


def fingerprint(text: str) -> int:
    """The majority of each bit over the hashes of a text's shingles, repeats included.

    A-Z count as a-z, and words are separated by ASCII white space. With fewer than three
    words, all of them are one shingle; without words, the fingerprint is zero.
    """
    votes, total, held = np.zeros(BITS, np.int64), 0, b""
    for start in range(0, len(text), CHUNK):
        held += text[start:start + CHUNK].encode("utf-8", "surrogatepass").lower()
        words = held.split()
        last = start + CHUNK >= len(text)
        # A word that goes on in the next chunk waits for its end.
        open_word = [] if last or held[-1:].isspace() else [words.pop()]
        if len(words) >= SHINGLE_WORDS:
            hashes = shingle_hashes(words)
        elif last and words and not total:
            hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], "<u8")
        else:
            hashes = np.array([], "<u8")
        for some in np.array_split(hashes, len(hashes) // 50_000 + 1):
            votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
        held = b" ".join(words[1 - SHINGLE_WORDS:] + open_word) + b" " * (not open_word)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``; the fingerprint's bits are those of a long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_slices(batches):
            found = np.array([fingerprint(text) for text in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(found)], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


class Trees:
    """BK-trees over distinct fingerprints, one for each value of ``band``.

    All are built together, level by level. A child hangs in a slot named by its parent
    and its distance from it; the slots are kept sorted.
    """

    def __init__(self, prints: np.ndarray, band: np.ndarray):
        self.prints = prints
        self.values, slot = np.unique(band, return_inverse=True)
        waiting, slots, nodes = np.arange(len(prints)), [], []
        while len(waiting):
            taken, first, place = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(taken)
            nodes.append(waiting[first])
            parents = waiting[first][place]
            rest = parents != waiting
            waiting, parents = waiting[rest], parents[rest]
            slot = self.slot(parents, np.bitwise_count(prints[waiting] ^ prints[parents]))
        order = np.argsort(np.concatenate(slots)) if slots else []
        self.slots = np.concatenate(slots)[order] if slots else np.array([], np.int64)
        self.nodes = np.concatenate(nodes)[order] if slots else np.array([], np.int64)

    def slot(self, parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return len(self.values) + parent * CHILDREN + distance

    def search(self, prints: np.ndarray, band: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Arrays of (index into ``prints``, node): all that are at most RADIUS bits apart."""
        roots = np.searchsorted(self.values, band)
        found = np.flatnonzero(self.values[np.minimum(roots, len(self.values) - 1)] == band)
        # The slots of the roots come first.
        open_steps = [(found, self.nodes[roots[found]])]
        while open_steps:
            asked, nodes = open_steps.pop()
            if len(asked) > STEP:
                half = len(asked) // 2
                open_steps += [(asked[:half], nodes[:half]), (asked[half:], nodes[half:])]
                continue
            distance = np.bitwise_count(prints[asked] ^ self.prints[nodes]).astype(np.int64)
            near = distance <= RADIUS
            yield asked[near], nodes[near]
            lowest = np.searchsorted(self.slots, self.slot(nodes, np.maximum(distance - RADIUS, 0)))
            beyond = np.searchsorted(self.slots, self.slot(nodes, np.minimum(distance + RADIUS, BITS)), "right")
            edges = beyond - lowest
            if edges.any():
                steps = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
                open_steps.append((np.repeat(asked, edges), self.nodes[np.repeat(lowest, edges) + steps]))


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking a[i] with b[i]: each item has the least item of its group."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def shards(classes: DataFrame) -> DataFrame:
    """(shard, first, second, part, doc_id, fingerprint, value): classes dealt to the tasks that search them."""
    width = BITS // (RADIUS + 1)
    count = max(1, -(-classes.count() // SHARD))
    entries = (classes.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(RADIUS))))
                      .withColumn("value", F.expr(f"shiftrightunsigned(fingerprint, {width} * band) & {2 ** width - 1}"))
                      .withColumn("shard", F.col("band") * count + F.pmod(F.xxhash64("value"), F.lit(count))))
    parts = entries.groupBy("shard").agg(F.ceil(F.count("*") / (2 * SHARD)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    return (entries.join(parts, "shard").withColumn("part", part)
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                   .select("shard", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                           "part", "doc_id", "fingerprint", "value"))


def link_shard(rows: pa.Table) -> pa.Table:
    """(link, doc_id): classes of one task with an equal link are in one component."""
    ids, prints, value, part = (rows[c].to_numpy() for c in ("doc_id", "fingerprint", "value", "part"))
    prints, labels = prints.view(np.uint64), np.arange(len(ids))
    trees, asked = np.flatnonzero(part == rows["first"][0].as_py()), np.flatnonzero(part == rows["second"][0].as_py())
    if len(trees):
        for a, b in Trees(prints[trees], value[trees]).search(prints[asked], value[asked]):
            labels = unite(labels, asked[a], trees[b])
    member = np.flatnonzero(labels != np.arange(len(ids)))
    link = ids[labels[member]]
    return pa.table({"link": np.concatenate([link, link]), "doc_id": np.concatenate([link, ids[member]])})


def simhash_components(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the least doc_id reachable
    over links between fingerprints at most RADIUS bits apart. Null, empty and blank texts
    have fingerprint zero and are linked like others. Repeated rows are each returned, other
    columns are ignored, and no rows give none.
    """
    spark = docs.sparkSession
    folder = temporary_folder(spark, "simhash")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = written(fingerprints(docs), "fingerprints")
    classes = written(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "classes")
    links = shards(classes).groupBy("shard", "first", "second").applyInArrow(link_shard, "link long, doc_id long")
    components = group_components(links, "link", "doc_id")
    of_class = classes.join(components, "doc_id", "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return signed.join(of_class, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints differ in three bits or fewer."""
    return simhash_components(read_corpus(spark, tables_dir))
