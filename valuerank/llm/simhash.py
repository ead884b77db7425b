"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority among the hashes of a text's word
shingles, so similar texts differ in few bits. Fingerprints link when at most
three bits differ, and a document's group is everything it can reach by links.

1. Equal fingerprints form one node, however many documents have them.
2. Three differing bits leave one half of the fingerprint with at most one of
   them. Each node is therefore listed in a table under each half and under the
   half with one set bit cleared: of two halves that differ in one bit, one is
   the other with that bit cleared. Nodes that may link so share a bucket.
3. A bucket with many nodes is cut again in the same way by the quarters of its
   other half. What shares such a bucket differs in little more than 16 bits.
4. In a bucket, whole fingerprints are compared, and links that join its nodes to
   groups are kept. No bucket emits all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.llm.components import components
from valuerank.llm.near_duplicates import groups_of
from valuerank.llm.text import find_words, lower_ascii, text_blocks
from valuerank.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
#: Bits in which linked fingerprints may differ; the tables below are made for this number.
MOST_BITS = 3
HASH_SEED = 42
#: Nodes of a bucket above which it is cut by the other half too.
BUCKET_NODES = 2048
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' words joined by spaces, start and end of each shingle there, and each text's range of shingles."""
    starts, ends, bounds = find_words(data, offsets)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    after = np.cumsum(ends - starts + 1)
    joined = np.full(after[-1] if len(after) else 0, ord(" "), np.uint8)
    letters = np.ones(len(joined), bool)
    letters[after - 1] = False
    joined[letters] = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]

    words = np.diff(bounds)
    counts = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    ranges = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(ranges[-1]) - ranges[text] + bounds[text]
    last = np.minimum(first + size, bounds[text + 1]) - 1
    return joined.tobytes(), (after - (ends - starts + 1))[first], after[last] - 1, ranges


def fingerprints(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text ``data[offsets[i]:offsets[i + 1]]``; zero for one without words."""
    text, starts, ends, ranges = _shingles(lower_ascii(data), offsets, size)
    votes = np.zeros((len(offsets) - 1, 64), np.int64)
    for at in range(0, len(starts), COUNTED):
        spans = zip(starts[at:at + COUNTED].tolist(), ends[at:at + COUNTED].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], HASH_SEED) for a, b in spans], ">u8")
        counts = np.zeros((len(hashes) + 1, 64), np.int32)
        np.cumsum(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), axis=0, out=counts[1:])
        inner = np.clip(ranges - at, 0, len(hashes))
        votes += counts[inner[1:]] - counts[inner[:-1]]
    return np.packbits(2 * votes > np.diff(ranges)[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            marks = fingerprints(data, offsets, size).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(marks)], ["doc_id", "mark"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, mark long")


def _near_keys(part: Column, bits: int) -> Column:
    """``part`` and each value that clears one of its set bits: two parts with at most one bit between them share one."""
    flags = F.array(*[F.lit(1 << i) for i in range(bits)])
    return F.concat(F.array(part), F.transform(F.filter(flags, lambda f: part.bitwiseAND(f) != 0), lambda f: part.bitwiseXOR(f)))


def _listed(key: Column, part: Column, bits: int) -> Column:
    """Keys that extend ``key`` by the near keys of the upper and the lower half of ``part``."""
    half = bits // 2

    def table(no: int, value: Column) -> Column:
        return F.transform(_near_keys(value, half), lambda near: F.shiftleft(key * 2 + no, half).bitwiseOR(near))

    return F.concat(table(0, F.shiftrightunsigned(part, half)), table(1, part.bitwiseAND(F.lit((1 << half) - 1))))


def link_bucket(marks: np.ndarray) -> list[tuple[int, int]]:
    """Links of at most ``MOST_BITS`` differing bits that join all of ``marks`` that such links can join."""
    links, rest, reached = [], np.arange(len(marks)), []
    while len(rest):
        if reached:
            node = reached.pop()
        else:
            node, rest = int(rest[0]), rest[1:]
        near = np.bitwise_count(marks[rest] ^ marks[node]) <= MOST_BITS
        found = rest[near].tolist()
        links += [(node, other) for other in found]
        reached += found
        rest = rest[~near]
    return links


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in groups_of(batches, 1):
        # A node can reach a bucket by several of its keys.
        nodes, first = np.unique(rows.column("node").to_numpy(), return_index=True)
        links = link_bucket(rows.column("mark").to_numpy()[first].view(np.uint64))
        if links:
            pairs = nodes[np.array(links)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def fingerprint_links(nodes: DataFrame, bucket_nodes: int = BUCKET_NODES) -> DataFrame:
    """Links (a, b) that join the rows (node, mark) of ``nodes`` to the groups that near fingerprints form."""
    upper, lower = F.shiftrightunsigned("mark", 32), F.col("mark").bitwiseAND(F.lit((1 << 32) - 1))
    rows = nodes.select("node", "mark", F.explode(_listed(F.lit(0).cast("long"), F.col("mark"), 64)).alias("key"))
    shared = rows.groupBy("key").count().where("count > 1")
    other = F.when(F.shiftrightunsigned("key", 32) == 0, lower).otherwise(upper)
    keys = F.when(F.col("count") <= bucket_nodes, F.array("key")).otherwise(_listed(F.col("key") + (1 << 33), other, 32))
    return (rows.join(shared, "key").select(F.explode(keys).alias("key"), "node", "mark")
            .repartition("key").sortWithinPartitions("key").mapInArrow(_link, "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bucket_nodes: int = BUCKET_NODES) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``docs`` has a ``doc_id`` and a ``text``; other columns are ignored. Words are
    runs of characters other than ASCII white space, with A-Z in lower case. A
    text of fewer words than a shingle has one shingle, its whole sequence. A
    null, empty or blank text has the fingerprint zero and links like any other.
    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` of the document's group. A row without a ``doc_id`` gets the group
    of its fingerprint, which is null where no other row has that fingerprint.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = _fingerprints(docs, shingle_words).checkpoint()
    nodes = marks.groupBy("mark").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    groups = components(fingerprint_links(nodes, bucket_nodes))
    placed = nodes.join(groups, "node", "left").select("mark", F.coalesce("component", "node").alias("component_id"))
    return marks.join(placed, "mark", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` whose fingerprints of three-word shingles differ in at most three bits."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
