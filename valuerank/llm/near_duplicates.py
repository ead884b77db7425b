"""Near-duplicate documents: SuperMinHash, banding, verification, grouping.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold. Their groups are the connected components of all
links.

1. One pass over the texts gives each document's set size, a digest of its set,
   the bands of its SuperMinHash signature and an odd sketch, which bounds from
   below how many shingles two sets do not share. Documents with equal sets form one class and go
   on as a single node, so a text copied a million times costs one node.
2. Nodes that agree on a whole band of their signatures share a bucket. The
   first round pairs each node with the smallest node of its buckets, which joins
   most groups of copies.
3. Then the nodes outside a bucket's largest group look for nodes of other groups
   that their sketches do not rule out: first each for the few nearest, then for
   all. A sketch never rules out a true link, and it rules out nearly every other
   pair where it is compared, so pairs below the threshold do not leave their
   task. A large bucket is dealt into blocks of bounded size, and those who
   search visit all of them.
4. After each round, pairs are verified on their full shingle sets, and verified
   links join groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.llm.components import components
from valuerank.llm.superminhash import band_keys, signatures
from valuerank.llm.text import find_words, lower_ascii, range_hashes, text_blocks, window_hashes, word_hashes
from valuerank.session import ensure_checkpoint_dir

#: Members of a bucket that share a task's block.
BLOCK_ROWS = 1024
#: Partners proposed for a node in a block by the first search.
PARTNERS = 4
#: Most bits of an odd sketch. Longer sets keep this length, which bounds memory and loses no pair.
SKETCH_BITS = 1 << 17


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes: runs of ``size`` words in lower case.

    A text of fewer words has one shingle, its whole sequence of words; a
    text without words has none.
    """
    starts, ends, bounds = find_words(data, offsets)
    words = word_hashes(lower_ascii(data), starts, ends)
    windows, ranges = window_hashes(words, bounds, size)
    few = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(ranges) == 0))
    whole = dict(zip(few.tolist(), range_hashes(words, bounds[few], bounds[few + 1])))
    return [np.array([whole[i]]) if i in whole else np.unique(windows[ranges[i]:ranges[i + 1]])
            for i in range(len(offsets) - 1)]


def odd_sketch(elements: np.ndarray) -> bytes:
    """A bit for each residue of the hashes: whether an odd number of them has it.

    Every element that only one of two sets holds flips one bit, so two sketches of
    one length never differ in more bits than their sets differ in elements. There
    are two to four bits for an element, in a power of two. Half the length is the
    exclusive or of both halves.
    """
    bits = min(SKETCH_BITS, max(64, 1 << (2 * len(elements) - 1).bit_length()))
    counts = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            sets = shingle_sets(data, offsets, size)
            bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            digests = [(int(s.sum(dtype=np.uint64)) << 64 | int((s * s).sum(dtype=np.uint64))).to_bytes(16) for s in sets]
            bands = band_keys(signatures(np.concatenate(sets), bounds)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(np.diff(bounds)), pa.array(digests, pa.binary()),
                pa.array([odd_sketch(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1], bands.ravel()),
            ], ["doc_id", "n_shingles", "digest", "sketch", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, sketch binary, bands array<long>")


def groups_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that are equal in the first ``keys`` columns, across batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        new = np.zeros(table.num_rows, bool)
        for k in range(keys):
            column = table.column(k).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        cuts = [0, *np.flatnonzero(new).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
        held = table.slice(cuts[-1]).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _near_hosts(rows: pa.Table, seekers: np.ndarray, group: np.ndarray,
                percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each seeking row, the hosts of other groups that may be similar enough, and their sketches' distances.

    Similar sets have sizes, and so sketches, of the same length or one double the
    other. Each length is compared once, with longer sketches folded to it.
    """
    sizes, home = rows.column("n_shingles").to_numpy(), rows.column("at_home").to_numpy()
    sketches = rows.column("sketch").to_pylist()
    lengths = np.array([len(s) for s in sketches])
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        table = np.zeros((len(at), length // 8), np.uint64)
        for half in (0, 1):
            has = lengths[at] > half * length
            part = b"".join(sketches[i][half * length:(half + 1) * length] for i in at[has].tolist())
            table[has] ^= np.frombuffer(part, np.uint64).reshape(-1, length // 8)
        hosts = home[at]
        places, marks = at[hosts], table[hosts]
        for k in np.flatnonzero(seekers[at]).tolist():
            i = at[k]
            other = (group[places] != group[i]) & ((lengths[i] == length) | (lengths[places] == length))
            other &= 100 * np.minimum(sizes[places], sizes[i]) >= percent * np.maximum(sizes[places], sizes[i])
            found = np.flatnonzero(other)
            apart = np.bitwise_count(marks[found] ^ table[k]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[places[found]] + sizes[i])
            if near.any():
                yield i, places[found[near]], apart[near]


def _proposer(percent: int, partners: int | None):
    """Pairs of nodes that may be similar enough; the nearest ``partners`` of a node, or all."""
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: set[tuple[int, int]] = set()

        def flush() -> pa.RecordBatch:
            out = list(pairs)
            pairs.clear()
            return pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in out], pa.int64()),
                                               "b": pa.array([p[1] for p in out], pa.int64())})

        for rows in groups_of(batches, 2):
            node, group = rows.column("node").to_numpy(), rows.column("component").to_numpy()
            kinds, members = np.unique(group, return_counts=True)
            if len(kinds) == 1:
                continue
            # Whoever is in the bucket's largest group is met by the others' searches.
            largest = rows.column("largest")[0].as_py()
            seekers = group != (kinds[members.argmax()] if largest is None else largest)
            for i, found, apart in _near_hosts(rows, seekers, group, percent):
                if partners and len(found) > partners:
                    found = found[np.argpartition(apart, partners)[:partners]]
                pairs.update((min(int(node[i]), other), max(int(node[i]), other)) for other in node[found].tolist())
                if len(pairs) > 100_000:
                    yield flush()
        yield flush()

    return propose


def _candidates(members: DataFrame, groups: DataFrame, percent: int, partners: int | None) -> DataFrame:
    """Pairs (a, b) of one bucket and different groups, for every node outside the bucket's largest group."""
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (placed.where(F.col("size") > BLOCK_ROWS).groupBy("band", "component").count()
               .groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    home = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (placed.join(largest, "band", "left")
             .select("band", F.explode(F.when(F.col("component") != F.col("largest"), F.sequence(F.lit(0), blocks - 1))
                                       .otherwise(F.array(home))).alias("block"),
                     "node", "component", "n_shingles", "sketch", "largest", home.alias("home"))
             .withColumn("at_home", F.col("block") == F.col("home")).drop("home"))
    return (dealt.repartition("band", "block").sortWithinPartitions("band", "block")
            .mapInArrow(_proposer(percent, partners), "a long, b long").distinct())


def _shingles(docs: DataFrame, size: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            packed = [s.tobytes() for s in shingle_sets(data, offsets, size)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(packed, pa.binary())], ["node", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(build, "node long, shingles binary")


def _verifier(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (left, right))
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return verify


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``docs`` has a unique ``doc_id`` and a ``text``; other columns are ignored.
    Documents are linked when ``100 * common >= percent * all`` shingles.
    ``component_id`` is the smallest ``doc_id`` of a document's group and
    ``kept`` is true for that one document. A null, empty or blank text has no
    shingles, is linked with nothing and kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = _sketches(docs, shingle_words).checkpoint()
    classes = (sketches.where("n_shingles > 0").groupBy("digest")
               .agg(F.min("doc_id").alias("node"),
                    F.min_by(F.struct("n_shingles", "sketch", "bands"), "doc_id").alias("of_node"))
               .select("digest", "node", "of_node.*").checkpoint())

    rows = classes.select("node", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
    members = rows.join(shared, "band").join(classes.select("node", "n_shingles", "sketch"), "node").checkpoint()
    shingles = _shingles(docs.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"),
                         shingle_words).checkpoint()

    def verified(pairs: DataFrame) -> DataFrame:
        left, right = (shingles.select(F.col("node").alias(k), F.col("shingles").alias(f"of_{k}")) for k in "ab")
        return (pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")
                .mapInArrow(_verifier(percent), "a long, b long").checkpoint())

    links = verified(members.where("first < node").groupBy(F.col("node").alias("b")).agg(F.min("first").alias("a")).select("a", "b"))
    groups = components(links).checkpoint()
    for partners in (PARTNERS, None):
        links = links.unionByName(verified(_candidates(members, groups, percent, partners)))
        groups = components(links).checkpoint()

    placed = classes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "digest").join(placed, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by two-word shingles at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
