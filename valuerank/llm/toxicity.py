"""Toxic documents by their insulting words.

Which words make labelled documents toxic is not given, so training first looks
for the few beginnings of words that explain most toxic documents and hardly
occur in clean ones. A support vector machine over a gapped subsequence kernel
learns to tell words that begin so, and whatever is spelled much like them, from
the words of clean documents. A document's score is a logistic function of how
many of its words are decided against, measured by what a clean text of its
length would have.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.llm.string_kernel import Machine, kernel, train
from valuerank.llm.superminhash import signatures
from valuerank.llm.text import find_words, lower_ascii, text_blocks

#: Labelled documents that training reads, at most, of each class.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2_500, 5_000
#: Beginnings that explain toxic documents, words with them to learn from, and clean words, at most.
MARKERS, TOXIC_WORDS, CLEAN_WORDS = 300, 3_000, 12_000
#: Landmark words of each class, at most.
LANDMARKS = 100
#: Toxic documents with a marker, at least, and their least part of all: so many more than eight times what clean ones suggest.
FEWEST, FEWEST_PART = 5, 0.01
#: Texts with so large a part of their words in common are copies.
COPY = 0.5
#: A decision that counts fully; low, as insults with inserted characters hardly pass 0.
SURE = 0.25
THRESHOLD = 0.3
SEPARATORS = np.frombuffer(b" \t\n\v\f\r", np.uint8)


@dataclass
class Model:
    machine: Machine
    usual: float
    """Decisions against a word, per word of a clean text."""
    weights: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The score of every text of a block."""
        return _logistic(_evidence(*_against(self.machine, data, offsets), self.usual) @ self.weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _against(machine: Machine, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each text's positive word decisions, each 1 from ``SURE`` on, and its number of words."""
    data = np.insert(lower_ascii(data), offsets, 0x20)
    data[np.isin(data, SEPARATORS)] = 0x20
    starts, ends, bounds = find_words(data, offsets + np.arange(len(offsets)))
    totals = np.concatenate(([0.0], np.cumsum(np.clip(machine.decide(data, starts, ends) / SURE, 0, 1))))
    return totals[bounds[1:]] - totals[bounds[:-1]], np.diff(bounds)


def _evidence(against: np.ndarray, sizes: np.ndarray, usual: float) -> np.ndarray:
    """Two columns for each text: its surplus of decisions against words, and a constant."""
    return np.column_stack((np.log((against + 0.5) / (usual * sizes + 0.5)), np.ones(len(sizes))))


def _common_beginnings(texts: list[set[bytes]], fewest: float) -> dict[bytes, int]:
    """In how many texts each beginning of at least four bytes occurs, if in ``fewest`` or more.

    A word ended by a space counts as a beginning too. A longer beginning is
    only counted where the one before it is common, which bounds the memory.
    """
    found: dict[bytes, int] = {}
    for size in range(4, 13):
        uses = Counter(begin for words in texts for begin in {
            (w + b" ")[:size] for w in words if len(w) > 3 and len(w) + 1 >= size and (size == 4 or w[:size - 1] in found)})
        found |= {begin: n for begin, n in uses.items() if n >= fewest}
    return found


def _different(texts: list[set[bytes]]) -> list[set[bytes]]:
    """One of each group of near copies, whose words would otherwise all seem to mark their class."""
    texts = [words for words in texts if words]
    if not texts:
        return []
    elements = np.array([xxhash.xxh3_64_intdigest(w) for words in texts for w in words], np.uint64)
    marks = signatures(elements, np.concatenate(([0], np.cumsum([len(words) for words in texts]))))
    kept: list[int] = []
    for i in range(len(texts)):
        if not kept or (marks[kept] == marks[i]).mean(axis=1).max() < COPY:
            kept.append(i)
    return [texts[i] for i in kept]


def _find_markers(toxic: list[set[bytes]], clean: list[set[bytes]]) -> list[bytes]:
    """Beginnings that occur in several toxic texts and hardly in clean ones, best first."""
    fewest = max(FEWEST, FEWEST_PART * len(toxic))
    texts = _common_beginnings(toxic, fewest)
    uses = Counter(begin for words in clean for begin in texts.keys() & {
        (w + b" ")[:k] for w in words if w[:4] in texts for k in range(4, min(len(w), 11) + 2)})
    surplus = {begin: n - 8 * len(toxic) / max(1, len(clean)) * uses[begin] for begin, n in texts.items()}
    markers: list[bytes] = []
    for begin in sorted(surplus, key=lambda w: (-surplus[w], -len(w), w)):
        if surplus[begin] < fewest or len(markers) == MARKERS:
            break
        if not any(begin.startswith(m) or m.startswith(begin) for m in markers):
            markers.append(begin)
    return markers


def learn(texts: list[str | None], toxic: list[int]) -> Model:
    """Train on labelled texts; 1 marks a toxic one.

    Without a word that tells the classes apart, every text gets the share of
    toxic texts as its score.
    """
    once: dict[bytes, bytes] = {}  # one object for each word, however many texts have it
    words = [{once.setdefault(w, w) for w in lower_ascii(np.frombuffer((t or "").encode(), np.uint8)).tobytes().split()} for t in texts]
    bad = _different([w for w, y in zip(words, toxic) if y])
    good = [w for w, y in zip(words, toxic) if not y]
    markers = tuple(_find_markers(bad, good))
    used = set().union(*good)
    insults = Counter(w for ws in bad for w in ws if w not in used and (w + b" ").startswith(markers))
    insults = sorted(insults, key=lambda w: (-insults[w], w))[:TOXIC_WORDS]
    clean = sorted(w for w in used if len(w) > 3)
    share = min(max((sum(toxic) + 0.5) / (len(toxic) + 1), 0.001), 0.999)
    if not insults or not clean:
        return Model(Machine(np.zeros(0, np.uint32), np.zeros(0), 0.0), 0.0, np.array([0.0, np.log(share / (1 - share))]))

    # Clean words for the machine: those most like the insults, and a spread of the others.
    near = np.concatenate([kernel(clean[i:i + 20_000], insults[:60]).max(axis=1) for i in range(0, len(clean), 20_000)])
    hard = [clean[i] for i in np.argsort(-near, kind="stable")[:CLEAN_WORDS // 2]]
    spread = clean[::max(1, 2 * len(clean) // CLEAN_WORDS)]
    machine = train(insults, hard + spread, insults[:LANDMARKS] + hard[:min(len(insults), LANDMARKS)])

    blocks = text_blocks(iter([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})]))
    against, sizes = map(np.concatenate, zip(*[_against(machine, data, offsets) for _, data, offsets in blocks]))
    wanted = np.array(toxic, float)
    usual = float(against[wanted == 0].sum() / max(1, sizes[wanted == 0].sum()))
    rows, start = _evidence(against, sizes, usual), np.array([1.0, 0.0])
    weights = start
    for _ in range(50):  # logistic regression by damped Newton steps
        guess = _logistic(rows @ weights)
        slope = rows.T @ (guess - wanted) + 0.1 * (weights - start)
        weights = weights - 0.5 * np.linalg.solve((rows * (guess * (1 - guess))[:, None]).T @ rows + 0.1 * np.eye(2), slope)
    return Model(machine, usual, weights)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from labelled documents: ``labels`` has ``doc_id`` and ``toxic``, 0 or 1.

    At most ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE`` documents of the two classes
    are read, chosen by a hash of their ids. Null labels are ignored.
    """
    chosen = [labels.where(F.col("toxic") == toxic).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for toxic, size in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("doc_id", "text", "toxic").toArrow().sort_by("doc_id"))
    return learn(rows.column("text").to_pylist(), rows.column("toxic").to_pylist())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; a null text counts as empty."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.score(data, offsets))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")


def keep_clean(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that score below ``THRESHOLD``, with all their columns; texts stay in their task.

    All rows stay if the model has learnt nothing that tells toxic texts from clean ones.
    """
    if not len(model.machine.codes):
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            yield rows.filter(pa.array(model.score(data, offsets) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """Whether a document is kept from training: a quarter, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return score(docs, fit(docs, labels.where(~held_out()))).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
