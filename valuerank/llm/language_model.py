"""Scoring texts with a hidden Markov language model.

Its latent states give kinds of words, and a kind gives its words by how often
they occur in the training corpus. A word's kind is its ending, so rare and new
words also tell something about the state. Word counts cover all training
documents and are looked up by joins, except for the frequent words that a table
of fixed size holds.

The states start from Baum-Welch runs on a small sample. Then all training documents,
written once as two bytes a word, are gone through slice by slice. Each slice's new
expected counts replace its last ones, and the model follows from the counts of all
slices at once. This reaches what runs over all documents reach, in far fewer passes.
Passes go on until the documents get no likelier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.llm.hidden_markov import HiddenMarkov
from valuerank.llm.text import find_words, lower_ascii, text_blocks, word_hashes
from valuerank.session import scratch_path

STATES = 6
#: Kinds of words; the first is the end of a text.
KINDS = 4096
ENDING_BYTES = 3
#: The end of a text, as a word.
END = np.uint64(0)
#: Documents of the sample that gives starting values, and Baum-Welch runs on it.
SAMPLE, SAMPLE_RUNS = 1_000, 12
#: Slices of the training documents; the model is fitted anew after each.
SLICES = 8
#: Passes over all documents end when a token's mean log probability rises by no more than this.
LEAST_RISE = 1e-5
#: Training takes texts in pieces of so many tokens, so that a long one is no slower than many short ones.
PIECE_TOKENS = 256
#: Pieces that advance together.
PIECES = 1024
#: Words with at least this part of all tokens are looked up in memory, so there are no more than its inverse.
FREQUENT = 1 / (1 << 19)
BLOCK_BYTES = 4 << 20
#: Tokens that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 6_000_000


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, kinds, bounds) of a block's texts: lower-case words and an end for each text."""
    data = lower_ascii(data)
    starts, ends, bounds = find_words(data, offsets)
    words = word_hashes(data, starts, ends)
    kinds = 1 + (word_hashes(data, np.maximum(starts, ends - ENDING_BYTES), ends) % np.uint64(KINDS - 1)).astype(np.int64)
    last = bounds[1:]
    return np.insert(words, last, END), np.insert(kinds, last, 0), bounds + np.arange(len(bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        words, kinds = (np.concatenate([h[i] for h in held]) if held else np.zeros(0, np.int64) for i in (0, 1))
        held.clear()
        different, first, counts = np.unique(words, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(different.astype(np.int64)), pa.array(kinds[first].astype(np.int32)),
                                           pa.array(counts.astype(np.int64))], ["word", "kind", "count"])

    for _, data, offsets in text_blocks(batches):
        words, kinds, _ = tokens(data, offsets)
        held.append((words, kinds.astype(np.int16)))
        if sum(len(h[0]) for h in held) > COUNTED_AT_ONCE:
            yield flush()
    yield flush()


def _write_kinds(docs: DataFrame) -> DataFrame:
    """(kinds, slice) for each of ``docs``, stored by slice: its tokens' kinds, two bytes each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            _, kinds, bounds = tokens(data, offsets)
            packed = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
                None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(kinds.astype(np.uint16))])
            yield pa.RecordBatch.from_arrays([packed, rows.column(1)], ["kinds", "slice"])

    path = scratch_path(docs.sparkSession, "word-kinds")
    (docs.select("text", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"))
     .mapInArrow(pack, "kinds binary, slice int").write.partitionBy("slice").parquet(path))
    return docs.sparkSession.read.schema("kinds binary, slice int").parquet(path)


def expected_counts(model: HiddenMarkov, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Expected counts of texts taken in pieces; the first value of a last row is their log probability."""
    pieces = -(-np.diff(bounds) // PIECE_TOKENS)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cuts = np.append(np.repeat(bounds[:-1], pieces) + PIECE_TOKENS * place, bounds[-1])
    total = np.zeros((KINDS + STATES + 2, STATES))
    for first in range(0, len(cuts) - 1, PIECES):
        at = cuts[first:first + PIECES + 1]
        counts, likelihood = model.expect(kinds[at[0]:at[-1]], at - at[0])
        total[:-1] += counts
        total[-1, 0] += likelihood
    return total


def _gather(stored: DataFrame, model: HiddenMarkov) -> np.ndarray:
    """The expected counts of all ``stored`` texts: tasks sum their own, and their sums are added up."""
    columns = [f"s{k}" for k in range(STATES)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((KINDS + STATES + 2, STATES))
        for _, data, offsets in text_blocks(batches, "kinds", BLOCK_BYTES):
            total += expected_counts(model, data.view(np.uint16).astype(np.int64), offsets // 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, total.T.copy())], ["row", *columns])

    sums = (stored.select("kinds").mapInArrow(expect, "row int, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas().sort_values("row"))
    return sums[columns].to_numpy() if len(sums) else np.zeros((KINDS + STATES + 2, STATES))


def train_states(docs: DataFrame) -> HiddenMarkov:
    """Latent states of ``docs``: a bounded sample gives starting values, all of them the result."""
    sample = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).toArrow().sort_by("doc_id")
    model = HiddenMarkov.guess(KINDS, STATES)
    blocks = [tokens(data, offsets)[1:] for _, data, offsets in text_blocks(sample.to_batches(), max_bytes=BLOCK_BYTES)]
    if not blocks:
        return model
    for _ in range(SAMPLE_RUNS):
        model = HiddenMarkov.from_counts(sum(expected_counts(model, *b) for b in blocks)[:-1])
    stored = _write_kinds(docs)
    held = np.zeros((SLICES, KINDS + STATES + 2, STATES))
    before, rise = -np.inf, np.inf
    while rise > LEAST_RISE:
        for part in range(SLICES):
            held[part] = _gather(stored.where(F.col("slice") == part), model)
            model = HiddenMarkov.from_counts(held[:, :-1].sum(axis=0))
        likelihood = held[:, -1, 0].sum() / held[:, :KINDS].sum()
        before, rise = likelihood, likelihood - before
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``docs`` has a unique ``doc_id`` and a ``text``; ``training`` says which rows
    the model learns from. A text's tokens are its words, in lower case, and one
    end; null and empty texts have just the end. ``base_score`` is the base-10
    log probability under word frequencies alone, ``score`` under the model. In
    both, half a count goes to every known word and to a word not seen before.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", training.alias("training"))
    learnt_from = docs.where("training").select("doc_id", "text")
    path = scratch_path(spark, "word-counts")
    (learnt_from.select("text").mapInArrow(_count_words, "word long, kind int, count long")
     .groupBy("word").agg(F.first("kind").alias("kind"), F.sum("count").alias("count")).write.parquet(path))
    counts = spark.read.parquet(path)

    by_kind = counts.groupBy("kind").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    n_train, n_words = int(by_kind.tokens.sum()), len(by_kind) and int(by_kind.words.sum())
    weight = np.full(KINDS, 0.5)
    weight[by_kind.kind.to_numpy(int)] += (by_kind.tokens + 0.5 * by_kind.words).to_numpy(float)
    frequent = counts.where(F.col("count") >= max(1.0, FREQUENT * n_train)).select("word", "count").toPandas().sort_values("word")
    known, known_log = frequent.word.to_numpy(np.int64), np.log10(frequent["count"].to_numpy(float) + 0.5)
    model, kind_log = train_states(learnt_from), np.log10(weight)

    def look_up(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(known):
            return np.zeros(len(words), bool), np.zeros(len(words))
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        found = known[at] == words
        return found, np.where(found, known_log[at], 0.0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, max_bytes=BLOCK_BYTES):
            words, kinds, bounds = tokens(data, offsets)
            found, logs = look_up(words.astype(np.int64))
            total = lambda values: np.add.reduceat(values, bounds[:-1])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(bounds)), pa.array(total(found.astype(np.int64))), pa.array(total(logs)),
                 pa.array(model.log_likelihood(kinds, bounds) - total(kind_log[kinds]))],
                ["doc_id", "n_tokens", "n_frequent", "frequent_log", "kinds_log"])

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words, _, bounds = tokens(data, offsets)
            words = words.astype(np.int64)
            rare = np.flatnonzero(~look_up(words)[0])
            text = np.searchsorted(bounds, rare, "right") - 1
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(text)), pa.array(words[rare])], ["doc_id", "word"])

    texts = docs.select("doc_id", "text")
    rare = (texts.mapInArrow(list_rare, "doc_id long, word long").join(counts.select("word", "count"), "word", "left")
            .groupBy("doc_id").agg(F.count("count").alias("n_rare"),
                                   F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_log")))
    scored = texts.mapInArrow(weigh, "doc_id long, n_tokens long, n_frequent long, frequent_log double, kinds_log double")
    word_log = F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (word_log - F.col("n_tokens") * float(np.log10(n_train + 0.5 * (n_words + 1)))).alias("base_score"),
        (word_log + F.col("kinds_log")).alias("score"))


def held_out() -> Column:
    """Whether a document is kept from training: a fifth, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all ``documents``, learnt from four fifths of them."""
    scores = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
