"""Passages that repeat across documents, removed word by word.

A window is a run of 50 words. A window that also starts in a document with a
smaller id is a repeat, and its words go. Every window has a minimiser, the
smallest hash among the runs of ten words in it. Equal windows have equal
minimisers, and neighbouring windows mostly share theirs.

1. Each text is cut into runs of windows with one minimiser, and only
   minimisers that occur in two documents are kept. They need no text.
2. The windows of such a run travel together, as one string of their words, to
   the bucket of their minimiser.
3. A bucket is read in order of document ids. Sorting its windows puts equal
   ones together, and all but those of the first document are repeats.
4. The covered words are left out of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.llm.text import find_words, range_hashes, text_blocks, window_hashes, word_hashes

WINDOW = 50
SEED_WORDS = 10


def window_runs(words: np.ndarray, bounds: np.ndarray, size: int, seed: int) -> tuple[np.ndarray, ...]:
    """(text, first, count, minimiser) of each run of windows that share a minimiser.

    ``words`` are hashes of a block's words and text ``i`` has
    ``words[bounds[i]:bounds[i + 1]]``. ``first`` counts from the text's start.
    """
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    total = int(counts.sum())
    if not total:
        return (np.zeros(0, np.int64),) * 4
    before = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(total) - before[text]

    places = np.arange(len(words) - seed + 1)
    lowest, span, width = range_hashes(words, places, places + seed), 1, size - seed + 1
    while 2 * span <= width:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    at = bounds[text] + first
    lowest = np.minimum(lowest[at], lowest[at + width - span])

    new = np.ones(total, bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    return text[begin], first[begin], np.diff(np.append(begin, total)), lowest[begin].astype(np.int64)


def _runs(docs: DataFrame, size: int, seed: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            starts, ends, bounds = find_words(data, offsets)
            text, first, count, lowest = window_runs(word_hashes(data, starts, ends), bounds, size, seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lowest), rows.column(0).take(pa.array(text)), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                ["minimiser", "doc_id", "first", "count"])

    return docs.select("doc_id", "text").mapInArrow(cut, "minimiser long, doc_id long, first int, count int")


def _packer(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            raw, out = data.tobytes(), ([], [], [], [])
            cuts = offsets.tolist()
            for doc, runs, a, b in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist(), cuts, cuts[1:]):
                words = raw[a:b].split()
                for run in runs:
                    out[0].append(run["minimiser"])
                    out[1].append(doc)
                    out[2].append(run["first"])
                    out[3].append(b" ".join(words[run["first"]:run["first"] + run["count"] + size - 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int32()), pa.array(out[3], pa.binary())],
                ["minimiser", "doc_id", "first", "words"])

    return pack


def _finder(size: int):
    """Rows come sorted by minimiser, then document; of a minimiser's windows, the first of each content is held."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, held_docs = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for rows, data, offsets in text_blocks(batches, "words"):
            starts, ends, bounds = find_words(data, offsets)
            windows, ranges = window_hashes(word_hashes(data, starts, ends), bounds, size)
            row = np.repeat(np.arange(rows.num_rows), np.diff(ranges))
            minimisers, ids = rows.column(0).to_numpy(), rows.column(1).to_numpy()
            if minimisers[0] != last:
                held, held_docs = held[:0], held_docs[:0]
            contents, docs = np.concatenate((held, windows)), np.concatenate((held_docs, ids[row]))
            _, first, inverse = np.unique(contents, return_index=True, return_inverse=True)
            repeats = (docs[first][inverse] < docs)[len(held):]
            last = minimisers[-1]
            stay = first[(first < len(held)) | (minimisers[row[np.maximum(first - len(held), 0)]] == last)]
            if minimisers[0] != last:
                stay = stay[stay >= len(held)]
            held, held_docs = contents[stay], docs[stay]

            place = np.arange(len(row)) - ranges[row]
            new = repeats.copy()
            new[1:] &= ~repeats[:-1] | (row[1:] != row[:-1])
            end = repeats.copy()
            end[:-1] &= ~repeats[1:] | (row[1:] != row[:-1])
            begin, end = np.flatnonzero(new), np.flatnonzero(end)
            start = rows.column(2).to_numpy()[row[begin]] + place[begin]
            yield pa.RecordBatch.from_arrays([pa.array(ids[row[begin]]), pa.array(start.astype(np.int32)),
                                              pa.array((start + end - begin + size).astype(np.int32))], ["doc_id", "start", "end"])

    return find


def _remover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        raw, cuts, out = data.tobytes(), offsets.tolist(), ([], [], [])
        for spans, a, b in zip(rows.column(2).to_pylist(), cuts, cuts[1:]):
            words = raw[a:b].split()
            kept, at = [], 0
            for span in sorted((s["start"], s["end"]) for s in spans or []):
                kept += words[at:max(at, span[0])]
                at = max(at, span[1])
            kept += words[at:]
            out[0].append(len(words))
            out[1].append(len(words) - len(kept))
            out[2].append(b" ".join(kept))
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2]).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def find_repeats(docs: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS) -> DataFrame:
    """(doc_id, start, end): spans of words that windows of earlier documents cover; spans may overlap."""
    runs = _runs(docs, window, seed_words)
    shared = (runs.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("minimiser"))
    listed = (runs.join(shared, "minimiser").groupBy("doc_id")
              .agg(F.collect_list(F.struct("minimiser", "first", "count")).alias("runs")))
    return (docs.select("doc_id", "text").join(listed, "doc_id")
            .mapInArrow(_packer(window), "minimiser long, doc_id long, first int, words binary")
            .repartition("minimiser").sortWithinPartitions("minimiser", "doc_id")
            .mapInArrow(_finder(window), "doc_id long, start int, end int"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs``, without repeated passages.

    ``docs`` has a unique ``doc_id`` and a ``text``; other columns are ignored.
    Words are runs of bytes between ASCII white space and compare as they are;
    kept words are joined by one space. A passage stays in the document with
    the smallest id. Texts of fewer words than a window, null and empty ones
    lose nothing. Repeats are judged on the input, not on what is left of it.
    """
    spans = (find_repeats(docs, window, seed_words).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (docs.select("doc_id", "text").join(spans, "doc_id", "left")
            .mapInArrow(_remover, "doc_id long, n_words long, n_removed long, text string"))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of ``documents`` that repeat passages of earlier ones, and a digest of what is left."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
