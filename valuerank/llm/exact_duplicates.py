"""Exact duplicates by content-defined chunk recipes.

Each text, without its white space, is cut where its own bytes say so, hence
equal texts are cut alike. A text becomes a recipe: the ordered identifiers of
its chunks. Chunks are deduplicated over the whole corpus, which verifies that
an identifier stands for one content only, and recipes are compared instead of
texts. Texts are read once and never travel, however long they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.llm.text import text_blocks
from valuerank.session import ensure_checkpoint_dir

SPACES = b" \t\n\v\f\r"
#: Bytes that decide whether a chunk ends behind them.
WINDOW = 8
#: One place in 2**10 ends a chunk, so chunks hold about a kilobyte.
CUT_BITS = 10


def cut_chunks(text: bytes) -> list[bytes]:
    """``text`` in chunks; a cut depends only on the ``WINDOW`` bytes before it."""
    if len(text) <= WINDOW:
        return [text] if text else []
    windows = np.ndarray(len(text) - WINDOW, "<u8", text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    cuts = np.flatnonzero(windows >> np.uint64(64 - CUT_BITS) == 0) + WINDOW
    edges = [0, *cuts.tolist(), len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:])]


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        raw, bounds = data.tobytes(), offsets.tolist()
        shas, chunks = [], []
        for a, b in zip(bounds, bounds[1:]):
            text = raw[a:b].translate(None, SPACES)
            shas.append(hashlib.sha256(text).hexdigest())
            chunks.append([hashlib.blake2b(c, digest_size=32).digest() for c in cut_chunks(text)])
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(np.diff(points)), pa.array(shas), pa.array(chunks, pa.list_(pa.binary()))],
            ["doc_id", "n_points", "text_sha256", "digests"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    ``docs`` has a unique ``doc_id`` and a ``text``; other columns are ignored.
    Texts are equal when they are identical without their ASCII white space. Of
    equal texts, the one with the most characters stays, then the one with the
    smallest ``doc_id``. Null, empty and blank texts are equal to one another.
    ``text_sha256`` is taken over the text without white space.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    short = F.transform("digests", lambda d: F.conv(F.hex(F.substring(d, 1, 7)), 16, 10).cast("long"))
    recipes = (docs.select("doc_id", "text")
               .mapInArrow(_recipes, "doc_id long, n_points long, text_sha256 string, digests array<binary>")
               .withColumn("recipe", short).checkpoint())

    # Two contents that share an identifier are told apart by their whole digests.
    uses = recipes.select("doc_id", F.explode(F.arrays_zip("recipe", "digests")).alias("c"))
    chunks = uses.groupBy(F.col("c.recipe").alias("chunk")).agg(F.min("c.digests").alias("low"), F.max("c.digests").alias("high"))
    disputed = chunks.where("low <> high").select("chunk")
    unsure = (uses.select("doc_id", F.col("c.recipe").alias("chunk")).join(disputed, "chunk", "left_semi")
              .select("doc_id", F.lit(True).alias("unsure")).distinct())
    listed = recipes.join(unsure, "doc_id", "left").select(
        "doc_id", "n_points", "text_sha256", "recipe",
        F.when(F.col("unsure"), F.col("digests")).otherwise(F.array().cast("array<binary>")).alias("exact"))

    # ~doc_id falls as doc_id rises, so the largest pair is the row that stays.
    groups = (listed.groupBy("recipe", "exact")
              .agg(F.count("*").alias("group_size"),
                   F.max(F.struct("n_points", F.bitwise_not("doc_id").alias("turned"))).alias("best"))
              .select("recipe", "exact", "group_size", F.bitwise_not("best.turned").alias("keep_id")).checkpoint())
    return (listed.join(groups, ["recipe", "exact"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in ``documents``, and the document that stays of each."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
