"""Token ids of a corpus in ORC files, in the order of document ids.

ORC packs whole numbers by runs, keeps the smallest and largest value of each
stripe and row group, and holds a Bloom filter for document ids. Readers take
stripes in parallel, and a reader that wants some documents skips the stripes
and row groups without them. Each file holds one range of ids, so the place of a
document in the whole stream of tokens follows from one total per file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuerank.llm.pieces import IdTable
from valuerank.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
SCHEMA = "doc_id long, ids array<int>"
STRIPE_BYTES = 64 << 20


def _byte_signs() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


@lru_cache(maxsize=2)
def _table(path: str) -> IdTable:
    model, signs = tokenizers.Tokenizer.from_file(path).model, _byte_signs()
    return IdTable(lambda piece: [t.id for t in model.tokenize(piece.decode("latin-1").translate(signs))])


def encode_texts(docs: DataFrame, path: str, end_id: int = 0) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: the ids of the whole text, then ``end_id``.

    ``path`` is a byte-level BPE file of the tokenizers library that every
    executor can open. Names of special tokens in a text are ordinary text. A
    null text counts as empty.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, bounds in _table(path).encode(batches):
            with_ends = np.insert(ids, bounds[1:], end_id)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.ListArray.from_arrays((bounds + np.arange(len(bounds))).astype(np.int32), with_ends)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, SCHEMA)


def write_token_files(docs: DataFrame, path: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of all ``docs`` to ORC files in the new ``folder``, by ascending ``doc_id``."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (encode_texts(ordered, path, end_id).write.option("orc.bloom.filter.columns", "doc_id")
     .option("orc.create.index", "true").option("orc.stripe.size", STRIPE_BYTES).orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, ids) of every document in ``folder``."""
    return spark.read.schema(SCHEMA).orc(folder)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(2)
        raw, bounds = memoryview(ids.values.to_numpy().astype("<u4")).cast("B"), ids.offsets.to_numpy().tolist()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(bounds).astype(np.int64)),
             pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])], pa.int64())],
            ["file", "doc_id", "n_tokens", "ids_crc32"])


def index_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): where each document's ids stand in the whole stream.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit numbers.
    """
    rows = (read_token_files(spark, folder).select(F.col("_metadata.file_path").alias("file"), "doc_id", "ids")
            .mapInArrow(_sums, "file string, doc_id long, n_tokens long, ids_crc32 long").checkpoint())
    files = rows.groupBy("file").agg(F.min("doc_id").alias("low"), F.sum("n_tokens").alias("size"))
    before = files.select("file", (F.sum("size").over(Window.orderBy("low")) - F.col("size")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id")) - F.col("n_tokens")
    return (rows.withColumn("within", within).join(before, "file")
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of ``documents`` to a new scratch folder and index what was written."""
    target = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), target)
    return index_token_files(spark, target)
