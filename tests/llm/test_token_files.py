"""Token files against the tokenizers library, read back in order."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow.orc as orc
import tokenizers

from valuerank.llm.token_files import VOCABULARY, index_token_files, read_token_files, write_token_files


def _has_index_and_filter(jvm, conf, file: str) -> bool:
    """Whether the first stripe has a row index and a Bloom filter for its column of document ids."""
    reader = jvm.org.apache.orc.OrcFile.createReader(jvm.org.apache.hadoop.fs.Path(file), jvm.org.apache.orc.OrcFile.readerOptions(conf))
    rows = reader.rows()
    wanted = jvm.java.lang.reflect.Array.newInstance(jvm.java.lang.Boolean.TYPE, reader.getSchema().getMaximumId() + 1)
    for column in range(len(wanted)):
        wanted[column] = True
    index = rows.readRowIndex(0, wanted, wanted)
    return index.getRowGroupIndex()[1] is not None and index.getBloomFilterIndex()[1] is not None


def test_files_hold_every_id_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    rng = random.Random(5)
    signs = ["'", "s", "ll", " ", "  ", "\n", "word", "Zu", "12", "²", "!", "é", "漢字", "\x85", "😀", "\x00", "<|endoftext|>"]
    texts = {i * 7 - 50: "".join(rng.choices(signs, k=rng.randint(0, 40))) for i in range(800)} | {9001: None, 9000: "", 9002: "y" * 40_000}
    rows = spark.createDataFrame([("clash", i, t) for i, t in texts.items()], "ids string, doc_id long, text string")
    write_token_files(rows.repartition(5), path, str(tmp_path / "tokens"))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    assert dict(map(tuple, read_token_files(spark, str(tmp_path / "tokens")).collect())) == expected
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for file in (tmp_path / "tokens").glob("*.orc"):
        if orc.ORCFile(file).nrows:
            assert _has_index_and_filter(jvm, conf, str(file))
    start = 0
    found = {r.doc_id: tuple(r)[1:] for r in index_token_files(spark, str(tmp_path / "tokens")).collect()}
    assert len(found) == len(texts)
    for i in sorted(texts):
        assert found[i] == (start, len(expected[i]), zlib.crc32(np.array(expected[i], "<u4").tobytes()))
        start += len(expected[i])


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, str(tmp_path / "none"))
    assert index_token_files(spark, str(tmp_path / "none")).collect() == []
