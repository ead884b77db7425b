"""The streaming advanced ingest ends equal to the batch ingest.

Pages land in several files, out of fetch order and with repeated rows; the
stream runs one file per micro-batch and is stopped and resumed part way.
"""

from __future__ import annotations

import tempfile

from comparing import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from valuerank.plans.ingest import ingest_advanced
from valuerank.sources.tables import StoredTables
from valuerank.streaming.pages_stream import page_stream_ingest_job, run_page_stream


def _land(pages, folder, parts, which):
    """Write page rows into numbered files, newest fetches first, repeating a few."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    ordered = pages.withColumn("__bucket", F.abs(F.xxhash64("page_id")) % parts)
    for i in which:
        part = ordered.where(F.col("__bucket") == (parts - 1 - i)).drop("__bucket")
        if i == parts - 1:
            part = part.unionByName(pages.limit(3))
        table = pa.Table.from_pylist([r.asDict() for r in part.collect()],
                                     schema=pa.schema([("page_id", pa.int64()),
                                                       ("url", pa.string()),
                                                       ("fetched_at", pa.timestamp("us")),
                                                       ("html", pa.string())]))
        pq.write_table(table, f"{folder}/landing-{i:03d}.parquet")


def test_stream_equals_batch_after_restart(spark, small_dir):
    pages = StoredTables(spark, small_dir).pages()
    landing = tempfile.mkdtemp(prefix="valuerank-landing-")
    state = tempfile.mkdtemp(prefix="valuerank-stream-")
    _land(pages, landing, 4, [0, 1])
    first = run_page_stream(spark, landing, state, file_glob="*.parquet",
                            max_files_per_trigger=1)
    assert first.count() > 0
    # More pages land; the stream resumes from its checkpoint with the same state.
    _land(pages, landing, 4, [2, 3])
    again = run_page_stream(spark, landing, state, file_glob="*.parquet",
                            max_files_per_trigger=1)
    assert_same_rows(spark_rows(again), spark_rows(ingest_advanced(pages)))


def test_stream_reads_a_table_of_one_file_or_many(spark, small_dir):
    expected = spark_rows(ingest_advanced(StoredTables(spark, small_dir).pages()))
    folder = tempfile.mkdtemp(prefix="valuerank-tables-")
    StoredTables(spark, small_dir).pages().repartition(3).write.parquet(f"{folder}/stat_pages.parquet")
    for root in (small_dir, folder):
        assert_same_rows(spark_rows(page_stream_ingest_job(spark, root)), expected)
