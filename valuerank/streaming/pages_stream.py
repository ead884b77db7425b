"""Streaming advanced ingest: pages arrive as a stream; the snapshot tracks the newest fetches.

Pages may arrive out of fetch order and more than once. Each micro-batch
(``foreachBatch``) folds into two state tables and recomputes the sink:

* ``page_heads``  the latest fetch of every URL seen so far: the greatest
  (``fetched_at``, ``page_id``). A late arrival of an older fetch never
  displaces a newer one.
* ``page_rows``   the extracted advanced-table rows of the current head of
  every URL (pages are parsed once, when they become a head).
* ``advanced_stats``  the sink: the traded-player rule and cleaning of
  :func:`valuerank.plans.ingest.clean_advanced` applied to ``page_rows``,
  so a league-season's current pages count together.

Merging is a maximum, so replaying a micro-batch after a restart changes
nothing: the stream's checkpoint keeps progress, and each state table is
replaced atomically through a :class:`SnapshotStore`. Once every row has
been processed, the sink equals the batch ingest over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from valuerank.plans.ingest import ADVANCED_COLUMNS, clean_advanced
from valuerank.session import scratch_path
from valuerank.sources.pages import advanced_page_rows, latest_fetches
from valuerank.sources.snapshots import SnapshotStore
from valuerank.sources.tables import PAGES, table_path

PAGES_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("url", StringType()),
    StructField("fetched_at", TimestampNTZType()), StructField("html", StringType())])

HEADS = "page_heads"
ROWS = "page_rows"
SINK = "advanced_stats"
_HEAD_KEYS = ["url", "page_id", "fetched_at"]


def _state(store: SnapshotStore, table: str) -> DataFrame | None:
    return store.read(table).drop("id", "updated_at") if store.has(table) else None


def fold_batch(store: SnapshotStore, batch: DataFrame) -> None:
    """Fold one micro-batch of page rows into the state tables and the sink."""
    batch = batch.select("page_id", "url", F.col("fetched_at").cast("timestamp_ntz"), "html")
    old_heads = _state(store, HEADS)
    seen = latest_fetches(batch)
    if old_heads is not None:
        seen = seen.unionByName(old_heads.select(*_HEAD_KEYS))
    heads = (seen.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("m"))
             .select("url", F.col("m.page_id").alias("page_id"),
                     F.col("m.fetched_at").alias("fetched_at")))
    heads = heads.checkpoint(eager=True)

    # Pages of this batch that are (still) the head of their URL.
    fresh = batch.join(heads, _HEAD_KEYS, "left_semi")
    extracted = advanced_page_rows(fresh)
    urls = fresh.select("page_id", "url", "fetched_at").dropDuplicates(["page_id"])
    new_rows = extracted.join(urls, "page_id")
    old_rows = _state(store, ROWS)
    if old_rows is not None:
        kept = old_rows.join(heads, _HEAD_KEYS, "left_semi")
        new_rows = kept.unionByName(new_rows.select(*kept.columns))
    rows = new_rows.dropDuplicates(["page_id", "row_no"]).checkpoint(eager=True)

    store.replace(HEADS, heads, fresh_ids=False)
    store.replace(ROWS, rows, fresh_ids=False)
    store.replace(SINK, clean_advanced(rows).select(*ADVANCED_COLUMNS))


def start_page_stream(spark: SparkSession, source: str, store: SnapshotStore,
                      checkpoint_location: str, *, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over Parquet page files in folder ``source``; returns the query.

    ``file_glob`` picks the page files when the folder holds other files too.
    """
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_location)
              .foreachBatch(lambda df, epoch: fold_batch(store, df)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_snapshot(store: SnapshotStore) -> DataFrame:
    """The sink as it is now: one row per current advanced row."""
    return store.read(SINK).select(*ADVANCED_COLUMNS)


def run_page_stream(spark: SparkSession, source: str, root: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every page file now in folder ``source`` and return the sink.

    ``root`` holds the state, the sink and the stream's checkpoint; rerunning
    with the same ``root`` resumes where the last run stopped.
    """
    store = SnapshotStore(spark, f"{root}/store")
    query = start_page_stream(spark, source, store, f"{root}/stream-checkpoint",
                              file_glob=file_glob, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_snapshot(store)


def page_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The stream over a folder's ``stat_pages`` table, one file or many, run until caught up."""
    # As a pattern: Spark takes a plain stream path for a folder, and the table may be one file.
    source = table_path(root, f"[{PAGES[0]}]{PAGES[1:]}")
    return run_page_stream(spark, source, scratch_path(spark, "page-stream"))
