"""Tie-aware ranks that never put a whole group into one task.

Mid-rank
    Rank 1 is best. Rows tied over positions ``lo..hi`` all get
    ``floor((lo + hi) / 2)``: scores 9, 5, 5, 5, 1 rank 1, 3, 3, 3, 5, where SQL
    ``RANK`` would give 1, 2, 2, 2, 5. Null scores get a null rank and are not
    counted. ``-0.0`` and ``0.0`` tie; ``+inf`` ranks first when higher is
    better.

How it is computed
    A rank depends only on how many rows of the group score better and how
    many tie. So the rows are first collapsed to one row per (group, score)
    with its count (a map-side combined aggregation; a hot tied score shrinks
    to one row). Those distinct scores are range-partitioned by (group, score)
    and pinned with a reliable checkpoint, because range boundaries are
    sampled and must not change between uses. Each partition then holds
    contiguous score runs of one or more groups:

    * the running count inside a (partition, group) slice is a window over
      that slice, never over a whole group;
    * only groups that straddle a partition boundary need an offset, and such
      a group is the first or last group of each partition it touches, so the
      offsets table has at most two rows per partition and is broadcast with
      that bound;
    * the rank of each distinct score is joined back to the rows on
      (group, score).

    When every group is known to fit one task, one window over the rows
    (``rank`` and a range-frame ``count``) is used instead; the result is the
    same, and no rows are pinned or joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of the largest group up to which one window over the rows is used: it is
# cheaper than the partitioned prefix sum, but a group sits in one task.
WINDOW_ROWS_LIMIT = 2_000_000
# The same bound on Spark's size estimate of the input plan, when no row
# count is known. Estimates of joins are products of their inputs, so this
# only picks the window for inputs that are certainly small.
WINDOW_BYTES_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df``'s optimised plan, when it is available."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def choose_strategy(df: DataFrame, strategy: str = "auto", rows: int | None = None) -> str:
    """``window`` or ``partitioned`` for ranking ``df``.

    ``rows`` is the known row count of the largest group (see
    :func:`largest_group`); without it the plan's size estimate decides.
    """
    if strategy != "auto":
        return strategy
    if rows is not None:
        return "window" if rows <= WINDOW_ROWS_LIMIT else "partitioned"
    est = estimated_bytes(df)
    return "window" if est is not None and est <= WINDOW_BYTES_LIMIT else "partitioned"

_S = "__score"
_K = "__order"
_N = "__n"
_PID = "__pid"
_CUM = "__cum"
_OFF = "__off"
_MID = "__mid"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _normalise(score: Column) -> Column:
    """NaN becomes null and ``-0.0`` becomes ``0.0`` so they group and order alike."""
    s = F.nanvl(score.cast("double"), F.lit(None).cast("double"))
    return F.when(s == 0, F.lit(0.0)).otherwise(s)


def rank_distinct_scores(counts: DataFrame, by: Sequence[str], *,
                         strategy: str = "auto", partitions: int | None = None) -> DataFrame:
    """Mid-rank of every distinct score of a group.

    ``counts`` has the ``by`` columns, the ordering key ``__order`` (smaller is
    better, never null) and ``__n``, the number of rows with that score; it has
    one row per (group, order). Returns the same rows plus ``__mid``.
    """
    by = list(by)
    spark = counts.sparkSession
    if partitions is None:
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)

    if choose_strategy(counts, strategy) == "window":
        return _window_ranks(counts, by)
    pinned = (counts.repartitionByRange(partitions, *[F.col(c) for c in by], F.col(_K))
              .checkpoint(eager=True))
    return _partitioned_ranks(pinned, by)


def _mid_from_hi(hi: Column, n: Column) -> Column:
    # lo = hi - n + 1, mid = floor((lo + hi) / 2) = floor((2 * hi - n + 1) / 2)
    return F.floor((hi * 2 - n + 1) / 2).cast("long")


def _window_ranks(counts: DataFrame, by: list[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(_K).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn(_MID, _mid_from_hi(F.sum(_N).over(w), F.col(_N)))


def _partitioned_ranks(pinned: DataFrame, by: list[str]) -> DataFrame:
    tagged = pinned.withColumn(_PID, F.spark_partition_id())
    slice_w = (Window.partitionBy(_PID, *by).orderBy(_K)
               .rowsBetween(Window.unboundedPreceding, 0))
    local = tagged.withColumn(_CUM, F.sum(_N).over(slice_w))

    # First and last group of every partition: the only groups that can
    # straddle a boundary. At most two rows per partition.
    key = F.struct(*[F.col(c) for c in by])
    edges = tagged.groupBy(_PID).agg(F.min(key).alias("first"), F.max(key).alias("last"))
    edge_keys = (edges.select(_PID, F.col("first").alias("g"))
                 .unionByName(edges.select(_PID, F.col("last").alias("g")))
                 .select(F.col(_PID).alias("__e_pid"),
                         *[F.col(f"g.{c}").alias(f"__e_{c}") for c in by])
                 .distinct())
    on_edge = [F.col(_PID) == F.col("__e_pid")] + [F.col(c).eqNullSafe(F.col(f"__e_{c}"))
                                                    for c in by]
    edge_totals = (tagged.join(F.broadcast(edge_keys), on_edge, "left_semi")
                   .groupBy(*by, _PID).agg(F.sum(_N).alias("__part")))
    before = (Window.partitionBy(*by).orderBy(_PID)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = edge_totals.select(
        *[F.col(c).alias(f"__o_{c}") for c in by], F.col(_PID).alias("__o_pid"),
        F.coalesce(F.sum("__part").over(before), F.lit(0)).alias(_OFF))
    cond = [F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in by] + [F.col(_PID) == F.col("__o_pid")]
    joined = local.join(F.broadcast(offsets), cond, "left")
    hi = F.coalesce(F.col(_OFF), F.lit(0)) + F.col(_CUM)
    return joined.select(*pinned.columns, _mid_from_hi(hi, F.col(_N)).alias(_MID))


def _window_rank_rows(scored: DataFrame, by: list[str], descending: bool, kept: list[str],
                      out: str) -> DataFrame:
    """Mid-rank by one window over the rows, for groups known to fit one task.

    With nulls ordered last, ``rank()`` is the first position of a tie and
    ``count`` over the default range frame is its last, so their mean is the
    mid-rank. Both share one window, and further ranks over the same groups
    reuse its partitioning: one shuffle for all of them.
    """
    s = F.col(_S)
    w = Window.partitionBy(*by).orderBy(s.desc_nulls_last() if descending else s.asc_nulls_last())
    mid = F.floor((F.rank().over(w) + F.count(s).over(w)) / 2).cast("int")
    return scored.select(*kept, F.when(s.isNotNull(), mid).alias(out))


def mid_rank(df: DataFrame, score: Column | str, out: str, *, by: Sequence[str] = (),
             descending: bool = True, strategy: str = "auto",
             partitions: int | None = None) -> DataFrame:
    """Add ``out``, the mid-rank of ``score`` within each ``by`` group.

    ``descending=True`` ranks the highest score first. ``strategy`` is
    ``auto`` (choose by size), ``window`` or ``partitioned``.
    """
    by = list(by)
    kept = [c for c in df.columns if c != out]
    scored = df.select(*kept, _normalise(_col(score)).alias(_S))
    if choose_strategy(df, strategy) == "window":
        return _window_rank_rows(scored, by, descending, kept, out)
    order = F.when(F.col(_S) == 0, F.lit(0.0)).otherwise(-F.col(_S)) if descending else F.col(_S)
    counts = (scored.where(F.col(_S).isNotNull())
              .groupBy(*by, _S).agg(F.count(F.lit(1)).alias(_N))
              .withColumn(_K, order))
    ranks = rank_distinct_scores(counts, by, strategy=strategy, partitions=partitions)
    ranks = ranks.select(*[F.col(c).alias(f"__r_{c}") for c in by], F.col(_S).alias("__r_s"),
                         F.col(_MID).cast("int").alias(out))
    cond = [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in by] + [F.col(_S) == F.col("__r_s")]
    return scored.join(ranks, cond, "left").select(*kept, out)


def composite_rank(df: DataFrame, rank_cols: Sequence[str], out: str, *,
                   by: Sequence[str] = (), strategy: str = "auto") -> DataFrame:
    """Mid-rank the mean of integer ranks, lowest first.

    The mean of the ranks orders exactly like their integer sum, so the sum is
    ranked. Rows missing any of the ranks get a null rank.
    """
    total = None
    for c in rank_cols:
        total = F.col(c).cast("long") if total is None else total + F.col(c).cast("long")
    return mid_rank(df, total, out, by=by, descending=False, strategy=strategy)


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                      ) -> DataFrame:
    """One row per key: the first in ``order`` (ascending, nulls last).

    ``order`` lists (column, ascending) pairs. This is an aggregation (the least
    struct of the order columns and then the others, each held once), so it
    combines map-side and a key holding many rows never sits whole in one task.
    """
    keys = list(keys)
    parts = []
    for c, ascending in order:
        v = F.col(c)
        parts.append(v.isNull().alias(f"{c}__null"))
        parts.append((v if ascending else -v).alias(f"{c}__v"))  # descending: numeric only
    held = {c: f"{c}__v" for c, ascending in order if ascending}
    held |= {c: c for c in df.columns if c not in keys and c not in held}
    others = [F.col(c) for c, name in held.items() if c == name]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*parts, *others)).alias("__row"))
    return picked.select(*[F.col(c) if c in keys else F.col("__row").getField(held[c]).alias(c) for c in df.columns])


def population(df: DataFrame, by: Sequence[str], out: str = "n") -> DataFrame:
    """Row count per group: the ``n`` behind ranks and percentiles."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(out))


def with_totals(df: DataFrame, by: Sequence[str], totals: dict[str, Column], strategy: str) -> DataFrame:
    """``df`` with aggregates of its group; with ``window``, rows already dealt by group are not shuffled again."""
    if strategy == "window":
        return df.withColumns({out: total.over(Window.partitionBy(*by)) for out, total in totals.items()})
    return df.join(df.groupBy(*by).agg(*[total.alias(out) for out, total in totals.items()]), list(by))


def largest_group(df: DataFrame, by: Sequence[str]) -> int:
    """Rows of the largest group; 0 without rows."""
    return population(df, by).agg(F.max("n")).first()[0] or 0
