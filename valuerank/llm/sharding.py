"""Shards by a lookup table that they fill by their own preference orders.

Every shard prefers the slots of a prime-sized table in an order of its own, a
permutation given by an offset and a stride. Shards take turns to claim their
best free slot until the table is full, so their shares differ by one slot at
most. A document's slot is its hashed key modulo the table size, and the
broadcast table gives its shard in constant time. When a shard joins or leaves,
few slots change owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(512))


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the position in ``shards`` of the shard that owns it.

    ``slots`` is a prime of at least ``len(shards)``, so that every stride
    reaches every slot.
    """
    if not shards or len(set(shards)) < len(shards) or slots < len(shards):
        raise ValueError("shards need different names and a slot each")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} is not a prime")
    seeds = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    wanted = [int.from_bytes(s[:8]) % slots for s in seeds]
    strides = [1 + int.from_bytes(s[8:]) % (slots - 1) for s in seeds]
    owners, free = [-1] * slots, slots
    while True:
        for shard, stride in enumerate(strides):
            slot = wanted[shard]
            while owners[slot] >= 0:
                slot = (slot + stride) % slots
            owners[slot], wanted[shard], free = shard, (slot + stride) % slots, free - 1
            if not free:
                return owners


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``rows`` with columns ``slot`` and ``shard``; columns of these names are replaced.

    Equal keys share a shard, so ``key`` should be unique: a key that a third
    of the rows have puts a third of them in one shard. Null keys count as
    equal. The broadcast table has ``slots`` rows, whatever the number of rows.
    """
    owners = fill_table(shards, slots)
    table = rows.sparkSession.createDataFrame(
        pd.DataFrame({"slot": range(slots), "shard": [shards[i] for i in owners]}), "slot int, shard string")
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*(c for c in placed.columns if c != "slot"), "slot", "shard")


def assign_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and size in bytes of every document, to write the corpus in even shards."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return assign_shards(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")))
