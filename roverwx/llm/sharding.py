"""Sharding a corpus in random order by a two-pass external shuffle.

The first pass scatters the records uniformly over buckets small enough for
one task's memory; the second puts each bucket into random order with a
Fisher-Yates shuffle.  A shard is its buckets one after the other, so its
records stand in uniformly random order although no task ever held a shard.

A record's shard follows from its key and the number of shards alone (jump
consistent hashing): with one more shard, records only move into the new one.
All random choices are seeded and made on an order of the records that does
not depend on how they arrived, so a task that runs again gives the same rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roverwx.llm.common import whole_row, with_results


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit key."""
    state, shard, jump = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.ones(len(keys), bool)
    while moving.any():
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = jump < shards
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard that owns ``key`` among ``shards``; a null key has a shard like any other value."""

    @F.arrow_udf("int")
    def owner(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(zero_copy_only=False), shards).astype(np.int32))

    return owner(F.xxhash64(key))


def shuffle_into_shards(docs: DataFrame, shards: int, key: str = "doc_id", size: Column | None = None,
                        seed: int = 29, bucket_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with the ``shard`` of each row and its ``slot`` there, gapless from 0.

    ``size`` gives a row's bytes (by default those of ``text`` plus 16) and
    decides only how many buckets a shard is cut into.  Rows with equal keys
    share a shard but spread over its buckets, unless they are equal in every
    column.  Null keys and texts are values like others; an empty table gives
    an empty result.  Input columns named shard or slot are replaced.
    """
    size = F.octet_length("text") + 16 if size is None else size
    total = docs.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    packed = docs.select(whole_row(docs).alias("row")).select(
        "row", shard_of(F.col("row")[key], shards).alias("shard"), F.xxhash64("row", F.lit(seed)).alias("dice"))
    scattered = packed.withColumn("bucket", F.pmod("dice", F.lit(buckets)).cast("int"))
    before = W.partitionBy("shard").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = scattered.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    def fisher_yates(bucket: pa.Table) -> pa.Table:
        shard, number, start = (bucket[c][0].as_py() for c in ("shard", "bucket", "start"))
        arrived = np.argsort(bucket["dice"].to_numpy(), kind="stable")
        order = arrived[np.random.default_rng([seed, shard, number]).permutation(len(arrived))]
        slots = pa.array(start + np.arange(len(order), dtype=np.int64))
        return bucket.take(pa.array(order)).select(["row", "shard"]).append_column("slot", slots)

    schema = T.StructType([packed.schema["row"], packed.schema["shard"], T.StructField("slot", T.LongType())])
    shuffled = scattered.join(starts, ["shard", "bucket"]).groupBy("shard", "bucket").applyInArrow(fisher_yates, schema)
    return with_results(shuffled, "row", ["shard", "slot"])


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder per shard, ``path/shard=N``, each with its rows in slot order across files."""
    shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
