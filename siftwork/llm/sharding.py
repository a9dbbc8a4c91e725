"""A global shuffle of a table into shards, in two passes over buckets that fit in memory.

The first pass scatters the rows over buckets by a seeded hash, so every bucket is a uniform sample.
The second shuffles each bucket (Fisher-Yates) and writes it.  The buckets laid end to end are one random
order of the whole table, which is cut into shards whose row counts differ by at most one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder

#: Bytes of text that one bucket should hold; it is shuffled as one array in memory.
BUCKET_BYTES = 16 << 20


def shuffle_into_shards(docs: DataFrame, path: str | None = None, shards: int = 16, seed: int = 29, bucket_bytes: int = BUCKET_BYTES, text: str = "text") -> DataFrame:
    """Write ``docs`` to ``path`` in random order, one folder for each ``shard``, and return the written table.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0 without gaps.
    Columns of ``docs`` with these names are replaced.
    Rows whose texts are equal are scattered like any others.  Null values and empty texts are ordinary
    rows; an empty table writes an empty one.  Without ``path`` a new folder of the shared work folder is used.
    """
    path = path or f"{run_folder(docs.sparkSession, 'shards')}/rows"
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    bytes_in = docs.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    buckets = max(1, math.ceil(bytes_in / bucket_bytes))
    hashed = docs.select(F.struct(*columns).alias("row"), F.xxhash64(F.lit(seed), *columns).alias("draw")).withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    counts = hashed.groupBy("bucket").agg(F.count("*").alias("n"))
    ends = counts.select(
        F.col("bucket").alias("b"),
        (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"),  # one row for each bucket
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    # A seeded shuffle depends on the partition and on the order within it.  Both are fixed here, and the rows
    # are sorted first, so a task that runs again after a loss gives the same order.
    arrays = (
        hashed.repartition(buckets, "bucket")
        .groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("draw", "row"))).alias("rows"))
        .sortWithinPartitions("bucket")
        .select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("at", "item"))
    )
    place = F.col("before") + F.col("at")
    shard = F.floor(((place + 1) * shards - 1) / F.col("total"))
    placed = arrays.join(F.broadcast(ends), F.col("bucket") == F.col("b")).select(
        "item.row.*", shard.cast("int").alias("shard"), (place - F.floor(shard * F.col("total") / shards)).alias("slot"))
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
