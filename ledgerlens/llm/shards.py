"""Shards of nearly equal size from indivisible groups, by Karmarkar-Karp differencing.

A partial partition is a tuple of bins, one for each shard.  Differencing
takes the partial partitions with the largest spread between their fullest and
emptiest bin and combines them in opposite order, fullest with emptiest, until
one is left.

Heavy groups, of which there are few, are placed first.  The others are dealt to
cells by hash, and each cell is differenced by one task together with its part
of what the heavy groups left uneven.  Documents of equal text form a group and
stay together, unless the group alone outweighs a shard: then it is cut into
pieces.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.workspace import shared_root
from ledgerlens.sources.tables import table_path

#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 16
#: A group that outweighs a shard is cut into pieces of this part of one; a group is heavy above this part of an even bin of one cell.
LARGEST_PIECE = 1 / 4
#: Groups for each shard that are placed one by one; smaller ones are placed in tuples.
LARGE_GROUPS = 100
#: Groups that one task differences.
GROUPS_PER_TASK = 1_000_000


def difference(sizes: np.ndarray) -> np.ndarray:
    """Bin of each entry of each tuple: ``sizes`` has a row of bin sizes for each partial partition.

    Returns an array like ``sizes`` with the final bin of every entry, so that
    the bins' sums are nearly equal.
    """
    count, bins = sizes.shape
    tuples = [np.sort(s)[::-1] for s in sizes]
    orders = [np.argsort(-s, kind="stable") for s in sizes]
    heap = [(-int(t[0] - t[-1]), i) for i, t in enumerate(tuples)]
    heapq.heapify(heap)
    joined: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = tuples[a] + tuples[b][::-1]
        order = np.argsort(-total, kind="stable")
        joined.append((a, b, order))
        tuples.append(total[order])
        heapq.heappush(heap, (-int(total[order[0]] - total[order[-1]]), len(tuples) - 1))
    # from the last tuple back to the first ones: where each place ends up
    final: list[np.ndarray | None] = [None] * len(tuples)
    final[-1] = np.arange(bins)
    for i in range(len(joined) - 1, -1, -1):
        a, b, order = joined[i]
        places = np.empty(bins, np.int64)
        places[order] = final[count + i]
        final[a], final[b] = places, places[::-1]
    out = np.empty_like(sizes)
    for i in range(count):
        out[i, orders[i]] = final[i]
    return out


def spread_groups(sizes: np.ndarray, load: np.ndarray) -> np.ndarray:
    """Bin of each group, for sizes in falling order and bins that already hold ``load``.

    The largest groups are partial partitions of their own, with all other
    bins empty.  Of the many small ones, some fill up the emptier bins and the
    others start as tuples of like size.
    """
    bins = len(load)
    alone = min(len(sizes), LARGE_GROUPS * bins)
    small = sizes[alone:]
    # the level that the small groups reach when poured into the bins, up to the fullest one
    level = min(((small.sum() + np.cumsum(np.sort(load))) / np.arange(1, bins + 1)).min(), load.max())
    filling = np.searchsorted(np.cumsum(np.maximum(level - load, 0)), np.cumsum(small))
    filling = filling[filling < bins]
    load = load + np.bincount(filling, small[: len(filling)], bins).astype(np.int64)
    small = small[len(filling) :]

    tuples = alone + -(-len(small) // bins)
    start = np.zeros((tuples + 1, bins), np.int64)
    start[:alone, 0] = sizes[:alone]
    start[alone:tuples].ravel()[: len(small)] = small
    start[tuples] = load
    found = difference(start)
    found = np.argsort(found[tuples])[found]
    return np.concatenate([found[:alone, 0], filling, found[alone:tuples].ravel()[: len(small)]])


def _placed(groups: pa.Table, load: np.ndarray) -> pa.Table:
    """Shard of each group, for shards that already hold ``load``."""
    groups = groups.sort_by([("size", "descending"), ("text_id", "ascending"), ("piece", "ascending")])
    found = spread_groups(groups.column("size").to_numpy(), load)
    return groups.append_column("shard", pa.array(found.astype(np.int32)))


def assign_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Put each row into a shard so that the shards' bytes are nearly equal.

    Adds size (UTF-8 bytes of ``text`` plus ROW_BYTES), text_crc32, shard (from
    0) and slot (the row's place in its shard, from 0 without gaps).  Columns
    of these names are replaced; others stay, and rows keep their number.  A
    null text weighs ROW_BYTES and groups with the empty ones.
    """
    spark = documents.sparkSession
    shared_root(spark)
    text = F.coalesce("text", F.lit(""))
    old = [F.col(f"`{c}`") for c in documents.columns if c not in ("size", "text_crc32", "shard", "slot")]
    rows = documents.select(
        *old,
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_id"),
        F.xxhash64("doc_id", text).alias("row_id"),
    )

    texts = rows.groupBy("text_id").agg(F.sum("size").alias("size")).checkpoint()
    total, count = texts.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    cells = count // GROUPS_PER_TASK + 1
    even = max(total / shards, 1)
    cut = texts.where(F.col("size") > even).select("text_id", F.ceil(F.col("size") / (even * LARGEST_PIECE)).cast("int").alias("pieces"))
    rows = rows.join(F.broadcast(cut), "text_id", "left").withColumn("piece", F.coalesce(F.pmod("row_id", "pieces"), F.lit(0)).cast("int")).drop("pieces")
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("text_id", "piece"), F.lit(cells)).cast("int"))

    groups = rows.groupBy("cell", "text_id", "piece").agg(F.sum("size").alias("size"), F.count("*").alias("n")).checkpoint()
    # at most shards * cells / LARGEST_PIECE groups are heavy
    is_heavy = F.col("size") > even / cells * LARGEST_PIECE
    heavy = _placed(groups.where(is_heavy).toArrow(), np.zeros(shards, np.int64))
    load = np.bincount(heavy.column("shard").to_numpy(), heavy.column("size").to_numpy(), shards).astype(np.int64) // cells
    fields = "cell int, text_id long, piece int, size long, n long, shard int"
    placed = groups.where(~is_heavy).groupBy("cell").applyInArrow(lambda g: _placed(g, load), fields)
    placed = placed.union(spark.createDataFrame(heavy.to_pylist(), fields)).checkpoint()
    filled, places = [0] * shards, []
    for b in placed.groupBy("cell", "shard").agg(F.sum("n").alias("n")).orderBy("cell", "shard").collect():
        places.append((b.cell, b.shard, filled[b.shard]))
        filled[b.shard] += b.n
    # one row for each cell and shard
    places = F.broadcast(spark.createDataFrame(places, "cell int, shard int, first_slot long"))

    found = rows.join(placed.select("text_id", "piece", "shard"), ["text_id", "piece"]).join(places, ["cell", "shard"])
    within = F.row_number().over(Window.partitionBy("cell", "shard").orderBy("text_id", "row_id"))
    return found.withColumn("slot", F.col("first_slot") + within - 1).select(*old, "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty shards of all documents, nearly equal in bytes."""
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return assign_shards(documents).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
