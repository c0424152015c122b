"""Exact near-duplicate classes: a set join on word shingles with a token-group matrix.

Two texts are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  The classes are the connected components of the links.

1. Each text becomes a set of shingle hashes.  The sets are cut into buckets
   by hash.  Similar sets differ in few shingles, so at least one bucket is
   the same in both (the number of buckets is chosen to make this certain),
   and mostly many more.  Sets with fewer shared buckets than a link implies
   are done: a passage that many otherwise different texts quote fills few.
2. Sets connected through shared buckets form a *neighbourhood*.  A large one
   is dealt into blocks, and every pair of blocks is one unit of work of
   bounded size.
3. Inside a unit, similar sets are put into small groups and each group
   stores the union of its shingles: the token-group matrix.  A set is
   compared with the members of a group only if its overlap with the union
   reaches what a link needs, and the group holds a set not yet in its class.

Links inside a class are not listed: a unit returns each set's class so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.graphs import components
from ledgerlens.llm.textarrays import mix, shingles, slices, small_batches, words
from ledgerlens.plans.workspace import fresh_folder, shared_root
from ledgerlens.sources.tables import table_path

#: A block holds about so many shingles and sets; a unit of work has two blocks.
BLOCK_SHINGLES, BLOCK_SETS = 500_000, 2_048
#: Sets in one group of the token-group matrix.
GROUP_SETS = 16
#: Bucket marks that a task packs at a time, and parts of the hash range for each shuffle partition.
PACKET_MARKS, PARTS = 300_000, 16
#: While marks travel, a set goes by so many bits of its id (sets that agree in them count as one until they are compared), and needs end here.
KEY_BITS, MOST_NEEDED = 40, 127
#: Up to so many document ids (of 8 bytes) are sent to every executor to pick texts; above, the texts are joined.
BROADCAST_IDS = 1_000_000


def size_bands(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """(smallest size, largest size, buckets) of each band of set sizes.

    Linked sets of sizes up to ``high`` differ in at most
    high * (100 - percent) / percent shingles; with more filled buckets than
    that, one filled bucket is equal in both.  Buckets are added until the
    smallest sets of the band, too, fill enough of them, chance included.
    """
    bands, low = [], 1
    while low <= largest:
        high = max(low, low * 3 // 2 - 1)
        differing = high * (100 - percent) // percent
        counts = np.unique(np.linspace(differing + 1, max(differing + 1, low), 200).astype(int))
        empty = counts * np.exp(-low / counts)
        sure = (counts - empty - differing) / np.sqrt(empty + 0.01)
        buckets = int(counts[np.argmax(sure >= 2)] if (sure >= 2).any() else counts[np.argmax(sure)])
        bands.append((low, high, buckets if differing else 1))
        low = high + 1
    return bands


def bucket_marks(tokens: np.ndarray, band: int, buckets: int, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of which a sorted set shares some with every set it may link with, and how many at least.

    Each filled bucket gives one hash of band, bucket and content.  If there
    are too few filled buckets for one of them to be surely equal, some bucket
    of two or more shingles differs in one shingle only, so the set also gives
    the contents left when any one shingle goes.  If even such buckets are too
    few, which needs a very uneven cut, it gives its empty buckets as well.
    """
    differing = len(tokens) * (100 - percent) // percent
    borders = (np.arange(1, buckets, dtype=np.float64) * (2.0**64 / buckets)).astype(np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(tokens, borders), [len(tokens)]])
    spread = mix(tokens)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread)])
    content, held = sums[cuts[1:]] - sums[cuts[:-1]], np.diff(cuts)
    where = np.arange(buckets, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band + 1)
    marks, full = mix(mix(content) + where), held > 0
    if full.sum() > differing:
        return marks[full], int(full.sum()) - differing
    bucket = np.repeat(np.arange(buckets), held)
    less = mix(mix(content[bucket] - spread) + where[bucket])[held[bucket] > 1]
    return np.concatenate([marks if 2 * (held > 1).sum() <= differing else marks[full], less]), 1


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(_signed(flat) if flat.dtype == np.uint64 else flat))


def _text_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingles) of each text of a batch."""
    texts = batch.column("text")
    for begin, stop in slices(texts):
        tokens, offsets = shingles(words(texts.slice(begin, stop - begin)), size)
        for i in range(stop - begin):
            yield begin + i, np.unique(tokens[offsets[i] : offsets[i + 1]])


def _named_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size and id of each text's set."""
    for batch in batches:
        found = [(len(tokens), _set_id(tokens)) for _, tokens in _text_sets(batch, size)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.int64())], ["doc_id", "n_shingles", "set_id"])


def _same_mark(marks: np.ndarray, sets: np.ndarray, needs: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """(marks, sets, needs) sorted and without repeats, the first row of each mark, and rows whose mark several sets have."""
    order = np.lexsort((sets, marks))
    marks, sets, needs = marks[order], sets[order], needs[order]
    fresh = np.ones(len(marks), bool)
    fresh[1:] = (marks[1:] != marks[:-1]) | (sets[1:] != sets[:-1])
    marks, sets, needs = marks[fresh], sets[fresh], needs[fresh]
    new = np.ones(len(marks), bool)
    new[1:] = marks[1:] != marks[:-1]
    shared = ~new
    shared[:-1] |= ~new[1:]
    return [marks, sets, needs], new, shared


def _part(marks: np.ndarray, parts: int) -> np.ndarray:
    """Part of the hash range in which each mark lies."""
    return ((marks >> np.uint64(32)).astype(np.int64) * parts >> 32).astype(np.int32)


def _narrow(marks: np.ndarray, keys: np.ndarray, needs: np.ndarray) -> list[np.ndarray]:
    """The lower half of the marks and of the set keys; the rest of the keys goes with the needs."""
    return [marks.astype(np.uint32).view(np.int32), keys.astype(np.uint32).view(np.int32), ((keys >> np.uint64(32)).astype(np.int16) << 7 | needs).astype(np.int16)]


def _widen(part: int | np.ndarray, marks: np.ndarray, keys: np.ndarray, needs: np.ndarray) -> list[np.ndarray]:
    """Marks (part and lower half), set keys and needs from what ``_narrow`` gave."""
    high = np.asarray(part, np.int64).astype(np.uint64) << np.uint64(32)
    return [high | marks.view(np.uint32), (needs >> 7).astype(np.uint64) << np.uint64(32) | keys.view(np.uint32), needs & np.int16(MOST_NEEDED)]


def _packets(batches: Iterator[pa.RecordBatch], size: int, percent: int, parts: int, key_bits: int = KEY_BITS) -> Iterator[pa.RecordBatch]:
    """Bucket marks of many sets, packed by part of the hash range.

    A mark that several sets of one packet have travels on with one of them
    only, with a need of 0; all of them are put into a part below 0, where
    nothing is left to compare.  So a mark that very many sets share does not
    gather them in one task.

    A mark travels as its part and its lower 32 bits, with a set key of
    ``key_bits``: 10 bytes.  Marks or keys that agree by chance only add sets to
    compare.
    """
    bands = size_bands(percent, 1 << 20)
    marks, sets, needs, held = [], [], [], 0

    def pack() -> pa.RecordBatch:
        counts = [len(m) for m in marks]
        rows, new, shared = _same_mark(np.concatenate(marks), np.repeat(np.array(sets, np.int64), counts).view(np.uint64), np.repeat(np.array(needs, np.int16), counts))
        done = [c[shared] for c in rows]
        rows[2] = np.where(shared, 0, rows[2]).astype(np.int16)
        rows = [c[new] for c in rows]
        part = _part(rows[0], parts)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = [*cuts[1:], len(part)]
        columns = [[d, *(c[i:k] for i, k in zip(cuts, ends, strict=True))] for d, c in zip(_narrow(*done), _narrow(*rows), strict=True)]
        columns.append([_part(done[0], parts), *[np.zeros(0, np.int32)] * len(cuts)])
        return pa.RecordBatch.from_arrays([pa.array([-1 - len(part) % parts, *part[cuts]], pa.int32()), *(_lists(c) for c in columns)], ["part", "marks", "sets", "needs", "parts"])

    for batch in batches:
        for _, tokens in _text_sets(batch, size):
            n = len(tokens)
            if n > bands[-1][1]:
                bands = size_bands(percent, 2 * n)
            for k, (low, high, buckets) in enumerate(bands):
                if low > n * 100 // percent:
                    break
                if high >= n:
                    own, need = bucket_marks(tokens, k, buckets, percent)
                    marks.append(own)
                    needs.append(min(need, MOST_NEEDED))
                    sets.append(_set_id(tokens) & (1 << key_bits) - 1)
                    held += len(own)
            if held > PACKET_MARKS:
                yield pack()
                marks, sets, needs, held = [], [], [], 0
    if held:
        yield pack()


def _shared_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(mark, set_key, need) wherever several sets have the mark, from packets sorted by part."""
    part, held = None, []

    def rows(columns: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], ["mark", "set_key", "need"])

    def close() -> Iterator[pa.RecordBatch]:
        if held:
            found, _, shared = _same_mark(*(np.concatenate(c) for c in zip(*held, strict=True)))
            shared &= found[2] > 0
            yield rows([c[shared] for c in found])

    for batch in batches:
        for i, own in enumerate(batch.column("part").to_pylist()):
            *packet, parts = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("marks", "sets", "needs", "parts"))
            if own < 0:
                yield rows(_widen(parts, *packet))
                continue
            if own != part:
                yield from close()
                part, held = own, []
            held.append(_widen(own, *packet))
    yield from close()


def _set_id(tokens: np.ndarray) -> int | None:
    return int(_signed(mix(mix(tokens).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(tokens))))[0]) if len(tokens) else None


def _tokens(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Replace each text by its shingle set; rows whose text is not the one that set_id names go."""
    for batch in batches:
        kept, wanted = batch.select([c for c in batch.schema.names if c != "text"]), batch.column("set_id").to_pylist()
        rows, sets = [], []
        for row, tokens in _text_sets(batch, size):
            if _set_id(tokens) == wanted[row]:
                rows.append(row)
                sets.append(tokens)
            if len(rows) == 500 or row == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays([*kept.take(pa.array(rows, pa.int64())).columns, _lists(sets)], [*kept.schema.names, "tokens"])
                rows, sets = [], []


def link_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """Class of each sorted set (the index of one member), by a token-group matrix.

    ``side`` is 0 or 1.  If both occur, only sets of different sides are
    compared, as those of one side are compared elsewhere.
    """
    crossing = bool(side.any() and not side.all())
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((sizes, [s[0] for s in sets], side))
    sets, sizes, side = [sets[i] for i in order], sizes[order], side[order]
    vocabulary, coded = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    edges = np.unique(np.concatenate([np.arange(0, len(sets), GROUP_SETS), np.flatnonzero(np.diff(side)) + 1, [len(sets)]]))
    unions = [np.unique(coded[starts[a] : starts[b]]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    union_starts = np.concatenate([[0], np.cumsum([len(u) for u in unions])])[:-1]
    matrix = np.concatenate(unions)
    smallest, largest = np.minimum.reduceat(sizes, edges[:-1]), np.maximum.reduceat(sizes, edges[:-1])
    group_side = side[edges[:-1]]
    roots, asked = np.arange(len(sets)), np.zeros(len(vocabulary), np.int32)
    for q in range(len(sets)):
        if crossing and side[q]:
            break
        own, n = coded[starts[q] : starts[q + 1]], sizes[q]
        asked[own] = 1
        bound = np.add.reduceat(asked[matrix], union_starts)
        fits = (100 * bound >= percent * n) & (100 * largest >= percent * n) & (percent * smallest <= 100 * n)
        fits &= (group_side == 1) if crossing else (edges[1:] > q)
        for g in np.flatnonzero(fits):
            a, b = max(edges[g], 0 if crossing else q), edges[g + 1]
            if (roots[a:b] == roots[q]).all():
                continue
            shared = np.add.reduceat(asked[coded[starts[a] : starts[b]]], starts[a:b] - starts[a])
            linked = 100 * shared >= percent * (n + sizes[a:b] - shared)
            for root in np.unique(roots[a:b][linked]):
                if root != roots[q]:
                    roots[roots == root] = roots[q]
        asked[own] = 0
    out = np.empty(len(sets), np.int64)
    out[order] = order[roots]
    return out


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Class links of each unit of work; a unit's rows follow one another, over batches too."""
    unit, ids, sides, sets, out = None, [], [], [], []

    def close() -> None:
        if len(sets) > 1:
            found = link_sets(sets, np.array(sides), percent)
            out.extend((ids[i], ids[k]) for i, k in enumerate(found) if i != k)

    for batch in batches:
        values = batch.column("tokens")
        flat, offsets = values.values.to_numpy(zero_copy_only=False).view(np.uint64), values.offsets.to_numpy()
        keys = zip(*(batch.column(c).to_pylist() for c in ("neighbourhood", "low", "high", "block", "set_id")), strict=True)
        for i, (*key, block, set_id) in enumerate(keys):
            if key != unit:
                close()
                unit, ids, sides, sets = key, [], [], []
            ids.append(set_id)
            sides.append(int(block != key[1]))
            sets.append(flat[offsets[i] : offsets[i + 1]].copy())
        if len(out) > 10_000:
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in out])
            out.clear()
    close()
    if out:
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in out])


def similar_texts(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Class of near-duplicate texts for each row of ``documents`` (doc_id: long, text: string).

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable
    over links of at least ``percent`` % Jaccard similarity between sets of
    ``shingle_words``-word shingles.  A text with fewer words is one shingle.
    Null, empty and blank texts have no shingle, no link and their own doc_id
    as component_id.  Repeated rows come out as often as they came in; a null
    doc_id never names a class unless the class has no other id.  Other
    columns are ignored.  An empty table gives an empty table.

    Sets are known by 64-bit hashes, of shingles and of whole sets.
    """
    spark = documents.sparkSession
    shared_root(spark)
    small_batches(spark)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    named = texts.mapInArrow(lambda b: _named_sets(b, shingle_words), "doc_id long, n_shingles long, set_id long").checkpoint()

    parts = PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packets = texts.mapInArrow(lambda b: _packets(b, shingle_words, percent, parts, KEY_BITS), "part int, marks array<int>, sets array<int>, needs array<short>, parts array<int>")
    # many rows where texts are alike; as columns they take a third of a checkpoint's space
    shared_path = fresh_folder(spark, "shared-marks")
    packets.repartition("part").sortWithinPartitions("part").mapInArrow(_shared_marks, "mark long, set_key long, need short").write.parquet(shared_path)
    shared = spark.read.schema("mark long, set_key long, need short").parquet(shared_path)
    enough = shared.groupBy("set_key", "need").count().where("count >= need").select("set_key", "need")
    shared = shared.join(enough, ["set_key", "need"], "left_semi")
    first = shared.groupBy("mark").agg(F.min("set_key").alias("b"))
    near = components(shared.join(first, "mark").select(F.col("set_key").alias("a"), "b"))
    near = near.union(near.select(F.col("component").alias("vertex"), "component").distinct())

    sets = named.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    keyed = sets.withColumn("set_key", F.col("set_id").bitwiseAND(F.lit((1 << KEY_BITS) - 1)))
    # different sets with one key share no mark, as they counted as one
    twins = keyed.groupBy("set_key").count().where("count > 1").select("set_key", "set_key")
    near = near.union(twins)
    candidates = near.join(keyed, near.vertex == keyed.set_key).select("component", "set_id", "doc_id", "n")
    blocks = candidates.groupBy("component").agg(F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    candidates = candidates.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")).checkpoint()

    chosen = candidates.select(F.col("doc_id").alias("chosen"), "set_id", "component", "blocks", "block")
    chosen = F.broadcast(chosen) if candidates.count() <= BROADCAST_IDS else chosen
    units = (
        texts.join(chosen, texts.doc_id.eqNullSafe(F.col("chosen")))
        .select("set_id", "component", "blocks", "block", "text")
        .mapInArrow(lambda b: _tokens(b, shingle_words), "set_id long, component long, blocks int, block int, tokens array<long>")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col("component").alias("neighbourhood"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_id", "tokens")
    )
    keys = ["neighbourhood", "low", "high"]
    found = components(units.repartition(*keys).sortWithinPartitions(*keys, "block", "set_id").mapInArrow(lambda b: _linked(b, percent), "a long, b long"))

    joined = sets.join(found, sets.set_id == found.vertex, "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("class"))
    least = joined.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    classes = joined.join(least, "class").select("set_id", "component_id")
    return named.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents that share 90 % of their three-word shingles, copies included."""
    return similar_texts(spark.read.parquet(table_path(source_dir, "documents")), shingle_words=3, percent=90)
