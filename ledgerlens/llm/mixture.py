"""Mixing overlapping sources to target weights, by min-cost flow.

Documents that belong to the same sources form a pattern.  A small network
routes the patterns' words to the sources' quotas; each further repetition of a
pattern costs more than the one before, so nothing is repeated while fresh
words are left.  Whole documents are then chosen in a seeded order until each
pattern gives what the flow asks of it.

Sources and their combinations reach the driver, never documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.running import running_total
from ledgerlens.plans.workspace import shared_root
from ledgerlens.sources.tables import table_path

#: Words on both sides of a pattern's last chosen document among which documents are fitted one by one.
FITTED_WORDS = 50_000

REPORT_WEIGHTS, REPORT_SHARE, REPORT_COPIES = (3, 1, 2), 1.5, 2


def source_targets(sizes: dict[str | None, int], weights: Iterable[float], words: float, most_copies: int) -> dict[str | None, float]:
    """Share ``words`` among sources by weight; no source gets more than ``most_copies`` times its size.

    What a source cannot take is shared among the others, by weight again.
    """
    weight, targets = dict(zip(sizes, weights, strict=True)), {}
    while len(targets) < len(sizes):
        unit = (words - sum(targets.values())) / sum(w for s, w in weight.items() if s not in targets)
        full = {s: float(most_copies * sizes[s]) for s, w in weight.items() if s not in targets and w * unit > most_copies * sizes[s]}
        targets |= full or {s: w * unit for s, w in weight.items() if s not in targets}
    return targets


def route_words(patterns: dict[tuple, int], quotas: dict[str | None, int], most_copies: int) -> dict[tuple, int]:
    """Words that each pattern gives, by the cheapest flow that fills the quotas as far as they can be filled.

    ``patterns`` maps the sources of a pattern to its size.  The k-th
    repetition of a word costs more than all before it.  A path through the
    network costs what its first repetition costs, so the cheapest paths are
    those of the first copies, then those of the second, and so on.
    """
    room = dict(quotas)
    sent: dict[str | None, dict[tuple, int]] = {source: {} for source in quotas}

    def widen(pattern: tuple, most: int) -> int:
        """Send up to ``most`` words from ``pattern`` along a shortest path, which may move other patterns' words."""
        came: dict[tuple, tuple] = {pattern: ()}
        queue, seen = deque([pattern]), set()
        while queue:
            giver = queue.popleft()
            for source in giver:
                if source in seen or source not in room:
                    continue
                seen.add(source)
                if room[source]:
                    steps = [(giver, source)]
                    while came[steps[-1][0]]:
                        steps.append(came[steps[-1][0]])
                    # each step gives words to its source; all but the last take the place of words of the step before
                    amount = min(most, room[source], *(sent[s][steps[i][0]] for i, (_, s) in enumerate(steps[1:])))
                    room[source] -= amount
                    for i, (p, s) in enumerate(steps):
                        sent[s][p] = sent[s].get(p, 0) + amount
                        if i:
                            sent[s][steps[i - 1][0]] -= amount
                    return amount
                for other, words in sent[source].items():
                    if words and other not in came:
                        came[other] = (giver, source)
                        queue.append(other)
        return 0

    given = dict.fromkeys(patterns, 0)
    for _ in range(most_copies):
        for pattern, size in patterns.items():
            left = size
            while left and (amount := widen(pattern, left)):
                left -= amount
                given[pattern] += amount
    return given


def _fitted(pool: pa.Table) -> pa.Table:
    """Choose documents in seeded order as long as they fit into what is left of the pattern's words."""
    pool = pool.sort_by("position")
    left, extra = pool.column("rest")[0].as_py() - pool.column("position")[0].as_py(), []
    for size in pool.column("size").to_pylist():
        extra.append(size <= left)
        left -= size * extra[-1]
    return pa.table({"place": pool.column("place"), "fits": extra})


def mix_sources(documents: DataFrame, quotas: dict[str | None, int], most_copies: int = 2, seed: int = 0) -> DataFrame:
    """Add ``copies``, how often the mix takes each document (doc_id, sources: array of strings, size: long).

    The words that are taken for a source come near its quota in ``quotas``,
    or near ``most_copies`` times the source if the quota is above that.  A
    document of several sources counts for one of them.  The same rows, seed
    and quotas give the same copies.

    A null source is a source; null or empty ``sources``, and those without a
    quota, give nothing.  A null size counts as 0, and a document without
    words may get any number of copies.  Repeated rows are documents of their
    own.  Other columns stay; they are written to the shared folder, so leave
    texts out.  An old column ``copies`` is replaced.
    """
    spark = documents.sparkSession
    kept = [c for c in documents.columns if c.lower() != "copies"]
    own = F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row")
    pattern = F.to_json(F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))))
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    rows = documents.select(own, pattern.alias("pattern"), size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "size").alias("key"))
    # the running total is a written table, so that the same row has the same place each time
    summed = running_total(rows, F.col("size"), "pattern", "key", total="position").withColumn("place", F.monotonically_increasing_id())

    found = summed.groupBy("pattern").agg(F.sum("size").alias("size"), F.min("position").alias("start"), F.first(F.col("row.sources")).alias("sources")).orderBy("pattern").collect()
    members = {p.pattern: tuple(sorted(set(p.sources or []), key=lambda s: (s is None, s))) for p in found}
    given = route_words({members[p.pattern]: p.size for p in found}, quotas, most_copies)
    plan = [(p.pattern, p.start, *divmod(given[members[p.pattern]], max(p.size, 1))) for p in found]
    # one row for each combination of sources
    plan = F.broadcast(spark.createDataFrame(plan, "pattern string, start long, rounds long, rest long"))

    placed = summed.join(plan, "pattern").withColumn("position", F.col("position") - F.col("start"))
    close = (F.col("size") > 0) & (F.col("position") + F.col("size") > F.col("rest") - FITTED_WORDS) & (F.col("position") < F.col("rest") + FITTED_WORDS) & (F.col("rest") > 0)
    fitted = placed.where(close).select("pattern", "place", "position", "size", "rest").groupBy("pattern").applyInArrow(_fitted, "place long, fits boolean")
    extra = F.coalesce("fits", F.col("position") + F.col("size") <= F.col("rest"))
    return placed.join(fitted, "place", "left").select("row.*", (F.col("rounds") + extra.cast("long")).alias("copies"))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in a mix of half as many words again, the sources weighing 3, 1, 2, 3, 1, 2 and so on."""
    shared_root(spark)
    documents = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sizes = {s.source: s.size for s in documents.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()}
    weights = [REPORT_WEIGHTS[i % len(REPORT_WEIGHTS)] for i in range(len(sizes))]
    targets = source_targets(sizes, weights, REPORT_SHARE * sum(sizes.values()), REPORT_COPIES)
    mixed = mix_sources(documents.withColumn("sources", F.array("source")), {s: round(t) for s, t in targets.items()}, REPORT_COPIES)
    # one row for each source
    known = F.broadcast(spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "known string, source_size long, target double"))
    return mixed.join(known, F.col("source").eqNullSafe(F.col("known"))).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
