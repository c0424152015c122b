"""The order view kept as a stored table that newly loaded rows are merged into.

Plain Parquet tables lie under one folder, each with a folder for every merge:

- ``shop_orders``, ``payments`` and ``refunds`` hold the cleaned rows that the merge
  brought, without repeats of earlier ones;
- ``totals`` holds what these payments and refunds add to each order id;
- ``view`` holds the order view of every id that the merge touched.  It takes the
  place of what earlier merges wrote for these ids;
- ``amounts`` (if asked for) counts the new order rows of each amount, so that the
  outlier fences follow every merge without reading the view;
- ``merges`` gets a row when all of this is written.  Readers see only merges
  that have one, and the next merge takes the place of one that was stopped.

So a merge writes as much as it changes, however much is stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import cleaning, reconcile
from ledgerlens.operators.quantiles import Fences, amount_fences
from ledgerlens.schemas import MONEY, MONEY_SUM, ORDERS, PAYMENTS, REFUNDS, REQUIRED_KEYS, TABLES, check_columns, clean_schema
from ledgerlens.sources.tables import ShopTables
from ledgerlens.streaming.published import BATCH, DistinctRows, PublishedTable

BUCKET, AGAIN = "bucket", "again"
BUCKET_FIELD = T.StructField(BUCKET, T.IntegerType())
TOTALS = [
    T.StructField("success_sum", MONEY_SUM),
    T.StructField("first_success_time", T.TimestampNTZType()),
    T.StructField("gateways_used", T.ArrayType(T.StringType())),
    T.StructField("refund_sum", MONEY_SUM),
    T.StructField("first_refund_time", T.TimestampNTZType()),
]
TOTALS_SCHEMA = T.StructType([T.StructField("order_id", T.StringType()), *TOTALS, BUCKET_FIELD])
VIEW_COLUMNS = [*clean_schema(ORDERS).names, *(f.name for f in TOTALS)]
VIEW_SCHEMA = T.StructType([*clean_schema(ORDERS), *TOTALS, T.StructField(AGAIN, T.IntegerType())])
AMOUNT_SCHEMA = T.StructType([T.StructField("order_amount", MONEY), T.StructField("count", T.LongType())])

#: Bits that mark which hashes a set of ids has: at most half a million rows of 64 to broadcast.
HASH_BITS = 2**25


def rows_of_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``order_id`` is in ``ids``, which has each id once.

    Only rows whose hash an id has as well are shuffled to compare the ids
    themselves.  So what a merge shuffles follows its own rows, not all stored ones.
    """
    place = F.pmod(F.xxhash64("order_id"), F.lit(HASH_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = ids.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("marks"))
    hashed = rows.withColumns({"word": word, "bit": bit}).join(F.broadcast(marks), "word").where(F.getbit("marks", "bit") == 1)
    # a semi join would be moved ahead of the marks
    return hashed.join(ids, "order_id").select(*rows.columns)


@dataclass(frozen=True)
class StoredCounts:
    payments: int
    refunds: int


class StoredOrders:
    """Cleaned rows and the order view under ``folder``, for exports that arrive in batches.

    A merge looks up earlier rows only in those of the ``buckets`` parts, dealt by
    ``order_id``, that it touches.  ``count_amounts`` keeps what ``fences`` needs.
    Both must stay the same for one folder.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16, count_amounts: bool = False):
        self.spark = spark
        self.buckets = buckets
        self.count_amounts = count_amounts
        self._columns: dict[tuple[str, str], list[Column]] = {}
        folder = folder.rstrip("/")
        self.taken = {t: DistinctRows(spark, f"{folder}/{t}", T.StructType([*clean_schema(t), BUCKET_FIELD])) for t in TABLES}
        self.totals = PublishedTable(spark, f"{folder}/totals", TOTALS_SCHEMA)
        self.views = PublishedTable(spark, f"{folder}/view", VIEW_SCHEMA)
        self.amounts = PublishedTable(spark, f"{folder}/amounts", AMOUNT_SCHEMA)
        self.merges_path = f"{folder}/merges"

    def _cleaned(self, raw: DataFrame, table: str) -> DataFrame:
        """Typed rows with all required ids, and their bucket."""
        form = (table, raw.schema.simpleString())
        if form not in self._columns:
            # many expressions, the same for every batch
            typed = cleaning.typed_columns(check_columns(raw, table).schema, table)
            own = [(typed[f.name] if f.name in typed else F.lit(None).cast(f.dataType)).alias(f.name) for f in clean_schema(table)]
            self._columns[form] = [*own, self._bucket(typed["order_id"])]
        return raw.select(*self._columns[form]).dropna(subset=list(REQUIRED_KEYS[table]))

    def _bucket(self, order_id: Column) -> Column:
        return F.pmod(F.xxhash64(order_id), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def merges(self) -> int:
        """Number of merges taken in so far, which is also the number of the next one."""
        try:
            return self.spark.read.schema("merge int").parquet(self.merges_path).count()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0

    def merge(self, exports: ShopTables) -> None:
        """Take in a batch of raw rows and bring the view of every order that it touches up to date."""
        merge = self.merges()
        for table, taken in self.taken.items():
            taken.add(merge, self._cleaned(exports.get(table), table))
        new = reduce(DataFrame.union, (taken.edition(merge).select(BUCKET) for taken in self.taken.values()))
        if buckets := sorted(r[BUCKET] for r in new.distinct().collect()):
            self._rebuild(buckets)
            self.spark.range(1).select(F.lit(merge).alias("merge")).coalesce(1).write.mode("append").parquet(self.merges_path)

    def _rebuild(self, buckets: list[int]) -> None:
        """Write the view of the orders that the rows of the merge under way touch, all in ``buckets``."""
        merge = self.merges()
        orders, payments, refunds = (self.taken[t].edition(merge) for t in TABLES)
        added = reconcile.order_totals(cleaning.successful_payments(payments), refunds)
        self.totals.publish(merge, added.select("*", self._bucket(F.col("order_id"))))
        if self.count_amounts:
            self.amounts.publish(merge, orders.groupBy("order_amount").count())
        touched = orders.select("order_id").union(self.totals.edition(merge).select("order_id")).distinct()
        orders, totals = (t.all().where((F.col(BATCH) <= merge) & F.col(BUCKET).isin(buckets)) for t in (self.taken[ORDERS], self.totals))
        if merge:  # the first one has a single row of totals for each id
            orders, totals = (rows_of_ids(rows, touched) for rows in (orders, totals))
            totals = reconcile.summed_totals(totals)
        orders = orders.select(*clean_schema(ORDERS).names, (F.col(BATCH) < merge).cast("int").alias(AGAIN))
        view = reconcile.with_totals(orders, totals)
        self.views.publish(merge, view.select(*VIEW_COLUMNS, AGAIN), (AGAIN,))

    def rows(self, table: str) -> DataFrame:
        """Distinct cleaned rows of ``table`` taken in so far."""
        return self._merged(self.taken[table]).select(*clean_schema(table).names)

    def _merged(self, table: PublishedTable) -> DataFrame:
        """The rows of all merges that were not stopped."""
        merges = self.merges()
        return table.all().where(F.col(BATCH) < merges) if merges else self.spark.createDataFrame([], T.StructType([*table.schema, T.StructField(BATCH, T.IntegerType())]))

    def counts(self) -> StoredCounts:
        """Numbers of distinct cleaned payments and refunds taken in so far."""
        return StoredCounts(self.rows(PAYMENTS).count(), self.rows(REFUNDS).count())

    def view(self) -> DataFrame:
        """The stored order view: what the last merge that touched an order wrote for it."""
        rows = self._merged(self.views)
        # only ids that were there before can have older rows
        renewed = rows.where(F.col(AGAIN) == 1).groupBy(F.col("order_id").alias("id")).agg(F.max(BATCH).alias("last"))
        return rows.join(renewed, (F.col("order_id") == F.col("id")) & (F.col(BATCH) < F.col("last")), "left_anti").select(*VIEW_COLUMNS)

    def fences(self, factor: float = 1.5) -> Fences:
        """Outlier fences of all stored order rows, from the counted amounts."""
        if not self.count_amounts:
            raise ValueError("fences need a store that counts amounts (count_amounts=True)")
        return amount_fences(self._merged(self.amounts), factor, rows="count")
