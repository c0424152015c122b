"""Structured Streaming jobs over the three exports arriving as files.

Every job reads its inputs with the declared raw schemas, keeps progress and
state in a checkpoint folder, and publishes results to a table after each
micro-batch.  Publishing goes through ``foreachBatch`` into tables that take the
same batch twice without a change, or through the exactly-once file sink, so
a restart after a stop resumes from the checkpoint without losing or double
counting rows.

``run()`` processes everything available and stops (``availableNow``), the
usual way to run a stream as a scheduled catch-up; ``start()`` returns the
running query for continuous use.

Cleaning is applied per row exactly as in the batch jobs.  The distinct rows so
far are kept as a table beside the checkpoint, and whole-row repeats are dropped
however late they arrive, as the batch semantics require.  A micro-batch reads
only the stored rows of its own load days, so no state is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.config import RunSettings
from ledgerlens.functions.timing import MICROS_PER_HOUR, micros_between
from ledgerlens.operators import cleaning, reconcile, reports
from ledgerlens.operators.rules import flag_anomalies, late_refund
from ledgerlens.plans.stored_orders import StoredOrders
from ledgerlens.schemas import FLAG_COLUMNS, MONEY_SUM, PAYMENTS, RAW_SCHEMAS, REFUNDS, TABLES, clean_schema
from ledgerlens.sources.tables import ShopTables
from ledgerlens.streaming.published import DistinctRows, PublishedTable

SOURCE = "source_table"


def export_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the raw export files of ``table`` dropped into ``folder``, oldest first."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def _wide_schema() -> list[T.StructField]:
    seen, fields = set(), []
    for t in TABLES:
        for f in RAW_SCHEMAS[t].fields:
            if f.name not in seen:
                seen.add(f.name)
                fields.append(f)
    return fields


WIDE = _wide_schema()


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of all tables' rows, each tagged with its table, on a shared column set."""
    out = None
    for table, df in streams.items():
        have = set(df.columns)
        cols = [F.lit(table).alias(SOURCE)] + [
            (F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name) for f in WIDE
        ]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def split_tagged(batch: DataFrame) -> dict[str, DataFrame]:
    """Inverse of ``tagged_union`` for one micro-batch."""
    return {
        t: batch.where(F.col(SOURCE) == t).select(*[f.name for f in RAW_SCHEMAS[t].fields]) for t in TABLES
    }


class StreamJob:
    """A streaming query with its checkpoint and published table under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.checkpoint = f"{self.state_dir}/checkpoint"

    def writer(self):
        raise NotImplementedError

    def start(self) -> StreamingQuery:
        return self.writer().option("checkpointLocation", self.checkpoint).start()

    def run(self) -> None:
        """Process all rows available now, in micro-batches, then stop."""
        query = self.writer().option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


class ExportJob(StreamJob):
    """One export's cleaned rows, of which each micro-batch stores those that are new.

    Jobs that publish more override ``publish``.
    """

    def __init__(self, spark: SparkSession, table: str, folder: str, state_dir: str, files_per_trigger: int = 1):
        super().__init__(spark, state_dir)
        self.source = table
        self.stream = export_stream(spark, folder, table, files_per_trigger)
        self.taken = DistinctRows(spark, f"{self.state_dir}/rows", clean_schema(table))

    def publish(self, batch_id: int) -> None:
        """What to publish after a micro-batch besides its new rows."""

    def writer(self):
        def take_in(batch: DataFrame, batch_id: int) -> None:
            self.taken.add(batch_id, cleaning.keyed_rows(batch, self.source))
            self.publish(batch_id)

        return self.stream.writeStream.outputMode("append").foreachBatch(take_in)


class PaymentDedupJob(ExportJob):
    """Cleaned payments, each distinct row appended once to a Parquet table."""

    def __init__(self, spark: SparkSession, payments_folder: str, state_dir: str, files_per_trigger: int = 1):
        super().__init__(spark, PAYMENTS, payments_folder, state_dir, files_per_trigger)

    def current(self) -> DataFrame:
        return self.taken.all().select(*clean_schema(PAYMENTS).names)


class KeyedAggregateJob(ExportJob):
    """An aggregate by ``keys``, to which each micro-batch adds what its new rows come to.

    ``figures`` names the aggregate's other columns, each with the function that
    puts the figures of several micro-batches together.
    """

    def __init__(self, *source, aggregate: Callable[[DataFrame], DataFrame], keys: list[str], figures: dict[str, Callable[[str], Column]], files_per_trigger: int = 1):
        super().__init__(*source, files_per_trigger)
        self.aggregate, self.keys, self.figures = aggregate, keys, figures
        self.table = PublishedTable(self.spark, f"{self.state_dir}/table")

    def publish(self, batch_id: int) -> None:
        self.table.publish(batch_id, self.aggregate(self.taken.edition(batch_id)))

    def current(self) -> DataFrame:
        """The aggregate over all rows so far."""
        parts = self.table.all()
        return parts.groupBy(*self.keys).agg(*(put(c).cast(parts.schema[c].dataType).alias(c) for c, put in self.figures.items()))


def payment_totals_job(spark: SparkSession, payments_folder: str, state_dir: str, files_per_trigger: int = 1) -> KeyedAggregateJob:
    """Per order id, successful payment sum and earliest time, kept current as payments arrive."""
    return KeyedAggregateJob(
        spark, PAYMENTS, payments_folder, state_dir, files_per_trigger=files_per_trigger, keys=["order_id"],
        aggregate=lambda payments: reconcile.payment_totals(cleaning.successful_payments(payments)),
        figures={"success_sum": F.sum, "first_success_time": F.min},
    )


def refund_totals_job(spark: SparkSession, refunds_folder: str, state_dir: str, files_per_trigger: int = 1) -> KeyedAggregateJob:
    """Per order id, refund sum and earliest time, kept current as refunds arrive."""
    return KeyedAggregateJob(
        spark, REFUNDS, refunds_folder, state_dir, files_per_trigger=files_per_trigger, keys=["order_id"],
        aggregate=reconcile.refund_totals, figures={"refund_sum": F.sum, "first_refund_time": F.min},
    )


def hourly_gateway_windows_job(
    spark: SparkSession, payments_folder: str, state_dir: str, late_hours: int = 48, files_per_trigger: int = 1
) -> KeyedAggregateJob:
    """Successful payments per gateway and hour of payment time; rows loaded too late counted apart.

    A row is late when it was loaded more than ``late_hours`` after its
    payment time; undated rows are left out.
    """
    late = micros_between(F.col("payment_datetime"), F.col("ingested_at")) > F.lit(late_hours * MICROS_PER_HOUR)

    def by_hour(payments: DataFrame) -> DataFrame:
        dated = cleaning.successful_payments(payments).where(F.col("payment_datetime").isNotNull())
        return dated.groupBy(F.window("payment_datetime", "1 hour").start.alias("window_start"), "gateway", late.alias("late")).agg(
            F.count(F.lit(1)).alias("payments"),
            F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(MONEY_SUM).alias("paid_sum"),
        )

    return KeyedAggregateJob(
        spark, PAYMENTS, payments_folder, state_dir, files_per_trigger=files_per_trigger, keys=["window_start", "gateway", "late"],
        aggregate=by_hour, figures={"payments": F.sum, "paid_sum": F.sum},
    )


class OrderViewJob(StreamJob):
    """The stored order view kept current while the three exports arrive.

    Orders, payments and refunds come as one tagged stream, and each micro-batch
    is merged into the stored view.  Payments and refunds that arrive before
    their order are kept and count once it arrives; nothing is dropped for
    lateness.  Jobs that publish more override ``publish``.

    A micro-batch writes only the orders that it touches, but looks for them among
    all orders so far: for a long history raise ``files_per_trigger`` (files of
    each export in one micro-batch) instead of taking many small steps.
    """

    #: Whether the store counts amounts, for outlier fences.
    count_amounts = False

    def __init__(self, spark: SparkSession, folders: dict[str, str], state_dir: str, files_per_trigger: int = 1):
        super().__init__(spark, state_dir)
        self.store = StoredOrders(spark, f"{self.state_dir}/orders", count_amounts=self.count_amounts)
        self.stream = tagged_union({t: export_stream(spark, folders[t], t, files_per_trigger) for t in TABLES})

    def publish(self, batch_id: int) -> None:
        """What to publish after a micro-batch besides the stored view."""

    def writer(self):
        def merge(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                self.store.merge(ShopTables(*split_tagged(batch).values()))
            finally:
                batch.unpersist()
            self.publish(batch_id)

        return self.stream.writeStream.outputMode("append").foreachBatch(merge)


class DailyRevenueJob(OrderViewJob):
    """Daily revenue figures, published whole after each micro-batch (a row for each day)."""

    def __init__(self, spark: SparkSession, folders: dict[str, str], state_dir: str, files_per_trigger: int = 1):
        super().__init__(spark, folders, state_dir, files_per_trigger)
        self.daily = PublishedTable(spark, f"{self.state_dir}/daily")

    def publish(self, batch_id: int) -> None:
        self.daily.publish(batch_id, reports.daily_summary(self.store.view()))


class AlertJob(OrderViewJob):
    """Alerts that hold after each micro-batch (``alerts``), and those raised and withdrawn by it (``events``)."""

    def __init__(self, spark: SparkSession, folders: dict[str, str], state_dir: str, files_per_trigger: int = 1):
        super().__init__(spark, folders, state_dir, files_per_trigger)
        self.alerts = PublishedTable(spark, f"{self.state_dir}/alerts")
        self.events = PublishedTable(spark, f"{self.state_dir}/events")

    def current_alerts(self) -> DataFrame:
        raise NotImplementedError

    def publish(self, batch_id: int) -> None:
        self.alerts.publish(batch_id, self.current_alerts())
        now = self.alerts.edition(batch_id)
        before = self.alerts.edition(batch_id - 1) if batch_id else now.limit(0)
        raised = now.exceptAll(before).withColumn("raised", F.lit(True))
        self.events.publish(batch_id, raised.union(before.exceptAll(now).withColumn("raised", F.lit(False))))


class LateRefundJob(AlertJob):
    """Alerts on orders whose first refund came late."""

    def current_alerts(self) -> DataFrame:
        return self.store.view().where(late_refund()).select("order_id", "order_datetime", "first_refund_time")


class AnomalyJob(AlertJob):
    """Alerts on every order id and anomaly rule that one of its rows breaks."""

    count_amounts = True

    def __init__(self, spark: SparkSession, folders: dict[str, str], state_dir: str, settings: RunSettings, files_per_trigger: int = 1):
        super().__init__(spark, folders, state_dir, files_per_trigger)
        self.settings = settings

    def current_alerts(self) -> DataFrame:
        view = self.store.view()
        flagged = flag_anomalies(view, self.settings, self.store.fences(self.settings.iqr_factor))
        flags = F.explode(F.array(*(F.when(F.col(f), F.lit(f)) for f in FLAG_COLUMNS)))
        return flagged.select("order_id", flags.alias("flag")).where("flag is not null").distinct()
