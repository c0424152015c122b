"""Reports over the flagged order view: daily figures, counts, totals, statistics.

Daily revenue and daily anomaly counts share one grouping by order day, so
the summary report is a single aggregate (one shuffle of at most one row per
day and task) rather than two aggregates and a join.  Money is booked on the
order day whatever the payment or refund time; undated orders leave the
daily figures but stay in totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.rules import any_flag
from ledgerlens.schemas import FLAG_COLUMNS, MONEY_NET, MONEY_SUM

DAILY_MONEY = ("orders_placed", "payments_success_sum", "refunds_sum", "net_revenue")


def _money_aggs(count_name: str = "orders_placed") -> list[Column]:
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum("success_sum").cast(MONEY_SUM).alias("payments_success_sum"),
        F.sum("refund_sum").cast(MONEY_SUM).alias("refunds_sum"),
    ]


def _with_net(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "net_revenue", (F.col("payments_success_sum") - F.col("refunds_sum")).cast(MONEY_NET)
    )


def _flag_counts() -> list[Column]:
    return [F.count_if(F.col(f)).alias(f) for f in FLAG_COLUMNS]


def dated(view: DataFrame) -> DataFrame:
    """Rows with an order time, keyed by their calendar day."""
    return view.where(F.col("order_datetime").isNotNull()).withColumn(
        "date", F.col("order_datetime").cast("date")
    )


def daily_summary(view: DataFrame) -> DataFrame:
    """Per order day: rows placed, money paid and refunded, and net revenue."""
    out = dated(view).groupBy("date").agg(*_money_aggs())
    return _with_net(out).select("date", *DAILY_MONEY)


def daily_anomaly_counts(flagged: DataFrame) -> DataFrame:
    """Per order day: rows on which each of the eight flags is true."""
    return dated(flagged).groupBy("date").agg(*_flag_counts()).select("date", *FLAG_COLUMNS)


def daily_report(flagged: DataFrame) -> DataFrame:
    """Daily revenue beside daily anomaly counts, in one aggregate."""
    out = dated(flagged).groupBy("date").agg(*_money_aggs(), *_flag_counts())
    return _with_net(out).select("date", *DAILY_MONEY, *FLAG_COLUMNS)


def report_figures(flagged: DataFrame) -> DataFrame:
    """The daily report's rows and one row for all orders (``overall``), undated ones included, in one aggregate.

    Orders without a date have a row of their own, with a null ``date``.
    """
    by_day = flagged.withColumn("date", F.col("order_datetime").cast("date")).groupingSets([["date"], []], "date")
    out = by_day.agg((F.grouping_id() > 0).alias("overall"), *_money_aggs(), *_flag_counts())
    return _with_net(out).select("overall", "date", *DAILY_MONEY, *FLAG_COLUMNS)


def daily_rows(figures: DataFrame) -> DataFrame:
    """The daily report among ``report_figures``."""
    return figures.where("not overall and date is not null").drop("overall")


def monthly_summary(view: DataFrame) -> DataFrame:
    """Per calendar month of the order (first day of the month): rows and money."""
    out = (
        dated(view).withColumn("month", F.trunc("date", "month"))
        .groupBy("month").agg(*_money_aggs())
    )
    return _with_net(out).select("month", *DAILY_MONEY)


def flagged_rows(flagged: DataFrame) -> DataFrame:
    """Rows with at least one true flag, all columns kept."""
    return flagged.where(any_flag())


def anomaly_counts_row(flagged: DataFrame) -> DataFrame:
    """One row with the true count of each flag (0 when none)."""
    return flagged.agg(*_flag_counts())


def anomaly_totals(flagged: DataFrame) -> DataFrame:
    """One row per flag name with its true count, undated rows included."""
    stacked = ", ".join(f"'{f}', {f}" for f in FLAG_COLUMNS)
    return anomaly_counts_row(flagged).selectExpr(
        f"stack({len(FLAG_COLUMNS)}, {stacked}) as (flag, true_count)"
    )


def row_counts(view: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Row totals for the report metadata, as one row.

    ``total_orders`` and ``filtered_orders`` both count the view after any
    date filter; payments and refunds count every cleaned row.
    """
    o = view.agg(F.count(F.lit(1)).alias("total_orders"))
    p = payments.agg(F.count(F.lit(1)).alias("total_payments"))
    r = refunds.agg(F.count(F.lit(1)).alias("total_refunds"))
    return o.crossJoin(p).crossJoin(r).select(
        "total_orders", "total_payments", "total_refunds", F.col("total_orders").alias("filtered_orders")
    )


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each column.

    The columns are unpivoted and grouped by name, so each statistic is one
    distributed aggregate.  ``percentile`` is exact; it is applied to report
    rows (one per day), a set bounded by the days in the data's span.
    """
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("kv")
    ).select("kv.column_name", "kv.value")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("q"),
        F.max("value").alias("max"),
    )
    # every column has its row, also when the report is empty
    named = df.sparkSession.createDataFrame(list(enumerate(columns)), "place int, column_name string")
    return named.join(stats, "column_name", "left").orderBy("place").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )
