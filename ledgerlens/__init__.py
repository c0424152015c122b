"""ledgerlens: order, payment and refund reconciliation with anomaly flags, on Spark.

The library cleans three raw shop exports (orders, payment attempts, refunds),
reconciles them per order, flags eight kinds of anomalies and writes daily,
per-order and run-level reports.  Every step is a DataFrame transformation,
so the same code runs on a laptop session and on a large cluster.
"""

from ledgerlens.config import RunSettings

__all__ = ["RunSettings"]
