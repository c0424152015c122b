"""Full responses for web-archive revisits that were answered "not modified".

Such a revisit has no body.  It belongs to the latest earlier full response of
the same canonical address, provided that the validators (entity tag, or else
the modification date) agree.  The resolved record takes that response's body
and headers, updated by those headers that a "not modified" answer may renew.

The records are laid out by address and time, so a very frequent address is
spread over many tasks.  Each task finds earlier responses among its own rows;
what earlier tasks hold of the same address comes in as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import bind
from ledgerlens.plans.workspace import shared_root

FULL, NOT_MODIFIED = 200, 304
#: Headers of a "not modified" answer that replace those of the stored response.
RENEWED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "via", "warning")

RESULT_COLUMNS = ["record_id", "url", "captured_at", "status", "outcome", "source_id", "headers", "payload"]


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, default port, fragment and tracking parameters, its host in lower case; null without ://."""
    rest = F.regexp_extract(url, r"(?s)^[^:/?#]+://([^#]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r":(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"(?s)^[^/?]*(.*)$", 1), r"(?<=[?&])utm_[^&]*(&|$)", "")
    path = F.regexp_replace(path, r"[?&]$", "")
    return F.when(host != "", F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))))


def plain_headers(headers: Column) -> Column:
    """The headers with names in lower case; of several that then agree, the first."""
    named = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return bind(named, lambda n: F.map_from_entries(F.filter(n, lambda e, i: F.array_position(F.transform(n, lambda x: x["key"]), e["key"]) == i + 1)))


def _same_content(old: Column, new: Column) -> Column:
    """Whether the validators allow ``new`` to stand for ``old``: entity tags if the revisit has one, or else dates."""
    weak = r"^W/"
    by_tag = F.regexp_replace(F.coalesce(old["etag"], F.lit("")), weak, "") == F.regexp_replace(new["etag"], weak, "")
    by_date = F.coalesce(old["modified"], F.lit("")) == new["modified"]
    return F.when(new["etag"].isNotNull(), by_tag).when(new["modified"].isNotNull(), by_date).otherwise(F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the "not modified" rows of ``records`` and pass the others on.

    ``records`` has record_id (long), url, captured_at (timestamp), status
    (int), headers (map of strings) and payload.  The result has these columns
    and outcome and source_id: ``response`` for rows other than revisits,
    ``resolved`` with the id of the response used, ``changed`` if the latest
    earlier response has other validators, ``missing`` if there is none.  Of
    records captured at one time, the smaller record_id is earlier.  A
    revisit without address or time is ``missing``.  Unresolved revisits keep
    their own headers and have a null payload.  Rows keep their number as long
    as record_id is unique among full responses; other columns are ignored.
    """
    shared_root(records.sparkSession)
    records = records.select("record_id", "url", "captured_at", "status", plain_headers(F.col("headers")).alias("headers"), "payload")
    known = F.struct(F.col("record_id").alias("source_id"), F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    moments = records.where(F.col("status").isin(FULL, NOT_MODIFIED)).select("record_id", "captured_at", canonical_url(F.col("url")).alias("address"), F.when(F.col("status") == FULL, known).alias("full"))
    moments = moments.where("address is not null and captured_at is not null and record_id is not null")
    laid = moments.repartitionByRange("address", "captured_at", "record_id").withColumn("part", F.spark_partition_id()).checkpoint()

    before = Window.partitionBy("address", "part").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    last = laid.where("full is not null").groupBy("address", "part").agg(F.max_by("full", F.struct("captured_at", "record_id")).alias("last"))
    parts = laid.select("address", "part").distinct().join(last, ["address", "part"], "left")
    earlier = Window.partitionBy("address").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("address", "part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = laid.withColumn("before", F.last("full", ignorenulls=True).over(before)).where("full is null").join(carried, ["address", "part"])
    # one row for repeated revisits, which all find the same
    moment = ["record_id", "address", "captured_at"]
    found = found.groupBy(*moment).agg(F.max(F.coalesce("before", "carried")).alias("source"))

    revisits = records.where(F.col("status") == NOT_MODIFIED).drop("payload").withColumn("address", canonical_url(F.col("url"))).join(found, moment, "left")
    own = F.struct(F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    outcome = F.when(F.col("source").isNull(), "missing").when(_same_content(F.col("source"), own), "resolved").otherwise("changed")
    revisits = revisits.withColumn("outcome", outcome).withColumn("source_id", F.when(F.col("outcome") == "resolved", F.col("source.source_id")))
    stored = records.where(F.col("status") == FULL).select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored"), "payload")
    resolved = revisits.join(stored, "source_id", "left")
    renewed = F.map_filter("headers", lambda k, _: k.isin(*RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.coalesce(F.map_contains_key(renewed, k), F.lit(False))), renewed)
    resolved = resolved.withColumn("headers", F.when(F.col("stored").isNotNull(), merged).otherwise(F.col("headers")))
    others = records.where(F.coalesce(F.col("status") != NOT_MODIFIED, F.lit(True))).withColumns({"outcome": F.lit("response"), "source_id": F.lit(None).cast("long")})
    return others.select(*RESULT_COLUMNS).union(resolved.select(*RESULT_COLUMNS))
