"""Filling in web archive records that only say a page had not changed.

A crawler that gets "304 Not Modified" stores a revisit record without a body. Each is joined as of its time with the
latest earlier full response of the same canonical URL; if the validators agree, the record gets that body and
the headers that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.sources.sinks import write_table

#: Headers that a 304 response sends anew (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Query parameters that only track visitors.
_TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid)"


def canonical_url(url: Column) -> Column:
    """URL without scheme, user, leading www, default port, fragment, tracking parameters and final slash.

    The host is in lower case and the other parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\d*\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: ~p.rlike(f"^(?i){_TRACKING}=") & (p != ""))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.map_values(F.map_filter(headers, lambda k, v: F.lower(k) == name)), F.lit(0))


def latest_before(records: DataFrame, by: str, at: str, id_: str, value: Column, parts: int | None = None) -> DataFrame:
    """For each record, the latest non-null ``value`` of its ``by`` at or before it: columns of ``records`` and latest.

    Records are cut into equal ranges of (by, at, id), so one key with a third of all rows is spread like any other. The
    last value of each range is handed on to the ranges that go on with its key.
    """
    parts = parts or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = records.withColumn("_value", value).repartitionByRange(parts, by, at, id_).withColumn("_part", F.spark_partition_id())
    ranged = write_table(ranged, "ranges")  # fixes the ranges for both uses
    within = Window.partitionBy("_part", by).orderBy(at, id_)
    key_parts = ranged.groupBy(by, "_part").agg(F.max(F.when(F.col("_value").isNotNull(), F.struct(at, id_, "_value"))).alias("_last"))
    spread = key_parts.groupBy(by).agg(F.count("*").alias("n")).where("n > 1").select(by)  # at most one per border
    earlier = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    handed = key_parts.join(spread, by).select(by, "_part", F.last("_last._value", ignorenulls=True).over(earlier).alias("_handed"))
    own = ranged.withColumn("_own", F.last("_value", ignorenulls=True).over(within))
    return own.join(handed, [by, "_part"], "left").withColumn("latest", F.coalesce("_own", "_handed")).drop("_own", "_handed", "_value", "_part")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record, with the content it stands for.

    Takes record_id, url, captured_at, kind ('response' or 'revisit'), status, headers (a map) and body. Returns record_id,
    url, captured_at, source_id, outcome, headers and body. The outcome is ``resolved``, ``changed`` (ETags differ, or
    without these the Last-Modified dates) or ``no response`` (no earlier full response, or no URL or time); body is null
    unless resolved. A full response has status 200 and a body. At equal times the smaller record_id is earlier.
    Repeated record ids count once.
    """
    records = records.select("record_id", "url", "captured_at", "kind", "status", "headers", "body").where("record_id is not null")
    full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("body").isNotNull()
    facts = records.where(full | (F.col("kind") == "revisit")).select(
        "record_id",
        F.coalesce(canonical_url(F.col("url")), F.concat(F.lit("?"), "record_id")).alias("key"),
        "captured_at",
        "kind",
        _header(F.col("headers"), "etag").alias("etag"),
        _header(F.col("headers"), "last-modified").alias("modified"),
    )
    response = F.when((F.col("kind") == "response") & F.col("captured_at").isNotNull(), F.struct("record_id", "etag", "modified"))
    found = latest_before(facts, "key", "captured_at", "record_id", response).where("kind = 'revisit'")
    tag, date = F.col("latest.etag"), F.col("latest.modified")
    same = F.when(F.col("etag").isNotNull() & tag.isNotNull(), _weak(F.col("etag")) == _weak(tag)).otherwise(
        F.coalesce(F.col("modified") == date, F.lit(True))
    )
    outcome = F.when(F.col("latest").isNull() | F.col("captured_at").isNull(), "no response").when(same, "resolved").otherwise("changed")
    found = found.select(F.col("record_id").alias("_id"), F.col("latest.record_id").alias("source_id"), outcome.alias("outcome")).distinct()

    one = Window.partitionBy("record_id").orderBy("captured_at", "url")
    revisits = records.where("kind = 'revisit'").drop("body").withColumn("_n", F.row_number().over(one)).where("_n = 1")
    sources = records.where(full).select("record_id", F.col("headers").alias("_headers"), "body")
    sources = sources.withColumn("_n", F.row_number().over(Window.partitionBy("record_id").orderBy(F.xxhash64("body")))).where("_n = 1")
    joined = revisits.join(found.dropDuplicates(["_id"]), F.col("record_id") == F.col("_id"))
    wanted = F.when(F.col("outcome") == "resolved", F.col("source_id"))
    joined = joined.withColumn("_source", wanted).join(sources.select(F.col("record_id").alias("_source"), "_headers", "body"), "_source", "left")
    return joined.select("record_id", "url", "captured_at", "source_id", "outcome", _merged(F.col("_headers"), F.col("headers")).alias("headers"), "body")


def _weak(tag: Column) -> Column:
    """ETags compare without the mark of a weak one."""
    return F.regexp_replace(F.trim(tag), "^W/", "")


def _lowered(headers: Column) -> Column:
    """Headers by name in lower case. Values of a name that comes several times are joined, as HTTP allows."""
    headers = F.coalesce(headers, F.create_map().cast("map<string,string>"))
    names = F.transform(F.map_keys(headers), F.lower)

    def values(name: Column) -> Column:
        found = F.filter(F.map_entries(headers), lambda e: (F.lower(e["key"]) == name) & e["value"].isNotNull())
        return F.when(F.size(found) > 0, F.array_join(F.transform(found, lambda e: e["value"]), ", "))

    joined = F.map_from_entries(F.transform(F.array_distinct(names), lambda n: F.struct(n.alias("key"), values(n).alias("value"))))
    once = F.size(F.array_distinct(names)) == F.size(names)  # nearly always, and far cheaper
    return F.when(once, F.map_from_arrays(names, F.map_values(headers))).otherwise(joined)


def _merged(stored: Column, sent: Column) -> Column:
    """The stored headers, in lower case, with those that a 304 may update taken from the revisit."""
    sent = _lowered(sent)
    new = F.map_filter(sent, lambda k, v: k.isin(*UPDATED_HEADERS) & v.isNotNull())
    old = F.map_filter(_lowered(stored), lambda k, v: ~F.array_contains(F.map_keys(new), k))
    return F.when(stored.isNull(), sent).otherwise(F.map_concat(old, new))
