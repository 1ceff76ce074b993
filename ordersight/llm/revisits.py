"""Resolve not-modified revisits of a web archive to the full responses they refer to.

A revisit record (status 304) has no body of its own. It stands for the latest earlier full
response of the same canonical URL, provided that their validators agree. The as-of join works in
two steps, so that a URL with very many captures is spread over its time spans: within a span by a
running window, and across spans over one summary row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a not-modified answer that describe that message, not the stored response.
OWN_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, letter case of the host, default port, fragment, tracking
    parameters or trailing slash."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"(?i)(?<=[?&])(utm_[^&=]*|gclid|fbclid)(=[^&]*)?(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"[?&/]+$", ""))


def lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of several spellings of one name, the last in the map stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def merged_headers(stored_headers: Column, fresh: Column) -> Column:
    """Stored headers, replaced or joined by those fresh ones that may update them."""
    allowed = F.map_filter(fresh, lambda name, _: ~name.isin(OWN_HEADERS))
    return F.map_concat(F.map_filter(stored_headers, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def resolve_revisits(captures: DataFrame, span: str = "day") -> DataFrame:
    """One row per revisit: record_id, canonical_url, captured_at, outcome, response_id, headers.

    ``captures`` has record_id, url, captured_at, status and headers. A full response has status 200,
    a revisit 304; others are ignored. ``outcome`` is ``resolved``; ``validator_mismatch`` if entity tags,
    or without a pair of them modification dates, differ; ``no_validator`` if there is no such pair; or
    ``no_response`` if nothing full was captured strictly earlier. Only resolved and unvalidated
    revisits get headers. Of full responses captured at the same moment the largest record_id counts.
    Revisits without a URL or time have no response. Repeated rows are resolved one by one.
    """
    events = captures.select(
        "record_id", canonical_url(F.col("url")).alias("canonical_url"), "captured_at", "status",
        lower_names(F.col("headers")).alias("own"), F.unix_micros("captured_at").alias("at"), F.date_trunc(span, "captured_at").alias("span"),
    ).where(F.col("status").isin(200, 304))
    full = F.when(
        (F.col("status") == 200) & F.col("at").isNotNull() & F.col("canonical_url").isNotNull(),
        F.struct(F.col("record_id").alias("response_id"), F.col("own").alias("headers")),
    )
    order = F.when(full.isNotNull(), F.struct("at", "record_id"))

    spans = events.where(full.isNotNull()).groupBy("canonical_url", "span").agg(F.max_by(full, order).alias("last"))
    active = events.where("canonical_url IS NOT NULL AND span IS NOT NULL").select("canonical_url", "span").distinct()
    before = Window.partitionBy("canonical_url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = active.join(spans, ["canonical_url", "span"], "left").select(
        F.col("canonical_url").alias("u"), F.col("span").alias("s"), F.last("last", ignorenulls=True).over(before).alias("carried")
    )
    inside = Window.partitionBy("canonical_url", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        events.withColumn("recent", F.max_by(full, order).over(inside))
        .where("status = 304")
        .join(carried, (F.col("canonical_url") == F.col("u")) & (F.col("span") == F.col("s")), "left")
        .withColumn("found", F.coalesce("recent", "carried"))
    )

    def both(name: str, change: str = "") -> tuple[Column, Column]:
        return tuple(F.regexp_replace(F.element_at(h, name), change, "") for h in (F.col("own"), F.col("found.headers")))

    tag, stored_tag = both("etag", "^W/")
    date, stored_date = both("last-modified")
    same = F.coalesce(tag == stored_tag, date == stored_date)
    outcome = (
        F.when(F.col("found").isNull(), "no_response").when(same.isNull(), "no_validator").when(same, "resolved").otherwise("validator_mismatch")
    )
    usable = F.col("outcome").isin("resolved", "no_validator")
    return found.withColumn("outcome", outcome).select(
        "record_id", "canonical_url", "captured_at", "outcome",
        F.when(usable, F.col("found.response_id")).alias("response_id"),
        F.when(usable, merged_headers(F.col("found.headers"), F.col("own"))).alias("headers"),
    )
