"""Resolving not-modified captures of a web archive.

A crawler that is told "not modified" stores a revisit record without a
body. Its content is that of the latest earlier full response for the same
canonical URL, if the validators (ETag, else Last-Modified) agree; headers that
a not-modified reply may update are taken from the revisit.

The as-of join runs over distinct instants of a URL within a stretch of time, and
what a stretch inherits is looked up among one row per URL and stretch, so a
URL holding a large part of all captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCHES = 64
#: Headers that a not-modified reply may update in the stored response.
PERMITTED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment; an empty path is ``/``."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substr(bare, F.length(site) + 1)
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(site, F.when(rest.startswith("/") | (site == ""), rest).otherwise(F.concat(F.lit("/"), rest)))


def weak_tag(tag: Column) -> Column:
    return F.regexp_replace(tag, "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with the response it stands for.

    ``captures``: record_id, url, captured_at (timestamp), is_revisit, etag,
    last_modified, headers (map, lower-case names), body. Returns one row per revisit: record_id,
    url, captured_at, ``source_id`` (record of the response), ``outcome``,
    ``headers`` merged, and ``body``. Outcomes: ``resolved``; ``changed`` when validators
    disagree; ``unverified`` when the two records share no validator; ``missing`` when no full response is earlier,
    or URL or time is NULL. Only resolved rows have source_id and body; the others
    keep their own headers. Of responses at the same instant the largest record_id counts,
    and of a response stored more than once any one copy.
    """
    rows = captures.select(
        "record_id", "url", "captured_at", "is_revisit", "etag", "last_modified", "headers",
        canonical_url(F.col("url")).alias("site"), F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
    )
    revisits = rows.where("is_revisit")
    full = F.when(~F.coalesce("is_revisit", F.lit(False)), F.struct("at", "record_id"))
    cuts = rows.agg(F.percentile_approx("at", [i / STRETCHES for i in range(1, STRETCHES)], 1000)).first()[0] or []
    stretch = F.size(F.filter(F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<bigint>"), lambda cut: cut < F.col("at")))
    instants = (
        rows.where("site is not null and at is not null")
        .groupBy("site", "at").agg(F.max(full).alias("full"))
        .withColumn("stretch", stretch).checkpoint()
    )
    earlier = Window.partitionBy("site", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("site").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (
        instants.groupBy("site", "stretch").agg(F.max("full").alias("last"))
        .withColumn("inherited", F.max("last").over(before)).drop("last")
    )
    latest = (
        instants.withColumn("own", F.max("full").over(earlier))
        .join(inherited, ["site", "stretch"])
        .select("site", "at", F.coalesce("own", "inherited")["record_id"].alias("source_id"))
        .where("source_id is not null").checkpoint()
    )
    source = captures.select(
        F.col("record_id").alias("source_id"), F.col("etag").alias("old_etag"),
        F.col("last_modified").alias("old_modified"), F.col("headers").alias("old_headers"), "body",
    ).dropDuplicates(["source_id"])
    tags = weak_tag(F.col("etag")) == weak_tag(F.col("old_etag"))
    agree = F.coalesce(tags, F.col("last_modified") == F.col("old_modified"))
    outcome = (
        F.when(F.col("source_id").isNull(), "missing").when(agree, "resolved").when(~agree, "changed").otherwise("unverified")
    )
    updates = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    kept = F.map_filter("old_headers", lambda name, _: ~F.coalesce(F.map_contains_key(updates, name), F.lit(False)))
    merged = F.coalesce(F.map_concat(kept, updates), "old_headers", updates)
    resolved = F.col("outcome") == "resolved"
    return (
        revisits.join(latest, ["site", "at"], "left").join(source, "source_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "record_id", "url", "captured_at", F.when(resolved, F.col("source_id")).alias("source_id"), "outcome",
            F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("body")).alias("body"),
        )
    )
