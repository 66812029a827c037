"""URL filters that judge each capture by the lists as they stood when it was fetched.

Lists change: an entry is added, taken off, added again. Dated entries become periods in which a
pattern was listed, and each capture meets only the periods that its fetch time lies in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_DAYS = 90


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL without user, port and final dot; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[:/?#]|\s*$)", 1), F.lit("")))


def url_patterns(url: Column) -> Column:
    """Patterns that cover a URL: its host, each parent domain, and the host with the whole path."""
    labels = F.split(url_host(url), r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.coalesce(F.regexp_extract(url, r"://[^/?#]*(/[^?#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(parents, F.array(F.concat(url_host(url), path))))


def listed_periods(entries: DataFrame) -> DataFrame:
    """``pattern, category, listed_from, listed_until`` from dated ``entries``.

    An entry has ``pattern``, ``category``, ``listed`` (true: put on the list, false: taken off) and
    ``effective_at``, and holds until the next one for its pattern and category; the last one has
    no end. Of entries at one instant, one that lists wins. Hosts match in any case, paths only in their
    own. Entries lacking a value or a host are ignored.
    """
    host = F.lower(F.trim(F.substring_index("pattern", "/", 1)))
    pattern = F.concat(host, F.regexp_extract(F.rtrim("pattern"), r"(?s)/.*", 0))
    dated = (entries.where((host != "") & F.expr("pattern IS NOT NULL AND category IS NOT NULL AND listed IS NOT NULL AND effective_at IS NOT NULL"))
             .groupBy(pattern.alias("pattern"), "category", "effective_at").agg(F.max("listed").alias("listed")))
    following = F.lead("effective_at").over(Window.partitionBy("pattern", "category").orderBy("effective_at"))
    return (dated.withColumn("listed_until", following).where("listed")
            .select("pattern", "category", F.col("effective_at").alias("listed_from"), "listed_until"))


def screen_captures(captures: DataFrame, entries: DataFrame, slice_days: int = SLICE_DAYS) -> DataFrame:
    """Return ``capture_id, url, fetched_at, blocked, categories, patterns``, one row for each capture.

    A capture is blocked if a pattern that covers its URL was listed at ``fetched_at``; a period
    includes its first instant and not its last. Captures without a URL or a time are never
    blocked. Repeated captures give one row. Both tables may have other columns.

    Time is cut into slices, and periods are joined by pattern and slice. A pattern whose listing
    changes often, or a host with very many captures, therefore meets few periods for each capture.
    """
    times = captures.agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")).collect()[0]
    width = slice_days * 86_400

    def slice_of(at: Column) -> Column:
        return F.floor(F.unix_seconds(at) / width)

    seen = captures.select("capture_id", "url", "fetched_at").distinct()
    first, last = (F.lit(t).cast("timestamp") for t in times)
    periods = listed_periods(entries).where((F.col("listed_from") <= last) & (F.coalesce("listed_until", last) >= first))
    periods = periods.withColumn("_slice", F.explode(F.sequence(
        slice_of(F.greatest("listed_from", first)), slice_of(F.least(F.coalesce("listed_until", last), last)))))
    keyed = seen.select("*", F.explode(url_patterns(F.col("url"))).alias("_pattern"), slice_of(F.col("fetched_at")).alias("_at"))
    active = ((F.col("_pattern") == F.col("pattern")) & (F.col("_at") == F.col("_slice")) & (F.col("fetched_at") >= F.col("listed_from"))
              & (F.col("listed_until").isNull() | (F.col("fetched_at") < F.col("listed_until"))))
    return (keyed.join(periods, active, "left").groupBy("capture_id", "url", "fetched_at")
            .agg(F.sort_array(F.collect_set("category")).alias("categories"), F.sort_array(F.collect_set("pattern")).alias("patterns"))
            .select("capture_id", "url", "fetched_at", (F.size("categories") > 0).alias("blocked"), "categories", "patterns"))
