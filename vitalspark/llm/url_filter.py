"""Block and allow lists applied as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A host name has at most so many labels.
MOST_LABELS = 127


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.$", ""), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated entries into intervals: ``domain``, ``action``, ``valid_from``, ``valid_to``.

    An entry holds from its date until the domain's next one. Of entries of one domain and date
    the last action by name counts. Entries without a domain or date are left out; an action of
    null ends the domain's listing.
    """
    dated = (
        entries.filter("domain is not null and listed_at is not null")
        .groupBy(F.lower("domain").alias("domain"), F.col("listed_at").alias("valid_from"))
        .agg(F.max("action").alias("action"))
    )
    later = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return dated.withColumn("valid_to", later).filter("action is not null")


def filter_urls(captures: DataFrame, entries: DataFrame, key: str = "page_id", period_days: int = 30) -> DataFrame:
    """Decide every capture by the list entries in force at its fetch time.

    ``captures`` has ``key``, ``url`` and ``fetched_at``; ``entries`` has ``domain``, ``action``
    ("block" or "allow") and ``listed_at``. An entry covers its domain and all below it, and the
    most specific one in force decides. Returns ``key``, ``host``, ``fetched_at``, ``domain``,
    ``action`` and ``blocked``. Captures without host or time, or without an entry, are not blocked
    and have a null ``domain`` and ``action``. Repeated captures stay repeated.

    Both sides meet by domain and period, so the many captures of one host and the many entries
    of one domain are dealt over as many tasks as there are periods.
    """
    period = lambda at: F.floor(F.unix_seconds(F.col(at).cast("timestamp")) / (86400 * period_days))
    asked = captures.select(key, host_of(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    names = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - MOST_LABELS + 1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    instants = asked.filter("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    last = instants.agg(F.max(period("fetched_at"))).first()[0]
    if last is None:
        last = 0
    spans = validity(entries).withColumn("first", period("valid_from")).filter(F.col("first") <= last)
    spans = spans.withColumn(
        "period", F.explode(F.sequence("first", F.least(F.coalesce(period("valid_to"), F.lit(last)), F.lit(last))))
    )
    listed = (
        instants.select("host", "fetched_at", period("fetched_at").alias("period"), F.explode(names).alias("domain"))
        .join(spans, ["domain", "period"])
        .filter("valid_from <= fetched_at and (valid_to is null or fetched_at < valid_to)")
        .groupBy("host", "fetched_at")
        .agg(F.max(F.struct(F.length("domain").alias("size"), "domain", "action")).alias("entry"))
    )
    return asked.join(listed, ["host", "fetched_at"], "left").select(
        key, "host", "fetched_at", "entry.domain", "entry.action",
        F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"),
    )
