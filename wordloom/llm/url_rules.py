"""URL filtering against dated lists.

Lists of blocked (or otherwise marked) hosts change over time: entries are
added, removed and added again.  A capture must be judged by the entries in
force when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host of ``url`` without user, port and a final dot; null if there is none."""
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#\\]*)", 1)
    name = F.regexp_replace(F.lower(authority), r"^.*@|:\d*$|\.(?=:\d*$|$)", "")
    return F.when(name != "", name)


def parent_domains(name: Column) -> Column:
    """``name`` and every domain above it: a.b.c, b.c and c."""
    labels = F.split(name, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Dated list changes as the times during which each entry held.

    ``changes`` has ``list_name``, ``domain``, ``changed_at`` and ``action``
    ('add' or 'remove').  An add holds from its time until the next change of
    the same entry, an open end is null.  Of changes at the same time the
    removal wins.  Rows with a null or another action are left out; repeated
    adds simply continue the entry.  Returns list_name, domain, valid_from,
    valid_to.
    """
    entry = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    return (
        changes.where(F.col("action").isin("add", "remove"))
        .select("list_name", F.lower("domain").alias("domain"), "changed_at", "action")
        .dropna()
        .groupBy("list_name", "domain", "changed_at")
        .agg(F.max("action").alias("action"))
        .withColumn("valid_to", F.lead("changed_at").over(entry))
        .where(F.col("action") == "add")
        .select("list_name", "domain", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def match_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture with the lists that covered its host when it was fetched.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_at``; further columns
    are ignored.  One row per distinct capture: capture_id, url, fetched_at,
    host, ``lists`` (sorted names of the lists with an active entry for the
    host or a domain above it, empty if none) and ``blocked`` (whether there is
    one).  Captures without a host or a fetch time match nothing and are kept.

    Captures are first reduced to the distinct (host, fetch time), so a host
    that fills much of a crawl costs one lookup for each time it was fetched.
    Each entry's intervals form one array sorted by start; the as-of lookup
    takes the last interval that began by the fetch time and tests its end.
    """
    interval = F.struct("valid_from", "valid_to")
    entries = (
        validity_intervals(changes)
        .groupBy("domain", "list_name")
        .agg(F.sort_array(F.collect_list(interval)).alias("intervals"))
    )
    named = captures.select("capture_id", "url", "fetched_at", host(F.col("url")).alias("host"))
    visits = named.select("host", "fetched_at").dropna().distinct()
    begun = F.filter("intervals", lambda i: i["valid_from"] <= F.col("fetched_at"))
    latest = F.try_element_at(begun, F.lit(-1))
    active = latest["valid_from"].isNotNull() & F.coalesce(F.col("fetched_at") < latest["valid_to"], F.lit(True))
    covered = (
        visits.withColumn("domain", F.explode(parent_domains(F.col("host"))))
        .join(entries, "domain")
        .where(active)
        .groupBy("host", "fetched_at")
        .agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    )
    return (
        named.distinct()
        .join(covered, ["host", "fetched_at"], "left")
        .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
        .select("capture_id", "url", "fetched_at", "host", "lists", (F.size("lists") > 0).alias("blocked"))
    )
