"""Judge web captures by the URL lists that were in force when they were fetched.

List entries are dated: a rule is listed at one time and may be withdrawn and
listed again later. They are turned into validity intervals, and an as-of join
looks up each capture's rules at its fetch time, so that a page is judged by
what the lists said then and a corpus can be rebuilt as of any day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

URL_PARTS = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^?#]*)"


def host_of(url: Column) -> Column:
    """The lower-case host without a final dot; NULL where the URL has none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, URL_PARTS, 1)), F.lit("."))
    return F.when(host != "", host)


def rules_for(url: Column) -> Column:
    """Every rule that could cover a URL: its host, each parent domain, and each folder and page of its path.

    A host rule is ``example.com``; path rules are ``example.com/folder/`` and
    ``example.com/folder/page``, without query or fragment.
    """
    host = host_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, URL_PARTS, 2)
    steps = F.split(path, "/")
    folders = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(steps) - 1, F.lit(1))),
        lambda i: F.concat(host, F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")),
    )
    return F.array_distinct(F.concat(domains, folders, F.array(F.concat(host, path))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, rule, valid_from, valid_to) from dated entries (list, rule, listed, changed_at).

    ``listed`` false withdraws a rule. Of entries dated alike, listing wins.
    ``valid_to`` is exclusive, and NULL while the rule stands. Entries with a
    NULL rule, time or ``listed`` are ignored; a NULL list is a list of its own.
    """
    host = F.substring_index("rule", "/", 1)
    # Hosts are the same in any case, paths are not.
    rule = F.concat(F.lower(host), F.substr("rule", F.length(host) + 1))
    dated = entries.select("list", rule.alias("rule"), "listed", "changed_at").dropna(subset=["rule", "listed", "changed_at"])
    states = dated.groupBy("list", "rule", "changed_at").agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("list", "rule").orderBy("changed_at")
    changes = states.withColumn("was_listed", F.coalesce(F.lag("listed").over(history), F.lit(False))).filter("listed != was_listed")
    ends = changes.withColumn("valid_to", F.lead("changed_at").over(history))
    return ends.filter("listed").select("list", "rule", F.col("changed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per distinct capture (page_id, url, fetched_at) with ``lists`` and ``blocked``.

    ``lists`` names, sorted, the lists with a rule in force at the fetch time.
    Captures without a host or fetch time match nothing. Other columns are not kept.

    A rule's intervals are gathered into one row before the join, so a host
    with very many captures adds one row per capture and rule, whatever its
    history.
    """
    span = F.struct("valid_from", "valid_to", F.coalesce("list", F.lit("unnamed")).alias("list"))
    history = validity_intervals(entries).groupBy("rule").agg(F.collect_list(span).alias("history"))
    pages = captures.select("page_id", "url", "fetched_at")
    asked = pages.withColumn("rule", F.explode_outer(rules_for(F.col("url"))))

    def in_force(s: Column) -> Column:
        return (s["valid_from"] <= F.col("fetched_at")) & (s["valid_to"].isNull() | (F.col("fetched_at") < s["valid_to"]))

    found = asked.join(history, "rule", "left").select(
        "page_id", "url", "fetched_at", F.transform(F.filter("history", in_force), lambda s: s["list"]).alias("found")
    )
    lists = F.array_sort(F.array_distinct(F.flatten(F.collect_list("found"))))
    judged = found.groupBy("page_id", "url", "fetched_at").agg(lists.alias("lists"))
    return judged.withColumn("blocked", F.size("lists") > 0)
