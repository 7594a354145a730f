"""Judges web addresses by host and path rules with a sort-merge range join.

A rule names a host and the start of a path; it fits that host and all of its
subdomains.  Written with the host's parts reversed, ``en.example.com/a`` becomes
``com.example.en//a``, and a rule becomes an interval: everything that starts with
its key.  Each address takes part under its own host and under each parent domain,
at most as deep as the deepest rule.  Rules and addresses are sorted together by key,
over many tasks; each task sweeps its range and keeps a stack of the rules that are
open at that place, innermost last.  Rules still open at the end of a range are
carried into the next ones: a few per task, however many rules and addresses there are.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"://([^/?#]*)([^?#]*)"
_RULE = "rule string, verdict string, size int, host_size int"
_SWEPT = f"part int, key string, host string, path string, {_RULE}, open array<struct<key string, {_RULE.replace(' ', ': ').replace(',:', ',')}>>"


def _lower(col) -> F.Column:
    return F.translate(col, _UPPER, _LOWER)


def _sweep(batches):
    """The innermost open rule of each address of one sorted range; last, what is still open at its end."""
    part, first, stack = TaskContext.get().partitionId(), None, []
    for rows in batches:
        found = []
        for key, url, *rule in zip(rows.key, rows.is_url, rows.rule, rows.verdict, rows["size"], rows.host_size):
            first = key if first is None else first
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if url:
                found.append(stack[-1][1:] if stack else [None] * 4)
            else:
                stack.append([key, *rule])
        urls = rows.loc[rows.is_url, ["key", "host", "path"]].reset_index(drop=True)
        rules = pd.DataFrame(found, columns=["rule", "verdict", "size", "host_size"]).astype({"size": "Int32", "host_size": "Int32"})
        yield pd.concat([urls, rules], axis=1).assign(part=part, open=None)
    if first is not None:
        names = ["key", "rule", "verdict", "size", "host_size"]
        yield pd.DataFrame({"part": [part], "key": [first], "host": None, "path": None, "rule": None, "verdict": None,
                            "size": pd.array([None], "Int32"), "host_size": pd.array([None], "Int32"),
                            "open": [[dict(zip(names, rule)) for rule in stack]]})


def _carried(edges: list) -> list[tuple]:
    """The rules open at the start of each range, from the first key of each and the rules open at its end."""
    out, stack = [], []
    for edge in sorted(edges, key=lambda e: e.part):
        stack = [rule for rule in stack if edge.key.startswith(rule.key)]
        out += [(edge.part, *rule) for rule in stack]
        stack += edge.open
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, keep: tuple = ("page_id",), url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Each page's host, path, rule and verdict, next to its ``keep`` columns.

    The host is what stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z in lower case; the path goes on to ``?`` or ``#``.  Both are empty
    when the address is null or has no ``://``.

    ``rules`` has the columns host, path and verdict.  A rule fits when the host is the
    rule's or ends with a dot and the rule's, and the path starts with the rule's.  Of
    several the longest wins, by host and path together; of equally long ones that with
    the longer host; of rules for the same host and path that with the verdict last in
    the alphabet, so block before allow.  A null path counts as empty, and rules
    without host or verdict are left out.  ``rule`` is null and the verdict is
    ``otherwise`` where none fits.

    Every row gives one row, also repeated ones and those without an id.  Other columns
    play no part, whatever their names.
    """
    spark = pages.sparkSession
    rows = pages.select(F.struct(*keep).alias("row"), F.coalesce(F.col(url_col), F.lit("")).alias("url")).select(
        "row", _lower(F.regexp_extract("url", _ADDRESS, 1)).alias("host"), F.regexp_extract("url", _ADDRESS, 2).alias("path"))
    rules = (rules.where("host is not null and verdict is not null")
             .select(_lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    labels = F.reverse(F.split("host", r"\."))
    depth = rules.agg(F.coalesce(F.max(F.size(labels)), F.lit(0))).first()[0]
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(depth, 1)))),
                          lambda i: F.array_join(F.slice("labels", F.lit(1), i), "."))
    urls = (rows.select("host", "path").distinct().withColumn("labels", labels)
            .select("host", "path", F.explode(domains).alias("domain"))
            .select(F.concat("domain", F.lit("/"), "path").alias("key"), F.lit(True).alias("is_url"), "host", "path"))
    starts = rules.select(F.concat(F.array_join(labels, "."), F.lit("/"), "path").alias("key"), F.lit(False).alias("is_url"),
                          F.concat("host", "path").alias("rule"), "verdict",
                          (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "is_url", "host"]
    swept = cut(urls.unionByName(starts, allowMissingColumns=True).repartitionByRange(parts, *order)
                .sortWithinPartitions(*order).mapInPandas(_sweep, _SWEPT))
    carried = spark.createDataFrame(_carried(swept.where("open is not null").select("part", "key", "open").collect()),
                                    f"at int, prefix string, {_RULE}")
    swept = swept.where("open is null")
    found = ["host", "path", "rule", "verdict", "size", "host_size"]
    late = (swept.where("rule is null").select("part", "key", "host", "path")
            .join(F.broadcast(carried), F.expr("part = at and startswith(key, prefix)")).select(found))
    best = F.max(F.struct("size", "host_size", "rule", "verdict")).alias("best")
    # Stored, so that the join below can split an address that very many pages share.
    judged = cut(reduce(DataFrame.unionByName, [swept.where("rule is not null").select(found), late])
                 .groupBy("host", "path").agg(best))
    return rows.join(judged, ["host", "path"], "left").select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
