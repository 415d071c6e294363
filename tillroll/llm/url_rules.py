"""Allow and block pages by host and path, against a sorted array of hashed rules.

A rule names a host and the start of a path. The rules are hashed to 64 bits
and sorted; the digests, and the rules themselves, lie in files that Spark
ships to the executors, where all tasks of a machine map the same pages of
memory. A url is judged by hashing every rule that could fit it, looking all
digests of a batch up by one vectorised binary search, and comparing the full
rule text on a hit, so that no collision can decide.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.rows import packed, unpacked

# Rules per file. More rules make more files, built one at a time.
FILE_RULES = 2_000_000

# A-Z only: other letters of a host are kept as they are.
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@lru_cache(maxsize=1)
def _folder() -> tempfile.TemporaryDirectory:
    """Where the driver puts rule files for Spark to ship; gone when the process ends."""
    return tempfile.TemporaryDirectory(prefix="url-rules-")


def ship_rules(spark: SparkSession, rules: DataFrame) -> list[str]:
    """Hash and sort ``rules`` (``host``, ``path``, ``allow``) and ship them to the executors.

    Returns the names of the rule files. A rule given as both allowed and
    blocked blocks; a missing host or path counts as empty.
    """
    host = F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER)
    rules = rules.groupBy(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    rules = rules.agg(F.coalesce(F.bool_and("allow"), F.lit(False)).alias("allow"))
    parts = rules.count() // FILE_RULES + 1
    names = []
    for part in range(parts):
        rows = rules.filter(F.pmod(F.xxhash64("host", "path"), F.lit(parts)) == part).collect()
        if not rows:
            continue
        digests = np.array([xxhash.xxh64_intdigest(row.host + row.path) for row in rows], np.uint64)
        order = np.argsort(digests, kind="stable")
        texts = [(rows[i].host + rows[i].path).encode() for i in order]
        name = uuid.uuid4().hex
        for kind, values in {
            "digests": digests[order],
            "texts": np.frombuffer(b"".join(texts), np.uint8),
            "ends": np.cumsum([0, *map(len, texts)], dtype=np.int64),
            "allow": np.array([rows[i].allow for i in order], np.uint8),
            "lengths": np.unique([len(row.path) for row in rows]),
            "labels": np.unique([row.host.count(".") + 1 for row in rows]),
        }.items():
            path = Path(_folder().name) / f"{name}.{kind}"
            values.tofile(path)
            spark.sparkContext.addFile(str(path))
        names.append(name)
    return names


@lru_cache(maxsize=64)
def _mapped(name: str) -> dict[str, np.ndarray]:
    """The files of one rule set, mapped into memory."""
    kinds = {"digests": np.uint64, "texts": np.uint8, "ends": np.int64, "allow": np.uint8, "lengths": np.int64, "labels": np.int64}
    files = {kind: Path(SparkFiles.get(f"{name}.{kind}")) for kind in kinds}
    return {
        kind: np.memmap(path, kinds[kind], "r") if path.stat().st_size else np.zeros(0, kinds[kind])
        for kind, path in files.items()
    }


def _fitting(host: str, path: str, lengths: list[int], counts: list[int]) -> list[tuple[str, int]]:
    """Texts of all rules that could fit, with the length of their host.

    Only as many labels of the host are tried as some rule has (``counts``),
    and only as much of the path (``lengths``).
    """
    labels = host.split(".")
    hosts = [".".join(labels[-count:]) for count in counts if count <= len(labels)]
    return [(owner + path[:length], len(owner)) for owner in hosts for length in lengths if length <= len(path)]


_RULE = T.StructType([T.StructField("rule", T.StringType()), T.StructField("allow", T.BooleanType())])
_RULE_ARROW = pa.struct([("rule", pa.string()), ("allow", pa.bool_())])


def longest_rule(names: list[str]) -> Callable[[Column, Column], Column]:
    """A column function of host and path: the longest fitting rule and whether it allows.

    Of equally long rules, the one with the longer host counts. Null if none fits.
    """

    @F.arrow_udf(_RULE)
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best: list[tuple[int, int, str, bool] | None] = [None] * len(hosts)
        urls = list(zip(hosts.to_pylist(), paths.to_pylist()))
        for rules in map(_mapped, names):
            sizes = rules["lengths"].tolist(), rules["labels"].tolist()
            tries = [(at, *rule) for at, url in enumerate(urls) for rule in _fitting(*url, *sizes)]
            digests = np.array([xxhash.xxh64_intdigest(text) for _, text, _ in tries], np.uint64)
            first = np.searchsorted(rules["digests"], digests)
            last = np.searchsorted(rules["digests"], digests, "right")
            for hit in np.flatnonzero(last > first):
                at, text, host_length = tries[hit]
                for place in range(first[hit], last[hit]):
                    # The stored text decides: another rule may have the same digest.
                    if bytes(rules["texts"][rules["ends"][place] : rules["ends"][place + 1]]) == text.encode():
                        found = (len(text), host_length, text, bool(rules["allow"][place]))
                        best[at] = found if best[at] is None else max(best[at], found)
        return pa.array([None if b is None else {"rule": b[2], "allow": b[3]} for b in best], _RULE_ARROW)

    return judge


def judge_urls(pages: DataFrame, rules: DataFrame, allow: bool = True) -> DataFrame:
    """Judge the ``url`` of each page by ``rules`` (``host``, ``path``, ``allow``).

    A rule fits its host and all hosts below it, if the url's path starts with
    the rule's. The longest fitting rule decides; without one, ``allow`` does.
    Returns the page's columns with ``host``, ``path``, ``rule`` (host and
    path of the deciding rule, or null) and ``verdict`` (``allow`` or
    ``block``). A url that is null or has no ``://`` has no host and no path.
    """
    names = ship_rules(pages.sparkSession, rules)
    judged = packed(pages, host=host_of(F.col("url")), path=path_of(F.col("url")))
    found = longest_rule(names)("host", "path") if names else F.lit(None).cast(_RULE)
    judged = judged.withColumn("found", found)
    verdict = F.when(F.coalesce("found.allow", F.lit(allow)), "allow").otherwise("block")
    return unpacked(judged, F.col("host"), F.col("path"), F.col("found.rule").alias("rule"), verdict.alias("verdict"))
