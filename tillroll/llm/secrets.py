"""Find secrets in texts by fixed patterns and by how random a string looks.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Two character Markov models then compare every other
long token: one of random strings, trained on the secrets that the patterns
find in the corpus, and one of ordinary words and identifiers, trained on the
rest of it. A token far more likely under the first model is a secret too.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rows import let, packed, running, unpacked

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Kinds in the order that ties are listed in, with their pattern, the group
# that holds the secret, and its least length.
PATTERNS = {"assign": (ASSIGN, 2, 8), "access": (ACCESS, 0, 16), "hex": (HEX, 0, 32)}
KINDS = [*PATTERNS, "random"]

TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
WORD = r"[A-Za-z0-9+/_=-]{8,}"
# Log-likelihood ratio, in nats, that makes a token a secret.
EVIDENCE = 20.0
# Weight of a character's overall frequency, in pairs seen.
SMOOTHING = 10.0

# Printable ASCII; a pair of characters is one number.
_FIRST, _WIDTH = 32, 96


def character_pairs(token: Column) -> Column:
    """Each character of an ASCII token with the one before it (at first a space), as pair numbers."""
    before, here = F.split(F.concat(F.lit(" "), token), ""), F.split(token, "")
    return F.filter(
        F.zip_with(before, here, lambda a, b: (F.ascii(a) - _FIRST) * _WIDTH + F.ascii(b) - _FIRST), lambda pair: pair.isNotNull()
    )


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of character pairs from labelled ``samples`` (``token``, ``random``).

    Returns a square matrix: next character by the one before. After a
    character seldom seen, the next one is as likely as anywhere. Without
    samples all ratios are 0.
    """
    pairs = samples.select("random", F.explode(character_pairs(F.col("token"))).alias("pair"))
    # At most two rows for each pair of printable characters.
    rows = pairs.filter(F.col("pair").between(0, _WIDTH**2 - 1)).groupBy("random", "pair").count().collect()
    seen = np.zeros((2, _WIDTH**2))
    for row in rows:
        seen[int(row["random"]), row["pair"]] += row["count"]
    seen = seen.reshape(2, _WIDTH, _WIDTH)
    anywhere = seen.sum(axis=1, keepdims=True) + 1
    anywhere /= anywhere.sum(axis=2, keepdims=True)
    ordinary, random = np.log((seen + SMOOTHING * anywhere) / (seen.sum(axis=2, keepdims=True) + SMOOTHING))
    return random - ordinary


def samples_from(docs: DataFrame) -> DataFrame:
    """Labelled tokens of all documents: secrets found by the patterns, and every other long word."""
    text = F.coalesce("text", F.lit(""))
    every = "|".join(f"(?:{pattern})" for pattern, _, _ in PATTERNS.values())
    secrets = [
        F.when(text.rlike(pattern), F.filter(_group(text, pattern, group), lambda value: F.length(value) >= least))
        for pattern, group, least in PATTERNS.values()
    ]
    secrets = F.concat(*[F.coalesce(values, F.array().cast("array<string>")) for values in secrets])
    others = _group(F.regexp_replace(text, every, " "), WORD, 0)
    kinds = F.array(F.struct(F.lit(True).alias("random"), secrets.alias("tokens")), F.struct(F.lit(False).alias("random"), others.alias("tokens")))
    return docs.select(F.explode(kinds).alias("kind")).select("kind.random", F.explode("kind.tokens").alias("token"))


def _group(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def _spans(text: Column, pattern: str, group: int, kind: int, keep: Callable[[Column], Column]) -> Column:
    """Positions of the matches whose ``group`` passes ``keep``, as structs of start, kind and end.

    The pieces between matches and the matches themselves add up to positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1), _group(text, pattern, 0), _group(text, pattern, group))
    sized = F.transform(
        # The last piece has no match after it.
        F.filter(parts, lambda part: part["1"].isNotNull()),
        lambda part: F.struct(F.length(part["0"]).alias("gap"), F.length(part["1"]).alias("size"), keep(part["2"]).alias("kept")),
    )

    def span(part: Column, at: Column) -> Column:
        start = at + part["gap"]
        return F.when(part["kept"], F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + part["size"]).alias("end")))

    def placed(sized: Column) -> Column:
        before = running(sized, F.lit(0), lambda at, part: at + part["gap"] + part["size"])
        return F.filter(F.zip_with(sized, before, span), lambda span: span.isNotNull())

    empty = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return F.when(text.rlike(pattern), let(sized, placed)).otherwise(empty)


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, in order of start and kind."""
    spans = [
        _spans(text, pattern, group, kind, lambda value, least=least: F.length(value) >= least)
        for kind, (pattern, group, least) in enumerate(PATTERNS.values())
    ]
    return F.sort_array(F.concat(*spans))


def random_spans(text: Column, ratios: np.ndarray) -> Column:
    """Spans of the long tokens that the Markov models take for random."""
    table = F.split(F.lit(",".join(f"{ratio:.3f}" for ratio in ratios.ravel())), ",").cast("array<double>")

    def random(token: Column) -> Column:
        total = F.aggregate(character_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
        return total >= EVIDENCE

    some = F.exists(_group(text, TOKEN, 0), random)
    return F.when(some, _spans(text, TOKEN, 0, len(PATTERNS), random))


def _without_touching(base: Column, random: Column) -> Column:
    """All spans in order, but for the random ones that touch a span of the fixed patterns.

    Random spans don't touch each other, so only the farthest end before a span
    and the start of the one after it can be in its way.
    """

    def fixed(span: Column) -> Column:
        return span["kind"] < len(PATTERNS)

    def apart(spans: Column) -> Column:
        reach = running(spans, F.lit(0), lambda end, span: F.when(fixed(span), F.greatest(end, span["end"])).otherwise(end))
        placed = F.arrays_zip(spans.alias("span"), reach.alias("reach"), F.slice(spans, 2, F.size(spans)).alias("next"))
        free = F.filter(
            placed,
            lambda p: fixed(p["span"])
            | (p["reach"] <= p["span"]["start"]) & F.coalesce(p["next"]["start"] >= p["span"]["end"], F.lit(True)),
        )
        return F.transform(free, lambda p: p["span"])

    return let(F.sort_array(F.concat(base, random)), apart)


def find_secrets(docs: DataFrame, ratios: np.ndarray | None = None) -> DataFrame:
    """Add ``base`` and ``spans`` to documents (``text``), which keep all their columns.

    Both are arrays of ``start``, ``kind`` (a position in ``KINDS``) and
    ``end``, in characters, end exclusive. ``base`` has the fixed patterns'
    spans; ``spans`` has these and random tokens that touch none of them.
    ``ratios`` come from ``train``, by default on ``samples_from(docs)``. A
    null text counts as empty and has no spans.
    """
    ratios = train(samples_from(docs)) if ratios is None else ratios
    text = F.coalesce("text", F.lit(""))
    rows = packed(docs, text=text).withColumn("base", pattern_spans(F.col("text")))
    rows = rows.withColumn("random", random_spans(F.col("text"), ratios))
    spans = F.when(F.col("random").isNull(), F.col("base")).otherwise(_without_touching(F.col("base"), F.col("random")))
    return unpacked(rows, F.col("base"), spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_of(spans: Column, kind: int) -> Column:
    """Number of ``spans`` of one ``kind``."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of their spans, and all spans.

    Columns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (of the fixed patterns' spans as text) and ``spans``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    counts = [count_of(F.col("base"), kind).alias(f"n_{name}") for kind, name in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
