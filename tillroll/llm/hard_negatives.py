"""Hard negatives for contrastive training: unlike rows that score close to a positive.

Vectors are scaled to integers, so scores are exact and rank the same on every
machine. An anchor's best partners are searched among all rows, without
scoring all of them: each vector is stored with its angles to a few reference
directions. By the triangle inequality, two vectors' own angle is at least the
difference and at most the sum of their angles to any reference. That gives an
interval for the cosine and, multiplied by the norms, one for the score. Rows
with similar angles lie next to each other, and only runs of rows whose
interval reaches an anchor's window are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import reliable_checkpoint

# A component is multiplied by this and rounded down; larger values are cut to the limit.
SCALE, LARGEST = 256, 1 << 24

# Directions are picked from a sample of this many vectors, each as far as possible from the ones before.
REFERENCES, SAMPLE = 16, 256

# Anchors are dealt into blocks of about this many, and all rows into this many parts.
# A task holds one block and reads one part.
BLOCK_ANCHORS, PARTS = 8192, 32

# Rows that are passed over or scored together.
RUN_ROWS = 256

_STORED = T.StructType(
    [
        T.StructField("vector", T.BinaryType()),
        T.StructField("norm", T.DoubleType()),
        T.StructField("angles", T.BinaryType()),
        T.StructField("cell", T.IntegerType()),
    ]
)


def scaled(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of an integer matrix with ``width`` columns; missing components are 0."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[owner, place] = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST)
    return out.astype(np.int64)


def angles_to(rows: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of every row to every reference; a right angle for vectors without length."""
    lengths = np.linalg.norm(rows, axis=1)[:, None] * np.linalg.norm(references, axis=1)
    cosines = np.divide(rows @ references.T, lengths, out=np.zeros(lengths.shape), where=lengths > 0)
    return np.arccos(np.clip(cosines, -1, 1))


def spread_directions(rows: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Up to ``count`` rows, each the farthest by angle from those picked before."""
    picked, nearest = [], np.full(len(rows), np.inf)
    for _ in range(min(count, len(rows))):
        picked.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, angles_to(rows, rows[picked[-1:]])[:, 0])
    return rows[picked]


def score_bounds(
    angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: float, longest: float
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of every anchor's scores with a run of rows.

    Anchors have ``angles`` to the references and ``norms``; the run's angles
    lie between ``low`` and ``high``, its norms between ``shortest`` and
    ``longest``. Both bounds leave room for rounding.
    """
    apart = np.maximum(0, np.maximum(low - angles, angles - high)).max(axis=1)
    # Two angles to a reference that add up to more than a half turn close the circle on the other side.
    sums = np.stack([angles + low, angles + high])
    widest = np.minimum(sums, 2 * np.pi - sums).max(axis=0)
    widest[(sums[0] <= np.pi) & (sums[1] >= np.pi)] = np.pi
    most, least = np.cos(apart), np.cos(np.maximum(apart, widest.min(axis=1)))
    slack = 1 + 1e-6 * norms * longest
    upper = norms * np.where(most > 0, longest, shortest) * most + slack
    lower = norms * np.where(least > 0, shortest, longest) * least - slack
    return lower, upper


class _Search:
    """The best partners, so far, of a block of anchors in each of their windows."""

    def __init__(self, anchors: pa.Table, same_label: bool, most: int) -> None:
        self.same_label, self.most = same_label, most
        self.ids, self.labels, self.vectors, self.norms, self.angles = _columns(anchors)
        windows = anchors.column("windows").combine_chunks()
        # One row per window; anchors with several windows are repeated.
        self.owner = np.repeat(np.arange(len(anchors)), windows.value_lengths().to_numpy(zero_copy_only=False))
        flat = windows.flatten()
        self.number, self.low, self.high = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("number", "low", "high"))
        self.limit = self.low.copy()
        self.found = np.zeros((0, 3), np.int64)  # window, score, partner

    def read(self, rows: pa.Table) -> None:
        """Look for partners in rows that are sorted by label, cell and angle."""
        ids, labels, vectors, norms, angles = _columns(rows)
        edges = np.flatnonzero(np.diff(labels)) + 1
        for start, end in zip([0, *edges], [*edges, len(ids)]):
            for at in range(start, end, RUN_ROWS):
                run = slice(at, min(at + RUN_ROWS, end))
                self._score(ids[run], labels[at], vectors[run], norms[run], angles[run])

    def _score(self, ids: np.ndarray, label: int, vectors: np.ndarray, norms: np.ndarray, angles: np.ndarray) -> None:
        lower, upper = score_bounds(self.angles, self.norms, angles.min(axis=0), angles.max(axis=0), norms.min(), norms.max())
        fits = (self.labels == label) == self.same_label
        open_ = np.flatnonzero(fits[self.owner] & (upper[self.owner] >= self.limit) & (lower[self.owner] <= self.high))
        if not len(open_):
            return
        anchors, row = np.unique(self.owner[open_], return_inverse=True)
        # Integers of this size are exact as floating-point numbers, which multiply faster.
        exact = self.norms[anchors].max() * norms.max() < 2**52
        kind = np.float64 if exact else np.int64
        scores = (self.vectors[anchors].astype(kind) @ vectors.T.astype(kind)).astype(np.int64)
        for part in range(0, len(open_), 1024):
            windows = open_[part : part + 1024]
            mine = scores[row[part : part + 1024]]
            good = (mine >= self.limit[windows][:, None]) & (mine <= self.high[windows][:, None])
            good &= ids != self.ids[self.owner[windows]][:, None]
            window, partner = np.nonzero(good)
            if len(window):
                self._keep(np.stack([windows[window], mine[window, partner], ids[partner]], axis=1))

    def _keep(self, more: np.ndarray) -> None:
        """Merge new partners into the best of each window, and raise the limits of full windows."""
        touched = np.zeros(len(self.owner), bool)
        touched[more[:, 0]] = True
        again = touched[self.found[:, 0]]
        best, place = _first(np.concatenate([self.found[again], more]), self.most)
        self.found = np.concatenate([self.found[~again], best])
        full = best[place == self.most - 1]
        # An equal score may still bring a smaller id.
        self.limit[full[:, 0]] = np.maximum(self.limit[full[:, 0]], full[:, 1])

    def result(self) -> pa.RecordBatch:
        window, score, partner = self.found.T
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(x)) for x in (self.ids[self.owner[window]], self.number[window], score, partner)],
            ["anchor_id", "number", "score", "partner_id"],
        )


def _first(found: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``most`` rows of each window by falling score and rising id, and each one's place from 0."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    starts = np.flatnonzero(np.diff(found[:, 0], prepend=-1))
    place = np.arange(len(found)) - np.repeat(starts, np.diff(starts, append=len(found)))
    return found[place < most], place[place < most]


def _columns(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Ids, labels, vectors, norms and angles of stored rows."""
    ids, labels, norms = (rows.column(name).to_numpy() for name in ("vec_id", "label", "norm"))
    vectors, angles = (
        np.frombuffer(b"".join(rows.column(name).to_pylist()), kind).reshape(len(rows), -1)
        for name, kind in (("vector", np.int64), ("angles", np.float64))
    )
    return ids, labels, vectors, norms, angles


def _searched(same_label: bool, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search each block of anchors in its parts; a block's anchors come before the rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, anchors, searching = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kinds = np.stack([table.column(name).to_numpy() for name in ("block", "part", "is_row")], axis=1)
            starts = [0, *(np.flatnonzero((kinds[1:] != kinds[:-1]).any(axis=1)) + 1)] if len(kinds) else []
            for start, end in zip(starts, [*starts[1:], len(kinds)]):
                piece, task = table.slice(start, end - start), tuple(kinds[start, :2])
                if task != now:
                    if searching:
                        yield searching.result()
                    now, anchors, searching = task, [], None
                if not kinds[start, 2]:
                    anchors.append(piece)
                elif anchors:
                    searching = searching or _Search(pa.concat_tables(anchors), same_label, most)
                    searching.read(piece)
        if searching:
            yield searching.result()

    return search


def best_partners(stored: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The first ``most`` partners of every anchor in each of its windows.

    ``stored`` comes from ``stored_vectors``; ``anchors`` are some of its rows
    with ``windows``, an array of ``number``, ``low`` and ``high`` (bounds of
    the score, both included). Partners have the anchor's label or, without
    ``same_label``, any other. Returns ``anchor_id``, ``number``,
    ``partner_id``, ``score`` and ``rank``.
    """
    blocks = anchors.count() // BLOCK_ANCHORS + 1
    columns = ["vec_id", "label", "vector", "norm", "angles"]
    wanted = anchors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"),
        F.lit(0).alias("is_row"),
        *columns,
        "windows",
        F.lit(0).alias("cell"),
    )
    rows = stored.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(PARTS)).cast("int").alias("part"),
        F.lit(1).alias("is_row"),
        *columns,
        F.lit(None).cast(wanted.schema["windows"].dataType).alias("windows"),
        "cell",
    )
    dealt = wanted.unionByName(rows).repartition("block", "part")
    dealt = dealt.sortWithinPartitions("block", "part", "is_row", "label", "cell", "angles")
    found = dealt.mapInArrow(_searched(same_label, most), "anchor_id long, number int, score long, partner_id long")
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "partner_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def stored_vectors(vectors: DataFrame) -> DataFrame:
    """Scale vectors (``vec_id``, ``embedding``, ``label``) and store their angles to the references.

    Rows without id or label, and those whose vector is missing or has a
    missing or infinite component, are left out. Of several rows with one id,
    the one with the smallest vector and label stays. Shorter vectors count as
    filled up with zeros.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct("embedding", F.col("label").cast("long").alias("label"))).alias("row")
    )
    rows = reliable_checkpoint(rows.select("vec_id", "row.*"))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    picked = scaled(sample.column(0).combine_chunks(), width).astype(float) if len(sample) else np.zeros((0, width))
    references = spread_directions(np.unique(picked, axis=0))

    @F.arrow_udf(_STORED)
    def store(embeddings: pa.Array) -> pa.Array:
        matrix = scaled(embeddings, width)
        angles = angles_to(matrix.astype(float), references)
        return pa.StructArray.from_arrays(
            [
                pa.array([row.tobytes() for row in matrix], pa.binary()),
                pa.array(np.linalg.norm(matrix.astype(float), axis=1)),
                pa.array([row.tobytes() for row in angles], pa.binary()),
                pa.array(angles.argmin(axis=1).astype(np.int32) if len(references) else np.zeros(len(matrix), np.int32)),
            ],
            names=_STORED.names,
        )

    return reliable_checkpoint(rows.select("vec_id", "label", store("embedding").alias("s")).select("vec_id", "label", "s.*"))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Mine hard negatives for the rows of ``vectors`` for which ``is_anchor`` holds.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. An anchor's
    positives are the ``positives`` rows of its own label that score highest
    with it. For each, the ``negatives`` highest-scoring rows of other labels
    are returned whose score is between ``least`` and ``most`` percent of the
    positive's: hard to tell apart, but not so close that their label must be
    wrong. Equal scores go by the smaller id. A positive with a negative score
    has no such rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. See ``stored_vectors`` for rows
    that take no part.
    """
    stored = stored_vectors(vectors)
    anchors = stored.filter(is_anchor)
    window = "array<struct<number int, low long, high long>>"
    everything = F.array(F.struct(F.lit(0), F.lit(-(1 << 62)), F.lit(1 << 62))).cast(window)
    near = reliable_checkpoint(best_partners(stored, anchors.withColumn("windows", everything), True, positives))
    near = near.select(
        "anchor_id", F.col("rank").alias("number"), F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Both limits are rounded inwards to whole scores. A negative score has no room between them.
    low, high = F.expr(f"(positive_score * {least} + 99) div 100"), F.expr(f"(positive_score * {most}) div 100")
    bounds = near.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("number", low.alias("low"), high.alias("high"))).cast(window).alias("windows")
    )
    found = best_partners(stored, anchors.join(bounds, "vec_id"), False, negatives)
    return found.join(near, ["anchor_id", "number"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("partner_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
