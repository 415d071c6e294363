"""Near-duplicate documents by DartMinHash signatures.

A text is a weighted set: its five-word shingles, each weighing as often as it
occurs. Darts fall on the region that spans every element's weight, at places
and times that depend on the element alone. The earliest dart of each
coordinate is the text's signature, so two texts agree in a coordinate with a
probability equal to their weighted Jaccard similarity.

Signatures are joined band by band. The texts of a band's bucket meet in one
task together with their shingles, which are compared where the signatures
promise a link. Only links that join two groups leave the task, so the result
grows with the texts and not with the pairs. A crowded bucket is dealt into
blocks; where it then still holds several groups, the texts outside the
largest one meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import words
from tillroll.operators.components import components
from tillroll.llm.rows import broadcast_if_small, packed, unpacked
from tillroll.session import reliable_checkpoint

SIMILARITY = 0.8

# 24 bands of 5 coordinates miss a pair at similarity 0.8 once in 10,000.
BANDS, BAND_WIDTH = 24, 5
COORDINATES = BANDS * BAND_WIDTH
# Three standard errors of a 120-coordinate estimate below the limit.
SIGNATURE_SLACK = 0.11

# A bucket with more texts, or more shingles, is dealt into blocks of about this many.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.random.default_rng(7).integers(1, 1 << 63, (2, COORDINATES), np.uint64) * np.uint64(2) + np.uint64(1)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, for every text.

    Text ``i`` owns the hashed ``elements[bounds[i]:bounds[i + 1]]`` with
    positive ``weights``. Returns one row of 64-bit dart names per text; a
    text without elements has no darts.
    """
    copies = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), copies)
    copy = np.arange(len(owner)) - np.repeat(np.cumsum(copies) - copies, copies)
    cells = words.mix(np.repeat(elements, copies) + copy.astype(np.uint64) * _STEP)
    heights = np.minimum(1.0, np.repeat(weights, copies) - copy)
    area = np.bincount(owner, heights, len(bounds) - 1)

    earliest = np.full((len(bounds) - 1, size), _EMPTY)
    # So long that a coordinate stays empty in one text of fifty; those get twice the time.
    until = size * (np.log(size) + 4) / np.maximum(area, 1e-300)
    open_texts = area > 0
    while open_texts.any():
        mine = open_texts[owner]
        _throw(cells[mine], heights[mine], owner[mine], until, earliest)
        open_texts &= (earliest == _EMPTY).any(axis=1)
        until = until * 2
    return earliest


def _throw(cells: np.ndarray, heights: np.ndarray, owner: np.ndarray, until: np.ndarray, earliest: np.ndarray) -> None:
    """Throw all darts that reach a cell of height one before its text's time is up."""
    size = earliest.shape[1]
    flat = earliest.reshape(-1)
    now, thrown, batch = np.zeros(len(cells)), 0, 1
    while len(cells):
        number = np.arange(thrown + 1, thrown + batch + 1, dtype=np.uint64)
        darts = words.mix(cells[:, None] + number * _STEP)
        waits = -np.log(((darts >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        waits[:, 0] += now
        times = np.cumsum(waits, axis=1)
        place = words.mix(darts ^ _STEP)
        hit = times < until[owner][:, None]
        now, alive = times[:, -1], hit[:, -1]
        # A dart above the element's weight misses its region.
        hit &= (place & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32 < heights[:, None]
        row, _ = np.nonzero(hit)
        at = owner[row] * size + ((place[hit] >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        # Time in the upper half, name in the lower: the smallest is the earliest.
        when = times[hit].astype(np.float32).view(np.uint32).astype(np.uint64)
        np.minimum.at(flat, at, (when << np.uint64(32)) | (darts[hit] & np.uint64(0xFFFFFFFF)))
        cells, heights, owner, now = cells[alive], heights[alive], owner[alive], now[alive]
        thrown += batch
        batch = min(2 * batch, 64) if thrown > 3 else 1


_SIGNATURE = T.StructType(
    [
        T.StructField("node", T.BinaryType()),
        T.StructField("coordinates", T.BinaryType()),
        T.StructField("buckets", T.ArrayType(T.LongType())),
        T.StructField("shingles", T.LongType()),
    ]
)
_SIGNATURE_ARROW = pa.struct(
    [("node", pa.binary()), ("coordinates", pa.binary()), ("buckets", pa.list_(pa.int64())), ("shingles", pa.int64())]
)


def _binary(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    width = matrix.shape[1] * matrix.itemsize
    offsets = np.arange(0, (len(matrix) + 1) * width, width, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Binary values of equal length as the rows of a byte matrix."""
    data, _ = words.text_bytes(column)
    return data.reshape(-1, width)


@F.arrow_udf(_SIGNATURE)
def signature(texts: pa.Array) -> pa.Array:
    """Each text's signature: its name, one byte per coordinate, a bucket per band, and its number of shingles.

    The name is a hash over all shingles, so texts have the same name if they
    have the same shingles as often. A text without words gets null.
    """
    names, coordinates, buckets, sizes = [], [], [], []
    for run in words.runs(texts):
        elements, counts, bounds = words.counted_shingles(run)
        darts = dart_signatures(elements, counts, bounds)
        size = np.add.reduceat(np.append(counts, 0), bounds[:-1]) * (np.diff(bounds) > 0)
        single = words.mix(elements + counts.astype(np.uint64) * _STEP)
        total = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(words.mix(single[:, None] * _MIXERS[:, 0]), axis=0, dtype=np.uint64)])
        names.append(words.mix(total[bounds[1:]] - total[bounds[:-1]]))
        coordinates.append((words.mix(darts) & np.uint64(0xFF)).astype(np.uint8))
        bands = darts.reshape(-1, BANDS, BAND_WIDTH)
        mixed = (bands * _MIXERS[0, :BAND_WIDTH]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        buckets.append(words.mix(mixed))
        sizes.append(size)
    if not names:
        return pa.nulls(0, _SIGNATURE_ARROW)
    buckets, sizes = np.concatenate(buckets), np.concatenate(sizes)
    lists = pa.ListArray.from_arrays(
        pa.array(np.arange(0, buckets.size + 1, BANDS, dtype=np.int32)), pa.array(buckets.reshape(-1).view(np.int64))
    )
    return pa.StructArray.from_arrays(
        [_binary(np.concatenate(names)), _binary(np.concatenate(coordinates)), lists, pa.array(sizes)],
        ["node", "coordinates", "buckets", "shingles"],
        mask=pa.array(sizes == 0),
    )


@F.arrow_udf(T.BinaryType())
def packed_shingles(texts: pa.Array) -> pa.Array:
    """The shingles of each text in ascending order. The second and later copies of one are shingles of their own.

    Each is cut to 32 bits to move less. Two texts of 1,000 words then seem to
    share one shingle too many once in 4,000 comparisons.
    """
    out = []
    for run in words.runs(texts):
        elements, counts, bounds = words.counted_shingles(run)
        copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        every = np.repeat(elements, counts)
        every[copy > 0] = words.mix(every[copy > 0] + copy[copy > 0].astype(np.uint64) * _STEP)
        ends = np.append(0, np.cumsum(counts))[bounds]
        short = (every >> np.uint64(32)).astype(np.uint32)
        out += [np.sort(short[start:end]).tobytes() for start, end in zip(ends[:-1], ends[1:])]
    return pa.array(out, pa.binary())


def joining_links(
    coordinates: np.ndarray, shingles: list[np.ndarray], groups: np.ndarray, asks: np.ndarray, known: np.ndarray
) -> list[tuple[int, int]]:
    """Links that join different ``groups`` of texts, each between a row that ``asks`` and one that is ``known``.

    Every such pair of rows is in one group after the links or has a similarity
    under ``SIMILARITY``. Only pairs whose signatures are close are compared.
    """
    groups, links = groups.copy(), []
    others = np.flatnonzero(known)
    theirs, sizes = np.ascontiguousarray(coordinates[others].T), np.array([len(shingles[i]) for i in others])
    for text in np.flatnonzero(asks):
        apart = np.flatnonzero(groups[others] != groups[text])
        agree = (theirs[:, apart] == coordinates[text][:, None]).sum(axis=0, dtype=np.int16)
        close = agree >= (SIMILARITY - SIGNATURE_SLACK) * COORDINATES
        # The closest ones first: most of the rest then belong to a group that has been joined.
        near = apart[close][np.argsort(-agree[close], kind="stable")]
        mine, first, batch = shingles[text], 0, 4
        while first < len(near):
            part = near[first : first + batch]
            first, batch = first + batch, 4 * batch
            part = part[groups[others[part]] != groups[text]]
            if not len(part):
                continue
            joined = np.concatenate([shingles[i] for i in others[part]])
            place = np.minimum(np.searchsorted(mine, joined), len(mine) - 1)
            common = np.add.reduceat(mine[place] == joined, np.cumsum(sizes[part]) - sizes[part], dtype=np.int64)
            alike = common >= SIMILARITY * (len(mine) + sizes[part] - common) - 1e-9
            for other in others[part[alike]]:
                if groups[other] != groups[text]:
                    links.append((text, other))
                    groups[groups == groups[other]] = groups[text]
    return links


def _block_starts(table: pa.Table) -> np.ndarray:
    bucket, block = (table.column(name).to_numpy() for name in ("bucket", "block"))
    return np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])]))


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the texts of each block; a partition holds whole blocks, one after the other."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        last = _block_starts(held)[-1] if len(held) else 0
        if last:
            yield from _link_table(held.slice(0, last))
            held = held.slice(last)
    if held is not None and len(held):
        yield from _link_table(held)


def _link_table(table: pa.Table) -> Iterator[pa.RecordBatch]:
    coordinates = _matrix(table.column("coordinates").combine_chunks(), COORDINATES)
    nodes = table.column("node").combine_chunks()
    groups, asks, known = (table.column(name).to_numpy() for name in ("group", "asks", "known"))
    starts, pairs = _block_starts(table), []
    for start, end in zip(starts, [*starts[1:], len(table)]):
        rows = slice(start, end)
        shingles = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("packed").slice(start, end - start)]
        pairs += [(start + a, start + b) for a, b in joining_links(coordinates[rows], shingles, groups[rows], asks[rows], known[rows])]
    if pairs:
        left, right = np.array(pairs).T
        yield pa.RecordBatch.from_arrays([nodes.take(pa.array(left)), nodes.take(pa.array(right))], ["a", "b"])


def _keys() -> list:
    """What tells one row from the next: its id and a hash of id and text."""
    return [F.coalesce("doc_id", F.lit(-1).cast("bigint")).alias("id_key"), F.xxhash64("doc_id", "text").alias("text_key")]


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose texts are alike.

    Two texts are linked at a similarity of ``SIMILARITY`` or more, and linked
    texts share a group. Returns one row per row of ``docs``: ``doc_id``,
    ``id_key`` and ``text_key`` (which identify the row), ``group_id`` (the
    smallest doc_id of the group), ``group_size`` (its rows) and ``chosen``,
    true for the rows with the group's smallest id and, among those, the
    smallest text key. Texts without words, nulls among them, are alike only
    if equal; null counts as the empty text. A missing id counts as -1.
    Repeated rows stay in the result and can be chosen together.
    """
    signed = docs.select("doc_id", *_keys(), signature("text").alias("s"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("raw"))
    signed = reliable_checkpoint(
        signed.select("doc_id", "id_key", "text_key", F.coalesce("s.node", "raw").alias("node"), "s.coordinates", "s.buckets", "s.shingles")
    )
    # Texts with equal shingles are one node from here on, however many copies there are.
    nodes = reliable_checkpoint(
        signed.groupBy("node").agg(
            F.min(F.struct("id_key", "text_key")).alias("first"),
            F.count("*").alias("rows"),
            F.max(F.struct("coordinates", "buckets", "shingles")).alias("s"),
        )
    )
    linked = _linked(docs, nodes)
    grouped = nodes.join(linked, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), "first", "rows"
    )
    groups = grouped.groupBy("root").agg(F.min("first").alias("first"), F.sum("rows").alias("group_size"))
    membership = grouped.select("node", "root").join(groups, "root").drop("root")
    return signed.join(membership, "node").select(
        "doc_id",
        "id_key",
        "text_key",
        F.col("first.id_key").alias("group_id"),
        "group_size",
        (F.struct("id_key", "text_key") == F.col("first")).alias("chosen"),
    )


def _linked(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The group (``root``) of every ``node`` that is linked to another."""
    slots = nodes.select("node", F.explode("s.buckets").alias("bucket"), "s.shingles")
    shared = slots.groupBy("bucket").agg(F.count("*").alias("texts"), F.sum("shingles").alias("load")).filter("texts > 1")
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("load") / BLOCK_SHINGLES)).alias("blocks")
    members = reliable_checkpoint(slots.drop("shingles").join(shared.select("bucket", blocks), "bucket"))

    wanted = members.select("node").distinct().join(nodes.select("node", "first.*", "s.coordinates"), "node")
    texts = docs.select(*_keys(), "text").join(broadcast_if_small(reliable_checkpoint(wanted)), ["id_key", "text_key"])
    # Repeated rows share their keys.
    texts = texts.dropDuplicates(["node"]).select("node", "coordinates", packed_shingles("text").alias("packed"))
    texts = reliable_checkpoint(texts)

    # At first every text is a group of its own and meets its block.
    own = F.pmod(F.xxhash64("node", "bucket"), F.col("blocks")).alias("block")
    alone = members.select("bucket", "node", own, F.xxhash64("node").alias("group"), F.lit(True).alias("asks"), F.lit(True).alias("known"))
    linked = components(_links(texts, alone))
    # Then the texts outside a crowded bucket's largest group meet another block, and in the end all blocks.
    for everywhere in (False, True):
        apart = _apart(members.filter("blocks > 1"), linked)
        if apart.isEmpty():
            break
        more = _links(texts, _meeting(apart, everywhere))
        linked = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    return linked


def _links(texts: DataFrame, dealt: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the nodes of each ``bucket`` and ``block``."""
    rows = dealt.join(texts, "node").repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    return reliable_checkpoint(rows.mapInArrow(_link_blocks, "a binary, b binary"))


def _apart(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Texts of the buckets that still hold several groups.

    Adds ``group``, ``main`` (the bucket's largest group) and ``columns``: the
    blocks that the texts of its other groups fill.
    """
    group = F.xxhash64(F.coalesce("root", "node")).alias("group")
    placed = reliable_checkpoint(members.join(linked, "node", "left").select("bucket", "node", "blocks", group))
    sizes = placed.groupBy("bucket", "group").agg(F.count("*").alias("size"))
    buckets = sizes.groupBy("bucket").agg(
        F.max_by("group", F.struct("size", "group")).alias("main"),
        (1 - F.max("size") / F.sum("size")).alias("strays"),
    )
    rows = placed.join(buckets.filter("strays > 0"), "bucket")
    return reliable_checkpoint(rows.withColumn("columns", F.ceil(F.col("strays") * F.col("blocks"))))


def _meeting(apart: DataFrame, everywhere: bool) -> DataFrame:
    """Deal texts into blocks in which those outside the main group meet others: one block of them, or each.

    To meet all, both sides are dealt, and every block of one meets every
    block of the other.
    """
    spread, blocks, columns = F.xxhash64("bucket", "node"), F.col("blocks"), F.col("columns")
    row, column = F.pmod(spread, blocks), F.pmod(F.shiftright(spread, 20), columns)
    stray = F.col("group") != F.col("main")
    if not everywhere:
        return apart.select("bucket", "node", row.alias("block"), "group", stray.alias("asks"), F.lit(True).alias("known"))
    texts = apart.select("*", row.alias("row"), F.explode(F.sequence(F.lit(0), columns - 1)).alias("column"), F.lit(False).alias("asks"))
    strays = apart.filter(stray).withColumn("row", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = texts.unionByName(strays.withColumn("column", column).withColumn("asks", F.lit(True)))
    return rows.select("bucket", "node", (F.col("row") * columns + F.col("column")).alias("block"), "group", "asks", (~F.col("asks")).alias("known"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The one with the smallest doc_id stays. See ``near_duplicate_groups``.
    """
    chosen = near_duplicate_groups(docs).filter("chosen").select("id_key", "text_key").distinct()
    rows = packed(docs, id_key=_keys()[0], text_key=_keys()[1])
    # Repeated rows share both keys and so already meet in one partition.
    return unpacked(rows.join(chosen, ["id_key", "text_key"], "left_semi").dropDuplicates(["id_key", "text_key"]))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of a data folder.

    One row per document: ``doc_id``, ``group_id`` (the group's smallest
    doc_id), ``group_size``, and ``chosen`` for the one that would stay.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select("doc_id", "group_id", "group_size", "chosen")
