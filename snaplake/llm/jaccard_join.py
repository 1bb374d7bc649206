"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The hash space of shingles is cut into segments. Two sets that differ in at
most H shingles agree in all but H of the segments, so with enough segments
they agree in at least one, and meet in that segment's bucket. The cut
depends on a band of set sizes, as H does; every set uses the cut of its own
band and of the next one, which covers all sizes it can be similar to.

Each cut is allocated by cost. A plain segment costs one entry and is lost
to one difference; a segment indexed with its one-deletion neighbourhood
costs an entry for each shingle in it and is lost to two. Small sets take
the latter, as their plain segments would be nearly empty, and larger sets the
former, with some to spare, so that segments which are empty or hold only
shingles that many documents share need not be indexed.

A bucket's members are compared with one of them only, the hub: the member
that meets others in the most buckets, which of a family of edited copies is
the one closest to all. Two others can be similar without both being similar
to the hub; such pairs share most of what tells them from the hub, and are
found by a second exact join on just those differences. So no bucket is ever
paired with itself, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaplake.llm import arrays
from snaplake.llm.components import components
from snaplake.llm.plans import reads

WIDTH = 5
PERCENT = 80

# Common shingles are learned from this many documents. Which ones are found changes costs, not results.
_SAMPLE_ROWS = 4000
_COMMON_BITS = 20

# Bits of the filter that tells which documents may need their shingles fetched.
_FILTER_BITS = 1 << 25


@dataclass(frozen=True)
class Cut:
    """Segments for one band of set sizes: the first ``deletion`` with one-deletion neighbourhoods."""

    most: int  # largest set of the band
    deletion: int
    plain: int
    spare: int  # plain segments each set may leave out


@lru_cache(maxsize=None)
def cut(most: int, percent: int) -> Cut:
    """The cheapest allocation that two similar sets of at most ``most`` shingles cannot both miss."""
    differ = 2 * most * (100 - percent) // (100 + percent)
    if differ == 0:
        return Cut(most, 0, 0, 0)
    best = None
    for deletion in range(differ // 2 + 2):
        for spare in range(64 + differ // 8):
            # Whether a segment may be left out depends on its content alone, so both sides leave out
            # the same ones of those they agree in, and the spare ones count once.
            plain = max(0, differ - 2 * deletion + 1 + (spare if 2 * deletion <= differ else 0))
            segments = deletion + plain
            smallest = most * (percent / 100) ** 2 / segments
            empty = plain * exp(-smallest)
            if plain and spare < empty + 4 * sqrt(empty):
                if plain > most:
                    break
                continue
            cost = plain - spare + deletion * (1 + most / segments)
            if best is None or cost < best[0]:
                best = (cost, Cut(most, deletion, plain, spare if plain else 0))
            break
        if deletion > 12 and best is not None:
            break
    return best[1]


@lru_cache(maxsize=None)
def bands(percent: int, most: int) -> np.ndarray:
    """Largest set size of each band, up to the band after the one of ``most``."""
    out = [0, 1]
    while out[-2] < most:
        out.append(max(out[-1] + 1, -(-out[-1] * 100 // percent)))
    return np.array(out)


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending, and where each text's begin.

    A text of fewer words than ``width`` has its whole sequence as its only
    shingle; one without words has none.
    """
    rows = len(column)
    word = arrays.words(arrays.texts(column))
    found, first = arrays.runs(word.hash, word.row, width)
    row = word.row[first]
    bounds = arrays.row_bounds(word.row, rows)
    count = np.diff(bounds)
    short = np.flatnonzero((count > 0) & (count < width))
    if len(short):
        value = np.full(len(short), width, np.uint64)
        for k in range(width - 1):
            there = count[short] > k
            value[there] = arrays.mix(value[there] + word.hash[bounds[short[there]] + k])
        found, row = np.concatenate([found, value]), np.concatenate([row, short])
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], arrays.row_bounds(row[new], rows)


def _wrapped_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _common_slot(found: np.ndarray) -> np.ndarray:
    return (arrays.mix(found) >> np.uint64(64 - _COMMON_BITS)).astype(np.int64)


def _common(documents: DataFrame, total: int, width: int) -> np.ndarray:
    """Table of the shingles that three or more documents of a sample share."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    sample = documents.filter(place <= int((1 << 30) * min(1.0, _SAMPLE_ROWS / max(total, 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = shingles(batch.column("text"), width)
            slots = [pa.array(found.view(np.int64)), pa.array(_common_slot(found))]
            yield pa.RecordBatch.from_arrays(slots, ["shingle", "slot"])

    counts = sample.select("text").mapInArrow(run, "shingle long, slot long").groupBy("shingle", "slot").count()
    # At most one row for each slot of the table.
    slots = counts.filter("count > 2").select("slot").distinct().toArrow()
    table = np.zeros(1 << _COMMON_BITS, bool)
    table[slots.column("slot").to_numpy()] = True
    return table


def signatures(found: np.ndarray, bounds: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and bucket of every index entry of a batch of sets."""
    size = np.diff(bounds)
    edges = bands(percent, int(size.max(initial=0)))
    band = np.searchsorted(edges, size)
    values = arrays.mix(found ^ np.uint64(0x5851F42D4C957F2D))
    rare = ~common[_common_slot(found)]
    rows, buckets = [], []
    for ahead in (0, 1):
        number = np.minimum(band + ahead, len(edges) - 1)
        cuts = {b: cut(int(edges[b]), percent) for b in np.unique(number).tolist()}
        table = np.zeros((len(edges), 3), np.int64)
        for b, c in cuts.items():
            table[b] = c.deletion, c.plain, c.spare
        deletion, plain, spare = table[number].T
        segments = np.where(size > 0, deletion + plain, 0)
        start = np.concatenate([[0], np.cumsum(segments)])
        own = np.repeat(np.arange(len(size)), size)
        used = segments[own] > 0
        own = own[used]
        # Segments are ranges of the hash space, so ascending shingles are already in segment order.
        place = ((found[used] >> np.uint64(32)) * segments[own].astype(np.uint64)) >> np.uint64(32)
        place = start[own] + place.astype(np.int64)
        held = np.bincount(place, minlength=start[-1])
        inside = values[used]
        total = _wrapped_sums(inside, np.concatenate([[0], np.cumsum(held)]))
        row = np.repeat(np.arange(len(size)), segments)
        segment = np.arange(start[-1]) - start[row]
        tag = arrays.mix((edges[number[row]] * (1 << 32) + segment).astype(np.uint64))
        plainly = segment >= deletion[row]
        empty = plainly & (np.bincount(place[rare[used]], minlength=start[-1]) == 0)
        order = np.cumsum(empty)
        before = np.concatenate([[0], order])[start[:-1]]
        kept = ~(empty & (order - before[row] <= spare[row]))
        rows.append(row[kept])
        buckets.append(arrays.mix(total[kept] + tag[kept]))
        less = np.flatnonzero(~plainly[place])
        rows.append(own[less])
        buckets.append(arrays.mix(total[place[less]] - inside[less] + tag[place[less]]))
    return np.concatenate(rows), np.concatenate(buckets)


def _digests(found: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit digests of every set."""
    return [_wrapped_sums(arrays.mix(found + np.uint64(salt)), bounds).view(np.int64) for salt in (1, 2)]


def _sizes(documents: DataFrame, width: int) -> DataFrame:
    kept = [c for c in documents.columns if c not in ("text", "n_shingles", "component_id", "_a", "_b")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bounds = shingles(batch.column("text"), width)
            added = [pa.array(np.diff(bounds)), *map(pa.array, _digests(found, bounds))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], [*kept, "n_shingles", "_a", "_b"])

    schema = documents.select(*kept).schema.add("n_shingles", "long").add("_a", "long").add("_b", "long")
    return documents.select(*kept, "text").mapInArrow(run, schema)


def _entries(documents: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Index entries ``(bucket, doc_id)``; a task enters equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            found, bounds = shingles(batch.column("text"), width)
            new = np.zeros(batch.num_rows, bool)
            for r, digest in enumerate(zip(*(d.tolist() for d in _digests(found, bounds)))):
                if digest not in seen:
                    seen.add(digest)
                    new[r] = True
            size = np.diff(bounds)
            found = found[np.repeat(new, size)]
            row, bucket = signatures(found, np.concatenate([[0], np.cumsum(np.where(new, size, 0))]), percent, common)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(ids[row])], ["bucket", "doc_id"])

    return documents.select("doc_id", "text").mapInArrow(run, "bucket long, doc_id long")


def _sets(documents: DataFrame, ids: DataFrame, width: int, common: np.ndarray) -> DataFrame:
    """``(doc_id, shingles)`` of at least the documents in ``ids``; texts are not shuffled for it.

    Shingles are 63-bit hashes, negative for those that are not common.

    A bitmap of fixed size says which documents may be wanted. A crowded one
    lets others through, which the joins that follow drop.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER_BITS)) + 1
    marks = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
    parts = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    bits = np.zeros(_FILTER_BITS // 8, np.uint8)
    for part in parts:  # 4 KB each, at most 4 MB in all
        bits[(part.part - 1) * 4096 : part.part * 4096] = np.frombuffer(part.bits, np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            at = batch.column("slot").to_numpy() - 1
            batch = batch.filter(pa.array((held[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            found, bounds = shingles(batch.column("text"), width)
            signed = (found >> np.uint64(1)).view(np.int64)
            signed = np.where(common[_common_slot(found)], signed, ~signed)
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(signed))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])

    rows = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", "text", slot.alias("slot"))
    return rows.mapInArrow(run, "doc_id long, shingles array<long>")


def _similar(first: Column, second: Column, differ: Column, percent: int) -> Column:
    """Whether sets of these sizes, differing in ``differ`` shingles, reach the threshold."""
    shared = (first + second - differ) / 2
    return 100 * shared >= percent * (first + second - shared)


def _meetings(documents: DataFrame, heads: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """``(hub, doc_id, crowded)`` of all sets that share a bucket with a hub; equal sets stand for one document.

    ``crowded`` tells whether a third set was in any such bucket.
    """
    entries = _entries(documents, width, percent, common)
    shared = entries.withColumn("_n", F.count("*").over(Window.partitionBy("bucket"))).filter("_n > 1").select("bucket", "doc_id")
    shared = shared.join(heads, "doc_id").select("bucket", F.col("first").alias("doc_id")).distinct().checkpoint()
    degree = shared.groupBy("doc_id").agg(F.count("*").alias("_degree"))
    central = Window.partitionBy("bucket").orderBy(F.desc("_degree"), "doc_id")
    met = shared.join(degree, "doc_id").withColumn("hub", F.first("doc_id").over(central))
    met = met.withColumn("_n", F.count("*").over(Window.partitionBy("bucket"))).filter("hub <> doc_id")
    return met.groupBy("hub", "doc_id").agg((F.max("_n") > 2).alias("crowded"))


def _compared(documents: DataFrame, pairs: DataFrame, hub: str, member: str, width: int, common: np.ndarray) -> DataFrame:
    """``pairs`` with both sizes, and what only the member (``own``) and only the hub (``missing``) has."""
    sets = _sets(documents, pairs.select(hub).union(pairs.select(member)).toDF("doc_id"), width, common)
    pairs = pairs.join(sets.select(F.col("doc_id").alias(member), F.col("shingles").alias("_set")), member)
    pairs = pairs.join(sets.select(F.col("doc_id").alias(hub), F.col("shingles").alias("_hub")), hub)
    return pairs.select(
        *pairs.columns[: -2],
        F.size("_set").alias("size"),
        F.size("_hub").alias("hub_size"),
        F.array_except("_set", "_hub").alias("own"),
        F.array_except("_hub", "_set").alias("missing"),
    )


def _rarest_first() -> Column:
    """What tells a member from its hub, in an order that is the same for all members.

    A member's own rare shingles are its edits. Then come common ones it
    lost, rare ones only the hub has, and common ones only the hub lost; the
    latter two tell most members from the hub.
    """

    def part(name: str, rare: bool) -> Column:
        return F.sort_array(F.filter(name, lambda item: (item < 0) if rare else (item >= 0)))

    return F.concat(part("own", True), part("missing", False), part("missing", True), part("own", False))


def _second_candidates(stars: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(x, y)`` of a hub's members that may be similar though one of them is not similar to the hub.

    Similar sets differ in at most D shingles, so two such members share all
    but D of what tells each from the hub. With those items in one order, the
    first D + 1 of the member with more of them and the first D / 2 + 1 of the
    other must meet, early enough for the rest to make up the overlap.
    """
    # Only sets that were in one bucket can be similar, so a member that was alone with the hub has no other partner.
    stars = stars.filter("crowded")
    crowds = stars.groupBy("hub").agg(F.count("*").alias("_n"), F.min("linked").alias("_all"))
    members = stars.join(crowds.filter("_n > 1 AND NOT _all").select("hub"), "hub", "left_semi")
    most = F.floor(F.col("size") * (100 - percent) / percent)

    def items(name: str, count: Column) -> DataFrame:
        first = F.posexplode(F.slice("items", F.lit(1), (count + 1).cast("int"))).alias(f"{name}_at", "item")
        own = [F.col(c).alias(f"{name}_{c}") for c in ("size", "differ", "linked")]
        return members.select("hub", F.col("doc_id").alias(name), *own, first)

    differ = F.floor((F.col("x_size") + F.col("y_size")) * (100 - percent) / (100 + percent))
    needed = (F.col("x_differ") + F.col("y_differ") - differ) / 2
    reach = F.least(F.col("x_differ") - F.col("x_at"), F.col("y_differ") - F.col("y_at"))
    larger = (F.col("x_differ") > F.col("y_differ")) | ((F.col("x_differ") == F.col("y_differ")) & (F.col("x") > F.col("y")))
    x, y = items("x", most), items("y", F.floor(most / 2))
    return x.join(
        y, (x["hub"] == y["hub"]) & (x["item"] == y["item"]) & larger & ~(F.col("x_linked") & F.col("y_linked")) & (reach >= needed)
    ).select("x", "y").distinct()


@reads("doc_id", "text")
def link_documents(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every document; ``text`` is dropped, other columns stay.

    Two documents link when ``percent`` hundredths of their shingles'
    union are shared; ``component_id`` is the smallest ``doc_id`` reachable
    by links, itself included. Documents without words link with nothing. Rows
    that share a ``doc_id`` are one document with several texts. A row with
    a null ``doc_id`` has a null component.
    """
    rows = _sizes(documents, width).checkpoint()
    named = rows.filter("doc_id IS NOT NULL AND n_shingles > 0")
    classes = named.groupBy("_a", "_b", "n_shingles").agg(F.min("doc_id").alias("first"))
    heads = named.join(classes, ["_a", "_b", "n_shingles"]).select("doc_id", "first").distinct().checkpoint()

    documents = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    common = _common(documents, heads.count(), width)
    met = _meetings(documents, heads, width, percent, common).checkpoint()
    stars = _compared(documents, met, "hub", "doc_id", width, common)
    differ = F.size("own") + F.size("missing")
    most = (F.floor(F.col("size") * (100 - percent) / percent) + 1).cast("int")
    stars = stars.select(
        "hub",
        "doc_id",
        "crowded",
        "size",
        differ.alias("differ"),
        _similar(F.col("size"), F.col("hub_size"), differ, percent).alias("linked"),
        F.when(F.col("crowded"), F.slice(_rarest_first(), F.lit(1), most)).alias("items"),
    ).checkpoint()
    second = _compared(documents, _second_candidates(stars, percent).checkpoint(), "x", "y", width, common)
    second = second.filter(_similar(F.col("size"), F.col("hub_size"), F.size("own") + F.size("missing"), percent))

    edges = stars.filter("linked").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
    edges = edges.union(second.select("x", "y")).union(heads)
    found = components(edges)
    kept = [F.col(c) for c in rows.columns if c not in ("_a", "_b")]
    return rows.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *kept, F.coalesce("component_id", "doc_id").alias("component_id")
    )
