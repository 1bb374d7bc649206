"""Remove every passage that already stands earlier in the corpus, to the byte.

The first ``LENGTH`` bytes of a text's suffix are a copy if an earlier suffix
(smaller ``doc_id``, or further left in the same document) begins with the
same bytes: the entry of the suffix in the corpus' longest-previous-factor
array is then ``LENGTH`` or more. Sorted in suffix order, with equal openings
by position, the nearest smaller position stands right before such a suffix.

One array over a whole corpus would fit no task, so suffixes are first dealt
out by content. Of all ``GRAM``-byte strings in a suffix's opening, the one
with the smallest hash is its anchor. Equal openings have equal anchors, and
neighbouring suffixes mostly share theirs, so a run of them is handled as one:

1. Runs are sorted by anchor and content. A run equal to an earlier one is a
   copy throughout. A run whose anchor stands nowhere else has no copies.
2. The few runs left (mostly edges of repeated passages) bring their bytes to
   their anchor's group, and every group gets a suffix array of its own.
3. Groups that are too large for that compare hashes of single openings instead,
   which spread over all tasks however common the anchor is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaplake import session
from snaplake.llm import arrays
from snaplake.llm.plans import reads
from snaplake.operators.ranges import partition_count

LENGTH = 100
GRAM = 24
# Runs that one group's suffix array takes; larger groups are compared by hashes.
GROUP = 500

_BATCH = 1 << 16
_PLACES = np.uint64((1 << 21) - 1)
_RUN = "doc_id long, _row int, _start int, _count int"
COPY, OPEN, HASHED, FIRST = range(4)


def _gathered(batches: Iterable[pa.RecordBatch], rows: int = _BATCH) -> Iterator[pa.Table]:
    """The same rows in tables of at least ``rows`` rows, but for the last."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held).combine_chunks()


def _numbers(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column(name).to_numpy() for name in names]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _anchored(texts: arrays.Texts, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(row, first suffix, suffixes, anchor, content)`` of the runs in a batch, one stretch of bytes at a time."""
    step = arrays.BLOCK - length
    gram = min(GRAM, length)
    for offset in range(0, max(len(texts.data) - length + 1, 0), step):
        data = texts.data[offset : offset + step + length - 1]
        hashes = arrays.window_hashes(data, gram)
        # Of equal hashes the leftmost counts.
        placed = (hashes & ~_PLACES) | np.arange(len(hashes), dtype=np.uint64)
        place = (_least(placed, length - gram + 1) & _PLACES).astype(np.int64)
        edge = np.ones(len(place), bool)
        edge[1:] = place[1:] != place[:-1]
        for bound in (texts.starts - offset, texts.ends - (length - 1) - offset):
            edge[bound[(bound >= 0) & (bound < len(place))]] = True
        start = np.flatnonzero(edge)
        count = np.diff(start, append=len(place))
        row = np.searchsorted(texts.starts, start + offset, "right") - 1
        # Openings that would run into the next text are none.
        inside = start + offset + length <= texts.ends[row]
        start, count, row = start[inside], count[inside], row[inside]
        content = arrays.hash_ranges(data, start, start + count + length - 1, False)
        yield row, start + offset - texts.starts[row], count, hashes[place[start]].view(np.int64), content.view(np.int64)


def _runs(length: int):
    """Runs of all texts. Copies of a run in the same batch are settled here and have no content hash."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = _numbers(batch, "doc_id", "_row")
            for row, start, count, anchor, content in _anchored(arrays.texts(batch.column("text")), length):
                order = np.lexsort((start, rows[row], ids[row], content, anchor))
                later = np.zeros(len(order), bool)
                later[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
                # Neighbouring copies become one.
                joined = np.zeros(len(order), bool)
                joined[1:] = later[1:] & later[:-1] & (row[1:] == row[:-1])
                kept = np.flatnonzero(~joined)
                count = np.add.reduceat(count, kept) if len(kept) else count
                row, start, anchor, content, later = row[kept], start[kept], anchor[kept], content[kept], later[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), pa.array(rows[row]), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(anchor), pa.array(content, mask=later)],
                    ["doc_id", "_row", "_start", "_count", "_anchor", "_content"],
                )

    return find


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by anchor, content and position, those that are copies and those that are still open.

    A group of equal anchors may go on in the batch or task before or after;
    its runs then stay open, which the next step settles.
    """
    before = None
    for table in _gathered(batches):
        settled = table.column("_content").is_null().to_numpy()
        anchor = table.column("_anchor").to_numpy()
        content = table.column("_content").fill_null(0).to_numpy()
        new_anchor = np.ones(len(anchor), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new = new_anchor.copy()
        new[1:] |= (content[1:] != content[:-1]) | settled[:-1]
        if before == (anchor[0], content[0], False):
            new[0] = False
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, weights=new & ~settled) > 1
        several[[0, -1]] = True
        copy = settled | ~new
        found = np.flatnonzero(copy | several[group])
        kind = np.where(copy, COPY, OPEN).astype(np.int32)
        columns = [table.column(c).combine_chunks().take(pa.array(found)) for c in ("doc_id", "_row", "_start", "_count", "_anchor")]
        before = (anchor[-1], content[-1], bool(settled[-1]))
        yield pa.RecordBatch.from_arrays([*columns, pa.array(kind[found])], ["doc_id", "_row", "_start", "_count", "_anchor", "_kind"])


def _flat(batch: pa.RecordBatch, texts: arrays.Texts) -> tuple[np.ndarray, ...]:
    """``(row, start, count, kind, anchor)`` of the runs listed with each text, in order; starts count from the batch's first byte."""
    listed = batch.column("_found")
    row = np.repeat(np.arange(len(listed)), listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    start, count, kind, anchor = (x.to_numpy(zero_copy_only=False) for x in listed.flatten().flatten())
    return row, start + texts.starts[row], count, kind, anchor


def _bytes(length: int):
    """Open runs with their bytes, or, in groups too large for that, one row with a hash for each opening."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = arrays.texts(batch.column("text"))
            row, start, count, kind, anchor = _flat(batch, texts)
            small = kind == OPEN
            data = texts.data.tobytes()
            own = [data[s:e] for s, e in zip(start[small], (start + count + length - 1)[small])]
            large = ~small
            each = np.repeat(np.flatnonzero(large), count[large])
            at = np.arange(len(each)) - np.repeat(np.cumsum(count[large]) - count[large], count[large]) + start[each]
            hashes = arrays.hash_ranges(texts.data, at, at + length, False).view(np.int64)
            which = np.concatenate([np.flatnonzero(small), each])
            starts = np.concatenate([start[small], at]) - texts.starts[row[which]]
            counts = np.concatenate([count[small], np.ones(len(each), count.dtype)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row[which])), batch.column("_row").take(pa.array(row[which])),
                 pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int32)), pa.array(anchor[which]),
                 pa.concat_arrays([pa.array(own, pa.binary()), pa.nulls(len(each), pa.binary())]),
                 pa.concat_arrays([pa.nulls(len(own), pa.int64()), pa.array(hashes)])],
                ["doc_id", "_row", "_start", "_count", "_anchor", "_bytes", "_hash"],
            )

    return cut


def has_previous_factor(group: np.ndarray, openings: np.ndarray) -> np.ndarray:
    """Which of the suffixes, given by position, have an earlier one of their group with the same opening.

    ``openings`` has one row of bytes for each suffix. In suffix order the
    nearest smaller position with an equal opening, if there is any, is the
    suffix right before, as equal ones keep the order of their positions.
    """
    if not len(group):
        return np.zeros(0, bool)
    keys = np.concatenate([group.astype(">u8").view(np.uint8).reshape(-1, 8), openings], axis=1)
    keys = np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    found = np.zeros(len(group), bool)
    found[order[1:]] = ordered[1:] == ordered[:-1]
    return found


def _suffix_arrays(length: int):
    """The copies among open runs that arrive sorted by anchor and position."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        anchor, start, count = _numbers(table, "_anchor", "_start", "_count")
        group = np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0)
        held = table.column("_bytes").combine_chunks()
        _, offsets, data = held.buffers()
        offset = np.frombuffer(offsets, np.int32)[held.offset : held.offset + len(held)]
        run = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        openings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), length)[offset[run] + inner]
        copy = np.flatnonzero(has_previous_factor(group[run], openings))
        first = np.ones(len(copy), bool)
        first[1:] = (np.diff(copy) != 1) | (run[copy[1:]] != run[copy[:-1]])
        begins = np.flatnonzero(first)
        size = np.diff(begins, append=len(copy))
        which = pa.array(run[copy[begins]])
        return pa.RecordBatch.from_arrays(
            [table.column("doc_id").combine_chunks().take(which), table.column("_row").combine_chunks().take(which),
             pa.array((start[run[copy[begins]]] + inner[copy[begins]]).astype(np.int32)), pa.array(size.astype(np.int32))],
            ["doc_id", "_row", "_start", "_count"],
        )

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for table in _gathered(batches, 4096):
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            anchor = table.column("_anchor").to_numpy()
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(anchor, anchor[-1]))
            rest = table.slice(whole)
            if whole:
                yield settle(table.slice(0, whole).combine_chunks())
        if rest is not None:
            yield settle(rest.combine_chunks())

    return find


def _cut_out(length: int):
    """Texts without the bytes that copied openings cover."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = arrays.texts(batch.column("text"))
            size = len(texts.data)
            row, start, count, kind, _ = _flat(batch, texts)

            def covered(kinds: list[int], width: int = 0) -> np.ndarray:
                own = np.isin(kind, kinds)
                change = np.bincount(start[own], minlength=size + 1) - np.bincount((start + count)[own], minlength=size + 1)
                return np.cumsum(change)[:size] > 0

            copied = covered([COPY]) | (covered([HASHED]) & ~covered([FIRST]))
            total = np.concatenate([[0], np.cumsum(copied)])
            at = np.arange(size)
            gone = total[at + 1] > total[np.maximum(at + 1 - length, 0)]
            edge = np.zeros(size + 1, bool)
            edge[texts.starts] = edge[texts.ends] = True
            begins = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]]))) if size else np.zeros(0, int)
            ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1 if size else np.zeros(0, int)
            owner = np.searchsorted(texts.starts, begins, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array((x - texts.starts[owner]).astype(np.int32)) for x in (begins, ends)], ["start", "end"]
            )
            left = np.concatenate([[0], np.cumsum(~gone)])
            bounds = np.append(left[texts.starts], left[-1]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(texts.starts), [None, pa.py_buffer(bounds), pa.py_buffer(texts.data[~gone].tobytes())])
            removed = pa.ListArray.from_arrays(pa.array(arrays.row_bounds(owner, len(texts.starts)).astype(np.int32)), spans)
            names = [c for c in batch.schema.names if c not in ("_row", "_found")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), kept, removed], [*names, "kept", "removed"])

    return cut


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, so a lost executor costs one step at most."""
    folder = session.run_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@reads("doc_id", "text")
def remove_copies(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with what is ``kept`` of their UTF-8 bytes, and the ``removed`` spans of bytes.

    A byte goes if a string of ``length`` bytes around it also starts earlier:
    in a document with a smaller ``doc_id``, or further left in the same one.
    Copies may overlap, and never reach from one text into the next. All
    columns stay. A null text counts as empty. Rows without a ``doc_id`` stay
    whole, and nothing counts as their copy. Of different texts under one ``doc_id``, that
    with the smaller hash comes first; equal rows get equal results.
    """
    spark = documents.sparkSession
    session.shared_dir(spark)
    documents = documents.withColumn("_row", F.hash("text"))
    keyed = documents.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    # Equal rows count once.
    texts = keyed.select(F.col("doc_id").cast("long").alias("doc_id"), "_row", "text")
    runs = texts.mapInArrow(_runs(length), f"{_RUN}, _anchor long, _content long")
    order = ["_anchor", "_content", "doc_id", "_row", "_start"]
    tasks = partition_count(documents, None)
    ordered = runs.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    found = _stored(ordered.mapInArrow(_compare, f"{_RUN}, _anchor long, _kind int"), "suffix-runs")

    opened = found.filter(F.col("_kind") == OPEN)
    large = opened.groupBy("_anchor").agg(F.count("*").alias("_n")).filter(F.col("_n") > GROUP).select("_anchor", F.lit(HASHED).alias("_large"))
    opened = opened.join(large, "_anchor", "left").withColumn("_kind", F.coalesce("_large", "_kind")).drop("_large")

    def by_document(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id", "_row").agg(F.sort_array(F.collect_list(F.struct("_start", "_count", "_kind", "_anchor"))).alias("_found"))

    with_bytes = texts.join(by_document(opened), ["doc_id", "_row"]).mapInArrow(_bytes(length), f"{_RUN}, _anchor long, _bytes binary, _hash long")
    with_bytes = _stored(with_bytes, "suffix-bytes")
    grouped = with_bytes.filter("_bytes IS NOT NULL").drop("_hash").repartition(tasks, "_anchor")
    copies = grouped.sortWithinPartitions("_anchor", "doc_id", "_row", "_start").mapInArrow(_suffix_arrays(length), _RUN)
    hashed = with_bytes.filter("_bytes IS NULL")
    firsts = hashed.groupBy("_anchor", "_hash").agg(F.min(F.struct("doc_id", "_row", "_start")).alias("_first")).select("_first.*", F.lit(1).alias("_count"))

    parts = [(found.filter(F.col("_kind") == COPY), COPY), (copies, COPY), (hashed, HASHED), (firsts, FIRST)]
    every = None
    for rows, kind in parts:
        rows = rows.select("doc_id", "_row", "_start", "_count", F.lit(kind).alias("_kind"), F.lit(0).cast("long").alias("_anchor"))
        every = rows if every is None else every.unionByName(rows)
    rows = documents.join(by_document(every), ["doc_id", "_row"], "left")
    rows = rows.select(*documents.columns, "_found")
    own = [f for f in rows.schema if f.name not in ("_row", "_found")]
    schema = T.StructType(own + T.StructType.fromDDL("kept binary, removed array<struct<start: int, end: int>>").fields)
    return rows.mapInArrow(_cut_out(length), schema)
