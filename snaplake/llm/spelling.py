"""Group spelling variants: words one letter apart, of which one is far more common.

Two words are near if one inserted, deleted or replaced code point turns one
into the other. One such error lies in one half of a word, so the other half
is matched exactly and the search then extends across the rest, allowing one
error. A bidirectional FM-index can start at either half; here its two
directions are two indexes, one over the words and one over the words
reversed. A search always starts at the delimiter behind a word, so words that
can match share their last letters. These letters deal the vocabulary out to
tasks, each with an index of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake import session
from snaplake.operators.ranges import partition_count

# Words of one index; more that share their last letters are split, and searched for in every part.
INDEX = 60_000
_QUERIES = 20_000

_RUNS = "([A-Za-zÀ-ÿ]+)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(documents: DataFrame) -> DataFrame:
    """``(doc_id, word)`` of every run of Latin letters; only A-Z are lower-cased. A null text has none."""
    lowered = F.translate("text", _UPPER, _UPPER.lower())
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(_RUNS))).alias("word"))


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    # 0 is the delimiter.
    return codes.astype(np.int64) + 1, np.array([len(x) for x in texts], np.int64)


class SuffixRanks:
    """An FM-index over words that each end in a delimiter (symbol 0).

    An interval of ranks stands for all suffixes that begin with one string;
    ``before`` gives the interval of the string with one more symbol in front.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        count, self.size = len(lengths), len(codes) + len(lengths)
        text = np.zeros(self.size, np.int64)
        last = np.cumsum(lengths + 1) - 1
        inside = np.ones(self.size, bool)
        inside[last] = False
        text[inside] = codes
        # Suffixes are ranked by ever longer openings, until no two are equal. Each delimiter counts as a symbol of its own.
        key = text + count
        key[last] = np.arange(count)
        width = 1
        while True:
            order = np.argsort(key, kind="stable")
            rank = np.zeros(self.size, np.int64)
            rank[order[1:]] = np.cumsum(np.diff(key[order]) != 0)
            if rank[order[-1]] == self.size - 1:
                break
            following = np.zeros(self.size, np.int64)
            following[:-width] = rank[width:] + 1
            key = rank * (self.size + 1) + following
            width *= 2
        self.symbol = text[order - 1]
        self.words = count
        self.letters = np.unique(codes)
        self._table = np.sort(self.symbol * self.size + np.arange(self.size))
        starts = np.flatnonzero(self.symbol == 0)
        self.owner = np.searchsorted(last, order[starts])

    def before(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = symbol * self.size
        return np.searchsorted(self._table, base + low), np.searchsorted(self._table, base + high)

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(interval, letter, low, high)`` for every letter that stands in front of an interval's string."""
        size = high - low
        wide = np.flatnonzero(size > len(self.letters))
        narrow = np.flatnonzero(size <= len(self.letters))
        each = np.repeat(narrow, size[narrow])
        inner = np.arange(len(each)) - np.repeat(np.cumsum(size[narrow]) - size[narrow], size[narrow])
        top = int(self.letters[-1]) + 1 if len(self.letters) else 1
        seen = np.unique(each * top + self.symbol[low[each] + inner])
        which = np.concatenate([np.repeat(wide, len(self.letters)), seen // top])
        letter = np.concatenate([np.tile(self.letters, len(wide)), seen % top])
        which, letter = which[letter > 0], letter[letter > 0]
        low, high = self.before(letter, low[which], high[which])
        found = high > low
        return which[found], letter[found], low[found], high[found]


def near_words(index: SuffixRanks, codes: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(query, word)`` numbers of words one error away whose last ``exact`` letters equal the query's.

    Each query is read from its end. Of the ways to write one error, only the
    last in reading order is followed (a doubled letter could go in two places).
    """
    first = np.cumsum(lengths) - lengths

    def letter(query: np.ndarray, at: int) -> np.ndarray:
        """The query's letter number ``at`` from its end; 0 where it has none left."""
        left = lengths[query] - 1 - at
        return np.where(left >= 0, codes[np.maximum(first[query] + left, 0)], 0)

    query = np.arange(len(lengths))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), index.words)
    none = np.zeros(0, np.int64)
    erring = (none, none, none)
    found = []
    at = 0
    while len(query) or len(erring[0]):
        ahead = letter(query, at)
        open_ = np.flatnonzero(exact[query] <= at)
        which, own, lows, highs = index.extensions(low[open_], high[open_])
        which = open_[which]
        other = own != ahead[which]
        replaced = other & (ahead[which] > 0)
        dropped = open_[(ahead[open_] > 0) & (ahead[open_] != letter(query[open_], at + 1))]
        later = [(query[which[replaced]], lows[replaced], highs[replaced]), (query[dropped], low[dropped], high[dropped])]
        erring = tuple(np.concatenate(x) for x in zip(erring, (query[which[other]], lows[other], highs[other])))

        # Queries read to their end: what is left must begin a word.
        ahead_erring = letter(erring[0], at)
        ended = ahead_erring == 0
        done, lows, highs = (x[ended] for x in erring)
        lows, highs = index.before(np.zeros(len(done), np.int64), lows, highs)
        for step in range(int((highs - lows).max()) if len(done) else 0):
            hit = lows + step < highs
            found.append((done[hit], index.owner[lows[hit] + step]))

        going, lows, highs = (x[~ended] for x in erring)
        lows, highs = index.before(ahead_erring[~ended], lows, highs)
        alive = highs > lows
        erring = tuple(np.concatenate(x) for x in zip((going[alive], lows[alive], highs[alive]), *later))
        going = ahead > 0
        query = query[going]
        low, high = index.before(ahead[going], low[going], high[going])
        alive = high > low
        query, low, high = query[alive], low[alive], high[alive]
        at += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (none, none)


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows that arrive sorted by group; only rows with ``_stored`` are in the index."""

    def matches(table: pa.Table) -> Iterator[pa.RecordBatch]:
        texts = table.column("_text").to_pylist()
        stored = np.flatnonzero(table.column("_stored").to_numpy())
        exact = table.column("_exact").to_numpy()
        index = SuffixRanks(*_symbols([texts[i] for i in stored]))
        word, count = table.column("word").combine_chunks(), table.column("n").combine_chunks()
        # Rows of different groups share an index; their words differ in their last letters, so none match across groups.
        for start in range(0, len(texts), _QUERIES):
            query, near = near_words(index, *_symbols(texts[start : start + _QUERIES]), exact[start : start + _QUERIES])
            query, near = pa.array(query + start), pa.array(stored[near])
            yield pa.RecordBatch.from_arrays(
                [word.take(query), count.take(query), word.take(near), count.take(near)], ["word", "n", "near", "near_n"]
            )

    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows >= INDEX:
            table = pa.Table.from_batches(held).combine_chunks()
            group = table.column("_part").to_numpy()
            whole = int(np.searchsorted(group, group[-1]))
            if whole:
                yield from matches(table.slice(0, whole))
            held, rows = table.slice(whole).to_batches(), table.num_rows - whole
    if rows:
        yield from matches(pa.Table.from_batches(held).combine_chunks())


def near_pairs(vocabulary: DataFrame, ending: int) -> DataFrame:
    """``(word, n, near, near_n)`` for all pairs of near words of ``vocabulary`` (word, n), in both directions."""
    tasks = partition_count(vocabulary, None)
    # The last letter tells the two directions apart. The middle letter of a word belongs to one half only.
    half = F.length("word") / 2
    sides = [
        F.struct(F.concat("word", F.lit("\x01")).alias("_text"), (F.ceil(half) + 1).alias("_exact")),
        F.struct(F.concat(F.reverse("word"), F.lit("\x02")).alias("_text"), (F.floor(half) + 1).alias("_exact")),
    ]
    rows = vocabulary.select("word", "n", F.inline(F.array(*sides))).withColumn("_end", F.substring("_text", -ending - 1, ending + 1))
    sizes = rows.groupBy("_end").agg(F.ceil(F.count("*") / INDEX).alias("_parts"))
    rows = rows.join(sizes, "_end")
    own = F.pmod(F.xxhash64("word"), F.col("_parts"))
    rows = rows.select("*", own.alias("_own"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_at"))
    rows = rows.select("word", "n", "_text", "_exact", (F.col("_own") == F.col("_at")).alias("_stored"), F.xxhash64("_end", "_at").alias("_part"))
    rows = rows.repartition(tasks, "_part").sortWithinPartitions("_part")
    return rows.mapInArrow(_search, "word string, n long, near string, near_n long").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word reached from each by following ``forms`` (word, form), in doubling steps."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved"))
        moved = moved.checkpoint()
        if moved.filter("_moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def group_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every distinct ``word`` of the rows in ``words``, with the word it is most likely a variant of.

    Words have at least ``least_length`` (four or more) code points and
    ``least_count`` rows; nulls and shorter words are left out. ``n`` counts a
    word's rows and ``n_near`` its near words. ``form`` is the most common near word (of equally
    common ones the first in code-point order), if it has at least ``ratio``
    times as many rows, and ``form_n`` its rows; both are null otherwise.
    ``root`` is where following forms ends, the word itself if it has none.
    """
    if least_length < 4 or ratio < 2:
        raise ValueError("least_length must be 4 or more, and ratio 2 or more")
    session.shared_dir(words.sparkSession)
    length: Column = F.length("word")
    vocabulary = words.filter(length >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = vocabulary.filter(F.col("n") >= least_count).checkpoint()
    pairs = near_pairs(vocabulary, least_length // 2)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    found = pairs.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("_best"))
    common = -F.col("_best.less") >= ratio * F.col("n")
    found = found.select("word", "n_near", F.when(common, F.col("_best.near")).alias("form"), F.when(common, -F.col("_best.less")).alias("form_n")).checkpoint()
    roots = _follow(found.filter("form IS NOT NULL"))
    rows = vocabulary.join(found, "word", "left").join(roots, "word", "left")
    zero = F.lit(0).cast("long")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", zero).alias("n_near"), "form_n")
