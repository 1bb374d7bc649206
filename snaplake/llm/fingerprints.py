"""Order MinHash fingerprints: signatures that change with a text's edit distance.

Every run of three words, numbered by how often it occurred before in the
text, gets a hash. The hash picks one of 32 bins; of each bin the two smallest
are kept, put back into text order and hashed together. Two texts agree in a
bin when they share both runs *in the same order*, so moved text counts as
changed, which a plain MinHash would not notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.plans import once, reads

RUN = 3
BINS = 32
PER_BIN = 2

_PLACE_BITS = 24  # order is exact within the first 16 million words of a text
_HASH_MASK = -(1 << _PLACE_BITS)
_PLACE_MASK = (1 << _PLACE_BITS) - 1
_EMPTY = "----"


def _bits(value: Column, mask: int) -> Column:
    return value.bitwiseAND(F.lit(mask))


def _earlier(ordered: Column, item: Column, at: Column) -> Column:
    """How many equal runs come before place ``at`` of the hash-ordered array, by galloping back."""

    def back(count: Column, jump: Column) -> Column:
        found = F.get(ordered, (at - count - jump).cast("int"))
        same = F.coalesce(_bits(found, _HASH_MASK) == _bits(item, _HASH_MASK), F.lit(False))
        return F.when(same, count + jump).otherwise(count)

    jumps = F.array(*(F.lit(1 << k) for k in range(_PLACE_BITS - 1, -1, -1)))
    first = F.coalesce(_bits(F.get(ordered, at - 1), _HASH_MASK) != _bits(item, _HASH_MASK), F.lit(True))
    return F.when(first, F.lit(0)).otherwise(F.aggregate(jumps, F.lit(0), back))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _runs(words: Column) -> Column:
    """Hash of the run that begins at each word, with its place in the low bits, in hash order."""

    def numbered(word: Column, at: Column) -> Column:
        run = F.xxhash64(word, *(F.get(words, at + k) for k in range(1, RUN)))
        return _bits(run, _HASH_MASK).bitwiseOR(F.least(at, F.lit(_PLACE_MASK)).cast("long"))

    return F.sort_array(F.transform(words, numbered))


def _occurrences(runs: Column) -> Column:
    """The runs hashed anew with their occurrence number, in the new hash order."""

    def numbered(item: Column, at: Column) -> Column:
        own = F.xxhash64(_bits(item, _HASH_MASK), _earlier(runs, item, at))
        return _bits(own, _HASH_MASK).bitwiseOR(_bits(item, _PLACE_MASK))

    return F.sort_array(F.transform(runs, numbered))


def _least(order: Column) -> Column:
    """The smallest few of each bin."""
    return F.filter(order, lambda item, at: F.coalesce(_bin(F.get(order, at - PER_BIN)) != _bin(item), F.lit(True)))


def _signature(items: Column) -> Column:
    """Four digits for each bin: its runs, back in text order, hashed together."""

    def digits(number: Column) -> Column:
        own = F.filter(items, lambda item: _bin(item) == number)
        placed = F.transform(own, lambda item: F.struct(_bits(item, _PLACE_MASK).alias("place"), item.alias("run")))
        value = F.aggregate(
            F.array_sort(placed), F.lit(42).cast("long"), lambda value, item: F.xxhash64(value, _bits(item["run"], _HASH_MASK))
        )
        return F.when(F.size(own) == 0, F.lit(_EMPTY)).otherwise(F.lpad(F.lower(F.hex(_bits(value, 0xFFFF))), 4, "0"))

    return F.array_join(F.transform(F.array(*(F.lit(k) for k in range(BINS))), digits), "")


def fingerprint(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``{text column: fingerprint column}``.

    A fingerprint has four hexadecimal digits for each of 32 bins, or dashes
    for a bin no run falls into. Words are split at ASCII white space; a null
    text reads as empty, and texts without a word have an all-dash
    fingerprint. Equal texts have equal fingerprints. All other columns stay.
    """
    return reads(*columns)(_fingerprint)(rows, columns)


def _fingerprint(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    kept = [F.col(c) for c in rows.columns if c not in columns.values()]
    steps = {f"_step{k}": text for k, text in enumerate(columns)}
    rows = rows.withColumns({step: _words(F.col(text)) for step, text in steps.items()})
    for build in (_runs, _occurrences, _least, _signature):
        rows = rows.withColumns({step: build(F.col(step)) for step in steps})
    return rows.select(*kept, *once(*(F.col(step).alias(columns[text]) for step, text in steps.items())))


def _bin(item: Column) -> Column:
    """The top bits of a hash, so that hash order groups a bin's runs."""
    return F.shiftright(item, 64 - BINS.bit_length() + 1) + BINS // 2


def likeness(left: Column, right: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1: the root of the share of agreeing bins.

    A bin agrees when two runs are shared, so the root reads as the share of
    runs in common. Two fingerprints without any run are alike only if equal.
    """
    bins = F.array(*(F.lit(4 * k + 1) for k in range(BINS)))
    pairs = F.transform(bins, lambda at: F.struct(F.substring(left, at, F.lit(4)).alias("a"), F.substring(right, at, F.lit(4)).alias("b")))
    used = F.filter(pairs, lambda p: (p["a"] != _EMPTY) | (p["b"] != _EMPTY))
    same = F.size(F.filter(used, lambda p: p["a"] == p["b"]))
    return F.when(left == right, F.lit(1.0)).otherwise(F.pow(same / F.greatest(F.size(used), F.lit(1)), F.lit(1.0 / PER_BIN)))
