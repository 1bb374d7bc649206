"""Remove passages that stand in an earlier document, by windows of three lines.

A line ends at a line break or at the end of a sentence, as many texts keep
whole paragraphs on one physical line. Long sentences have more line ends
inside, at words chosen by their last letter, so that a passage falls into the
same lines wherever it was set in. Every three consecutive lines are hashed; a
window that occurs more than once in the whole corpus stays where it comes
first (smallest ``doc_id``, then position) and is removed elsewhere.
Overlapping windows merge, so a repeated passage goes as a whole while lines
that only look alike in isolation stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.plans import once, reads

WINDOW = 3
# Three lines of fewer bytes, such as closing brackets or blank lines, are no passage.
LEAST_BYTES = 12

# A space after one of these letters ends a line inside a long sentence, if none of the 15 characters before does:
# about every eighth word. Every sixth letter of other scripts does the same.
_LAST_LETTERS = "nsuNSU"
_OTHER_LETTERS = "".join(map(chr, range(0x370, 0x700, 6)))
# A sentence is long if so many of its characters stand before the place, or so many after it.
_BEFORE, _AFTER = 30, 45
# No line of a long sentence is shorter, as scraps of a few words are equal by chance.
_LEAST = 15
_INNER_END = (
    rf"(?:(?<=[{_LAST_LETTERS}] )(?<![{_LAST_LETTERS}] .{{1,14}} )|(?<=[^\x00-\u036f] )(?<=[{_OTHER_LETTERS}] ))"
    rf"(?<=[^.!?\n]{{{_LEAST}}})(?=[^.!?\n]{{{_LEAST}}})(?:(?<=[^.!?\n]{{{_BEFORE}}})|(?=[^.!?\n]{{{_AFTER}}}))"
)
# Without their ends, lines are equal however they end; with them, joining the lines gives the text back.
_ENDS = rf"[.!?](?:[ \n]|\z)|\n| {_INNER_END}"
_AFTER_ENDS = rf"(?<=[ \n])(?:(?<=\n)|(?<=[.!?] )|{_INNER_END})"


def _windows(documents: DataFrame) -> DataFrame:
    """``(doc_id, _row, _at, _hash)`` of every three consecutive lines."""
    rows = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    rows = rows.select(*once(F.col("doc_id"), F.col("_row"), F.split("text", _ENDS).alias("_lines")))
    names = [f"_line{k}" for k in range(WINDOW)]
    # A line end that closes the text begins no further line.
    count = F.size("_lines") - (F.element_at("_lines", -1) == "").cast("int")
    shifted = [F.slice("_lines", F.lit(k + 1), F.greatest(count - k, F.lit(0))).alias(name) for k, name in enumerate(names)]
    rows = rows.select("doc_id", "_row", F.posexplode(F.arrays_zip(*shifted)).alias("_at", "_window"))
    lines = [F.col("_window")[name] for name in names]
    size = sum(map(F.octet_length, lines), F.lit(0))
    # The last windows of a text lack lines, so their size is null.
    return rows.filter(size >= LEAST_BYTES).select("doc_id", "_row", "_at", F.xxhash64(*lines).alias("_hash"))


@reads("doc_id", "text")
def remove_repeats(documents: DataFrame) -> DataFrame:
    """The documents without later copies of passages; adds ``removed_lines``.

    All other columns stay as they are. A document of which nothing is left
    keeps its row with an empty text. Null texts and rows with a null
    ``doc_id`` pass unchanged. Rows that share a ``doc_id`` count as one
    document: a passage they share stays in each.
    """
    # Rows can share a doc_id and still hold different texts, so a text's hash goes with it.
    documents = documents.withColumn("_row", F.xxhash64("text"))
    # Found anew for each of the two uses: that costs less than keeping them on disk beside the shuffles.
    windows = _windows(documents)
    repeated = windows.groupBy("_hash").agg(F.count("*").alias("_n"), F.min("doc_id").alias("_first"))
    repeated = repeated.filter("_n > 1").select("_hash", "_first")
    found = windows.join(repeated, "_hash")
    item = F.struct("_hash", "_at", (F.col("doc_id") == F.col("_first")).alias("_own"))
    later = found.groupBy("doc_id", "_row").agg(F.sort_array(F.collect_set(item)).alias("_found"))
    # In the first document itself, only what follows an equal window is a copy.
    copied = F.filter("_found", lambda w, i: ~w["_own"] | F.coalesce(F.get(F.col("_found"), i - 1)["_hash"] == w["_hash"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(copied, lambda w: F.sequence(w["_at"], w["_at"] + WINDOW - 1))))
    later = later.select("doc_id", "_row", covered.alias("_covered")).filter(F.size("_covered") > 0)

    kept = [F.col(c) for c in documents.columns if c not in ("text", "removed_lines", "_row")]
    rows = documents.join(later, ["doc_id", "_row"], "left")
    rows = rows.withColumn("_lines", F.when(F.col("_covered").isNotNull(), F.split("text", _AFTER_ENDS)))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_covered"))
    rebuilt = F.array_join(F.transform(left, lambda at: F.get(F.col("_lines"), at)), "")
    return rows.select(
        *kept,
        *once(F.coalesce(rebuilt, "text").alias("text")),
        F.coalesce(F.size("_covered"), F.lit(0)).alias("removed_lines"),
    )
