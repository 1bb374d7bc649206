"""Displayed figures such as ``~1.2M`` or ``12,345 followers`` as 64-bit integers.

Built only from Spark expressions, so it stays inside whole-stage codegen.
The rule: take the leftmost longest run of digits, dots and commas,
optionally followed by whitespace and one of k, m, b in either case (no
word boundary needed, so ``12 members`` reads as 12 million). Drop the
commas; the rest must be a decimal number. Scale it in double arithmetic
and truncate toward zero. Anything unreadable, or beyond 64 bits, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full-width digits U+FF10..U+FF19 and their ASCII equivalents.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# (?U) makes \s match Unicode whitespace; U+001C..U+001F are added because
# Python's notion of whitespace, which the collector used, includes them.
FIGURE_PATTERN = r"(?U)([0-9.,]+)[\s\x{1c}-\x{1f}]*([kmbKMB]?)"
DECIMAL_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# 2**63 as a double: the first value that no longer fits a signed 64-bit integer.
TWO_POW_63 = 9.223372036854775808e18


def normalize_count(text: Column) -> Column:
    ascii_text = F.translate(text, FULL_WIDTH_DIGITS, ASCII_DIGITS)
    run = F.regexp_extract(ascii_text, FIGURE_PATTERN, 1)
    suffix = F.lower(F.regexp_extract(ascii_text, FIGURE_PATTERN, 2))
    number = F.regexp_replace(run, ",", "")
    value = F.when(number.rlike(DECIMAL_PATTERN), number.try_cast("double"))
    scaled = value * _scale(suffix)
    return F.when(scaled < F.lit(TWO_POW_63), scaled.cast("long"))


def normalize_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``{output: normalized(input)}`` columns, evaluating each regular expression once per value.

    The same rule as ``normalize_count``, staged over projections so the
    plan keeps one copy of each step instead of nesting repeated copies
    inside a single expression.
    """
    steps = {name: f"_{i}" for i, name in enumerate(columns)}
    out = df.withColumns(
        {f"{t}_text": F.translate(F.col(src), FULL_WIDTH_DIGITS, ASCII_DIGITS) for t, src in
         ((steps[name], src) for name, src in columns.items())}
    )
    out = out.withColumns(
        {
            **{f"{t}_run": F.regexp_extract(F.col(f"{t}_text"), FIGURE_PATTERN, 1) for t in steps.values()},
            **{f"{t}_suffix": F.lower(F.regexp_extract(F.col(f"{t}_text"), FIGURE_PATTERN, 2)) for t in steps.values()},
        }
    )
    out = out.withColumns({f"{t}_number": F.regexp_replace(F.col(f"{t}_run"), ",", "") for t in steps.values()})
    out = out.withColumns(
        {
            f"{t}_scaled": F.when(F.col(f"{t}_number").rlike(DECIMAL_PATTERN), F.col(f"{t}_number").try_cast("double"))
            * _scale(F.col(f"{t}_suffix"))
            for t in steps.values()
        }
    )
    out = out.withColumns(
        {name: F.when(F.col(f"{t}_scaled") < F.lit(TWO_POW_63), F.col(f"{t}_scaled").cast("long")) for name, t in steps.items()}
    )
    temps = [f"{t}_{part}" for t in steps.values() for part in ("text", "run", "suffix", "number", "scaled")]
    return out.drop(*temps)


def _scale(suffix: Column) -> Column:
    return (
        F.when(suffix == "k", F.lit(1e3))
        .when(suffix == "m", F.lit(1e6))
        .when(suffix == "b", F.lit(1e9))
        .otherwise(F.lit(1.0))
    )
