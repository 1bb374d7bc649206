"""Help for building plans: costly expressions computed once, and extra columns kept out of the way."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHERS = "_others"


def together(columns: list[str]) -> Column:
    """The columns as one struct named ``_others``."""
    return F.struct(*(F.col(f"`{c}`") for c in columns)).alias(OTHERS)


def reads(*own: str) -> Callable:
    """An operator on a table of which it reads only the columns ``own``.

    All others travel as one struct, so no name a table may hold clashes with
    the operator's working columns. They come back in their old order; a
    column that the operator adds replaces one of the same name.
    """

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(documents: DataFrame, *args, **kwargs) -> DataFrame:
            others = [c for c in documents.columns if c not in own]
            if not others:
                return operator(documents, *args, **kwargs)
            out = operator(documents.select(*own, together(others)), *args, **kwargs)
            added = [c for c in out.columns if c not in own and c != OTHERS]
            old = [c for c in documents.columns if c not in added and (c in others or c in out.columns)]
            back = [F.col(OTHERS).getField(c).alias(c) if c in others else F.col(c) for c in old]
            return out.select(*back, *added)

        return run

    return wrap


def once(*columns: Column) -> list[Column]:
    """The columns, as one generator expression for a ``select``.

    A filter on a selected column is otherwise moved below the selection with
    a copy of the whole expression, which inside a function over an array
    means once for every element.
    """
    return [F.inline(F.array(F.struct(*columns)))]
