"""Rule-based labelling as one CASE expression."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_expr(
    source: Column | str,
    rules: Iterable[tuple[Sequence[str], str]],
    default: str,
) -> Column:
    """Label each value by the first rule whose values contain it; else `default`.

    Matching is exact text equality: case, accents, Unicode form and spaces all count.
    NULL matches no rule and falls to the default.
    """
    c = F.col(source) if isinstance(source, str) else source
    expr = None
    for values, label in rules:
        cond = c.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
