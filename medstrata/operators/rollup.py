"""Parent-child rollup: a left join of parents to children, then grouping.

The summary is defined join-first: every parent row pairs with every child
row of equal key, unmatched parents stay, and the pairs group by the parent's
key columns. Computed literally, each child row crosses the shuffle, and a
key holding a third of all children lands in one task.

This operator aggregates the children by the join key *before* the join
(eager aggregation, Yan and Larson, VLDB 1995). Partial aggregation collapses
each hot key to one row per map task before the shuffle, so a skewed key
costs no more than any other. The join then meets one row per key, and the
result is grouped again on the parent's keys: counts and sums add and maxima
take the max, which keeps the join-first meaning exactly, including a parent
row present n times multiplying its totals by n.

The join's hash partitioning on the key already satisfies the final grouping
(the key is one of the group columns), so the plan has two exchanges: one
for the child aggregate and one for the parents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


@dataclass(frozen=True)
class ChildMeasure:
    """One rolled-up measure: ``kind`` is 'count', 'sum' or 'max' over ``column``.

    ``empty`` is the value for a parent group with no matching child (NULL if
    None); ``dtype`` is the output type.
    """

    name: str
    kind: str
    column: str
    dtype: DataType | str
    empty: object = None


_PARTIAL = {"count": F.count, "sum": F.sum, "max": F.max}
_FINAL = {"count": F.sum, "sum": F.sum, "max": F.max}


def _final(m: ChildMeasure) -> Column:
    value = _FINAL[m.kind](F.col(f"__{m.name}"))
    if m.empty is not None:
        value = F.coalesce(value, F.lit(m.empty))
    return value.cast(m.dtype).alias(m.name)


def child_aggregates(children: DataFrame, key: str, measures: list[ChildMeasure], *within: str) -> DataFrame:
    """One row per non-NULL key (and values of ``within``) with each measure's partial value (count, sum or max).

    Works on a batch or a streaming DataFrame; a stream keeps these in state.
    """
    return (
        children.where(F.col(key).isNotNull())
        .groupBy(key, *within)
        .agg(*[_PARTIAL[m.kind](m.column).alias(f"__{m.name}") for m in measures])
    )


def regroup_parents(
    parents: DataFrame,
    per_key: DataFrame,
    key: str | list[str],
    group_by: list[str],
    measures: list[ChildMeasure],
) -> DataFrame:
    """Join parents to per-key child aggregates and group by the parents' columns."""
    joined = parents.select(*group_by).join(per_key, key, "left")
    return joined.groupBy(*group_by).agg(*[_final(m) for m in measures])


def rollup_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    group_by: list[str],
    measures: list[ChildMeasure],
) -> DataFrame:
    """Group ``parents LEFT JOIN children ON key`` by ``group_by`` columns of the parents.

    ``parents`` must hold ``key`` and every column of ``group_by``. Keys match
    exactly; a NULL key matches nothing.
    """
    return regroup_parents(parents, child_aggregates(children, key, measures), key, group_by, measures)
