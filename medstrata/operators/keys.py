"""Search for the column sets that identify a table's rows."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the size of the sketches that rule column sets out, and a bound of their standard error.
SKETCH_SIZE = 14
ESTIMATE_ERROR = 0.01
#: Column sets whose distinct values are estimated in one pass.
SETS_PER_PASS = 64

ColumnSet = tuple[str, ...]


def candidate_keys(table: DataFrame, max_share: float) -> dict[ColumnSet, int]:
    """The smallest column sets that identify rows, each with the number of rows it fails to tell apart.

    Rows equal in every column count once, and NULL equals NULL. A set is a key if at most
    ``max_share`` of the rows share its values with another row. Sets grow by one column a
    round, and none that holds a key already found is looked at.

    A key has at least one distinct value for each row it identifies. So an estimate of
    distinct values, which needs no shuffle of rows, rules most sets out; only sets within ten
    standard errors of that number are counted exactly.
    """
    rows = table.distinct().checkpoint()
    n_rows = rows.count()
    keys: dict[ColumnSet, int] = {}
    for size in range(1, len(table.columns) + 1):
        open_sets = [s for s in combinations(table.columns, size) if not any(set(k) <= set(s) for k in keys)]
        for at in range(0, len(open_sets), SETS_PER_PASS):
            some = open_sets[at : at + SETS_PER_PASS]
            least = (1 - max_share) * n_rows * (1 - 10 * ESTIMATE_ERROR)
            plausible = [s for s, distinct in zip(some, _distinct_estimates(rows, some)) if distinct >= least]
            shared = _shared_rows(rows, plausible)
            keys |= {s: n for s, n in shared.items() if n <= max_share * n_rows}
    return keys


def _distinct_estimates(rows: DataFrame, sets: list[ColumnSet]) -> list[int]:
    def values(columns: ColumnSet):
        return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])

    estimates = [F.hll_sketch_estimate(F.hll_sketch_agg(values(s), SKETCH_SIZE)).alias(str(i)) for i, s in enumerate(sets)]
    return list(rows.agg(*estimates).first())


def _shared_rows(rows: DataFrame, sets: list[ColumnSet]) -> dict[ColumnSet, int]:
    """Per column set: the rows whose values in it occur in another row too."""
    counts = [
        rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").agg(F.lit(at).alias("at"), F.coalesce(F.sum("__n"), F.lit(0)).alias("n"))
        for at, columns in enumerate(sets)
    ]
    return {sets[r["at"]]: r["n"] for r in reduce(DataFrame.union, counts).collect()} if sets else {}
