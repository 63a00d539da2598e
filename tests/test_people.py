"""People behind patient ids, probable double registrations and stored daily summaries. All rows are made up."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

from medstrata.operators.keys import candidate_keys
from tests.fixtures import patients_df, visits_df
from tests.warehouses import LAYOUT


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_candidate_keys_are_those_of_all_column_sets(spark):
    rng = random.Random(3)
    rows = [(i % 57, rng.choice([None, 1, 2]), rng.randrange(9), rng.choice("ab")) for i in range(60)]
    columns = ("a", "b", "c", "d")
    distinct = set(rows)
    for share in (0.0, 0.1, 0.5):
        shared = {}
        for size in range(1, 5):
            for at in combinations(range(4), size):
                counts = Counter(tuple(r[i] for i in at) for r in distinct)
                shared[tuple(columns[i] for i in at)] = sum(n for n in counts.values() if n > 1)
        keys = {s: n for s, n in shared.items() if n <= share * len(distinct)}
        smallest = {s: n for s, n in keys.items() if not any(set(k) < set(s) for k in keys)}
        assert candidate_keys(spark.createDataFrame(rows + rows[:9], "a int, b int, c int, d string"), share) == smallest
    assert candidate_keys(spark.createDataFrame([], "a int, b int"), 0.0) == {("a",): 0, ("b",): 0}
