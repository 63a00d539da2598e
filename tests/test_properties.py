"""Properties of the mart on generated tables (all rows made up by Hypothesis)."""

import datetime
from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from medstrata.plans import models
from medstrata.sources.schemas import RAW_PATIENTS, RAW_VISITS

IDS = st.sampled_from(["P1", "P2", "P3", "p1", " P2", None])
NAMES = st.sampled_from(["ann", "bo", "", " cy", None, "straße"])
DATES = st.sampled_from(["2024-01-05", "2024-1-6", "2024-02-30", "n/a", None, " 2023-12-31 "])
AMOUNTS = st.one_of(st.none(), st.decimals(min_value=Decimal("-500"), max_value=Decimal("500"), places=2, allow_nan=False, allow_infinity=False))
T = datetime.datetime(2026, 1, 1)

patients = st.lists(st.tuples(IDS, NAMES, NAMES, st.sampled_from(["M", "F", None]), DATES), max_size=8)
visits = st.lists(st.tuples(st.sampled_from(["V1", "V2", None]), IDS, DATES, st.just("A01"), AMOUNTS), max_size=12)


def _frames(spark, ps, vs):
    p = spark.createDataFrame([(*r, T) for r in ps], RAW_PATIENTS)
    v = spark.createDataFrame([(*r, T) for r in vs], RAW_VISITS)
    return p, v


@settings(max_examples=8, deadline=None)
@given(patients, visits)
def test_mart_ignores_order_and_partitioning(spark, ps, vs):
    p, v = _frames(spark, ps, vs)
    a = Counter(tuple(r) for r in models.patient_summary_from_raw(p, v).collect())
    p2, v2 = _frames(spark, list(reversed(ps)), list(reversed(vs)))
    b = Counter(
        tuple(r) for r in models.patient_summary_from_raw(p2.repartition(3), v2.repartition(5)).collect()
    )
    assert a == b


@settings(max_examples=8, deadline=None)
@given(patients, visits)
def test_staging_keeps_rows_and_spend_matches_visits(spark, ps, vs):
    p, v = _frames(spark, ps, vs)
    assert models.stg_patients(p).count() == len(ps)
    assert models.stg_visits(v).count() == len(vs)
    spend = defaultdict(Decimal)
    count = defaultdict(int)
    for vid, pid, _, _, amount in vs:
        if pid is not None:
            spend[pid] += amount or Decimal(0)
            count[pid] += vid is not None
    rows = models.patient_summary_from_raw(p, v).collect()
    per_id_rows = Counter(r[0] for r in ps)
    for r in rows:
        if r["patient_id"] is None:
            assert (r["total_visits"], r["total_spent"], r["latest_visit_date"]) == (0, Decimal("0.00"), None)
    total = sum(r["total_spent"] for r in rows if r["patient_id"] is not None)
    expected = sum(spend[pid] * per_id_rows[pid] for pid in per_id_rows if pid is not None)
    assert total == expected
    visits_total = sum(r["total_visits"] for r in rows if r["patient_id"] is not None)
    assert visits_total == sum(count[pid] * per_id_rows[pid] for pid in per_id_rows if pid is not None)
