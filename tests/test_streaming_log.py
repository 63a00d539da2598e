"""The epoch change log: latest value per key, with and without a snapshot."""

import tempfile
from collections import Counter
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from medstrata.plans.models import running_totals, stg_patients, stg_visits, visit_totals
from medstrata.streaming.visits import (
    EPOCH, STATE_SETTINGS, compact_changes, current_values, patient_totals_state, read_visit_stream, run_additions, run_changes,
    summary_publisher,
)
from tests.fixtures import GOLDEN_PATIENTS, GOLDEN_VISITS, patients_df, visits_df


def _write_epoch(spark, root, epoch, rows):
    df = spark.createDataFrame([(k, n, Decimal(s)) for k, n, s in rows], "k string, n bigint, s decimal(20,2)")
    df.write.mode("overwrite").parquet(f"{root}/{EPOCH}={epoch}")


def test_snapshot_gives_same_current_values(spark):
    root = tempfile.mkdtemp(prefix="medstrata-log-")
    changes, snapshots = f"{root}/changes", f"{root}/snapshots"
    # Made-up running totals per key, as update mode would emit them.
    _write_epoch(spark, changes, 0, [("a", 1, 1), ("b", 2, 2), (None, 1, 0)])
    _write_epoch(spark, changes, 1, [("a", 3, 5)])
    snap = compact_changes(spark, changes, snapshots, ["k"])
    _write_epoch(spark, changes, 2, [("b", 4, 9), ("c", 1, 1)])
    plain = Counter(tuple(r) for r in current_values(spark, changes, ["k"]).collect())
    snapped = Counter(tuple(r) for r in current_values(spark, changes, ["k"], snap).collect())
    assert plain == snapped
    assert {r[0]: r[1] for r in plain} == {"a": 3, "b": 4, "c": 1, None: 1}
    later = compact_changes(spark, changes, snapshots, ["k"], snap)
    assert Counter(tuple(r) for r in current_values(spark, changes, ["k"], later).collect()) == plain
    assert spark.read.parquet(later).where(F.col("k") == "b").first()["n"] == 4


def test_late_epochs_read_nothing_before_the_last_snapshot(spark, warehouse):
    changes = f"{tempfile.mkdtemp(prefix='medstrata-log-')}/changes"
    patients = stg_patients(patients_df(spark, GOLDEN_PATIENTS))
    publish = summary_publisher(warehouse, patients, changes, "t_analytics", "live", snapshot_every=2)

    def land(epoch, rows):
        visits = visits_df(spark, rows)
        visit_totals(stg_visits(visits)).write.mode("overwrite").parquet(f"{changes}/{EPOCH}={epoch}")

    def published():
        return {r["patient_id"]: r["total_visits"] for r in warehouse.table("t_analytics", "live").collect()}

    for epoch in (0, 1):
        land(epoch, GOLDEN_VISITS[: epoch + 1])
        publish(epoch)
    assert published() == {"P101": 1, "P102": 1, "P103": 0}
    land(0, GOLDEN_VISITS[3:])  # would show if it were read again
    land(2, GOLDEN_VISITS[:1] + GOLDEN_VISITS[2:3])
    publish(2)
    assert published() == {"P101": 2, "P102": 1, "P103": 0}


def test_state_is_stored_as_changes(spark):
    root = tempfile.mkdtemp(prefix="medstrata-log-")
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    visits_df(spark, GOLDEN_VISITS).write.parquet(f"{root}/landing")
    state = patient_totals_state(read_visit_stream(spark, f"{root}/landing"))
    run_changes(state, f"{root}/changes", f"{root}/checkpoint").awaitTermination()
    assert list(Path(f"{root}/checkpoint/state").rglob("*.changelog"))
    assert {name: spark.conf.get(name, None) for name in STATE_SETTINGS} == before


def test_micro_batches_are_added_up_without_a_state_store(spark):
    root = tempfile.mkdtemp(prefix="medstrata-log-")
    snapshot = None
    for half in (GOLDEN_VISITS[::2], GOLDEN_VISITS[1::2]):  # the second run resumes from the checkpoint
        visits_df(spark, half).repartition(2).write.mode("append").parquet(f"{root}/landing")
        run_additions(read_visit_stream(spark, f"{root}/landing"), patient_totals_state, f"{root}/changes", f"{root}/checkpoint").awaitTermination()
        before, snapshot = snapshot, compact_changes(spark, f"{root}/changes", f"{root}/snapshots", ["patient_id"], snapshot, running_totals())
    assert not Path(f"{root}/checkpoint/state").exists()
    expected = visit_totals(stg_visits(visits_df(spark, GOLDEN_VISITS)))
    for start in (None, before, snapshot):
        found = current_values(spark, f"{root}/changes", ["patient_id"], start, running_totals())
        assert Counter(found.select(expected.columns).collect()) == Counter(expected.collect())
