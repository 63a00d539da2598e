"""Each job with expected-result SQL returns exactly the rows the SQL returns."""

import pytest

from medstrata.plans import build_jobs, jobs
from medstrata.plans.sql import available, expected_sql
from tests.compare import diff_summary, duckdb_rows, spark_rows, table_views
from tests.conftest import scale_dir

JOBS = {
    "check_sources": jobs.check_sources_job,
    "source_scan_patients": jobs.source_scan_patients_job,
    "source_scan_visits": jobs.source_scan_visits_job,
    "stg_patients": build_jobs.stg_patients_job,
    "stg_visits": build_jobs.stg_visits_job,
    "fct_patient_summary": build_jobs.fct_patient_summary_job,
    "mart_check_unique": jobs.mart_check_unique_job,
    "mart_check_not_null": jobs.mart_check_not_null_job,
    "fct_patient_summary_as_of": jobs.fct_patient_summary_as_of_job,
    "summary_control_totals": jobs.summary_control_totals_job,
    "summary_by_gender": jobs.summary_by_gender_job,
    "visit_count_distribution": jobs.visit_count_distribution_job,
    "parse_visit_dates": jobs.parse_visit_dates_job,
    "parse_birth_dates": jobs.parse_birth_dates_job,
    "upper_names": jobs.upper_names_job,
    "concat_full_name": jobs.concat_full_name_job,
    "date_parse_failures": jobs.date_parse_failures_job,
    "patient_visit_left_join": jobs.patient_visit_left_join_job,
    "visit_ids_per_patient": jobs.visit_ids_per_patient_job,
    "spend_per_patient": jobs.spend_per_patient_job,
    "latest_visit_per_patient": jobs.latest_visit_per_patient_job,
    "heavy_patients": jobs.heavy_patients_job,
    "stg_patients_check_unique": jobs.stg_patients_check_unique_job,
    "raw_visits_check_unique": jobs.raw_visits_check_unique_job,
    "raw_visits_check_not_null": jobs.raw_visits_check_not_null_job,
    "raw_patients_check_not_null": jobs.raw_patients_check_not_null_job,
    "orphan_visits": jobs.orphan_visits_job,
    "patient_id_near_matches": jobs.patient_id_near_matches_job,
    "patients_without_visits": jobs.patients_without_visits_job,
    "conflicting_patient_records": jobs.conflicting_patient_records_job,
    "exact_duplicate_visit_rows": jobs.exact_duplicate_visit_rows_job,
    "column_null_profile": jobs.column_null_profile_job,
    "visits_quality_split": build_jobs.visits_quality_split_job,
    "patients_quality_split": build_jobs.patients_quality_split_job,
    "daily_visit_activity": jobs.daily_visit_activity_job,
    "monthly_visit_summary": jobs.monthly_visit_summary_job,
    "spend_by_diagnosis_code": jobs.spend_by_diagnosis_code_job,
    "late_visit_loads": jobs.late_visit_loads_job,
    "rejected_visit_batches": jobs.rejected_visit_batches_job,
    "typed_visit_batch": jobs.typed_visit_batch_job,
    "pending_visit_overlap": jobs.pending_visit_overlap_job,
    "pending_patient_changes": jobs.pending_patient_changes_job,
    "orphans_resolved_by_load": jobs.orphans_resolved_by_load_job,
    "mart_change_report": jobs.mart_change_report_job,
    "raw_load_reset": build_jobs.raw_load_reset_job,
    "patient_latest_record": jobs.patient_latest_record_job,
    "visit_latest_version": jobs.visit_latest_version_job,
    "current_patient_summary": jobs.current_patient_summary_job,
    "diagnosis_code_normal_form": jobs.diagnosis_code_normal_form_job,
    "return_visits_by_month": jobs.return_visits_by_month_job,
    "same_person_records": jobs.same_person_records_job,
    "frequent_diagnosis_pairs": jobs.frequent_diagnosis_pairs_job,
    "late_load_impact": jobs.late_load_impact_job,
    "layered_write": build_jobs.layered_write_job,
    "checked_refresh": build_jobs.checked_refresh_job,
    "patient_record_at_visit": build_jobs.patient_record_at_visit_job,
    "episodes_of_care": jobs.episodes_of_care_job,
    "deidentified_summary": jobs.deidentified_summary_job,
    "person_summary": jobs.person_summary_job,
    "candidate_keys": jobs.candidate_keys_job,
    "load_drift": jobs.load_drift_job,
    "mart_history": build_jobs.mart_history_job,
    "patient_snapshot": build_jobs.patient_snapshot_job,
    "raw_table_reset": build_jobs.raw_table_reset_job,
}


def test_every_expected_sql_has_a_job():
    assert set(available()) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_expected_sql(spark, name, scale):
    folder = scale_dir(scale)
    df = JOBS[name](spark, folder)
    names, expected = duckdb_rows(expected_sql(name), table_views(folder))
    assert df.columns == names
    got = spark_rows(df)
    assert got == expected, diff_summary(got, expected)
