"""Jobs over a folder of input tables, one per named result.

Each job takes a SparkSession and the folder holding the Parquet tables
(``<folder>/<table>.parquet``) and returns the result as a DataFrame plan
over the whole tables; nothing is collected. Only the needed columns are
read, and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medstrata.operators.checks import not_null_violations, unique_violations
from medstrata.operators.keys import candidate_keys
from medstrata.plans import batches, drift, models, patterns, people, reports, survivorship
from medstrata.sources.declared import check_sources, read_declarations, scan_source
from medstrata.sources.files import fresh_workspace, read_table
from medstrata.sources.schemas import PATIENT_INSERTS, RAW_PATIENTS, RAW_VISITS, VISIT_INSERTS


# Load time before which rows count for the point-in-time mart, by default.
DEFAULT_AS_OF = "2026-07-01 00:00:00"


def _patients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_patients", RAW_PATIENTS)


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_visits", RAW_VISITS)


def _patient_inserts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patient_inserts", PATIENT_INSERTS)


def _visit_inserts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_inserts", VISIT_INSERTS)


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return models.patient_summary_from_raw(_patients(spark, folder), _visits(spark, folder))


# ---------------------------------------------------------------- sources


def _file_reader(spark: SparkSession, folder: str):
    return lambda table: read_table(spark, folder, table)


def check_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    declared = read_declarations(read_table(spark, folder, "source_columns"))
    return check_sources(spark, declared, _file_reader(spark, folder))


def source_scan_patients_job(spark: SparkSession, folder: str) -> DataFrame:
    declared = read_declarations(read_table(spark, folder, "source_columns"))
    return scan_source(declared, "raw_patients", _file_reader(spark, folder))


def source_scan_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    declared = read_declarations(read_table(spark, folder, "source_columns"))
    return scan_source(declared, "raw_visits", _file_reader(spark, folder))


# ---------------------------------------------------------------- models and mart tests





def mart_check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return unique_violations(_mart(spark, folder), "patient_id")


def mart_check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return not_null_violations(_mart(spark, folder), "patient_id")


def fct_patient_summary_as_of_job(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The mart over rows loaded at or before ``as_of``; the filter reaches the scan."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    return models.patient_summary_from_raw(
        _patients(spark, folder).where(F.col("created_at") <= cutoff),
        _visits(spark, folder).where(F.col("created_at") <= cutoff),
    )


def summary_control_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.summary_control_totals(_mart(spark, folder))


def summary_by_gender_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.summary_by_gender(_mart(spark, folder))


def visit_count_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.visit_count_distribution(_mart(spark, folder))


# ---------------------------------------------------------------- column functions


def parse_visit_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parsed_date_texts(_visits(spark, folder), "visit_date", "date_text")


def parse_birth_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parsed_date_texts(_patients(spark, folder), "dob", "dob_text")


def upper_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.upper_names(_patients(spark, folder))


def concat_full_name_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.concat_full_name(_patients(spark, folder))


def date_parse_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.date_parse_failures(_patients(spark, folder), _visits(spark, folder))


# ---------------------------------------------------------------- joins and per-patient rollups


def patient_visit_left_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.patient_visit_pairs(_patients(spark, folder), _visits(spark, folder))


def visit_ids_per_patient_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.visit_ids_per_patient(_visits(spark, folder))


def spend_per_patient_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_per_patient(_visits(spark, folder))


def latest_visit_per_patient_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_visit_per_patient(_visits(spark, folder))


def heavy_patients_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heavy_patients(_visits(spark, folder))


# ---------------------------------------------------------------- key and quality checks


def stg_patients_check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return unique_violations(models.stg_patients(_patients(spark, folder)), "patient_id")


def raw_visits_check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.visit_id_repeats(_visits(spark, folder))


def raw_visits_check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_visit_null_keys(_visits(spark, folder))


def raw_patients_check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return not_null_violations(_patients(spark, folder), "patient_id")


def orphan_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orphan_visits(_patients(spark, folder), _visits(spark, folder))


def patient_id_near_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.patient_id_near_matches(_patients(spark, folder), _visits(spark, folder))


def patients_without_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.patients_without_visits(_patients(spark, folder), _visits(spark, folder))


def conflicting_patient_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conflicting_patient_records(_patients(spark, folder))


def exact_duplicate_visit_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exact_duplicate_visit_rows(_visits(spark, folder))


def column_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.column_null_profile(_patients(spark, folder), _visits(spark, folder))




# ---------------------------------------------------------------- activity and estimates


def daily_visit_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_visit_activity(_visits(spark, folder))


def monthly_visit_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_visit_summary(_visits(spark, folder))


def spend_by_diagnosis_code_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_diagnosis_code(_visits(spark, folder))


def late_visit_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_visit_loads(_visits(spark, folder))


def approx_distinct_patients_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_patients_by_month(_visits(spark, folder))


def approx_amount_quantiles_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_amount_quantiles_by_month(_visits(spark, folder))


def approx_top_diagnosis_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_diagnosis_codes(_visits(spark, folder))


# ---------------------------------------------------------------- pending batches


def rejected_visit_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    return batches.rejected_visit_batches(_visit_inserts(spark, folder))


def typed_visit_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted visit rows with typed amounts; the invalid texts of rejected batches are stored, and logged by batch."""
    inserts = _visit_inserts(spark, folder)
    batches.log_rejected(inserts, fresh_workspace(spark, "rejected-amount-texts"))
    return batches.typed_visit_batch(inserts)


def pending_visit_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    return batches.pending_visit_overlap(_visits(spark, folder), _visit_inserts(spark, folder))


def pending_patient_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return batches.pending_patient_changes(_patients(spark, folder), _patient_inserts(spark, folder))


def orphans_resolved_by_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return batches.orphans_resolved_by_load(
        _patients(spark, folder), _visits(spark, folder), _patient_inserts(spark, folder)
    )


def mart_change_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return batches.load_change_report(
        _patients(spark, folder), _visits(spark, folder),
        _patient_inserts(spark, folder), _visit_inserts(spark, folder),
    )


# ---------------------------------------------------------------- survivorship


def patient_latest_record_job(spark: SparkSession, folder: str) -> DataFrame:
    return survivorship.latest_patient_records(_patients(spark, folder))


def visit_latest_version_job(spark: SparkSession, folder: str) -> DataFrame:
    return survivorship.latest_visit_versions(_visits(spark, folder))


def current_patient_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return survivorship.current_patient_summary(_patients(spark, folder), _visits(spark, folder))


def diagnosis_code_normal_form_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spend_by_normal_code(_visits(spark, folder))


# ---------------------------------------------------------------- rows of one patient or person


def return_visits_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.return_visits_by_month(_visits(spark, folder))


def same_person_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.same_person_records(_patients(spark, folder), _visits(spark, folder))


def frequent_diagnosis_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.frequent_diagnosis_pairs(_visits(spark, folder))


def late_load_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.late_load_impact(_patients(spark, folder), _visits(spark, folder))


def episodes_of_care_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's visits grouped into episodes of care, with their length, visits and cost."""
    return patterns.episodes_of_care(models.stg_visits(_visits(spark, folder)))


def deidentified_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The patient summary for research: no row can be told from those of at least nine other patients."""
    return patterns.deidentified_summary(models.patient_summary_from_raw(_patients(spark, folder), _visits(spark, folder)))


def person_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The patient summary per person: ids that belong to one person are joined."""
    return people.person_summary(_patients(spark, folder), _visits(spark, folder))


def similar_patient_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Patients probably registered twice because a name or birth date was mistyped."""
    return people.similar_patient_records(_patients(spark, folder))


# ---------------------------------------------------------------- keys and distributions


def candidate_keys_job(spark: SparkSession, folder: str, max_share: float = 0.05) -> DataFrame:
    """The column sets that could serve as key of each raw table, but for ``max_share`` of faulty rows."""
    tables = {"raw_patients": _patients(spark, folder), "raw_visits": _visits(spark, folder)}
    found = [(name, ",".join(key), n) for name, table in tables.items() for key, n in candidate_keys(table, max_share).items()]
    return spark.createDataFrame(found, "table_name string, key_columns string, shared_rows bigint")


def load_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each pending batch has values distributed like those already loaded."""
    return drift.load_drift(_patients(spark, folder), _visits(spark, folder), _patient_inserts(spark, folder), _visit_inserts(spark, folder))
