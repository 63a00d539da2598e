"""Reports over the raw tables and the mart: parsing, keys, activity, quality.

Every report is a DataFrame plan over whole tables. Grouped counts use
map-side partial aggregation, so a hot key (such as a placeholder patient
holding a tenth of all visits) costs one partial row per task; joins meet
distinct keys rather than raw rows wherever the result allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medstrata.functions.codes import normal_codes
from medstrata.functions.dates import strict_date
from medstrata.functions.names import full_name, normal_id, upper_name
from medstrata.operators.joins import left_join_balanced, mark_known_balanced
from medstrata.operators.profile import column_profile
from medstrata.operators.quality import first_broken_rule
from medstrata.plans.models import stg_patients
from medstrata.sources.schemas import MONEY_GRAND_TOTAL, MONEY_TOTAL


def _rows():
    return F.count(F.lit(1))


# A visit row is loaded late when it arrives more than this long after midnight of its visit date.
LATE_AFTER = "INTERVAL 30 DAYS"


def _money_sum(column: str, dtype=MONEY_TOTAL):
    return F.coalesce(F.sum(column), F.lit(0)).cast(dtype)


def _is_late(visit_date: str = "visit_date", loaded: str = "created_at"):
    return F.col(loaded) > F.col(visit_date).cast("timestamp_ntz") + F.expr(LATE_AFTER)


# ---------------------------------------------------------------- parsing


def parsed_date_texts(df: DataFrame, column: str, text_name: str) -> DataFrame:
    """Distinct non-NULL texts of ``column`` with their strict parse and row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(text_name))
        .agg(_rows().alias("n_rows"))
        .select(text_name, strict_date(text_name).alias("parsed"), "n_rows")
    )


def date_parse_failures(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Non-NULL date texts that strict parsing turns into NULL, with their counts."""
    texts = raw_patients.select(
        F.lit("raw_patients").alias("table_name"), F.lit("dob").alias("column_name"), F.col("dob").alias("text")
    ).unionByName(
        raw_visits.select(
            F.lit("raw_visits").alias("table_name"),
            F.lit("visit_date").alias("column_name"),
            F.col("visit_date").alias("text"),
        )
    )
    return (
        texts.where(F.col("text").isNotNull() & strict_date("text").isNull())
        .groupBy("table_name", "column_name", "text")
        .agg(_rows().alias("n_rows"))
    )


def upper_names(raw_patients: DataFrame) -> DataFrame:
    """Distinct non-NULL first or last name texts with their upper-cased form."""
    names = raw_patients.select(F.explode(F.array("first_name", "last_name")).alias("name"))
    return (
        names.where(F.col("name").isNotNull())
        .distinct()
        .select("name", upper_name("name").alias("upper_name"))
    )


def concat_full_name(raw_patients: DataFrame) -> DataFrame:
    """Each patient row with its display name: upper first name, a space, upper last name.

    NULL when either name is NULL; padded names keep their spaces.
    """
    return raw_patients.select(
        "patient_id", "first_name", "last_name", full_name("first_name", "last_name").alias("full_name")
    )


# ---------------------------------------------------------------- joins and per-patient rollups


def patient_visit_pairs(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Every patient row with each visit of exactly equal id; patients without visits kept."""
    patients = raw_patients.select("patient_id", "first_name", "last_name")
    visits = raw_visits.select(
        "patient_id", "visit_id", strict_date("visit_date").alias("visit_date"), "total_amount"
    ).where(F.col("patient_id").isNotNull())
    return left_join_balanced(patients, visits, "patient_id").select(
        "patient_id", "first_name", "last_name", "visit_id", "visit_date", "total_amount"
    )


def visit_ids_per_patient(raw_visits: DataFrame) -> DataFrame:
    """Per patient id as stored (NULL one group): visit rows, and rows carrying a visit id."""
    return raw_visits.groupBy("patient_id").agg(
        _rows().alias("visit_rows"), F.count("visit_id").alias("visits")
    )


def spend_per_patient(raw_visits: DataFrame) -> DataFrame:
    """Per patient id as stored (NULL one group): exact sum of known amounts, 0.00 when none."""
    return raw_visits.groupBy("patient_id").agg(_money_sum("total_amount").alias("total_spent"))


def latest_visit_per_patient(raw_visits: DataFrame) -> DataFrame:
    """Per patient id as stored (NULL one group): latest strictly parsed visit date."""
    return raw_visits.groupBy("patient_id").agg(
        F.max(strict_date("visit_date")).alias("latest_visit_date")
    )


def heavy_patients(raw_visits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Patient ids holding at least ``min_share`` of all visit rows.

    The table total is a scalar subquery, evaluated once and inlined, so no
    join or single-partition window is needed.
    """
    total = raw_visits.select(_rows()).scalar()
    per_patient = raw_visits.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        _rows().alias("visit_rows")
    )
    return per_patient.select(
        "patient_id", "visit_rows", (F.col("visit_rows") / total).cast("double").alias("share")
    ).where(F.col("share") >= min_share)


# ---------------------------------------------------------------- key checks


def visit_id_repeats(raw_visits: DataFrame) -> DataFrame:
    """Non-NULL visit ids held by more than one row, with their distinct variants.

    A variant is a distinct (patient_id, visit_date, diagnosis_code,
    total_amount) with NULLs equal; grouping twice gives that exactly. The
    first grouping spreads the rows by the whole variant, the second combines
    per visit id after map-side partial aggregation, so even an id holding a
    large share of all rows never lands in one task. (Partitioning by
    visit_id once would save an exchange but gather such an id in one task.)
    """
    variants = (
        raw_visits.where(F.col("visit_id").isNotNull())
        .groupBy("visit_id", "patient_id", "visit_date", "diagnosis_code", "total_amount")
        .agg(_rows().alias("n"))
    )
    return (
        variants.groupBy("visit_id")
        .agg(F.sum("n").cast("bigint").alias("n_rows"), _rows().alias("n_variants"))
        .where(F.col("n_rows") > 1)
    )


def raw_visit_null_keys(raw_visits: DataFrame) -> DataFrame:
    """Visit rows lacking a visit id (not counted) or a patient id (never joined), and which."""
    vid, pid = F.col("visit_id").isNull(), F.col("patient_id").isNull()
    return raw_visits.where(vid | pid).select(
        "visit_id",
        "patient_id",
        "visit_date",
        "total_amount",
        "created_at",
        F.when(vid & pid, "both").when(vid, "visit_id").otherwise("patient_id").alias("null_column"),
    )


def orphan_visits(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Visit rows whose patient id is NULL or equals no patient row's id."""
    orphans = raw_visits.join(raw_patients.select("patient_id"), "patient_id", "left_anti")
    return orphans.select(
        "visit_id",
        "patient_id",
        "visit_date",
        "total_amount",
        F.when(F.col("patient_id").isNull(), "null_patient_id").otherwise("unknown_patient_id").alias("reason"),
    )


def patient_id_near_matches(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Unmatched visit patient ids that equal a patient id once trimmed and upper-cased."""
    patient_ids = raw_patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    per_visit_id = (
        raw_visits.where(F.col("patient_id").isNotNull())
        .groupBy(F.col("patient_id").alias("visit_patient_id"))
        .agg(_rows().alias("visit_rows"))
    )
    unmatched = per_visit_id.join(
        patient_ids, per_visit_id["visit_patient_id"] == patient_ids["patient_id"], "left_anti"
    )
    candidates = patient_ids.select("patient_id", normal_id("patient_id").alias("norm"))
    return (
        unmatched.withColumn("norm", normal_id("visit_patient_id"))
        .join(candidates, "norm", "inner")
        .select("visit_patient_id", "patient_id", "visit_rows")
    )


def patients_without_visits(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Non-NULL patient ids that no visit row names exactly, with their patient row counts.

    These show in the mart with zero totals.
    """
    named = raw_visits.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    return (
        raw_patients.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(_rows().alias("patient_rows"))
        .join(named, "patient_id", "left_anti")
    )


def conflicting_patient_records(raw_patients: DataFrame) -> DataFrame:
    """Patient ids with two or more distinct (full_name, gender, birth_date) variants."""
    staged = stg_patients(raw_patients).where(F.col("patient_id").isNotNull())
    variants = staged.groupBy(
        "patient_id", full_name("first_name", "last_name").alias("full_name"), "gender", "birth_date"
    ).agg(_rows().alias("n"))
    return (
        variants.groupBy("patient_id")
        .agg(_rows().alias("n_variants"), F.sum("n").cast("bigint").alias("n_rows"))
        .where(F.col("n_variants") >= 2)
    )


def exact_duplicate_visit_rows(raw_visits: DataFrame) -> DataFrame:
    """Visit rows loaded more than once with all six columns equal (NULLs equal), with copies."""
    cols = ["visit_id", "patient_id", "visit_date", "diagnosis_code", "total_amount", "created_at"]
    return raw_visits.groupBy(*cols).agg(_rows().alias("n_copies")).where(F.col("n_copies") > 1)


def column_null_profile(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """NULL, blank and distinct counts for every column of both raw tables."""
    return column_profile(raw_patients, "raw_patients").unionByName(column_profile(raw_visits, "raw_visits"))


# ---------------------------------------------------------------- quality splits


def visits_quality(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Each visit row with the first rule it breaks, or 'ok'."""
    cols = raw_visits.columns
    marked = mark_known_balanced(raw_visits, "patient_id", raw_patients, "known_patient")
    reason = first_broken_rule(
        [
            ("null_visit_id", F.col("visit_id").isNull()),
            ("null_patient_id", F.col("patient_id").isNull()),
            ("unknown_patient_id", ~F.col("known_patient")),
            ("bad_visit_date", strict_date("visit_date").isNull()),
            ("null_amount", F.col("total_amount").isNull()),
        ]
    )
    return marked.select(*cols, reason.alias("reason"))


def patients_quality(raw_patients: DataFrame) -> DataFrame:
    """Each patient row with the first rule it breaks, or 'ok'.

    Rows with a NULL id are routed first and never shuffled by id; the rest
    meet their id's row count through a join with the per-id counts.
    """
    cols = raw_patients.columns
    keyed = raw_patients.where(F.col("patient_id").isNotNull())
    repeats = keyed.groupBy("patient_id").agg(_rows().alias("id_rows"))
    counted = keyed.join(repeats, "patient_id", "inner").select(*cols, "id_rows").unionByName(
        raw_patients.where(F.col("patient_id").isNull()).withColumn("id_rows", F.lit(0).cast("bigint"))
    )
    reason = first_broken_rule(
        [
            ("null_patient_id", F.col("patient_id").isNull()),
            ("duplicate_patient_id", F.col("id_rows") > 1),
            ("missing_name", F.col("first_name").isNull() | F.col("last_name").isNull()),
            ("bad_birth_date", strict_date("dob").isNull()),
        ]
    )
    return counted.select(*cols, reason.alias("reason"))


# ---------------------------------------------------------------- activity


def daily_visit_activity(raw_visits: DataFrame) -> DataFrame:
    """Per parsed visit date (NULL one group): rows, visits with an id, distinct patients, spend."""
    return raw_visits.groupBy(strict_date("visit_date").alias("visit_date")).agg(
        _rows().alias("visit_rows"),
        F.count("visit_id").alias("visits"),
        F.countDistinct("patient_id").alias("patients"),
        _money_sum("total_amount").alias("total_amount"),
    )


def monthly_visit_summary(raw_visits: DataFrame) -> DataFrame:
    """Per month of a valid visit date: visits, distinct patients, spend and late-loaded rows.

    A row is late when loaded more than 30 days after midnight of its visit date.
    """
    dated = raw_visits.withColumn("visit_date", strict_date("visit_date")).where(F.col("visit_date").isNotNull())
    return dated.groupBy(F.trunc("visit_date", "month").alias("month")).agg(
        F.count("visit_id").alias("visits"),
        F.countDistinct("patient_id").alias("patients"),
        _money_sum("total_amount").alias("total_amount"),
        F.count(F.when(_is_late(), 1)).alias("late_rows"),
    )


def spend_by_diagnosis_code(raw_visits: DataFrame) -> DataFrame:
    """Per diagnosis code exactly as recorded (NULL one group): rows, visits, spend, latest date."""
    return raw_visits.groupBy("diagnosis_code").agg(
        _rows().alias("visit_rows"),
        F.count("visit_id").alias("visits"),
        _money_sum("total_amount").alias("total_amount"),
        F.max(strict_date("visit_date")).alias("latest_visit_date"),
    )


def spend_by_normal_code(raw_visits: DataFrame) -> DataFrame:
    """Visits and spend per diagnosis code in normal form.

    A visit row counts once for every distinct normal code its text names,
    so a row naming two codes adds to both; rows naming no recognisable code
    are left out. ``spellings`` counts the distinct raw texts that name the
    code.
    """
    coded = raw_visits.select(
        "visit_id",
        "total_amount",
        "diagnosis_code",
        F.explode(normal_codes("diagnosis_code")).alias("code"),
    )
    return coded.groupBy("code").agg(
        _rows().alias("visit_rows"),
        F.count("visit_id").alias("visits"),
        _money_sum("total_amount").alias("total_amount"),
        F.countDistinct("diagnosis_code").alias("spellings"),
    )


def late_visit_loads(raw_visits: DataFrame) -> DataFrame:
    """Per load day (NULL one group): rows loaded, rows late for their visit date, largest lag in days."""
    dated = raw_visits.select(
        F.to_date("created_at").alias("load_date"), "created_at", strict_date("visit_date").alias("visit_date")
    )
    return dated.groupBy("load_date").agg(
        _rows().alias("loaded_rows"),
        F.count(F.when(F.col("visit_date").isNotNull() & _is_late(), 1)).alias("late_rows"),
        F.max(F.datediff("load_date", "visit_date")).cast("int").alias("max_lag_days"),
    )


# ---------------------------------------------------------------- estimates


def approx_distinct_patients_by_month(raw_visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Visit rows and a HyperLogLog++ estimate of distinct patients per visit month."""
    dated = raw_visits.select("patient_id", F.trunc(strict_date("visit_date"), "month").alias("month"))
    return dated.where(F.col("month").isNotNull()).groupBy("month").agg(
        _rows().alias("visit_rows"),
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate"),
    )


def approx_amount_quantiles_by_month(raw_visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of amounts per visit month from a mergeable quantile sketch.

    The sketch's rank error is 1/accuracy of the month's count.
    """
    dated = raw_visits.select(
        F.trunc(strict_date("visit_date"), "month").alias("month"), "total_amount"
    ).where(F.col("month").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        dated.groupBy("month")
        .agg(_rows().alias("n_amounts"), q.alias("q"))
        .select(
            "month",
            "n_amounts",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def top_diagnosis_codes(raw_visits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Diagnosis codes holding at least ``min_share`` of coded rows, with their counts.

    Counts come from a hash aggregate with map-side combine: each task sends
    one partial count per code it saw, so the shuffle is bounded by the code
    vocabulary, not the row count, and the counts are exact (well inside
    any estimate's error bound). The total is a scalar subquery.
    """
    coded = raw_visits.where(F.col("diagnosis_code").isNotNull())
    total = coded.select(_rows()).scalar()
    return (
        coded.groupBy("diagnosis_code")
        .agg(_rows().alias("count_estimate"))
        .where(F.col("count_estimate") >= total * min_share)
    )


# ---------------------------------------------------------------- over the mart


def summary_control_totals(mart: DataFrame) -> DataFrame:
    """One row of mart totals to reconcile after each refresh: rows, zero-visit rows, NULL
    names, dates and ids, visits, exact spend, and ids held by more than one row.
    """
    duplicate_ids = (
        mart.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(_rows().alias("n"))
        .where(F.col("n") > 1)
        .select(_rows())
        .scalar()
    )
    return mart.agg(
        _rows().alias("summary_rows"),
        F.count(F.when(F.col("total_visits") == 0, 1)).alias("zero_visit_rows"),
        F.count(F.when(F.col("full_name").isNull(), 1)).alias("null_full_name"),
        F.count(F.when(F.col("birth_date").isNull(), 1)).alias("null_birth_date"),
        F.coalesce(F.sum("total_visits"), F.lit(0)).cast("bigint").alias("sum_visits"),
        _money_sum("total_spent", MONEY_GRAND_TOTAL).alias("sum_spent"),
        F.count(F.when(F.col("patient_id").isNull(), 1)).alias("null_patient_id"),
        duplicate_ids.alias("duplicate_ids"),
    )


def summary_by_gender(mart: DataFrame) -> DataFrame:
    """The mart rolled up by gender as recorded (NULL one group): rows, visits, spend, active rows."""
    return mart.groupBy("gender").agg(
        _rows().alias("summary_rows"),
        F.sum("total_visits").cast("bigint").alias("total_visits"),
        _money_sum("total_spent", MONEY_GRAND_TOTAL).alias("total_spent"),
        F.count(F.when(F.col("total_visits") > 0, 1)).alias("patients_with_visits"),
    )


def visit_count_distribution(mart: DataFrame) -> DataFrame:
    """How many mart rows have each visit count (0 included), with their spend."""
    return mart.groupBy("total_visits").agg(
        _rows().alias("summary_rows"), _money_sum("total_spent", MONEY_GRAND_TOTAL).alias("total_spent")
    )
