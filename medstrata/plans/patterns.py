"""Reports that relate the rows of one patient or person to each other.

Rows are first reduced to what a report counts (a patient's distinct days, codes or
load months), so a placeholder patient holding a tenth of all visits has no
more of them than the calendar or the code list allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medstrata.functions.codes import normal_codes
from medstrata.functions.dates import strict_date
from medstrata.operators.spread import PART, dealt_in_parts, tasks_for
from medstrata.sources.schemas import MONEY_GRAND_TOTAL, MONEY_TOTAL

RETURN_DAYS = 30
#: Share of coded patients that must have both codes of a reported pair.
LEAST_SHARE = 0.01


def _rows() -> Column:
    return F.count(F.lit(1))


def return_visits_by_month(raw_visits: DataFrame, within_days: int = RETURN_DAYS) -> DataFrame:
    """Per month: days on which a patient came, and those followed by another such day soon after."""
    days = raw_visits.select("patient_id", strict_date("visit_date").alias("day")).dropna().distinct()
    following = F.lead("day").over(Window.partitionBy("patient_id").orderBy("day"))
    return days.withColumn("gap", F.datediff(following, "day")).groupBy(F.trunc("day", "month").alias("month")).agg(
        _rows().alias("visit_days"), F.count_if(F.coalesce(F.col("gap") <= within_days, F.lit(False))).alias("returned_days")
    )


def same_person_records(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """People (equal names and birth date) with several patient ids, and each id's visits and spend."""
    person = ["first_name", "last_name", "birth_date"]
    known = raw_patients.select(
        F.upper(F.trim("first_name")).alias("first_name"), F.upper(F.trim("last_name")).alias("last_name"),
        strict_date("dob").alias("birth_date"), "patient_id",
    )
    known = known.where("first_name <> '' and last_name <> ''").dropna().distinct()
    several = known.groupBy(*person).agg(_rows().alias("ids")).where("ids > 1")
    visits = raw_visits.where("patient_id is not null").groupBy("patient_id").agg(
        _rows().alias("visit_rows"), F.sum("total_amount").alias("total_amount")
    )
    return known.join(several, person, "left_semi").join(visits, "patient_id", "left").select(
        *person, "patient_id",
        F.coalesce("visit_rows", F.lit(0)).cast("bigint").alias("visit_rows"),
        F.coalesce("total_amount", F.lit(0)).cast(MONEY_TOTAL).alias("total_amount"),
    )


def frequent_diagnosis_pairs(raw_visits: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of diagnosis codes that at least ``least_share`` of coded patients both have.

    Only codes that are frequent by themselves can form such a pair. Patients with
    equal sets of those codes are counted together before pairs are formed.
    """
    has = raw_visits.where("patient_id is not null").select("patient_id", F.explode(normal_codes("diagnosis_code")).alias("code"))
    has = has.distinct().checkpoint()
    least = has.select(F.count_distinct("patient_id")).first()[0] * least_share
    codes = has.groupBy("code").agg(_rows().alias("patients")).where(F.col("patients") >= least).checkpoint()
    sets = (
        has.join(codes, "code", "left_semi")
        .groupBy("patient_id").agg(F.sort_array(F.collect_set("code")).alias("codes"))
        .groupBy("codes").agg(_rows().alias("n"))
    )
    pairs = sets.select("n", "codes", F.posexplode("codes").alias("at", "code_a")).select(
        "n", "code_a", F.explode(F.expr("slice(codes, at + 2, size(codes))")).alias("code_b")
    )
    counted = pairs.groupBy("code_a", "code_b").agg(F.sum("n").alias("patients")).where(F.col("patients") >= least)
    return (
        counted.join(codes.select(F.col("code").alias("code_a"), F.col("patients").alias("patients_a")), "code_a")
        .join(codes.select(F.col("code").alias("code_b"), F.col("patients").alias("patients_b")), "code_b")
        .select("code_a", "code_b", "patients", "patients_a", "patients_b")
    )


def late_load_impact(raw_patients: DataFrame, raw_visits: DataFrame) -> DataFrame:
    """Per visit month: what the mart counts now, and what it counted when the month ended.

    Both sides are reduced per patient id before they meet: visits to months, patient
    rows to the month start from which on they were loaded.
    """
    month_end = F.add_months("month", 1)
    dated = raw_visits.where("patient_id is not null").select(
        "patient_id", "visit_id", "total_amount", "created_at", F.trunc(strict_date("visit_date"), "month").alias("month")
    ).where("month is not null")
    in_time = F.coalesce(F.col("created_at") <= month_end.cast("timestamp_ntz"), F.lit(False))
    visits = dated.groupBy("patient_id", "month").agg(
        F.count("visit_id").alias("visits"), F.count(F.when(in_time, F.col("visit_id"))).alias("visits_in_time"),
        F.sum("total_amount").alias("spent"), F.sum(F.when(in_time, F.col("total_amount"))).alias("spent_in_time"),
    )
    loaded_by = F.add_months(F.trunc((F.col("created_at") - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), "month"), 1)
    patients = raw_patients.where("patient_id is not null").groupBy("patient_id", loaded_by.alias("loaded_by")).agg(_rows().alias("n"))
    known = F.coalesce(F.col("loaded_by") <= month_end, F.lit(False))

    def total(amount: Column, kind) -> Column:
        times = F.col("n") if kind == "bigint" else F.col("n").cast("decimal(12,0)")
        return F.coalesce(F.sum(times * amount), F.lit(0)).cast(kind)

    spent_late = F.col("spent") - F.coalesce("spent_in_time", F.lit(0).cast(MONEY_TOTAL))
    return visits.join(patients, "patient_id").groupBy("month").agg(
        total(F.when(known, F.col("visits_in_time")), "bigint").alias("visits_at_month_end"),
        total(F.col("visits"), "bigint").alias("visits_now"),
        total(F.col("visits") - F.col("visits_in_time"), "bigint").alias("late_visits"),
        total(F.when(known, F.col("spent_in_time")), MONEY_GRAND_TOTAL).alias("spent_at_month_end"),
        total(F.col("spent"), MONEY_GRAND_TOTAL).alias("spent_now"),
        total(spent_late, MONEY_GRAND_TOTAL).alias("late_spent"),
    )


def episodes_of_care(staged_visits: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each patient's visits in episodes that end where no visit follows within ``gap_days`` days.

    Visits are first added up per patient and date, so that a patient has one row a day however many visits there are.
    Rows without a patient id or date are left out.
    """
    tasks, day = tasks_for(staged_visits), ["patient_id", "visit_date"]
    dated = staged_visits.where("patient_id is not null and visit_date is not null").select("visit_id", *day, "total_amount")
    parts = dealt_in_parts(dated, tasks, day, ["visit_id", "total_amount"]).groupBy(*day, PART).agg(
        _rows().alias("visit_rows"), F.sum("total_amount").alias("total_amount")
    )
    days = parts.repartition(tasks, "patient_id").groupBy(*day).agg(
        F.sum("visit_rows").alias("visit_rows"), F.sum("total_amount").alias("total_amount")
    )
    in_order = Window.partitionBy("patient_id").orderBy("visit_date")
    gap = F.datediff("visit_date", F.lag("visit_date").over(in_order))
    begins = F.when(gap <= gap_days, 0).otherwise(1)
    numbered = days.withColumn("begins", begins).withColumn("episode", F.sum("begins").over(in_order))
    return numbered.groupBy("patient_id", "episode").agg(
        F.min("visit_date").alias("first_date"), F.max("visit_date").alias("last_date"), F.count(F.lit(1)).alias("visit_days"),
        F.sum("visit_rows").alias("visit_rows"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
    ).drop("episode")


def deidentified_summary(summary: DataFrame, least_patients: int = 10) -> DataFrame:
    """Summary rows without ids, names or exact dates; each combination published is shared by ``least_patients`` patients.

    Birth years are published where enough patients share one, else decades where enough of the
    rows left over do. All other rows are withheld.
    """
    born = F.year("birth_date")
    rows = summary.where("patient_id is not null").withColumn("last_visit_year", F.year("latest_visit_date"))
    by_year = _shared(rows.withColumn("birth_period", F.lpad(born.cast("string"), 4, "0")), least_patients)
    decade = F.concat(F.lpad((born - born % 10).cast("string"), 4, "0"), F.lit("s"))
    by_decade = _shared(by_year.where("not shared").drop("shared").withColumn("birth_period", decade), least_patients)
    return by_year.where("shared").unionByName(by_decade.where("shared")).select(
        "gender", "birth_period", "last_visit_year", "total_visits", "total_spent"
    )


def _shared(rows: DataFrame, least_patients: int) -> DataFrame:
    """The rows, with whether enough patients share their gender, birth period and last visit year."""
    keys = ["gender", "birth_period", "last_visit_year"]
    groups = rows.groupBy(*(F.col(k).alias(f"g_{k}") for k in keys)).agg((F.count_distinct("patient_id") >= least_patients).alias("shared"))
    same = [F.col(k).eqNullSafe(F.col(f"g_{k}")) for k in keys]
    return rows.join(groups, same).drop(*(f"g_{k}" for k in keys))
