"""A small warehouse of made-up rows for the write-path tests."""

from medstrata.plans.refresh import Layout, reset_raw_tables
from medstrata.sources.catalog import Warehouse
from medstrata.sources.declared import read_declarations
from medstrata.sources.files import fresh_workspace
from medstrata.sources.schemas import RAW_SCHEMAS
from tests import fixtures as fx

LAYOUT = Layout(raw="t_raw", staging=" t_stg ", mart="t_analytics")
LOAD_TIME = "2026-01-02 03:04:05"


def declarations(spark):
    rows = [
        (table, f.name, i + 1, f.dataType.simpleString(), True, "raw_data", "raw")
        for table, schema in RAW_SCHEMAS.items()
        for i, f in enumerate(schema.fields)
    ]
    df = spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string, nullable boolean, source_name string, layer string"
    )
    return read_declarations(df)


def golden_inserts(spark):
    p = spark.createDataFrame([(1, *r) for r in fx.GOLDEN_PATIENTS], "batch_id bigint, patient_id string, first_name string, last_name string, gender string, dob string")
    v = spark.createDataFrame(
        [(1, a, b, c, d, str(e)) for a, b, c, d, e in fx.GOLDEN_VISITS],
        "batch_id bigint, visit_id string, patient_id string, visit_date string, diagnosis_code string, total_amount string",
    )
    return p, v


def fresh_warehouse(spark):
    for layer in ("t_raw", "t_stg", "t_analytics"):
        if spark.catalog.databaseExists(layer):
            for t in spark.catalog.listTables(layer):
                kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
                spark.sql(f"DROP {kind} IF EXISTS `{layer}`.`{t.name}`")
    wh = Warehouse(spark, fresh_workspace(spark, "test"))
    reset_raw_tables(wh, declarations(spark), LAYOUT)
    return wh


