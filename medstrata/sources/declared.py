"""Declared sources: the schema each raw table is promised to have.

Declarations come as rows of ``(table_name, column_name, ordinal, data_type,
nullable, source_name, layer)``, with data types spelled as Spark type names
(``string``, ``decimal(10,2)``, ``timestamp_ntz``). They are a handful of
metadata rows, so they are read to the driver once; table contents never are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


class SourceSchemaError(ValueError):
    """A source does not have the columns and types it is declared with."""


@dataclass(frozen=True)
class DeclaredColumn:
    name: str
    ordinal: int
    data_type: str
    nullable: bool


@dataclass(frozen=True)
class DeclaredTable:
    source_name: str
    table_name: str
    layer: str
    columns: tuple[DeclaredColumn, ...]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c.name, _parse_datatype_string(c.data_type), True) for c in self.columns]
        )

    def ddl(self, defaults: dict[str, str] | None = None) -> str:
        """Column list for CREATE TABLE, every column nullable."""
        defaults = defaults or {}
        parts = []
        for c in self.columns:
            default = f" DEFAULT {defaults[c.name]}" if c.name in defaults else ""
            parts.append(f"`{c.name}` {c.data_type.upper()}{default}")
        return ", ".join(parts)


def read_declarations(declarations: DataFrame) -> dict[str, DeclaredTable]:
    """Declared tables by name, columns in ordinal order; exact copies collapse."""
    rows = (
        declarations.select(
            "source_name", "table_name", "layer", "column_name", "ordinal", "data_type", "nullable"
        )
        .distinct()
        .collect()
    )
    tables: dict[str, list] = {}
    for r in rows:
        tables.setdefault(r["table_name"], []).append(r)
    out = {}
    for name, cols in sorted(tables.items()):
        cols.sort(key=lambda r: r["ordinal"])
        out[name] = DeclaredTable(
            source_name=cols[0]["source_name"],
            table_name=name,
            layer=cols[0]["layer"],
            columns=tuple(
                DeclaredColumn(r["column_name"], r["ordinal"], r["data_type"].strip().lower(), r["nullable"])
                for r in cols
            ),
        )
    return out


def schema_matches(actual: StructType, declared: DeclaredTable) -> bool:
    """Same columns by name (case-insensitive), position and type; none extra or missing."""
    have = [(f.name.lower(), f.dataType.simpleString()) for f in actual.fields]
    want = [(c.name.lower(), _parse_datatype_string(c.data_type).simpleString()) for c in declared.columns]
    return have == want


def try_read(reader: Callable[[str], DataFrame], table: str) -> tuple[StructType, int] | None:
    """Schema and row count of a table; None if it is missing or can't be read."""
    try:
        df = reader(table)
        return df.schema, df.count()
    except (PySparkException, Py4JJavaError):
        return None


def check_sources(
    spark: SparkSession,
    declared: dict[str, DeclaredTable],
    reader: Callable[[str], DataFrame],
) -> DataFrame:
    """One row per declared table: readable, schema_ok, row_count, status.

    Each readable table contributes a single global count, answered from
    Parquet footers where possible; row contents are never inspected.
    """
    parts = []
    for name, table in declared.items():
        schema, count = try_read(reader, name) or (None, None)
        parts.append(
            spark.range(1).select(
                F.lit(table.source_name).alias("source_name"),
                F.lit(name).alias("table_name"),
                F.lit(schema is not None).alias("readable"),
                F.lit(schema is not None and schema_matches(schema, table)).alias("schema_ok"),
                F.lit(count).cast("bigint").alias("row_count"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.withColumn(
        "status", F.when(F.col("readable") & F.col("schema_ok"), "pass").otherwise("fail")
    )


def scan_source(declared: dict[str, DeclaredTable], table: str, reader: Callable[[str], DataFrame]) -> DataFrame:
    """Read a declared source with its declared columns in ordinal order.

    Fails with an error naming the table when a declared column is missing or
    has another type; values are returned as stored.
    """
    if table not in declared:
        raise SourceSchemaError(f"{table}: not a declared source")
    df = reader(table)
    by_name = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for c in declared[table].columns:
        field = by_name.get(c.name.lower())
        want = _parse_datatype_string(c.data_type).simpleString()
        if field is None:
            raise SourceSchemaError(f"{table}: declared column {c.name} is missing")
        if field.dataType.simpleString() != want:
            raise SourceSchemaError(
                f"{table}: column {c.name} is {field.dataType.simpleString()}, declared {want}"
            )
        columns.append(F.col(f"`{field.name}`").alias(c.name))
    return df.select(*columns)
