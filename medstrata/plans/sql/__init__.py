"""SQL (DuckDB dialect) stating what some jobs are expected to return.

Each file is named for the job whose result it computes, over tables
registered as views under their own names. Tests run both and compare.

The patient summary is stated once, in ``mart.txt``. Other files name it as
``@mart[patients | visits]``, over any two relations with the raw columns.
``@date[column]`` is the date that a text column holds.
"""

from __future__ import annotations

import re
from importlib import resources

#: A text that is a real date, written as year, month and day joined by '-'.
DATE = r"CASE WHEN regexp_full_match(trim(\1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(trim(\1) AS DATE) END"


def expected_sql(name: str) -> str:
    return with_mart(resources.files(__package__).joinpath(f"{name}.sql").read_text())


def with_mart(sql: str) -> str:
    """The SQL text with every ``@mart[patients | visits]`` written and ``@date[column]`` written out."""
    mart = resources.files(__package__).joinpath("mart.txt").read_text()

    def over(found: re.Match) -> str:
        return "(" + mart.replace("@patients", found[1]).replace("@visits", found[2]) + ")"

    return re.sub(r"@date\[(\w+)\]", DATE, re.sub(r"@mart\[(.*?) \| (.*?)\]", over, sql))


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
