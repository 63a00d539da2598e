"""Normal form of diagnosis code texts.

Codes are recorded as typed: lower case, without the dot, with spaces, or
several joined by ';'. Each ';'-separated part is trimmed and upper-cased;
a part shaped like an ICD-10 code (a letter, a digit, a digit or letter,
then optionally up to four more digits or letters) is written with the dot
after its third character. Anything else (free-text notes, empty parts) is
not a code and maps to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD-10-like shapes, with and without the dot after the category.
DOTTED_CODE = r"^[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?\z"
UNDOTTED_CODE = r"^[A-Z][0-9][0-9A-Z][0-9A-Z]{1,4}\z"
CODE_SEPARATOR = ";"


def normal_code(part: Column) -> Column:
    t = F.upper(F.trim(part))
    return F.when(t.rlike(DOTTED_CODE), t).when(
        t.rlike(UNDOTTED_CODE), F.concat(F.substring(t, 1, 3), F.lit("."), F.substring(t, 4, 4))
    )


def normal_codes(text: Column | str) -> Column:
    """Distinct normal codes named in a code text, as an array (empty for none)."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.split(c, CODE_SEPARATOR)
    return F.array_distinct(F.filter(F.transform(parts, normal_code), lambda x: x.isNotNull()))
