"""Product file names.

A product file is named like ``WE__0075___________DER_PS__________________P01.CSV``:
the sol token follows the first ``__``, the processing level (``DER`` derived,
``CAL`` calibrated) and sensor follow, and ``Pnn`` is the version.  Matching is
case-sensitive and a product must end in ``.CSV``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A product CSV: sol digits, level, upper-case sensor, version digits.
PRODUCT_PATTERN = r"^WE__([0-9]+).*(DER|CAL)_([A-Z]+)_.*P([0-9]+).*\.CSV$"


def sol_token(file_name: Column) -> Column:
    """Text after the first '__' and before the next one; null when absent."""
    return F.get(F.split(file_name, "__"), 1)


def sol_number(token: Column) -> Column:
    """A sol token as an integer, through double so '0075' and '75.0' both read."""
    return token.try_cast("double").try_cast("int")


def matches_product(file_name: Column, level: str, sensor: str) -> Column:
    """The file name contains '<level>_<sensor>', then a 'P', and ends in '.CSV'."""
    return file_name.rlike(f"{level}_{sensor}.*P.*\\.CSV$")


def manifest_columns(file_name: Column) -> dict[str, Column]:
    """sol, level, sensor and version parsed from a product file name."""
    return {
        "sol": F.regexp_extract(file_name, PRODUCT_PATTERN, 1).try_cast("int"),
        "level": F.regexp_extract(file_name, PRODUCT_PATTERN, 2),
        "sensor": F.regexp_extract(file_name, PRODUCT_PATTERN, 3),
        "version": F.regexp_extract(file_name, PRODUCT_PATTERN, 4).try_cast("int"),
    }


def header_names(header: Column) -> Column:
    """The comma-separated header as an array of trimmed names (null header stays null)."""
    return F.transform(F.split(header, ","), lambda n: F.regexp_replace(n, r"^\s+|\s+$", ""))
