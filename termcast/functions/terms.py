"""Conversions between term labels and sortable integer keys.

Term n of the academic year Y to Z = Y + 1 is written "HKn Y-Z", "HKn_Y-Z" or "Y-Z-n". Labels don't sort
chronologically, so jobs use the integer key 10 * Y + n and format it as a label only for output.

With four-digit years and n from 1 to 9 there are fewer than 90,000 keys, regardless of data volume.
This bounds the size of every per-term table and the number of panel rows per student.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from termcast.domain import TERM_COL
from termcast.functions.numbers import quoted

_STANDARD_LABEL = re.compile(r"HK([1-9]) ([0-9]{4})-([0-9]{4})")


def term_key(label: str = "hoc_ky") -> Column:
    """Parse a label column in any of the three supported formats into a term key; null if invalid."""
    trimmed = f"trim({quoted(label)})"

    def build_key_sql(
        first_year_pos: int, second_year_pos: int, term_number_pos: int
    ) -> str:
        year = f"int(substr({trimmed}, {first_year_pos}, 4))"
        is_consecutive = f"int(substr({trimmed}, {second_year_pos}, 4)) = {year} + 1"
        return f"IF({is_consecutive}, 10 * {year} + int(substr({trimmed}, {term_number_pos}, 1)), NULL)"

    return F.expr(
        rf"""CASE WHEN {trimmed} RLIKE r'\AHK[1-9](?: +|_)[0-9]{{4}}-[0-9]{{4}}\z' THEN {build_key_sql(-9, -4, 3)}
                  WHEN {trimmed} RLIKE r'\A[0-9]{{4}}-[0-9]{{4}}-[1-9]\z' THEN {build_key_sql(1, 6, -1)} END"""
    )


def start_year(key_col: str = TERM_COL) -> Column:
    return F.expr(f"int({quoted(key_col)} div 10)")


def term_no(key_col: str = TERM_COL) -> Column:
    return F.col(key_col) % 10


def term_ordinal(key_col: str = TERM_COL) -> Column:
    """Return a half-year index for computing term distances. A summer term shares the next term's ordinal."""
    return 2 * start_year(key_col) + term_no(key_col) - 1


def term_label(key_col: str = TERM_COL) -> Column:
    """Format a term key column as a standard label."""
    key_col = quoted(key_col)
    return F.expr(
        f"concat('HK', string({key_col} % 10), ' ', lpad(string({key_col} div 10), 4, '0'),"
        f" '-', lpad(string({key_col} div 10 + 1), 4, '0'))"
    )


def try_parse_term(label: str) -> int | None:
    """Parse a standard-format label into a term key, returning None if it is invalid."""
    match = _STANDARD_LABEL.fullmatch(label)
    if match is None:
        return None
    term_number, first_year, second_year = map(int, match.groups())
    return 10 * first_year + term_number if second_year == first_year + 1 else None


def parse_term(label: str) -> int:
    """Parse a standard-format label into a term key, raising ValueError if it is invalid."""
    key = try_parse_term(label)
    if key is None:
        raise ValueError(f"{label!r} is not a term label like 'HK1 2020-2021'")
    return key


def format_term(key: int) -> str:
    year, term_number = divmod(key, 10)
    return f"HK{term_number} {year:04d}-{year + 1:04d}"
