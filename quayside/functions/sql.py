"""Safe quoting of identifiers and literals for Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime


def quote_identifier(name: str) -> str:
    """Quote a column or table name that may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | date | None) -> str:
    """Format `value` as a SQL literal, escaping quotes and preventing `${...}` variable substitution."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an IN predicate over the literals in `choices`, or false if `choices` is empty."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(
    value: str, results: Mapping[str, str], otherwise: str = "CAST(NULL AS STRING)"
) -> str:
    """Build a CASE expression that maps the string `value` to its expression in `results`."""
    branches = " ".join(
        f"WHEN {literal(choice)} THEN {result}" for choice, result in results.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END" if branches else otherwise


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`. This breaks whole-stage codegen."""
    return f"transform(array({value}), {name} -> {body})[0]"


def all_not_null(columns: Iterable[str]) -> str:
    """Check that all `columns` are non-null. A key containing a null never matches another key."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def partition_by(columns: Iterable[str]) -> str:
    """Build a window PARTITION BY clause. The leading hash speeds up the sort without changing the result."""
    column_list = ", ".join(columns)
    return f"PARTITION BY xxhash64({column_list}), {column_list}"


def all_of(*conditions: str | None) -> str:
    """Combine non-blank conditions with AND, safely parenthesizing each even if it ends in a line comment."""
    predicates = [
        condition.strip() for condition in conditions if condition and condition.strip()
    ]
    return (
        " AND ".join(f"({sql}\n)" if "--" in sql else f"({sql})" for sql in predicates)
        or "true"
    )


def matches(text: str, pattern: str) -> str:
    """Check whether `text` contains a match for the Java regular expression `pattern`."""
    return f"({text} RLIKE {literal(pattern)})"


def is_blank(text: str) -> str:
    """Check whether `text` is null, empty or only whitespace."""
    has_non_whitespace = matches(text, r"\S")
    return f"({has_non_whitespace} IS NOT TRUE)"
