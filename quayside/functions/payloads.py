"""String repairs that convert raw payloads to JSON."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from quayside.functions.sql import literal, case_when

Replacements = Sequence[tuple[str, str]]

_UNPRINTABLE = r"[^\x20-\x7E]"

# First-pass replacements, applied in order: two rules quote field names, five escape quotes inside values.
REPAIRS: Replacements = (
    (r'", ', r'", "'),
    (r': "', r'": "'),
    (r'\\"', r'\\\\"'),
    (r'" , "', r'\\" \\, \\"'),
    (r'","', r'\\"\\,\\"'),
    (r'"\"', r'\\"\\\"'),
    (r'"\\"', r'\\"\\\\"'),
)


def strip_unprintable(text: str) -> str:
    """Remove characters outside the printable ASCII range (32 to 126)."""
    return f"regexp_replace({text}, {literal(_UNPRINTABLE)}, '')"


def quote_field_names(payload: str) -> str:
    """Quote the field names in a payload such as `{ID: "7", NOTE: "x"}`. Usually corrupts already valid JSON."""
    return _replaced(
        f"""regexp_replace({strip_unprintable(payload)}, '^[{{]', '{{"')""", REPAIRS[:2]
    )


def escape_quotes(column: str) -> str:
    """Escape quotes in values after `quote_field_names`. Few payloads need this, so run a cheaper check first."""
    needs_escaping = " OR ".join(
        f"contains({column}, {literal(search)})" for search, _ in REPAIRS[2:]
    )
    return f"if({needs_escaping}, {_replaced(column, REPAIRS[2:])}, {column})"


def _replaced(text: str, replacements: Replacements) -> str:
    for search, replacement in replacements:
        text = f"replace({text}, {literal(search)}, {literal(replacement)})"
    return text


def clean_payload(payload: str) -> str:
    """Remove unprintable characters and doubled backslashes from a payload that should already be JSON."""
    doubled_backslash = literal("\\\\")
    return f"replace({strip_unprintable(payload)}, {doubled_backslash}, '')"


def apply_replacements(
    payload: str, object_name: str, rules: Mapping[str, Replacements]
) -> str:
    """Apply the object's literal replacements sequentially, each to the previous result."""
    rule_arrays = {
        name: "array("
        + ", ".join(
            f"array({literal(search)}, {literal(replacement)})"
            for search, replacement in replacements
        )
        + ")"
        for name, replacements in rules.items()
    }
    object_rules = case_when(
        object_name, rule_arrays, "CAST(array() AS ARRAY<ARRAY<STRING>>)"
    )
    return f"aggregate({object_rules}, {payload}, (text, rule) -> replace(text, rule[0], rule[1]))"
