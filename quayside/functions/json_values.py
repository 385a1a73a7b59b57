"""Strict JSON validation and semantic comparison using Spark's VARIANT parser.

The parser rounds long numbers and replaces lone surrogates. Before comparison, both are encoded as NUL-prefixed
strings, and literal NULs are escaped by doubling. Payloads with none of these are parsed unchanged.
"""

from quayside.functions.sql import let, literal, matches

# Numbers parse losslessly if they have no exponent and at most this many digits on each side of the decimal point.
_EXACT_DIGITS = 18

_BACKSLASH = "\\"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_OBJECT_START_PATTERN = rf"^ *+\{{ *+(?:\}}|{_STRING} *+:)"
# Also match unterminated strings, otherwise the search would restart at every quote inside them.
_MAYBE_UNTERMINATED_STRING = f"{_STRING}?"
_TOKEN_PATTERN = rf'(?s)(?:{_MAYBE_UNTERMINATED_STRING}|[^-"0-9])++|[-+.0-9eE]++'
_NUMBER = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?\z"
_MAY_HAVE_LONG_NUMBER = (
    rf"(?:^|[:,\[])\s*+-?+(?:[\d.]++[eE]|(?:\d++\.)?\d{{{_EXACT_DIGITS + 1}}})"
)
_SURROGATE_PAIR = r"\\u[dD][89abAB]\w\w\\u[dD][c-fC-F]\w\w"
_OTHER_ESCAPE = r"\\(?!u0000|u[dD][89a-fA-F])."
_UP_TO_NUL_OR_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR}|{_OTHER_ESCAPE})*+)\\u[0dD]"
)


def _parse_with_sentinel(text: str, original: str) -> str:
    """Parse `text`, an encoding of `original`, as the first element of a VARIANT array. Check with `_is_fully_parsed`.

    The parser rejects duplicate keys but ignores trailing content after the first value. The original's hash is
    therefore appended as a sentinel, which is the second array element only if there is no trailing content.
    """
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({original}), ']'))"


def _is_fully_parsed(parsed: str, original: str) -> str:
    return f"try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64({original})"


def is_json_object(text: str) -> str:
    """Check whether printable `text` is exactly one JSON object with no duplicate keys. Never evaluates to null."""
    # Parse failures throw expensive exceptions, so first reject text that does not start like an object.
    return f"(CASE WHEN {matches(text, _OBJECT_START_PATTERN)} THEN {_is_fully_parsed(_parse_with_sentinel(text, text), text)} END IS TRUE)"


def _mark_surrogates(text: str) -> str:
    """Prefix each NUL and lone surrogate escape with a NUL, and set the first of its four hex digits to 0."""
    replacement = literal(r"$1\\u0000\\u0")
    escaped = f"regexp_replace({text}, {literal(_UP_TO_NUL_OR_LONE_SURROGATE)}, {replacement})"
    return f"if(contains({text}, {literal(_BACKSLASH + 'u')}), {escaped}, {text})"


def _normalize_numbers(text: str) -> str:
    tokens = f"regexp_extract_all({text}, {literal(_TOKEN_PATTERN)}, 0)"
    normalized = f"if({matches('token', _NUMBER)}, {_normalize_number('token')}, token)"
    return f"array_join(transform({tokens}, token -> {normalized}), '')"


def _normalize_number(token: str) -> str:
    """Encode a number losslessly: as a plain decimal if it fits, otherwise as a significand and exponent string."""
    sign = f"if(startswith({token}, '-'), '-', '')"
    exponent = "try_cast(number.power AS INT)"
    fits_decimal = f"{exponent} >= -{_EXACT_DIGITS} AND {exponent} <= {_EXACT_DIGITS} - length(number.digits)"
    padded = f"concat('{'0' * _EXACT_DIGITS}', number.digits, repeat('0', {exponent} + {_EXACT_DIGITS}))"
    decimal = f"concat({sign}, regexp_replace({padded}, '^0*(.+)(.{{{_EXACT_DIGITS}}})', '$1.$2'))"
    # Wrap the string in an array so it cannot be parsed as an object key.
    prefix, suffix = literal(r'["\u0000#'), literal('"]')
    encoded = f"concat({prefix}, {sign}, number.digits, 'e', number.power, {suffix})"
    normalized = f"CASE WHEN number.digits = '' THEN '0' WHEN {fits_decimal} THEN {decimal} ELSE {encoded} END"
    return let("number", _significand_and_exponent(token), normalized)


def _significand_and_exponent(token: str) -> str:
    """Split a number into strings: significant `digits` (empty for zero) and the last digit's `power` of ten."""
    shift = "length(substring_index(parts[0], '.', 1)) - length(rtrim('0', replace(parts[0], '.', '')))"
    exponent = _add_big_integer("coalesce(get(parts, 1), '0')", shift)
    digits = "btrim(replace(parts[0], '.', ''), '-0')"
    return let(
        "parts",
        f"split(lower({token}), 'e')",
        f"struct({digits} AS digits, {exponent} AS power)",
    )


def _add_big_integer(text: str, addend: str) -> str:
    """Add a 32-bit integer to an integer string of any length, digit by digit beyond 64 bits. Yields a string."""
    digits = f"ltrim('+-0', {text})"
    is_negative = f"startswith({text}, '-')"
    digit_sum = "(sum.carry + int(digit))"
    long_addition = f"""aggregate(reverse(split({digits}, '')),
        struct(if({is_negative}, -1L, 1L) * ({addend}) AS carry, '' AS done),
        (sum, digit) -> struct(floor({digit_sum} / 10) AS carry, concat(pmod({digit_sum}, 10), sum.done) AS done),
        sum -> concat(if({is_negative}, '-', ''), ltrim('0', concat(sum.carry, sum.done))))"""
    return f"if(length({digits}) <= 18, string(bigint({text}) + ({addend})), {long_addition})"


def canonical_json(text: str) -> str:
    """Canonicalize JSON key order, whitespace, escapes and number format. Invalid JSON yields null."""
    escaped = _mark_surrogates(text)
    lossless = f"if({matches(text, _MAY_HAVE_LONG_NUMBER)}, {_normalize_numbers(escaped)}, {escaped})"
    canonical = f"CASE WHEN {_is_fully_parsed('_parsed', text)} THEN to_json(variant_get(_parsed, '$[0]')) END"
    return let("_parsed", _parse_with_sentinel(lossless, text), canonical)


def json_signature(text: str) -> str:
    """Compute a hash that matches for equal JSON values and usually differs otherwise.

    Much cheaper than `canonical_json`: it hashes the sorted quoted strings, parses them only if one contains an
    escape, and stays within whole-stage codegen.
    """

    def extract_strings(json: str) -> str:
        return f"regexp_extract_all({json}, {literal(_MAYBE_UNTERMINATED_STRING)}, 0)"

    reserialized = f"to_json(try_parse_json(concat('[', array_join({extract_strings(text)}, ','), ']')))"
    normalized = f"if(contains({text}, {literal(_BACKSLASH)}), {reserialized}, {text})"
    return f"xxhash64(sort_array({extract_strings(normalized)}))"


def json_equals(left: str, right: str) -> str:
    """Compare two JSON strings for null-safe semantic equality. Invalid JSON is compared as plain text."""
    return f"({left} <=> {right} OR ({canonical_json(left)} = {canonical_json(right)}) IS TRUE)"
