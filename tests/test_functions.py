"""Tests for row-level functions using hand-written cases. The malformed inputs are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations, product

from quayside.frames import create_local_df
from quayside.functions import json_values, paths, payloads, times
from quayside.functions.sql import all_of, literal
from tests.support import get_physical_plan


def evaluate_expression(spark, expression: str, texts) -> dict:
    df = create_local_df(spark, ({"given": text} for text in texts), "given string")
    return dict(df.selectExpr("given", expression).collect())


def assert_evaluates_to(spark, expression: str, expected: dict) -> None:
    assert evaluate_expression(spark, expression, expected) == expected


def test_literals_round_trip(at_scale):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\%\t\n\x01é",
        "",
        -5,
        date(2024, 2, 29),
        None,
    ]
    values.append(datetime(2024, 3, 10, 2, 30, 0, 7))
    assert list(at_scale.range(1).selectExpr(*map(literal, values)).first()) == values


def test_all_of_preserves_predicate_grouping(spark):
    condition = all_of("id = 1 or id = 7 -- two", " ", None, "id > 3")
    assert [row.id for row in spark.range(9).filter(condition).collect()] == [7]


def test_is_json_object_requires_single_strict_object(spark):
    valid = ["{}", ' { "a" : [1, {"a": 2}] } ', '{"a\\"": "\\u00e9"}']
    invalid = [
        None,
        "",
        "[]",
        "1",
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},1',
        '{"a":1}]',
        '{"a":1,"a":2}',
        '{"a":1,}',
    ]
    invalid += [
        '{"b":{"a":1,"\\u0061":2}}',
        "{a:1}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\\x"}',
        '{"a":[1',
    ]
    assert_evaluates_to(
        spark,
        json_values.is_json_object("given"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_canonical_forms_match_iff_values_are_equal(spark):
    texts = ['{"a":100,"b":[1,"x"]}', '{"b":[1.0,"\\u0078"], "a":1e2}']
    texts += ['{"a":"100","b":[1,"x"]}', '{"a":100,"b":["x",1]}']
    texts += [
        '"1e2"',
        '"100"',
        "1E+2",
        "100.0",
        "0.00000015",
        "15e-8",
        "-0e0",
        "0",
        "null",
        '"null"',
        '"a\\/"',
        '"a/"',
    ]
    texts += [
        "12345678901234567890123",
        "12345678901234567890124",
        '["\\"",1e1]',
        '["\\u0022",10]',
        "1e-30",
        "2e-30",
    ]
    texts += [
        "1e21",
        "1" + "0" * 21,
        "1e-19",
        "0." + "0" * 18 + "1",
        "9" * 40,
        "9" * 39 + "8",
        "7" * 1500,
        "-100",
    ]
    texts += [
        "1.2345678901234567890123e25",
        "1.2345678901234567890124e25",
        "12345678901234567890123000.0",
        "1e0002",
    ]
    texts += [
        r'"\ud800"',
        r'"\uD800"',
        r'"\udc00"',
        '"?"',
        r'"\u0000d800"',
        r'"\\ud800"',
        r'"\ud83d\uDE00"',
        '"😀"',
    ]
    texts += [
        r'["\u0000#1e2"]',
        r'{"\ud800":1e999,"\ud801":2}',
        r'{"\ud801":2,"\ud800":10e998}',
        "[true,false]",
    ]
    canonical = evaluate_expression(spark, json_values.canonical_json("given"), texts)
    assert None not in canonical.values()
    signatures = evaluate_expression(spark, json_values.json_signature("given"), texts)
    for left, right in combinations(texts, 2):
        is_equal = json.loads(left, parse_float=Decimal) == json.loads(
            right, parse_float=Decimal
        )
        assert (canonical[left] == canonical[right]) == is_equal, (left, right)
        assert not is_equal or signatures[left] == signatures[right], (left, right)


def assert_same_equivalence_classes(spark, values: dict) -> None:
    """Assert that texts share a canonical form iff their `values` are equal, and equal values share a signature."""
    canonical = evaluate_expression(spark, json_values.canonical_json("given"), values)
    signatures = evaluate_expression(spark, json_values.json_signature("given"), values)
    classes = {
        (value, canonical[text], signatures[text]) for text, value in values.items()
    }
    assert (
        len(classes)
        == len(set(values.values()))
        == len(set(canonical.values()) - {None})
    )


def test_numbers_canonicalize_consistently_around_parser_precision_limit(spark):
    values = {}
    for sign, digits, exponent in product(
        ("", "-"), ("0", "1", "105", "9" * 18, "9" * 19, "9" * 36), range(-40, 22)
    ):
        plain = f"{(value := Decimal(f'{sign}{digits}e{exponent}')):f}"
        padded = plain + ("0" if "." in plain else ".0") + "0" * 20
        values |= {
            f'{{"n": {notation}}}': value
            for notation in (f"{sign}{digits}e{exponent}", plain, padded)
        }
    assert_same_equivalence_classes(spark, values)


def test_escape_sequence_combinations_match_python_json(spark):
    parts = [
        r"\ud83d",
        r"\uD83D",
        r"\ude00",
        r"\u0000",
        r"\u083d",
        r"\\",
        r"\"",
        r"\u005c",
        "ud83d",
        "😀",
        "",
    ]
    texts = {f'"{"".join(sequence)}"' for sequence in product(parts, repeat=3)}
    assert_same_equivalence_classes(spark, {text: json.loads(text) for text in texts})


def test_json_signature_uses_whole_stage_codegen(spark):
    signatures_df = spark.range(9).selectExpr(json_values.json_signature("string(id)"))
    assert get_physical_plan(signatures_df).startswith("*(1) Project")


def test_exponents_of_any_length_are_exact(spark):
    exponents = [
        sign * 10**digits + offset
        for sign in (1, -1)
        for digits in (18, 50)
        for offset in (-1, 0)
    ]
    notations = [
        (f"1e{exponent}", f"100e{exponent - 2}", f"0.01E{exponent + 2:+}")
        for exponent in exponents
    ]
    canonical = evaluate_expression(
        spark, json_values.canonical_json("given"), sum(notations, ())
    )
    assert all(len({canonical[text] for text in texts}) == 1 for texts in notations)
    assert len(set(canonical.values())) == len(exponents)


def test_invalid_json_has_no_canonical_form(spark):
    invalid = [
        None,
        "",
        " ",
        "1 2",
        "1,2",
        "01e2",
        "{} x",
        "[1",
        "{1:2}",
        "+1",
        ".5",
        "1.",
        "-",
        '"a',
        r'"\ud80g"',
    ]
    assert_evaluates_to(
        spark, json_values.canonical_json("given"), dict.fromkeys(invalid)
    )


def test_parse_source_timestamp(at_scale):
    valid = {
        "20240310023000": datetime(2024, 3, 10, 2, 30),
        "202402292359595": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "20240229235959123456789x": datetime(2024, 2, 29, 23, 59, 59, 123456),
    }
    invalid = [
        None,
        "",
        "20230229000000",
        "20240101240000",
        "20240101000060",
        "2024010100000",
        "20240101000000 ",
    ]
    assert_evaluates_to(
        at_scale,
        times.parse_source_timestamp("given"),
        valid | dict.fromkeys([*invalid, "00000101000000"]),
    )


def test_repair_quotes_field_names(spark):
    expected = {
        '{ID: "7", NOTE: "é\x07x"}': '{"ID": "7", "NOTE": "x"}',
        '{A: "b","c"}': r'{"A": "b\\"\\,\\"c"}',
    }
    assert_evaluates_to(
        spark,
        payloads.escape_quotes(payloads.quote_field_names("given")),
        expected | {None: None},
    )


def test_clean_payload_removes_backslash_pairs(spark):
    assert_evaluates_to(
        spark,
        payloads.clean_payload("given"),
        {"a\\b": "a\\b", "a\\\\\\b": "a\\b", "a\\é\\b": "ab"},
    )


def test_replacements_apply_in_order_and_literally(spark):
    rules = {
        "A": [("HOLD", "ON_HOLD"), ("ON_", "IS_"), (".", "$1,")],
        "B": [("H", "?")],
    }
    assert_evaluates_to(
        spark,
        payloads.apply_replacements("given", "'A'", rules),
        {"HOLD.": "IS_HOLD$1,", "hold": "hold", None: None},
    )


def test_path_functions(spark):
    expressions = ", ".join(
        func("given")
        for func in (paths.dir_name, paths.normalize_file_name, paths.archive_path)
    )
    expected = {
        "é/Current/aCurrent.txt": ["é/Current", "a.txt", "é/Archive/aArchive.txt"],
        "a": ["", "a", "a"],
    }
    assert_evaluates_to(spark, f"array({expressions})", expected)
