"""Homomorphic fingerprints of a text's multiset of paragraphs, as Spark SQL expressions.

Each paragraph is hashed to a vector of `NUM_LANES` integers, and a fingerprint is the sum of these vectors modulo
2^32. It therefore depends on paragraph counts but not on their order, and can be updated incrementally by adding or
subtracting a paragraph's vector without reading the rest of the text. The vectors of different paragraphs are nearly
orthogonal, so the angle between two fingerprints also estimates how many paragraphs their texts share.

A paragraph is a line with surrounding whitespace trimmed. Blank lines are ignored, so null, empty and blank texts
all have a zero fingerprint. Fingerprints detect accidental changes but do not resist deliberate collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns
from quayside.functions.sql import let

NUM_LANES = 64

_MODULUS = 2**32
_HEX_DIGITS_PER_LANE = 8


def fingerprint(text: str) -> str:
    """Return an expression for the fingerprint of `text`, an array of `NUM_LANES` integers."""
    return add_paragraphs(f"array_repeat(0L, {NUM_LANES})", text)


def add_paragraphs(lanes: str, text: str) -> str:
    """Return an expression that adds the paragraphs of `text` to the fingerprint `lanes`."""
    return _update_lanes(lanes, text, "+")


def delete(lanes: str, text: str) -> str:
    """Return an expression that removes the paragraphs of `text` from the fingerprint `lanes`."""
    return _update_lanes(lanes, text, "-")


def cosine_similarity(left: str, right: str) -> str:
    """Return an expression for the cosine similarity of two fingerprints, clamped to [0, 1].

    It estimates the cosine similarity of their paragraph count vectors with an error of about 1/8.
    """

    def dot_product(a: str, b: str) -> str:
        terms = (
            f"zip_with({a}, {b}, (_a, _b) -> {_to_signed('_a')} * {_to_signed('_b')})"
        )
        return f"aggregate({terms}, 0D, (_sum, _term) -> _sum + _term)"

    cosine = f"try_divide({dot_product(left, right)}, sqrt({dot_product(left, left)} * {dot_product(right, right)}))"
    return f"if({left} = {right}, 1D, least(greatest({cosine}, 0D), 1D))"


def to_hex(lanes: str) -> str:
    return f"lower(array_join(transform({lanes}, _lane -> lpad(hex(_lane), {_HEX_DIGITS_PER_LANE}, '0')), ''))"


def from_hex(hex_expr: str) -> str:
    return f"transform(regexp_extract_all({hex_expr}, '.{{{_HEX_DIGITS_PER_LANE}}}', 0), _lane -> bigint(conv(_lane, 16, 10)))"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and a hex `fingerprint` for every row, including duplicates and rows with a null id."""
    return docs.selectExpr("doc_id", f"{to_hex(fingerprint('text'))} AS fingerprint")


def combine_fingerprints(df: DataFrame, *keys: str) -> DataFrame:
    """Combine each group's hex fingerprints into one `fingerprint` of all its paragraphs. Null keys form a group.

    The sums use map-side aggregation, so heavily skewed groups are safe.
    """
    decoded = df.selectExpr(*keys, f"{from_hex('fingerprint')} AS fingerprint")
    lane_sums = (
        f"sum(CAST(fingerprint[{lane}] AS DECIMAL(28, 0))) % {_MODULUS}"
        for lane in range(NUM_LANES)
    )
    combined_expr = f"array({', '.join(f'CAST(coalesce({lane_sum}, 0) AS BIGINT)' for lane_sum in lane_sums)})"
    return with_columns(
        aggregate(decoded, keys, fingerprint=combined_expr),
        fingerprint=to_hex("fingerprint"),
    )


def fingerprint_edits(edits: DataFrame) -> DataFrame:
    """Apply and fingerprint edits that keep the first `kept_chars` characters of `text` and append `new_tail`.

    Returns per row `doc_id`, `text`, `edited_text`, the hex `fingerprint` and `edited_fingerprint`, and the original
    fingerprint's cosine similarity to the edited one (`near_edited`) and to that of `other_text` (`near_other`). The
    edited fingerprint is computed incrementally: only the affected paragraphs are hashed. Null texts are treated as
    empty, and a null `kept_chars` as 0.
    """
    text_exprs = (
        f"coalesce({name}, '') AS {name}" for name in ("text", "new_tail", "other_text")
    )
    df = edits.selectExpr(
        "doc_id", *text_exprs, "greatest(CAST(kept_chars AS INT), 0) AS kept_chars"
    )
    df = with_columns(
        df,
        head="left(text, kept_chars)",
        before=fingerprint("text"),
        other=fingerprint("other_text"),
    )
    df = with_columns(df, open_line=r"substring_index(head, '\n', -1)")
    prefix_fingerprint = delete(
        "before", "concat(open_line, substr(text, kept_chars + 1))"
    )
    return with_columns(
        df, after=add_paragraphs(prefix_fingerprint, "concat(open_line, new_tail)")
    ).selectExpr(
        "doc_id",
        "text",
        "concat(head, new_tail) AS edited_text",
        f"{to_hex('before')} AS fingerprint",
        f"{to_hex('after')} AS edited_fingerprint",
        f"{cosine_similarity('before', 'after')} AS near_edited",
        f"{cosine_similarity('before', 'other')} AS near_other",
    )


def _update_lanes(lanes: str, text: str, sign: str) -> str:
    lines = (
        rf"transform(split(coalesce({text}, ''), '\n'), _line -> btrim(_line, ' \t\r'))"
    )
    # Use an odd 16-bit value: odd so that repeats do not cancel out, and small so that sums keep their direction.
    lane_hash = "(shiftright(xxhash64(_place, _digest), 48) | 1)"
    updated_lanes = f"transform(_lanes, (_lane, _place) -> (_lane {sign} {lane_hash}) & {_MODULUS - 1})"
    merge_expr = let("_digest", "unhex(sha2(_paragraph, 256))", updated_lanes)
    return f"aggregate(filter({lines}, _line -> _line <> ''), {lanes}, (_lanes, _paragraph) -> {merge_expr})"


def _to_signed(lane: str) -> str:
    return f"CAST(({lane} ^ {_MODULUS // 2}) - {_MODULUS // 2} AS DOUBLE)"
