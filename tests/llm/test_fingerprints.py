import hashlib

import pytest
from xxhash import xxh64_intdigest

from quayside.llm import fingerprints
from quayside.llm.fingerprints import (
    NUM_LANES,
    combine_fingerprints,
    fingerprint_documents,
    fingerprint_edits,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    collect_dicts,
    generate_text,
)
from tests.support import get_physical_plan

EDITS_SCHEMA = (
    "doc_id bigint, text string, kept_chars int, new_tail string, other_text string"
)


def reference_fingerprint(text: str | None) -> str:
    lanes = [0] * NUM_LANES
    seeds = [
        xxh64_intdigest(lane.to_bytes(4, "little"), 42) for lane in range(NUM_LANES)
    ]
    for paragraph in filter(
        None, (line.strip(" \t\r") for line in (text or "").split("\n"))
    ):
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane, seed in enumerate(seeds):
            lanes[lane] += ((xxh64_intdigest(digest, seed) ^ 2**63) - 2**63) >> 48 | 1
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def test_edge_cases_match_reference_without_python_udfs_or_shuffle(session):
    result = fingerprint_documents(make_docs_df(session, EDGE_CASE_ROWS))
    assert collect_dicts(result) == [
        {"doc_id": row["doc_id"], "fingerprint": reference_fingerprint(row["text"])}
        for row in EDGE_CASE_ROWS
    ]
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )


def test_fingerprint_depends_on_paragraph_counts_but_not_order(session):
    texts = ["a\nb\nb", " b\r\n\nb\na\n", "a\nb", "a\na\nb", "a b b", "a\n" * 2**16, ""]
    actual = fingerprint_documents(
        make_docs_df(session, map(make_doc, range(9), texts))
    ).collect()
    first, reordered, *others = (row.fingerprint for row in actual)
    assert first == reordered and len({first, *others}) == 6


def test_stored_fingerprints_are_updated_and_combined(session):
    rows = [(None, reference_fingerprint(text)) for text in ("a\nb", "b\nc")]
    stored = session.createDataFrame(rows, "k int, fingerprint string")
    updated = fingerprints.add_paragraphs(
        fingerprints.delete(fingerprints.from_hex("fingerprint"), "'b'"), "'d'"
    )
    assert [
        row[0] for row in stored.selectExpr(fingerprints.to_hex(updated)).collect()
    ] == [
        reference_fingerprint("a\nd"),
        reference_fingerprint("c\nd"),
    ]
    assert collect_dicts(combine_fingerprints(stored, "k")) == [
        {"k": None, "fingerprint": reference_fingerprint("a\nb\nb\nc")}
    ]


def test_edit_at_any_offset_matches_recomputed_fingerprint(session):
    text = "one 😀\n\n two \nthree"
    edits = [
        (1, text, kept_chars, tail, text)
        for kept_chars in range(len(text) + 2)
        for tail in ("", "x", "\ny\n")
    ]
    edits += [(None, None, None, None, None), (2, "a", None, "b", None)]
    actual = fingerprint_edits(session.createDataFrame(edits, EDITS_SCHEMA)).collect()
    for (_, original, kept_chars, tail, other_text), row in zip(
        edits, actual, strict=True
    ):
        assert row.edited_text == (original or "")[: kept_chars or 0] + (tail or "")
        assert (row.fingerprint, row.edited_fingerprint) == (
            reference_fingerprint(original),
            reference_fingerprint(row.edited_text),
        )
        assert 0 <= row.near_edited <= 1 and row.near_other == (original == other_text)


def test_similarity_estimates_fraction_of_shared_paragraphs(session):
    texts = {n: generate_text(n, 450) for n in range(1, 41)}
    edits = [
        (
            n,
            text,
            len(text) * 2 // 3,
            generate_text(n + 5000, 150),
            generate_text(n + 99, 450),
        )
        for n, text in texts.items()
    ]
    means = fingerprint_edits(session.createDataFrame(edits, EDITS_SCHEMA)).selectExpr(
        "avg(near_edited)", "avg(near_other)"
    )
    assert list(means.first()) == pytest.approx([2 / 3, 0], abs=0.08)


def test_empty_table(session):
    assert fingerprint_documents(make_docs_df(session, [])).collect() == []
