import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.repeats import remove_repeats, strip_repeats
from quayside.llm.suffix_sort import compute_leading_digits, find_repeated_windows
from quayside.llm.tasks import flatten_bytes
from tests.llm.corpus import (
    LONG_DOC_ID,
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    collect_dicts,
    generate_text,
    texts_by_id,
)


def reference_repeat_removal(rows: list[dict], window: int) -> list[dict]:
    seen, results = set(), []
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                repeat_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    return results


def collect_sorted_by_id(df) -> list[dict]:
    return sorted(collect_dicts(df), key=lambda row: row["doc_id"])


@settings(deadline=None, database=None)
@given(st.text("ab\x00", max_size=200), st.integers(1, 24))
def test_radix_sort_flags_duplicate_windows_after_first_occurrence(text, window):
    suffixes = np.arange(len(text) - window + 1)
    actual = find_repeated_windows(
        np.frombuffer(text.encode(), np.uint8),
        suffixes,
        np.zeros_like(suffixes),
        window,
    )
    assert sorted(actual) == [
        start for start in suffixes if text.find(text[start : start + window]) < start
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=6), st.integers(1, 9))
def test_every_window_has_one_leading_digit_determined_by_content(texts, anchor):
    digit_by_window, positions = {}, []
    for runs in compute_leading_digits(
        *flatten_bytes(pa.array(texts)), 9, anchor, seed=0
    ):
        for row, run_start, count, digit, periodic in zip(*runs):
            windows = [
                texts[row][start : start + 9]
                for start in range(run_start, run_start + count)
            ]
            assert all(
                digit_by_window.setdefault(window, digit) == digit for window in windows
            )
            assert periodic or len(set(windows)) == count
            positions += [(row, start) for start in range(run_start, run_start + count)]
    assert positions == [
        (row, start) for row, text in enumerate(texts) for start in range(len(text) - 8)
    ]


def test_edge_cases_match_reference(session):
    passage = "".join(f"{n:03}-" for n in range(25))
    tail = generate_text(LONG_DOC_ID, 200_000)[-300:]
    rows = [
        *EDGE_CASE_ROWS,
        make_doc(5, f"a{passage}b"),
        make_doc(3, f"c{passage}d"),
        make_doc(7, f"e{passage[:99]}f"),
        make_doc(9999, tail),
    ]
    rows += [
        make_doc(11, "z" * 100_000),
        make_doc(12, "y" * 101),
        make_doc(13, passage[:50]),
        make_doc(14, passage[50:]),
    ]
    expected = reference_repeat_removal(rows, 100)
    assert collect_sorted_by_id(remove_repeats(make_docs_df(session, rows))) == expected
    assert [(row["doc_id"], row["kept"]) for row in expected if row["spans"]] == [
        (5, b"ab"),
        (11, b"z"),
        (12, b"y"),
        (9999, b""),
    ]


def test_splitting_skewed_buckets_preserves_results(distributed):
    rows = [
        make_doc(n, f"{generate_text(n, 5)} short line {generate_text(n + 5000, 5)}")
        for n in range(1, 100)
    ]
    rows += [
        make_doc(
            n, f"{generate_text(n, 3)} a passage that is longer than the window {n}"
        )
        for n in range(100, 200)
    ]
    rows += [
        make_doc(n, "a third of the rows are copies of this one")
        for n in range(200, 300)
    ]
    assert collect_sorted_by_id(
        remove_repeats(make_docs_df(distributed, rows), window=20, bucket_bytes=600)
    ) == reference_repeat_removal(rows, 20)


def test_strip_repeats_preserves_multibyte_characters_and_other_columns(session):
    docs = make_docs_df(
        session,
        [
            make_doc(1, "é0123456789é"),
            make_doc(2, "©0123456789è"),
            make_doc(3, "0123456789"),
            make_doc(4, None),
        ],
    )
    first, second, _, fourth = collect_dicts(docs)
    assert collect_sorted_by_id(strip_repeats(docs, window=10)) == [
        first,
        second | {"text": "©è"},
        fourth,
    ]


def test_empty_table(session):
    assert remove_repeats(make_docs_df(session, [])).collect() == []
