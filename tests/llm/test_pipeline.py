"""Tests for the corpus pipeline. The low-quality documents, duplicates and shared passages are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from quayside.session import materialize
from quayside.sources.store import Store
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_DOC_ID,
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    collect_dicts,
    generate_text,
    texts_by_id,
)
from tests.support import to_multiset, write_table

SHARED_PASSAGE = generate_text(777, 60)
LOW_QUALITY_DOCS = [
    make_doc(n, generate_text(n).upper().replace(" ", "!! ")) for n in range(200, 260)
]
CLEAN_DOCS = [
    make_doc(n, generate_text(n, 20 + n * 3), source=["a", "b", "c", None][n % 4])
    for n in range(200)
]
DUPLICATE_DOCS = [
    make_doc(300, CLEAN_DOCS[150]["text"]),
    make_doc(301, CLEAN_DOCS[199]["text"] + " Kalo."),
]
SHARED_PASSAGE_DOCS = [
    make_doc(n, f"{generate_text(n, 90)}\n{SHARED_PASSAGE}") for n in (400, 401)
]


def write_labels(folder, rows) -> str:
    write_table(folder, "labels", rows, "doc_id bigint, quality int")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(session, tmp_path_factory) -> list[list[dict]]:
    labels = [
        {"doc_id": row["doc_id"], "quality": int(row in CLEAN_DOCS)}
        for row in [*CLEAN_DOCS[::2], *LOW_QUALITY_DOCS[::2]]
    ]
    folder = write_labels(tmp_path_factory.mktemp("pipeline"), labels)
    docs = make_docs_df(
        session,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            *SHARED_PASSAGE_DOCS,
            *EDGE_CASE_ROWS,
        ],
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(session, docs, folder))
        results.append(collect_dicts(docs))
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_document_columns_are_preserved(outputs):
    for rows in outputs[:-1]:
        assert list(rows[0]) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]
        assert all(
            row["n_chars"] == len(row["text"])
            and {row[name] for name in CONFLICTING_COLUMNS} == {"x"}
            for row in rows
        )


def test_drops_low_quality_and_blank_documents(outputs):
    assert ids(outputs[0]) >= ids(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *SHARED_PASSAGE_DOCS]
    ) and not ids(outputs[0]) & ids([*LOW_QUALITY_DOCS, *EDGE_CASE_ROWS[:3]])


def test_near_dedup_keeps_one_row_per_group(outputs):
    assert ids(outputs[1]) == Counter(set(ids(outputs[0])) - {300, 301, None})


def test_keeps_only_first_occurrence_of_shared_passage(outputs):
    before, after = (
        {row["doc_id"]: row["text"] for row in rows} for rows in outputs[1:3]
    )
    assert (
        generate_text(401, 90).startswith(after[401])
        and len(after[401]) > len(generate_text(401, 90)) - 10
    )
    assert after == before | {401: after[401]}


def test_packed_documents_match_mix_output(outputs):
    assert (
        set(ids(outputs[3])) <= set(ids(outputs[2]))
        and max(ids(outputs[3]).values()) == 2
    )
    first_pieces = [piece for piece in outputs[4] if piece["start"] == 0]
    assert ids(first_pieces) == ids(outputs[3])
    assert sum(piece["length"] for piece in outputs[4]) == sum(
        piece["doc_tokens"] for piece in first_pieces
    )


def test_all_stages_handle_empty_table(session, tmp_path):
    write_table(
        tmp_path,
        "documents",
        [],
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    assert corpus_pipeline.run(session, write_labels(tmp_path, [])).collect() == []


def deduplicate_by_id(docs) -> list[dict]:
    canonical_texts = texts_by_id(rows := collect_dicts(docs))
    return list(
        {
            row["doc_id"]: row
            for row in rows
            if (row["text"] or "") == canonical_texts.get(row["doc_id"])
        }.values()
    )


def test_near_dedup_of_edge_cases_keeps_one_blank_document(session):
    docs = make_docs_df(session, EDGE_CASE_ROWS)
    expected = [
        row for row in deduplicate_by_id(docs) if row["doc_id"] not in (9002, 9003)
    ]
    assert to_multiset(
        corpus_pipeline.keep_one_per_group(session, docs, ""), docs.columns
    ) == to_multiset(expected, docs.columns)


def test_passage_removal_leaves_edge_case_texts_unchanged(session):
    docs = make_docs_df(session, EDGE_CASE_ROWS)
    actual = corpus_pipeline.cut_repeated_passages(session, docs, "")
    assert to_multiset(actual, docs.columns) == to_multiset(
        deduplicate_by_id(docs), docs.columns
    )


def test_mix_samples_edge_case_rows_unchanged_and_at_most_twice(session):
    docs = make_docs_df(session, EDGE_CASE_ROWS)
    mixed = collect_dicts(corpus_pipeline.mix_sources(session, docs, ""))
    assert (
        to_multiset(docs, docs.columns)
        < to_multiset(mixed, docs.columns)
        <= to_multiset(collect_dicts(docs) * 2, docs.columns)
    )
    assert ids([row for row in mixed if row["source"] is None]) == {
        9001: 2,
        -(2**63): 2,
    }


def test_edge_case_rows_are_packed_without_truncation(session):
    pieces = collect_dicts(
        corpus_pipeline.pack_sequences(
            session, make_docs_df(session, EDGE_CASE_ROWS), ""
        )
    )
    first_pieces = [piece for piece in pieces if piece["start"] == 0]
    token_counts = {piece["doc_id"]: piece["doc_tokens"] for piece in first_pieces}
    assert (
        ids(first_pieces) == ids(EDGE_CASE_ROWS)
        and token_counts[9001] == token_counts[9002] == 1
        and token_counts[LONG_DOC_ID] > 200_000
    )
    assert sum(piece["length"] for piece in pieces) == sum(
        piece["doc_tokens"] for piece in first_pieces
    )


def test_publish_resumes_after_last_committed_stage(store, tmp_path, monkeypatch):
    write_table(
        tmp_path, "documents", [{"doc_id": n} for n in range(5)], "doc_id bigint"
    )
    input_counts = []

    def drop_smallest_id(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise RuntimeError("stopped")
        return docs.filter(f"doc_id > {5 - input_counts[-1]}")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_smallest_id) for name in "abc"]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.publish(store, str(tmp_path))
    for _ in range(2):
        assert ids(
            collect_dicts(corpus_pipeline.publish(Store(store.folder), str(tmp_path)))
        ) == {3: 1, 4: 1}
    assert input_counts == [5, 4, 4, 3]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.publish(Store(store.folder), str(tmp_path / "other"))
