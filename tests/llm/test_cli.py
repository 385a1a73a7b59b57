"""End-to-end tests for the CLI jobs. The low-quality, toxic and duplicate documents are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from quayside.llm.cli import main
from quayside.llm.queries import tokenizer_file
from tests.llm.corpus import make_doc, generate_text
from tests.support import table_rows, write_table

CLEAN_DOCS = [
    make_doc(n, generate_text(n), source=["web", "books"][n % 2]) for n in range(60)
]
LOW_QUALITY_DOCS = [
    make_doc(n, generate_text(n).upper().replace(" ", "!! blorg "), source="spam")
    for n in range(60, 100)
]
DUPLICATE_DOC = make_doc(100, CLEAN_DOCS[0]["text"])


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("inputs")
    write_table(
        folder,
        "documents",
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, DUPLICATE_DOC],
        "doc_id bigint, text string, lang string, source string",
    )
    labels = [
        {"doc_id": n, "quality": int(n < 60), "toxic": int(n >= 60)} for n in range(100)
    ]
    write_table(folder, "labels", labels, "doc_id bigint, quality int, toxic int")
    embeddings = [{"vec_id": n, "embedding": [1, n]} for n in range(9)]
    write_table(
        folder, "embeddings", embeddings, "vec_id bigint, embedding array<bigint>"
    )
    return str(folder)


@pytest.fixture
def written(session, inputs, tmp_path):
    def run_and_read(table: str, *args: str) -> list[dict]:
        main([*args, "--inputs", inputs, "--output", str(tmp_path)], session)
        return table_rows(str(tmp_path), table)

    return run_and_read


def ids(rows: list[dict]) -> list[int]:
    return sorted(row["doc_id"] for row in rows)


def test_toxicity_flags_toxic_documents(written):
    assert ids(
        [row for row in written("toxicity", "toxicity") if row["score"] > 0.5]
    ) == ids(LOW_QUALITY_DOCS)


def test_license_is_unknown_without_a_notice(written):
    assert Counter(row["family"] for row in written("licenses", "licenses")) == {
        "unknown": 101
    }


def test_quality_drops_low_quality_documents(written):
    assert ids(written("documents", "quality")) == ids([*CLEAN_DOCS, DUPLICATE_DOC])


@pytest.mark.parametrize("job", [["near-duplicates"], ["repeats", "--window", "200"]])
def test_deduplication_drops_duplicate_document(written, job):
    assert ids(written("documents", *job)) == ids([*CLEAN_DOCS, *LOW_QUALITY_DOCS])


def test_mix_respects_source_weights(written):
    mixed = written(
        "documents",
        "mix",
        "--weight",
        "web=3",
        "--weight",
        "books=1",
        "--budget",
        "0.4",
    )
    assert Counter(row["source"] for row in mixed) == {"web": 42, "books": 14}


def test_packed_sequences_contain_every_document(written):
    sequences = written(
        "sequences", "pack", "--tokenizer", tokenizer_file(), "--length", "2048"
    )
    assert {len(row["ids"]) for row in sequences} == {4 * 2048} and sum(
        len(row["offsets"]) for row in sequences
    ) == 101


def test_manifest_counts_match_written_shards(written, tmp_path):
    manifest = {
        row["shard"]: row["documents"]
        for row in written("manifest", "shard", "--shards", "a", "b")
    }
    assert manifest == Counter(
        row["shard"] for row in table_rows(str(tmp_path), "shards")
    )
    assert manifest["a"] + manifest["b"] == 101


def test_finds_neighbours_for_selected_queries(written):
    neighbours = written(
        "neighbours", "neighbours", "--queries", "vec_id = 7", "--nearest", "2"
    )
    assert sorted(
        (row["query_id"], row["rank"], row["vec_id"]) for row in neighbours
    ) == [(7, 1, 8), (7, 2, 6)]


def test_existing_output_is_not_overwritten(written):
    assert (
        len({row["fingerprint"] for row in written("fingerprints", "fingerprints")})
        == 100
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        written("fingerprints", "fingerprints")
