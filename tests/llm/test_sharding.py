from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from quayside.llm.sharding import (
    NUM_SLOTS,
    assign_shards,
    build_lookup_table,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    collect_dicts,
    generate_text,
)
from tests.support import to_multiset, get_physical_plan

TEN_EQUAL_WEIGHTS = {f"s{number}": 1 for number in range(10)}


def test_slots_are_assigned_in_proportion_to_shard_weights():
    assert set(Counter(build_lookup_table(TEN_EQUAL_WEIGHTS)).values()) == {
        NUM_SLOTS // 10,
        NUM_SLOTS // 10 + 1,
    }
    assert Counter(build_lookup_table({"a": 1, "b": 3}, 401)) == {"a": 100, "b": 301}
    assert build_lookup_table(
        dict(reversed(TEN_EQUAL_WEIGHTS.items())), 101
    ) == build_lookup_table(TEN_EQUAL_WEIGHTS, 101)


def test_adding_shard_rebalances_with_minimal_reassignment():
    reassignments = Counter(
        new
        for old, new in zip(
            build_lookup_table(TEN_EQUAL_WEIGHTS),
            build_lookup_table(TEN_EQUAL_WEIGHTS | {"new": 1}),
        )
        if old != new
    )
    assert (
        reassignments["new"] == pytest.approx(NUM_SLOTS / 11, abs=1)
        and reassignments.total() - reassignments["new"] < 0.01 * NUM_SLOTS
    )


@pytest.mark.parametrize(
    ("weights", "slots"),
    [(TEN_EQUAL_WEIGHTS, 100), (TEN_EQUAL_WEIGHTS, 7), ({}, 7), ({"a": 0}, 7)],
)
def test_rejects_invalid_weights_or_slot_count(weights, slots):
    with pytest.raises(ValueError):
        build_lookup_table(weights, slots)


def test_written_shards_match_lookup_table(session, tmp_path):
    docs = make_docs_df(
        session, [*EDGE_CASE_ROWS, *(make_doc(n, generate_text(n)) for n in range(200))]
    )
    lookup_table = build_lookup_table(TEN_EQUAL_WEIGHTS, 1009)
    expected = collect_dicts(docs)
    for row in expected:
        key = (
            row["text"].encode()
            if row["doc_id"] is None
            else row["doc_id"].to_bytes(8, "little", signed=True)
        )
        slot = ((xxh64_intdigest(key, 42) ^ 2**63) - 2**63) % 1009
        row |= {"slot": slot, "shard": lookup_table[slot]}
    written_df = write_shards(
        docs, TEN_EQUAL_WEIGHTS, str(tmp_path / "shards"), slots=1009
    )
    assert to_multiset(written_df, docs.columns) == to_multiset(expected, docs.columns)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={name}" for name in TEN_EQUAL_WEIGHTS
    ]

    assigned_df = assign_shards(docs, TEN_EQUAL_WEIGHTS, slots=1009)
    manifest = sorted(build_shard_manifest(written_df).collect())
    assert manifest == sorted(build_shard_manifest(assigned_df).collect())
    assert {row.shard: row.documents for row in manifest} == Counter(
        row["shard"] for row in expected
    )
    assert "hashpartitioning" not in get_physical_plan(assigned_df)


def test_empty_table(session, tmp_path):
    assert (
        write_shards(
            make_docs_df(session, []),
            TEN_EQUAL_WEIGHTS,
            str(tmp_path / "shards"),
            slots=11,
        ).collect()
        == []
    )
