import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quayside.llm.components import connected_components
from quayside.llm.gray_index import GrayIndex, gray_rank
from quayside.llm.simhash import cluster_fingerprints, find_near_duplicate_groups
from quayside.session import ScratchFolder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    generate_text,
    texts_by_id,
)


def reference_simhash(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += [
                    other
                    for other in fingerprints
                    if (fingerprints[node] ^ fingerprints[other]).bit_count()
                    <= max_distance
                ]
    return components


def generate_clustered_hashes(count: int) -> list[int]:
    rng = random.Random(3)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(count)
    )
    return list({rng.choice(centres) ^ mask for mask in flip_masks})


def test_gray_rank_inverts_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> 1), ranks)


@pytest.mark.parametrize("count", [1, 2, 1500])
def test_near_pairs_match_brute_force(count):
    codes = np.array(generate_clustered_hashes(count), np.uint64)
    codes = codes[np.argsort(gray_rank(codes))]
    ends = np.minimum(np.arange(len(codes)) // 999 * 999 + 999, len(codes))
    actual = [
        pair for batch in GrayIndex(codes).near_pairs(ends, 3) for pair in zip(*batch)
    ]
    expected_mask = np.triu(np.bitwise_count(codes[:, None] ^ codes) <= 3, 1) & (
        np.arange(len(codes)) < ends[:, None]
    )
    assert sorted(actual) == list(zip(*np.nonzero(expected_mask)))


def test_splitting_oversized_buckets_preserves_components(session):
    fingerprints = dict(enumerate(generate_clustered_hashes(400)))
    rows = [(node, code - (code >> 63 << 64)) for node, code in fingerprints.items()]
    with ScratchFolder(session) as scratch:
        components_df = cluster_fingerprints(
            session.createDataFrame(rows, "node bigint, fingerprint bigint"),
            3,
            40,
            scratch,
        )
        assert {node: node for node in fingerprints} | dict(
            components_df.collect()
        ) == reference_components(fingerprints)


def test_connected_components_of_chain_and_star_graphs(distributed):
    chain_edges = [(n + 1, n) for n in range(20)]
    star_edges = [(2000, n) for n in range(1000, 1400)]
    with ScratchFolder(distributed) as scratch:
        components_df = connected_components(
            distributed.createDataFrame(chain_edges + star_edges, "a bigint, b bigint"),
            scratch,
        )
        assert dict(components_df.collect()) == dict.fromkeys(
            range(21), 0
        ) | dict.fromkeys([*range(1000, 1400), 2000], 1000)


def test_groups_match_brute_force_with_many_exact_duplicates(distributed):
    base_text = generate_text(1, 900)
    rows = [
        *EDGE_CASE_ROWS,
        *(make_doc(n, generate_text(n, n % 40)) for n in range(100, 300)),
    ]
    rows += [make_doc(n, "A copy, " * 9) for n in range(300, 420)]
    rows += [make_doc(n, f"{base_text} and {n}") for n in range(10)]
    rows += [
        make_doc(20, "ONE  two\tThree"),
        make_doc(21, " one two\nthree "),
        make_doc(22, "É"),
        make_doc(23, "é"),
    ]
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in texts_by_id(rows).items()
    }
    expected = reference_components(fingerprints)
    actual = find_near_duplicate_groups(make_docs_df(distributed, rows)).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == [(doc_id, fingerprints[doc_id], expected[doc_id]) for doc_id in fingerprints]
    assert len({fingerprints[n] for n in range(10)}) > 1 and {
        expected[n] for n in range(10)
    } == {0}
    assert (expected[21], expected[23], fingerprints[9001], expected[9003]) == (
        20,
        23,
        0,
        120,
    )


def test_empty_table(session):
    assert find_near_duplicate_groups(make_docs_df(session, [])).collect() == []
