import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from quayside.llm.mixing import SourceMixer
from tests.llm.corpus import (
    LONG_DOC_ID,
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    collect_dicts,
    generate_text,
)
from tests.support import to_multiset, get_physical_plan

SOURCES = ["web"] * 8 + ["Web", "books", "books", "", "é", "😀", "￿", None]
ROWS = [make_doc(n, generate_text(n, n * 7 % 90), SOURCES[n % 16]) for n in range(4000)]
ROWS += [
    *(row for row in EDGE_CASE_ROWS if row["doc_id"] != LONG_DOC_ID),
    make_doc(9100, " ", "blank"),
]
BUDGETS = (0.2, 1.5, 3.0)


def size(row: dict) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))


def sampling_hash(row: dict) -> int:
    key = (
        row["text"].encode()
        if row["doc_id"] is None
        else row["doc_id"].to_bytes(8, "little", signed=True)
    )
    return xxh64_intdigest(key, xxh64_intdigest(bytes(4), 42))


def compute_source_targets(sizes: Counter, budget: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, remaining = (
        {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted_sources)},
        {},
        budget * sizes.total(),
    )
    while capped_sources := [
        s
        for s in weights
        if remaining * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def reference_mix(budget: float) -> list[dict]:
    """Sample each source's documents in hash order while doing so moves the source closer to its target size."""
    sizes, size_by_hash = Counter(), Counter()
    for row in ROWS:
        sizes[row["source"]] += size(row)
        size_by_hash[sampling_hash(row)] += size(row)
    targets = compute_source_targets(sizes, budget)
    cumulative_sizes = Counter()
    copies = {}
    for doc_hash, source in sorted(
        {sampling_hash(row): row["source"] for row in ROWS}.items()
    ):
        full_epochs, remainder = divmod(targets[source], sizes[source] or 1)
        copies[doc_hash] = int(full_epochs) + (
            cumulative_sizes[source] + size_by_hash[doc_hash] / 2 <= remainder
        )
        cumulative_sizes[source] += size_by_hash[doc_hash]
    source_stats = [
        {
            "source_size": sizes[row["source"]],
            "target": round(targets[row["source"]], 3),
        }
        for row in ROWS
    ]
    return [
        row | stats | {"taken": size(row) * copies[sampling_hash(row)]}
        for row, stats in zip(ROWS, source_stats)
    ]


@pytest.fixture(scope="module")
def mixer(distributed) -> SourceMixer:
    return SourceMixer(make_docs_df(distributed, ROWS))


@pytest.fixture(scope="module")
def plans(mixer):
    return mixer.plan(mixer.cycling_weights([3, 1, 2]), BUDGETS, max_repeats=2)


@pytest.mark.parametrize("budget", BUDGETS)
def test_threshold_sampling_matches_sort_based_reference(mixer, plans, budget):
    columns = (
        "doc_id",
        "source_size",
        "round(target, 3) AS target",
        "size * copies AS taken",
    )
    actual = mixer.takes(plans[budget]).selectExpr(*columns)
    assert to_multiset(actual, actual.columns) == to_multiset(
        reference_mix(budget), actual.columns
    )


def test_mixes_are_nested_and_repeat_whole_rows_without_python_udfs(
    mixer, plans, distributed
):
    docs = make_docs_df(distributed, ROWS)
    small, medium, large = (
        to_multiset(mixer.mix(plans[budget]), docs.columns) for budget in BUDGETS
    )
    assert (
        small
        < medium
        < large
        == to_multiset(
            [row for row in collect_dicts(docs) if row["source"] != "blank"] * 2,
            docs.columns,
        )
    )
    assert not any(
        node in get_physical_plan(mixer.mix(plans[1.5]))
        for node in ("Python", "Arrow", "rangepartitioning")
    )


def test_excludes_unweighted_source_and_counts_long_text_in_full(session):
    mixer = SourceMixer(make_docs_df(session, EDGE_CASE_ROWS))
    plan = mixer.plan(
        session.createDataFrame(
            [("web", 1.0), ("other", 5.0)], "source string, weight double"
        ),
        [9],
        1,
    )
    sampled_sizes = {
        row.doc_id: row.size * row.copies for row in mixer.takes(plan[9]).collect()
    }
    assert (sampled_sizes[LONG_DOC_ID], sampled_sizes[-(2**63)]) == (200_000, 0)


def test_empty_table(session):
    mixer = SourceMixer(make_docs_df(session, []))
    assert (
        mixer.takes(mixer.plan(mixer.cycling_weights([1]), [1], 1)[1]).collect() == []
    )
