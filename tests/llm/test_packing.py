import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.packing import assemble_sequences, first_fit, pack_documents
from quayside.llm.queries import TOKENIZER_FILE, tokenizer_file
from quayside.llm.tokens import ID_TYPE, WordTokenizer
from quayside.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    make_docs_df,
    collect_dicts,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 　.,'!<7é€😀中",
    "  ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *(make_doc(n, generate_text(n, n * 37 % 200)) for n in range(1500)),
    *[make_doc(77777, "again and again")] * 800,
]


@cache
def build_tokenizer_pair(name: str) -> tuple[WordTokenizer, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return WordTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def pieces(distributed):
    docs = make_docs_df(distributed, ROWS)
    return materialize(
        pack_documents(docs, tokenizer_file(), sequence_length=256, group_pieces=2000)
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    word_tokenizer, reference = build_tokenizer_pair(name)
    ids, offsets = word_tokenizer.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_trailing_whitespace_is_tokenized_independently_of_next_text():
    word_tokenizer, reference = build_tokenizer_pair(TOKENIZER_FILE)
    texts = [
        "".join(text)
        for length in range(6)
        for text in product("\n \t\xa0s'.é", repeat=length)
    ]
    ids, offsets = word_tokenizer.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_alphabetic_words_bypass_full_tokenizer():
    reference = build_tokenizer_pair(TOKENIZER_FILE)[1]
    word_tokenizer = WordTokenizer(reference.to_str())
    word_tokenizer._tokenizer = spy = Mock(wraps=reference)
    text = "Quays größer\nétaient причал 42"
    assert (
        word_tokenizer.encode(pa.array([text]))[0].tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )
    assert [
        word for call in spy.encode_batch_fast.call_args_list for word in call.args[0]
    ] == ["\n", " 42"]


def test_unicode_characters_and_added_tokens_match_reference_tokenizer():
    reference = Tokenizer.from_str(build_tokenizer_pair(TOKENIZER_FILE)[1].to_str())
    reference.add_tokens(["quay"])
    texts = [
        "quay",
        " quayside",
        *(f"{c} a{c}b \n{c}\n\n{c}s {c}{c}\n" for c in map(chr, range(0x500))),
    ]
    ids, offsets = WordTokenizer(reference.to_str()).encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads = [0] * len(lengths)
    bins = []
    offsets = []
    for length in lengths:
        bins.append(
            next(index for index, load in enumerate(bin_loads) if load + length <= 20)
        )
        offsets.append(bin_loads[bins[-1]])
        bin_loads[bins[-1]] += length
    assert first_fit(lengths, 20) == (bins, offsets)


def test_every_token_is_in_exactly_one_piece(pieces):
    expected = Counter()
    for row in ROWS:
        ids = [
            *build_tokenizer_pair(TOKENIZER_FILE)[1]
            .encode(row["text"] or "", add_special_tokens=False)
            .ids,
            0,
        ]
        for start in range(0, len(ids), 256):
            part = np.array(ids[start : start + 256], ID_TYPE)
            expected[row["doc_id"], start, len(part), len(ids), part.tobytes()] += 1
    assert (
        Counter(
            tuple(row.values())
            for row in collect_dicts(pieces.drop("sequence_id", "offset"))
        )
        == expected
    )


def test_sequences_are_contiguous_and_nearly_full(pieces):
    parts_by_sequence = defaultdict(list)
    for piece in sorted(collect_dicts(pieces), key=lambda piece: piece["offset"]):
        parts_by_sequence[piece["sequence_id"]].append(piece["ids"])
    sequences = collect_dicts(assemble_sequences(pieces, sequence_length=256, pad_id=9))
    for sequence in sequences:
        parts = parts_by_sequence[sequence["sequence_id"]]
        assert [*sequence["offsets"], sequence["length"]] == list(
            accumulate((len(p) // 4 for p in parts), initial=0)
        )
        assert sequence["ids"] == b"".join(parts) + b"\x09\0\0\0" * (
            256 - sequence["length"]
        )
    assert sum(sequence["length"] for sequence in sequences) > 0.98 * 256 * len(
        parts_by_sequence
    )


def test_duplicate_rows_do_not_skew_packing_groups(pieces):
    group_counts = Counter(
        row.sequence_id >> 32 for row in pieces.filter("doc_id = 77777").collect()
    )
    assert max(group_counts.values()) < 250


def test_empty_table(session):
    assert pack_documents(make_docs_df(session, []), tokenizer_file()).collect() == []
