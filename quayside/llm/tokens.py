"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.tasks import unflatten_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")

_CACHE_MAX_WORDS = 2**20
_CACHE_MAX_CALLS = 512
_CACHE_MAX_WORD_LENGTH = 48
_WORDS_PER_BATCH = 2048
# The byte-level pre-tokenizer never splits these words: the characters are letters in every Unicode version.
_PLAIN_WORD = (
    "^ ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u017f\u0391-\u03a1\u03a3-\u03ce\u0410-\u044f]+$"
)
_EMPTY_WORD_CACHE = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _build_word_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables: whether the byte-level pre-tokenizer always splits within a byte pair, and before it."""
    is_alnum = _build_byte_mask((string.ascii_letters + string.digits).encode())
    is_space = _build_byte_mask(string.whitespace.encode())
    is_punct = _build_byte_mask(string.punctuation.encode())
    # In UTF-8, every Unicode whitespace character starts with one of these bytes.
    maybe_space = _build_byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")
    split_between = (
        np.outer(is_alnum, is_space | is_punct)
        | np.outer(is_punct, is_space)
        | np.outer(_build_byte_mask(b"\n"), ~maybe_space)
    )
    return (
        split_between.ravel(),
        np.outer(_build_byte_mask(b" \n"), ~maybe_space).ravel(),
    )


def _build_byte_to_char() -> np.ndarray:
    """Map each byte to its character in a byte-level vocabulary. Non-printable bytes get code points from 256 up."""
    is_printable = _build_byte_mask(
        bytes([*range(33, 127), *range(161, 173), *range(174, 256)])
    )
    return np.where(
        is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
    ).astype("<u2")


_CUT_BETWEEN, _CUT_BEFORE = _build_word_boundary_tables()
_BYTE_TO_CHAR = _build_byte_to_char()


class WordTokenizer:
    """A caching wrapper for a `tokenizers` tokenizer, built from its JSON definition. Ids match whole-text encoding.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split into words and the token ids
    of recent words are cached. With other tokenizers, or if a text contains a special token, the text is not split.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._specials = [token["content"] for token in config.get("added_tokens", [])]
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
        )
        self._remembered = _EMPTY_WORD_CACHE

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so a tokenizer thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset; the last offset is the total length."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data):
            byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
            # Ignore pairs that span two texts, so one text cannot affect how the previous one is split.
            byte_pairs[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
            is_boundary[1:-1] = _CUT_BETWEEN.take(byte_pairs)
            is_boundary[:-2] |= _CUT_BEFORE.take(byte_pairs)
            content = data.tobytes()
            for special in (
                special for special in self._specials if special.encode() in content
            ):
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, special)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(
            unflatten_bytes(data, word_offsets).view(pa.string())
        )
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `words` as bytes, encoding only cache misses."""
        if (
            len(self._remembered) > _CACHE_MAX_WORDS
            or self._remembered["word"].num_chunks > _CACHE_MAX_CALLS
        ):
            self._remembered = _EMPTY_WORD_CACHE
        # Look up cached words in the smaller input array to avoid maintaining a persistent hash table.
        positions = pc.index_in(self._remembered["word"], words)
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices := positions.drop_null().to_numpy()] = False
        new_entries = pa.table(
            {
                "word": (uncached_words := words.filter(is_miss)),
                "ids": self._encoded(uncached_words),
            }
        )
        ids = pa.concat_arrays(
            [
                *self._remembered["ids"].filter(positions.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        cacheable = new_entries.filter(
            pc.less_equal(pc.binary_length(uncached_words), _CACHE_MAX_WORD_LENGTH)
        )
        self._remembered = pa.concat_tables([self._remembered, cacheable])
        return ids.take(
            _invert_permutation(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode `words`. Plain words go directly to the model, as pipeline overhead exceeds the cost of the merges."""
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD), bool(self._by_word)
        )
        for special in self._specials:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, special))
        ids = array("I")
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for batch in _batch_words(words.filter(pc.invert(is_plain))):
            word_list = batch.to_numpy(zero_copy_only=False).tolist()
            for encoding in self._tokenizer.encode_batch_fast(
                word_list, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        for batch in _batch_words(words.filter(is_plain)):
            for tokens in map(tokenize, _to_byte_level(batch)):
                ids.fromlist([token.id for token in tokens])
                offsets.append(len(ids))
        encoded = unflatten_bytes(ids.tobytes(), np.array(offsets) * ID_TYPE.itemsize)
        return encoded.take(_invert_permutation(pc.sort_indices(is_plain).to_numpy()))


def _batch_words(words: pa.Array) -> Iterator[pa.Array]:
    return (
        words[start : start + _WORDS_PER_BATCH]
        for start in range(0, len(words), _WORDS_PER_BATCH)
    )


def _to_byte_level(words: pa.Array) -> list[str]:
    """Convert words to their byte-level representation, with one character per byte."""
    data, offsets = flatten_bytes(words)
    chars = _BYTE_TO_CHAR.take(data).tobytes().decode("utf-16-le")
    return [chars[start:end] for start, end in pairwise(offsets.tolist())]


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, mapping each value in `order` to its index."""
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse
