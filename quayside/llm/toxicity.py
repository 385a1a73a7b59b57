"""Toxicity scoring by k-nearest neighbours on TF-IDF cosine similarity, returning the neighbours as evidence.

With a full vocabulary, language and topic outweigh a text's few toxic words, and common words prevent the index from
pruning blocks. The vocabulary is therefore limited to terms associated with toxicity in the labelled examples.
The search is exact within that vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.frames import aggregate, with_columns
from quayside.llm.block_max import BlockMaxIndex
from quayside.llm.documents import VALID_TEXT, bounded_sample, sample_labels
from quayside.llm.sparse import SPARSE_TYPE, LogisticModel, SparseRows
from quayside.llm.tasks import Batches, map_batches, counts_to_offsets, rebatch_by_size
from quayside.session import ScratchFolder, materialize

_SCORE_SCHEMA = (
    "doc_id bigint, score double, vote double, terms array<string>, "
    "evidence array<struct<doc_id: bigint, toxic: int, similarity: double>>"
)

# Word prefixes are also counted as terms, so that unseen inflections still match examples.
_STEM_LENGTHS = (3, 5)
# Feature selection thresholds: G statistic (p of about 1e-4) and ratio of a term's rate in toxic to clean texts.
_MIN_G_STATISTIC = 15
_MIN_LIFT = 8
# Smoothing weight of a virtual clean neighbour, so that a few distant examples cannot dominate the vote.
_ABSTENTION = 0.5


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 10,
    max_examples: int = 30_000,
    max_terms: int = 4096,
) -> DataFrame:
    """Score the `text` of every row in `docs`, training on `labels` (`doc_id`, `toxic`).

    Returns `doc_id`, `score` (the probability of label 1), the raw `vote`, the `terms` found in the text, and
    `evidence` (the nearest examples, nearest first). The examples are a sample of at most `max_examples` labelled
    documents, deduplicated by text. `max_examples` and `max_terms` bound the size of the broadcast index. Document
    frequencies are computed over all of `docs`.

    A score depends only on the text, so duplicate rows and rows with a null id are scored like any other. Ties
    between examples are broken deterministically by text. A text with no vocabulary terms, such as an empty one,
    has no evidence and scores like other such examples. Null labels are ignored; without labels every score is 0.5.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{VALID_TEXT} AS text")
    with ScratchFolder(docs.sparkSession) as scratch:
        labelled = texts.join(
            F.broadcast(sample_labels(labels, "toxic", max_examples)), "doc_id"
        )
        deduplicated = scratch.table(
            aggregate(labelled, ["text"], doc_id="min(doc_id)", label="max(label)")
        )
        examples = with_columns(
            bounded_sample(deduplicated, max_examples, "text"), draw="xxhash64(text)"
        )
        examples = with_columns(examples, calibrates="pmod(draw, 4) = 0")
        vocabulary = sc.broadcast(
            _select_toxic_terms(examples.filter("NOT calibrates"), max_terms)
        )
        examples = _with_term_counts(examples, vocabulary).toArrow()
    term_counts = materialize(_with_term_counts(texts, vocabulary))
    example_index = ExampleIndex.of(
        examples, _compute_idf(term_counts, len(vocabulary.value)), neighbours
    )
    return map_batches(
        term_counts,
        _SCORE_SCHEMA,
        _score_batches,
        vocabulary,
        sc.broadcast(example_index),
        example_index.calibration(),
    )


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, SparseRows]:
    """Return the vocabulary (built from `texts` by default) and the term counts of each text.

    Terms are lower-cased runs of letters and digits, plus their stems, which are marked with a trailing hyphen.
    """
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    words = pc.dictionary_encode(tokens.flatten())
    row_indices = tokens.value_parent_indices().to_numpy()
    unique_words = pc.if_else(
        pc.equal(words.dictionary, ""), None, words.dictionary
    ).cast(pa.string())
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(unique_words, 0, n), "", "-"
        )
        for n in _STEM_LENGTHS
    )
    terms = pa.concat_arrays([unique_words, *stems])
    if vocabulary is None:
        vocabulary = terms.unique().drop_null()
    term_id_lookup = (
        pc.index_in(terms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
    )
    term_ids = term_id_lookup[:, words.indices.to_numpy()]
    in_vocab = term_ids >= 0
    return vocabulary, SparseRows.counting(
        np.broadcast_to(row_indices, term_ids.shape)[in_vocab],
        term_ids[in_vocab],
        len(texts),
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    return counts.at_unit_length(
        (1 + np.log(counts.amounts, dtype=float)) * idf[counts.features]
    )


@dataclass
class ExampleIndex:
    """Nearest-neighbour index over the labelled examples."""

    examples: pa.Table
    idf: np.ndarray
    index: BlockMaxIndex
    neighbours: int

    @classmethod
    def of(cls, examples: pa.Table, idf: np.ndarray, neighbours: int) -> ExampleIndex:
        # Cluster examples into blocks by their first term, which keeps the block maxima of other terms low.
        counts = SparseRows.from_arrow(examples["counts"])
        first_term = np.where(
            counts.sizes > 0,
            np.append(counts.features, 0)[counts.offsets[:-1]],
            len(idf),
        )
        order = np.lexsort((examples["draw"].to_numpy(), first_term))
        nonempty_counts = counts.take(order[: np.count_nonzero(counts.sizes)])
        return cls(
            examples.take(order),
            idf,
            BlockMaxIndex(tf_idf(nonempty_counts, idf), len(idf)),
            neighbours,
        )

    def vote(
        self, neighbour_indices: np.ndarray, similarities: np.ndarray
    ) -> np.ndarray:
        """Return the smoothed fraction of toxic neighbours, weighted by squared cosine similarity."""
        labels = np.append(self.examples["label"].to_numpy(), 0)[neighbour_indices]
        return (similarities**2 * labels).sum(1) / (
            (similarities**2).sum(1) + _ABSTENTION
        )

    def calibration(self) -> LogisticModel:
        """Fit a vote-to-probability model on leave-one-out votes of the examples held out from term selection."""
        held_out = np.flatnonzero(self.examples["calibrates"].to_numpy())
        vectors = tf_idf(
            SparseRows.from_arrow(self.examples["counts"]).take(held_out), self.idf
        )
        neighbour_indices, similarities = self.index.nearest(
            vectors, self.neighbours + 1
        )
        not_self = neighbour_indices != held_out[:, None]
        vote_mask = not_self & (not_self.cumsum(1) <= self.neighbours)
        labels = self.examples["label"].to_numpy()[held_out]
        return LogisticModel.calibration(
            labels, self.vote(neighbour_indices, similarities * vote_mask)
        )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Return the terms associated with label 1, most significant first."""
    n_toxic, n_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not n_toxic or not n_clean:
        return pa.array([], pa.string())
    partial_counts = map_batches(
        examples.select("text", "label"),
        "term string, toxic bigint, clean bigint",
        _count_terms_by_label,
    )
    counts = aggregate(partial_counts, ["term"], toxic="sum(toxic)", clean="sum(clean)")

    def entropy_expr(a: str | int, b: str | int) -> str:
        return " + ".join(
            f"if({n} = 0, 0, ({n}) * ln(({a} + {b}) / ({n})))" for n in (a, b)
        )

    conditional_entropy = f"{entropy_expr('toxic', 'clean')} + {entropy_expr(f'{n_toxic} - toxic', f'{n_clean} - clean')}"
    scored_terms = with_columns(
        counts, g=f"2 * ({entropy_expr(n_toxic, n_clean)} - ({conditional_entropy}))"
    )
    toxic_terms = scored_terms.filter(
        f"toxic / {n_toxic} >= {_MIN_LIFT} * clean / {n_clean} AND g >= {_MIN_G_STATISTIC}"
    )
    return pa.array(
        [row.term for row in toxic_terms.orderBy(F.desc("g"), "term").take(max_terms)],
        pa.string(),
    )


def _compute_idf(term_counts: DataFrame, vocab_size: int) -> np.ndarray:
    doc_counts = aggregate(
        term_counts.selectExpr("explode(counts.features) AS term"),
        ["term"],
        docs="count(*)",
    ).toArrow()
    doc_frequencies = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["docs"].to_numpy(), vocab_size
    )
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_frequencies))


def _with_term_counts(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Replace the `text` column with its sparse term `counts`."""
    return map_batches(
        texts,
        f"{texts.drop('text').schema.toDDL()}, counts {SPARSE_TYPE}",
        _vectorize_batches,
        vocabulary,
    )


def _vectorize_batches(batches: Batches, vocabulary: Broadcast) -> Batches:
    for batch in rebatch_by_size(batches):
        _, counts = count_terms(batch["text"], vocabulary.value)
        yield batch.drop_columns("text").append_column("counts", counts.to_arrow())


def _count_terms_by_label(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches):
        terms, counts = count_terms(batch["text"])
        is_toxic = batch["label"].to_numpy()[counts.rows] == 1
        doc_counts = [
            np.bincount(counts.features[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([terms, *doc_counts], ["term", "toxic", "clean"])


def _score_batches(
    batches: Batches,
    vocabulary: Broadcast,
    shared_voters: Broadcast,
    calibration: LogisticModel,
) -> Batches:
    example_index = shared_voters.value
    doc_ids, labels = (
        example_index.examples[name].to_numpy() for name in ("doc_id", "label")
    )
    for batch in batches:
        counts = SparseRows.from_arrow(batch["counts"])
        neighbour_indices, similarities = example_index.index.nearest(
            tf_idf(counts, example_index.idf), example_index.neighbours
        )
        votes = example_index.vote(neighbour_indices, similarities)
        is_match = neighbour_indices >= 0
        evidence = pa.StructArray.from_arrays(
            [
                doc_ids[neighbour_indices[is_match]],
                labels[neighbour_indices[is_match]],
                similarities[is_match],
            ],
            ["doc_id", "toxic", "similarity"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": calibration.probability(SparseRows.of_columns(votes)),
                "vote": votes,
                "terms": counts.nest(vocabulary.value.take(counts.features)),
                "evidence": pa.ListArray.from_arrays(
                    counts_to_offsets(is_match.sum(1)).astype(np.int32), evidence
                ),
            }
        )
