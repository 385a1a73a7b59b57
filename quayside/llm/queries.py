"""Entry points that run each operator with its production settings, given a Spark session and an input directory.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import with_columns
from quayside.llm.licenses import train_license_model
from quayside.llm.mixing import SourceMixer
from quayside.llm.neighbours import VectorIndex
from quayside.llm.packing import pack_documents
from quayside.llm.quality import train_quality_model
from quayside.llm.repeats import remove_repeats
from quayside.llm.sharding import write_shards
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.toxicity import score_toxicity
from quayside.session import create_work_folder
from quayside.sources.tables import read_table

IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = {f"shard-{index:03}": 1.0 for index in range(32)}
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence. A third of the labels are `held_out` for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    predicted = f"CAST(score >= {TOXICITY_THRESHOLD}D AS INT) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", predicted, "terms", "evidence"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality scores, with a `keep` flag for meeting the threshold."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    return with_columns(scored, keep=f"score >= {QUALITY_THRESHOLD}D")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return with_columns(groups, fingerprint="lpad(lower(hex(fingerprint)), 16, '0')")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence, and return per-document statistics."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 32 shards in a work folder and return each written document's shard, slot and size."""
    location = create_work_folder(spark).child("shards").location
    written = write_shards(read_table(spark, data_dir, "documents"), SHARDS, location)
    return written.selectExpr(
        "doc_id",
        "shard",
        "slot",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each id that is a multiple of 20, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex(embeddings).search(embeddings.filter("vec_id % 20 = 0"), k=20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence and the paragraphs that contain a licence statement."""
    docs = read_table(spark, data_dir, "documents")
    return train_license_model(docs).scan(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix, including repeats."""
    mixer = SourceMixer(read_table(spark, data_dir, "documents"))
    return mixer.takes(build_production_plan(mixer)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def build_production_plan(mixer: SourceMixer) -> DataFrame:
    """Plan a mix of 1.5x the corpus word count, with source weights cycling 3, 1, 2 and at most 2 epochs per source."""
    return mixer.plan(mixer.cycling_weights(SOURCE_WEIGHTS), [MIX_BUDGET], MAX_REPEATS)[
        MIX_BUDGET
    ]


def tokenizer_file(directory: str | None = None) -> str:
    """Return the production tokenizer's path in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
