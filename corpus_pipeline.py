"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output, and all but the last return documents. Extra columns pass through
regardless of their names, null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import with_columns
from quayside.llm.mixing import SourceMixer
from quayside.llm.packing import pack_documents
from quayside.llm.quality import train_quality_model
from quayside.llm.queries import (
    QUALITY_THRESHOLD,
    build_production_plan,
    tokenizer_file,
)
from quayside.llm.repeats import strip_repeats
from quayside.llm.simhash import drop_near_duplicates
from quayside.session import ScratchFolder, build_session, materialize
from quayside.sources.folder import Folder
from quayside.sources.store import Store
from quayside.sources.tables import read_table

_INPUTS_NOTE = "corpus_inputs"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including blank ones. Rows are scored independently."""
    return train_quality_model(docs, read_table(spark, sf_dir, "labels")).keep(
        docs, QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id. Rows with a null id are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first occurrence, and recompute `n_chars`.

    Documents that lose all their text and rows with a null id are dropped. For duplicate ids, the longest text is kept.
    """
    return with_columns(
        strip_repeats(docs, window=100), n_chars="CAST(length(text) AS BIGINT)"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Null counts as a source, and upsampling produces duplicate rows."""
    mixer = SourceMixer(docs)
    return mixer.mix(build_production_plan(mixer))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return chunks with their positions in 1,024-token sequences."""
    return with_columns(
        pack_documents(docs, tokenizer_file(), sequence_length=1024),
        ids_crc32="crc32(ids)",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table `documents`. Each result is written below `spark.checkpoint.dir` and read again."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchFolder(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def publish(store: Store, sf_dir: str) -> DataFrame:
    """Like `run`, but commit each stage's result to `store` as a persistent table named after the stage.

    An interrupted run resumes after the last committed stage. A store is tied to a single input folder.
    """
    if store.notes.get(_INPUTS_NOTE, sf_dir) != sf_dir:
        raise ValueError(
            f"{store.folder.location} holds the stages of {store.notes[_INPUTS_NOTE]}"
        )
    docs = read_table(store.spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store.tables:
            with store.transaction() as txn:
                txn.replace(name, stage(store.spark, docs, sf_dir))
                txn.notes[_INPUTS_NOTE] = sf_dir
        docs = store.read(name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and pack documents. Start it again after a stop."
    )
    parser.add_argument(
        "--inputs", required=True, help="the folder of the tables documents and labels"
    )
    parser.add_argument(
        "--store", required=True, help="the folder in which each stage's result is kept"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    options = parser.parse_args()
    publish(Store(Folder(build_session(options.master), options.store)), options.inputs)


if __name__ == "__main__":
    main()
