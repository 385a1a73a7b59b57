"""Command-line interface: `python -m quayside.llm <job> --inputs FOLDER --output FOLDER`.

Each job reads tables from the input folder and writes a new table to the output folder, never overwriting one. Jobs
that filter or transform documents write a `documents` table, so they can be chained.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import with_columns, create_local_df
from quayside.llm.fingerprints import fingerprint_documents
from quayside.llm.licenses import train_license_model
from quayside.llm.mixing import SourceMixer
from quayside.llm.neighbours import VectorIndex
from quayside.llm.packing import assemble_sequences, pack_documents
from quayside.llm.quality import train_quality_model
from quayside.llm.queries import QUALITY_THRESHOLD, MAX_REPEATS, SHARDS
from quayside.llm.repeats import strip_repeats
from quayside.llm.sharding import build_shard_manifest, write_shards
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.toxicity import score_toxicity
from quayside.session import build_session
from quayside.sources.tables import read_table, table_path

Reader = Callable[[str], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    read = partial(read_table, spark or build_session(options.master), options.inputs)
    options.job(read, options).write.parquet(table_path(options.output, options.table))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m quayside.llm", description="Turn documents into training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, job: Callable[[Reader, Namespace], DataFrame], table: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=f"{job.__doc__} Writes {table}.parquet."
        )
        subparser.add_argument(
            "--inputs", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the result"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        subparser.set_defaults(job=job, table=table)
        return subparser

    add_job("toxicity", _toxicity, "toxicity")
    add_job("licenses", _licenses, "licenses")
    add_job("fingerprints", _fingerprints, "fingerprints")

    quality_parser = add_job("quality", _quality, "documents")
    quality_parser.add_argument(
        "--least-score",
        type=float,
        default=QUALITY_THRESHOLD,
        help="the probability of good quality to keep",
    )

    dedup_parser = add_job("near-duplicates", _near_duplicates, "documents")
    dedup_parser.add_argument(
        "--max-distance",
        type=int,
        default=3,
        help="the most bits in which linked fingerprints differ",
    )

    repeats_parser = add_job("repeats", _repeats, "documents")
    repeats_parser.add_argument(
        "--window",
        type=int,
        default=100,
        help="the bytes of the shortest passage to cut",
    )

    mix_parser = add_job("mix", _mix, "documents")
    mix_parser.add_argument(
        "--weight",
        type=_parse_source_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mix_parser.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="the words to take, as a share of all words",
    )
    mix_parser.add_argument(
        "--max-repeats",
        type=int,
        default=MAX_REPEATS,
        help="how often a document may be taken",
    )

    pack_parser = add_job("pack", _pack, "sequences")
    pack_parser.add_argument(
        "--tokenizer", required=True, help="the JSON file of a tokenizer"
    )
    pack_parser.add_argument(
        "--length", type=int, default=1024, help="the tokens of a sequence"
    )
    pack_parser.add_argument(
        "--end-id", type=int, default=0, help="the id that ends each document"
    )

    shard_parser = add_job("shard", _shard, "manifest")
    shard_parser.add_argument(
        "--shards", nargs="+", default=list(SHARDS), metavar="NAME"
    )

    neighbours_parser = add_job("neighbours", _neighbours, "neighbours")
    neighbours_parser.add_argument(
        "--queries",
        default="true",
        help="an SQL condition on the embeddings to search for",
    )
    neighbours_parser.add_argument(
        "--nearest", type=int, default=20, help="the neighbours to find for each"
    )
    return parser


def _parse_source_weight(argument: str) -> dict:
    source, weight = argument.rsplit("=", 1)
    return {"source": source, "weight": float(weight)}


def _toxicity(read: Reader, options: Namespace) -> DataFrame:
    """Score every document for toxicity, with the labelled examples that are nearest to it."""
    return score_toxicity(read("documents"), read("labels"))


def _licenses(read: Reader, options: Namespace) -> DataFrame:
    """Name every document's licence, and the paragraphs that state one."""
    docs = read("documents")
    return train_license_model(docs).scan(docs)


def _fingerprints(read: Reader, options: Namespace) -> DataFrame:
    """Fingerprint every document by its paragraphs, whatever their order."""
    return fingerprint_documents(read("documents"))


def _quality(read: Reader, options: Namespace) -> DataFrame:
    """Learn quality from the labels, and keep the good documents."""
    docs = read("documents")
    return train_quality_model(docs, read("labels")).keep(docs, options.least_score)


def _near_duplicates(read: Reader, options: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(read("documents"), max_distance=options.max_distance)


def _repeats(read: Reader, options: Namespace) -> DataFrame:
    """Keep repeated passages only where they first occur."""
    return with_columns(
        strip_repeats(read("documents"), window=options.window),
        n_chars="CAST(length(text) AS BIGINT)",
    )


def _mix(read: Reader, options: Namespace) -> DataFrame:
    """Take documents so that their sources have the given weights. Other sources give nothing."""
    docs = read("documents")
    mixer = SourceMixer(docs)
    weights = create_local_df(
        docs.sparkSession, options.weight, "source string, weight double"
    )
    return mixer.mix(
        mixer.plan(weights, [options.budget], options.max_repeats)[options.budget]
    )


def _pack(read: Reader, options: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into padded sequences."""
    chunks = pack_documents(
        read("documents"),
        options.tokenizer,
        sequence_length=options.length,
        end_id=options.end_id,
    )
    return assemble_sequences(chunks, sequence_length=options.length)


def _shard(read: Reader, options: Namespace) -> DataFrame:
    """Write the documents to shards.parquet, one folder per shard, and list what each holds."""
    location = table_path(options.output, "shards")
    return build_shard_manifest(
        write_shards(read("documents"), dict.fromkeys(options.shards, 1.0), location)
    )


def _neighbours(read: Reader, options: Namespace) -> DataFrame:
    """Find the nearest other embeddings by inner product."""
    embeddings = read("embeddings")
    return VectorIndex(embeddings).search(
        embeddings.filter(options.queries), options.nearest
    )
