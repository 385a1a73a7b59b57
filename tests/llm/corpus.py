"""Test documents and helpers. All document text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Extra input columns whose names collide with columns the operators create.
CONFLICTING_COLUMNS = (
    "score scores label key tags fingerprint component_id node doc spans kept bytes size draw source_key copies "
    "threshold slot shard start length ids group paragraph words family chosen times"
).split()

_SYLLABLES = "ka lo mi ne ru sa te vö wi zé".split()
WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", "n", "sh")
]


def generate_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    lines = (
        " ".join(rng.choices(WORDS, k=min(15, num_words - offset)))
        for offset in range(0, num_words, 15)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_doc(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


LONG_DOC_ID = 9005
EDGE_CASE_ROWS = [
    make_doc(9001, None, None, None),
    make_doc(9002, ""),
    make_doc(9003, " \t\r\n\x0b\x0c"),
    make_doc(9004, "É\x00😀  Σ İ"),
    make_doc(LONG_DOC_ID, generate_text(LONG_DOC_ID, 200_000)),
    make_doc(9006, generate_text(9006)),
    make_doc(9006, generate_text(9006)),
    make_doc(9007, generate_text(9007, 40)),
    make_doc(9007, generate_text(9008, 10)),
    make_doc(None, generate_text(9009)),
    make_doc(-(2**63), generate_text(9010), None),
    make_doc(2**63 - 1, generate_text(9011)),
]


def make_docs_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a documents DataFrame with at most three partitions and all of `CONFLICTING_COLUMNS`."""
    docs = spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA)).coalesce(3)
    return docs.selectExpr(
        "*",
        "CAST(length(text) AS BIGINT) AS n_chars",
        *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )


def texts_by_id(rows: Iterable[dict]) -> dict[int, str]:
    """Map each non-null `doc_id`, in ascending order, to its longest text by byte length."""
    sorted_docs = sorted(
        (row["doc_id"], len((row["text"] or "").encode()), row["text"] or "")
        for row in rows
        if has_id(row)
    )
    return {doc_id: text for doc_id, _, text in sorted_docs}


def has_id(row: dict) -> bool:
    return row["doc_id"] is not None


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
