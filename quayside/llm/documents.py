"""Deduplication and sampling helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.frames import aggregate

# Text that Python can safely decode: never null, with invalid UTF-8 sequences replaced.
VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"


def deduplicate_by_id(
    rows: DataFrame,
    key: str = "doc_id",
    order_by: str = "octet_length(text), xxhash64(text)",
) -> DataFrame:
    """Return one row per id, for operators that reference rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest `order_by` value is kept: by default
    the one with the longest text. The uniqueness check reads only the key column.
    """
    rows = rows.filter(f"{key} IS NOT NULL")
    if aggregate(rows, [key], times="count(*)").filter("times > 1").isEmpty():
        return rows
    best_row_expr = (
        f"max_by(struct(*), struct({order_by}, xxhash64(to_json(struct(*)))))"
    )
    return aggregate(rows, [key], chosen=best_row_expr).select("chosen.*")


def bounded_sample(rows: DataFrame, most: int, key: str) -> DataFrame:
    """Sample up to `most` rows deterministically by hashing the `key` expressions."""
    row_count = rows.count()
    if row_count <= most:
        return rows
    # Prefilter so that the final top-n only processes about twice the sample size.
    candidates = rows.filter(f"pmod(xxhash64({key}), {row_count}) < {2 * most + 32}")
    return candidates.orderBy(F.expr(f"xxhash64({key})")).limit(most)


def sample_labels(labels: DataFrame, column: str, most: int) -> DataFrame:
    """Sample `doc_id` and `label` (0 or 1) for up to `most` documents. Other values are ignored; conflicts resolve to 1."""
    valid_labels = labels.selectExpr("doc_id", f"CAST({column} AS INT) AS label")
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return bounded_sample(
        aggregate(valid_labels, ["doc_id"], label="max(label)"), most, "doc_id"
    )
