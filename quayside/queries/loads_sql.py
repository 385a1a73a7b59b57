"""DuckDB SQL equivalents of the bulk load targets, for loads whose filters are not read from the data."""

from quayside.queries.planning_sql import (
    oracle_slice_count_sql,
    with_slice_id_sql,
    teradata_slice_count_sql,
)

_POSTINGS_WITH_COUNT = "(SELECT *, count(*) OVER () AS n FROM source_postings)"

BULK_LOAD_FULL = f"""
SELECT * EXCLUDE (n), (ntile({oracle_slice_count_sql("n")}) OVER (ORDER BY posting_id) - 1)::INT AS slice_id FROM {_POSTINGS_WITH_COUNT}"""

BULK_LOAD_RANK_SLICED = f"""
SELECT * EXCLUDE (n, bucket), (dense_rank() OVER (ORDER BY bucket) - 1)::INT AS slice_id
FROM (SELECT *, (rank() OVER (ORDER BY posting_date) - 1) * ({teradata_slice_count_sql("n")}) // n AS bucket FROM {_POSTINGS_WITH_COUNT})"""

_FILTERED_POSTINGS = "(FROM source_postings WHERE (amount IS NULL OR amount <> 0) AND updated_at > TIMESTAMP '2024-03-10')"

BULK_LOAD_WITH_OVERRIDES = f"FROM {with_slice_id_sql(_FILTERED_POSTINGS, 'amount', 12)}"
