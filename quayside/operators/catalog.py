"""Plan loads from source catalog metadata and statistics, without scanning the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from quayside.frames import aggregate, with_columns
from quayside.functions.sql import is_blank, literal, matches, is_in, case_when
from quayside.operators.job_control import IS_EXTRACT, SOURCE_TABLE, get_start_decisions
from quayside.operators.skew import HotKeys, skew_join

TABLE_KEY = ("db_name", "schema_name", "table_name")

MAX_STATISTICS_AGE_DAYS = 7

# Minimum row counts for a table to be sliced and to be treated as large.
SPLIT_THRESHOLD = 1_000
LARGE_THRESHOLD = 1_000_000

# Supported split column types for each source database, using its native type names.
ORACLE_SPLIT_TYPES = ("DATE", "NUMBER", "VARCHAR2")
TERADATA_SPLIT_TYPES = ("DA", "I", "I1", "I2", "I8", "TS", "TZ", "D", "CV")

_SECONDS_PER_DAY = 24 * 60 * 60
_IS_ORACLE = "db_type = 'ORACLE'"
_IS_TERADATA = "db_type = 'TERADATA'"
_BASE_TABLE_KEY = ("source_db_name", "base_schema", "source_table_name")


@dataclass(frozen=True)
class SliceRule:
    """Maps a row count to a slice count. The last `(min_rows, slices)` step whose threshold is met applies."""

    steps: tuple[tuple[int, int], ...]

    @classmethod
    def oracle(
        cls,
        split_threshold: int = SPLIT_THRESHOLD,
        large_threshold: int = LARGE_THRESHOLD,
    ) -> SliceRule:
        """Build the Oracle rule. Exactly 5 or 10 times `split_threshold` is in no tier and falls back to 10 slices."""
        small_steps = (
            (split_threshold, 2),
            (5 * split_threshold, 10),
            (5 * split_threshold + 1, 3),
        )
        medium_steps = (
            (10 * split_threshold, 10),
            (10 * split_threshold + 1, 5),
            (50 * split_threshold, 10),
        )
        return cls(
            (
                *small_steps,
                *medium_steps,
                (large_threshold, 20),
                (2 * large_threshold, 30),
                (3 * large_threshold, 50),
                (5 * large_threshold, 100),
            )
        )

    @classmethod
    def teradata(cls, split_threshold: int = SPLIT_THRESHOLD) -> SliceRule:
        """Build the Teradata rule. Exactly 100 or 500 times `split_threshold` is in no tier and is not sliced."""
        return cls(
            (
                (split_threshold, 2),
                (100 * split_threshold, 1),
                (100 * split_threshold + 1, 3),
                (500 * split_threshold, 1),
                (500 * split_threshold + 1, 5),
            )
        )

    def slices(self, row_count: int) -> int:
        return next(
            (
                slices
                for min_rows, slices in reversed(self.steps)
                if row_count >= min_rows
            ),
            1,
        )

    def expression(self, row_count_expr: str) -> str:
        branches = " ".join(
            f"WHEN {row_count_expr} >= {min_rows} THEN {slices}"
            for min_rows, slices in reversed(self.steps)
        )
        return f"CASE {branches} WHEN {row_count_expr} IS NOT NULL THEN 1 END"


ORACLE_RULE = SliceRule.oracle()
TERADATA_RULE = SliceRule.teradata()


def get_latest_statistics(stats: DataFrame, now: datetime) -> DataFrame:
    """Return the latest statistics for each table, with their age in whole days and the table size."""
    segment_sizes = "array_compact(segment_bytes)"
    total_bytes = f"aggregate({segment_sizes}, CAST(0 AS DECIMAL(38, 0)), (total, bytes) -> total + bytes)"
    stats_with_size = with_columns(
        stats,
        size_kb=f"CASE WHEN size({segment_sizes}) > 0 THEN CAST({total_bytes} AS DOUBLE) / 1024 END",
    )
    latest = aggregate(
        stats_with_size,
        TABLE_KEY,
        latest="max(struct(collected_at, row_count, size_kb))",
    )
    age_expr = f"CAST(floor(CAST({literal(now)} - latest.collected_at AS DECIMAL(24, 6)) / {_SECONDS_PER_DAY}) AS INT)"
    return latest.selectExpr(
        *TABLE_KEY,
        "latest.collected_at",
        "latest.row_count",
        f"{age_expr} AS age_days",
        "latest.size_kb",
    )


def compute_slice_counts(
    stats: DataFrame,
    oracle_rule: SliceRule = ORACLE_RULE,
    teradata_rule: SliceRule = TERADATA_RULE,
) -> DataFrame:
    """Return each table's latest row count and its slice counts under the Oracle and Teradata rules."""
    row_counts = aggregate(
        stats, TABLE_KEY, row_count="max(struct(collected_at, row_count)).row_count"
    )
    return with_columns(
        row_counts,
        oracle_slices=oracle_rule.expression("row_count"),
        teradata_slices=teradata_rule.expression("row_count"),
    )


def get_usable_row_counts(
    stats: DataFrame, now: datetime, max_age_days: int = MAX_STATISTICS_AGE_DAYS
) -> DataFrame:
    """Return `estimated_rows` for tables whose latest statistics have a row count and are not known to be stale."""
    is_usable = f"row_count IS NOT NULL AND coalesce(age_days, 0) <= {max_age_days}"
    return (
        get_latest_statistics(stats, now)
        .filter(is_usable)
        .selectExpr(*TABLE_KEY, "row_count AS estimated_rows")
    )


def estimate_rows(columns: DataFrame, stats: DataFrame, now: datetime) -> DataFrame:
    """Estimate each catalog table's row count from statistics. If none are usable, `method` is 'count_needed'."""
    estimates = (
        columns.selectExpr(*TABLE_KEY)
        .distinct()
        .join(get_usable_row_counts(stats, now), list(TABLE_KEY), "left")
    )
    return estimates.selectExpr(
        *TABLE_KEY,
        "nvl2(estimated_rows, 'statistics', 'count_needed') AS method",
        "estimated_rows",
    )


def with_exact_counts(
    estimates: DataFrame, db_name: str, row_counts: Mapping[str, int]
) -> DataFrame:
    """Fill in the estimates missing from `estimate_rows` with exact row counts from one database."""
    use_exact_count = f"method = 'count_needed' AND db_name = {literal(db_name)} AND {is_in('table_name', row_counts)}"
    count_expr = case_when(
        "table_name",
        {name: f"{row_count}L" for name, row_count in row_counts.items()},
        "NULL",
    )
    return with_columns(
        estimates,
        method=f"if({use_exact_count}, 'count', method)",
        estimated_rows=f"if({use_exact_count}, {count_expr}, estimated_rows)",
    )


def with_base_schema(sources: DataFrame, view_schemas: DataFrame) -> DataFrame:
    """Resolve each `source_schema` to its `base_schema`. View schemas have VWDB in their name."""
    views = view_schemas.filter(matches("view_schema_name", "(?i)VWDB"))
    base_schemas = aggregate(
        views, ["view_schema_name AS source_schema"], base_schema="min(db_schema_name)"
    )
    return with_columns(
        skew_join(sources, base_schemas, ["source_schema"]),
        base_schema="coalesce(base_schema, source_schema)",
    )


def check_presence(
    job_control: DataFrame, view_schemas: DataFrame, columns: DataFrame
) -> DataFrame:
    """Count the typed catalog columns of each source table in job control, marking it present if it has any."""
    sources = job_control.filter(IS_EXTRACT).selectExpr(*SOURCE_TABLE).distinct()
    column_counts = aggregate(columns, TABLE_KEY, typed_columns="count(data_type)")
    joined = with_base_schema(sources, view_schemas).join(
        _rename_to_base_table_key(column_counts), list(_BASE_TABLE_KEY), "left"
    )
    return _with_presence(joined).selectExpr(
        *SOURCE_TABLE, "base_schema", "typed_columns", "is_present"
    )


def _rename_to_base_table_key(table_metadata: DataFrame) -> DataFrame:
    return table_metadata.withColumnsRenamed(dict(zip(TABLE_KEY, _BASE_TABLE_KEY)))


def _with_presence(sources: DataFrame) -> DataFrame:
    return with_columns(
        sources,
        typed_columns="coalesce(typed_columns, 0)",
        is_present="coalesce(typed_columns, 0) > 0",
    )


def choose_oracle_split_column(columns: DataFrame) -> DataFrame:
    """Choose each Oracle table's split column: highest cardinality in its narrowest unique index, else overall."""
    return _rank_split_candidates(columns.filter(_IS_ORACLE)).selectExpr(
        *TABLE_KEY,
        "coalesce(indexed, overall).column_name AS split_column",
        "coalesce(indexed, overall).data_type AS data_type",
        "nvl2(indexed, 'unique_index', nvl2(overall, 'most_distinct', 'none')) AS basis",
    )


def choose_teradata_split_column(columns: DataFrame) -> DataFrame:
    """Choose each Teradata table's split column: the first in its primary index, with text columns ranked last."""
    tables = aggregate(
        columns.filter(_IS_TERADATA),
        TABLE_KEY,
        choice=f"min({_primary_index_priority()})",
    )
    return tables.selectExpr(
        *TABLE_KEY, "choice.column_name AS split_column", "choice.data_type"
    )


def describe_tables(columns: DataFrame) -> DataFrame:
    """Return each table's `typed_columns`, `is_teradata` and the `split_column` chosen for its database type."""
    split_column_expr = "if(whole.is_teradata, whole.primary.column_name, coalesce(indexed, overall).column_name) AS split_column"
    table_aggregate = f"""struct(count(data_type) AS typed_columns, max({_IS_TERADATA}) AS is_teradata,
        min({_primary_index_priority()}) AS primary)"""
    return _rank_split_candidates(columns, table_aggregate).selectExpr(
        *TABLE_KEY, "whole.typed_columns", "whole.is_teradata", split_column_expr
    )


def _primary_index_priority() -> str:
    """Build the sort key for Teradata split column candidates. Lowest ranks first; null means ineligible."""
    positions = (
        "filter(indexes, entry -> entry.index_type IN ('P', 'Q')).index_position"
    )
    has_split_type = is_in("trim(data_type)", TERADATA_SPLIT_TYPES)
    sort_key = f"trim(data_type) = 'CV', array_min({positions}) IS NULL, array_min({positions}), column_position, column_name"
    is_eligible = f"{_IS_TERADATA} AND nullable = 'N' AND {has_split_type} AND size({positions}) > 0"
    return f"if({is_eligible}, struct({sort_key}, trim(data_type) AS data_type), NULL)"


def _rank_split_candidates(
    columns: DataFrame, table_aggregate: str = "count(*)"
) -> DataFrame:
    """Find each table's best `indexed` and best `overall` Oracle split column in a single scan, without a join.

    Every column is also grouped under a null index name. `table_aggregate` is computed over that group, as `whole`.
    """
    has_split_type = f"{_IS_ORACLE} AND {is_in('data_type', ORACLE_SPLIT_TYPES)}"
    unique_indexes = "filter(indexes, entry -> entry.uniqueness = 'UNIQUE' AND entry.index_name IS NOT NULL).index_name"
    index_names = f"concat(coalesce(if({has_split_type}, array_distinct({unique_indexes}), NULL), array()), array(NULL))"
    sort_key = "struct(num_distinct IS NULL, ~num_distinct, column_position, column_name, data_type)"
    indexes = aggregate(
        columns.selectExpr("*", f"explode({index_names}) AS index_name"),
        [*TABLE_KEY, "index_name"],
        width="count(*)",
        choice=f"min(if({has_split_type} AND nullable = 'N', {sort_key}, NULL))",
        whole=table_aggregate,
    )
    return aggregate(
        indexes,
        TABLE_KEY,
        indexed="min(if(index_name IS NULL, NULL, struct(width, index_name, choice))).choice",
        overall="min(choice)",
        whole="min(if(index_name IS NULL, whole, NULL))",
    )


@dataclass(frozen=True)
class SourceCatalog:
    """Table metadata from the source databases. Statistics older than `max_age_days` as of `now` are ignored."""

    view_schemas: DataFrame
    columns: DataFrame
    stats: DataFrame
    now: datetime
    max_age_days: int = MAX_STATISTICS_AGE_DAYS

    def describe(
        self, sources: DataFrame, origin: DataFrame | None = None
    ) -> DataFrame:
        """Add `is_present`, `estimated_rows` and the `describe_tables` columns for each row's source table.

        If given, `origin` is a cheaper upstream input of `sources` and is used for hot key detection instead.
        """
        row_counts = get_usable_row_counts(self.stats, self.now, self.max_age_days)
        table_metadata = describe_tables(self.columns).join(
            row_counts, list(TABLE_KEY), "left"
        )
        hot_keys = HotKeys(
            sources if origin is None else origin,
            ["source_db_name", "source_table_name"],
        )
        resolved_sources = with_base_schema(sources, self.view_schemas)
        return _with_presence(
            skew_join(
                resolved_sources,
                _rename_to_base_table_key(table_metadata),
                _BASE_TABLE_KEY,
                "left",
                hot_keys,
            )
        )


def plan_pending_loads(
    job_control: DataFrame,
    view_schemas: DataFrame,
    columns: DataFrame,
    stats: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return the row estimate, slice count and split column of each runnable job, or the `outcome` that blocks it."""
    jobs = get_start_decisions(
        job_control, [*SOURCE_TABLE, "where_clause", "extract_type"]
    ).filter("decision = 'start'")
    slice_exprs = [
        rule.expression("estimated_rows") for rule in (TERADATA_RULE, ORACLE_RULE)
    ]
    jobs_with_metadata = SourceCatalog(view_schemas, columns, stats, now).describe(
        jobs, origin=job_control
    )
    jobs_with_slices = with_columns(
        jobs_with_metadata, slices=f"if(is_teradata, {', '.join(slice_exprs)})"
    )
    is_full_load = (
        f"{is_blank('where_clause')} AND coalesce(extract_type, '') IN ('', 'ALL_DATA')"
    )
    outcome_expr = f"""CASE
        WHEN NOT is_present THEN 'no_metadata'
        WHEN NOT ({is_full_load}) OR estimated_rows IS NULL THEN 'count_needed'
        WHEN slices > 1 AND split_column IS NULL THEN 'no_split_column'
        ELSE 'ready'
    END"""
    has_estimate = "outcome IN ('ready', 'no_split_column')"
    return with_columns(jobs_with_slices, outcome=outcome_expr).selectExpr(
        "job_stream_id",
        "outcome",
        f"if({has_estimate}, estimated_rows, NULL) AS estimated_rows",
        f"if({has_estimate}, slices, NULL) AS slices",
        f"if({has_estimate} AND slices > 1, split_column, NULL) AS split_column",
    )
