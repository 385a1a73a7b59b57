from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from quayside.operators import slicing
from quayside.operators.catalog import ORACLE_RULE, TERADATA_RULE
from quayside.operators.ranking import Ranking
from quayside.queries import planning
from quayside.queries.planning_sql import (
    oracle_slice_count_sql,
    teradata_slice_count_sql,
)
from quayside.sources.tables import read_table
from tests.support import connect_duckdb, table_rows


def test_values_at_ranks_match_full_sort(at_scale, odd_dir):
    values = sorted(
        row["document_no"] for row in table_rows(odd_dir, "source_postings")
    )
    ranks = [1, 2, 170, 171, 400, 401, 900, len(values)]
    actual = Ranking(
        read_table(at_scale, odd_dir, "source_postings"), "document_no"
    ).values_at(ranks)
    assert actual == sorted({values[rank - 1] for rank in ranks})


@pytest.mark.parametrize(
    ("method", "column", "planned_on"),
    [
        (slicing.slice_by_equal_count, "document_no", "true"),
        (slicing.slice_by_equal_count, "amount", "amount = 0"),
        (slicing.slice_by_equal_count, "amount", "amount IS NULL"),
        (slicing.slice_by_rank, "account_id", "false"),
        (slicing.slice_by_sketch, "updated_at", "day(updated_at) = 12"),
        (slicing.slice_by_equal_width, "posting_date", "true"),
        (slicing.slice_by_equal_width, "account_id", "account_id < 100"),
    ],
)
def test_each_row_matches_only_its_assigned_slice_even_if_excluded_from_planning(
    spark, odd_dir, method, column, planned_on
):
    postings_df = read_table(spark, odd_dir, "source_postings")
    plan = method(postings_df.filter(planned_on), column, 7)
    rows = (
        postings_df.selectExpr(
            plan.slice_number, f"array({', '.join(plan.conditions)})"
        )
        .distinct()
        .collect()
    )
    assert all(
        [index for index, matched in enumerate(matches) if matched] == [slice_id]
        for slice_id, matches in rows
    )


def test_fewer_rows_than_buckets(spark):
    buckets_df = slicing.compute_equal_count_buckets(spark.range(2), "id", 5)
    assert sorted(map(tuple, buckets_df.collect())) == [(1, 1, 0, 0), (2, 1, 1, 1)]


@pytest.mark.parametrize(
    "operator",
    [
        slicing.compute_equal_count_buckets,
        slicing.compute_rank_buckets,
        slicing.compute_approx_slices,
    ],
)
def test_empty_input_returns_no_buckets(spark, operator):
    assert operator(spark.range(0), "id", 5).collect() == []


def test_slice_counts_around_every_threshold(odd_dir):
    counts = [
        bound * 1000 + offset
        for bound in (0, 1, 5, 10, 50, 100, 500, 1000, 2000, 3000, 5000)
        for offset in (-1, 0, 1)
    ]
    sql = f"SELECT n, {oracle_slice_count_sql('n')}, {teradata_slice_count_sql('n')} FROM unnest({counts}) t(n)"
    expected = connect_duckdb(odd_dir).execute(sql)
    assert [
        (n, ORACLE_RULE.slices(n), TERADATA_RULE.slices(n)) for n in counts
    ] == expected.fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_estimates_are_within_error_bounds(spark, data_dir, scale):
    scale_dir = data_dir.removesuffix("sf0.001") + scale
    postings = table_rows(scale_dir, "source_postings")

    timestamps = sorted(row["updated_at"] for row in postings if row["updated_at"])
    slices = sorted(planning.approx_slice_bounds(spark, scale_dir).collect())
    bounds = [s.upper_bound for s in slices]
    sizes = Counter(bisect_left(bounds, ts) for ts in timestamps)
    assert [(s.slice_id, s.row_count, s.total_rows) for s in slices] == [
        (k, sizes[k], len(timestamps)) for k in range(20)
    ]
    assert (
        bounds == sorted(bounds)
        and bounds[-1] == timestamps[-1]
        and set(bounds) <= set(timestamps)
    )
    for slice_number, bound in enumerate(bounds, 1):
        target_rank = slice_number * len(timestamps) / 20
        tolerance = 0.005 * len(timestamps) + 1
        assert (
            bisect_left(timestamps, bound) <= target_rank + tolerance
            and bisect_right(timestamps, bound) >= target_rank - tolerance
        )

    profiles = planning.approx_column_distincts(spark, scale_dir).collect()
    assert [profile.column_name for profile in profiles] == list(postings[0])
    for profile in profiles:
        values = [
            row[profile.column_name]
            for row in postings
            if row[profile.column_name] is not None
        ]
        assert (profile.row_count, profile.null_count) == (
            len(postings),
            len(postings) - len(values),
        )
        assert abs(profile.num_distinct - len(set(values))) <= max(
            0.05 * len(set(values)), 2
        )
        assert profile.num_distinct <= len(values)
