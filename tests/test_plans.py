"""Tests for physical plan structure, which determines how the jobs perform at scale."""

import re

import pytest

from quayside.model import RECORD_KEY
from quayside.operators import classify, drain
from quayside.operators.intake import filter_feed_lines, parse_lines
from quayside.operators.ledgers import error_ledger, with_line_audit
from quayside.operators.merge import upsert
from quayside.operators.skew import HotKeys, skew_join, with_key_aggregates
from quayside.plans.intake import load_lines
from quayside.plans.staging_tables import create_staging_tables
from quayside.queries import loads, planning, records
from quayside.queries.common import (
    RUN,
    create_local_database,
    read_objects,
    read_tables,
    create_staging_store,
)
from tests.support import get_physical_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8000


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast joins and AQE disabled, so plans are final before execution."""
    static_session = spark.newSession()
    static_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    static_session.conf.set("spark.sql.adaptive.enabled", "false")
    return static_session


def test_intake_scans_once_without_shuffle_and_parses_payloads_once_per_pass(
    spark, data_dir
):
    lines_df = filter_feed_lines(
        *read_tables(spark, data_dir, "landing_lines"), read_objects(spark, data_dir)
    )
    errors_df = error_ledger(with_line_audit(parse_lines(lines_df)), RUN)
    plan = get_physical_plan(errors_df)
    assert [
        plan.count(node) for node in ("FileScan", "Exchange", "parseJson", "Python")
    ] == [1, 0, 2, 0]
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        errors_df._jdf.queryExecution(), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT
    )


def test_classification_shuffles_once_with_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(records.classify_latest(spark, data_dir))
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)
    assert "PushedFilters: [In(status" in plan


@pytest.mark.parametrize("fifo", ["false", "true"])
def test_hot_key_payloads_are_parsed_once(session, odd_dir, fifo):
    tables = read_tables(session, odd_dir, "prestage_records", "stage_records")
    assert "ReusedExchange" in get_physical_plan(classify.classify(*tables, fifo=fifo))


def test_large_upsert_shuffles_each_side_once(session, data_dir):
    store = create_staging_store(session, data_dir)
    plan = get_physical_plan(upsert(store.read("stage"), store.read("prestage"), RUN))
    assert (plan.count("Exchange"), plan.count("Join")) == (2, 1)


def test_coverage_audit_scans_table_once_for_all_jobs(spark, data_dir):
    audit_df = loads.slice_coverage_audit(spark, data_dir)
    assert get_physical_plan(audit_df).count("FileScan") == 1 < audit_df.count()


def test_exact_bounds_avoid_global_sort(at_scale, data_dir):
    plan = get_physical_plan(planning.equal_count_bounds(at_scale, data_dir))
    assert "SinglePartition" not in plan and "rangepartitioning" not in plan


def test_resumed_slices_share_one_scan_with_predicate_pushdown(spark, data_dir):
    database = create_local_database(spark, data_dir)
    postings_df = database.table("", "source_postings")
    plan = get_physical_plan(
        database.read_slices(postings_df, ["posting_id < 5", "posting_id > 9"])
    )
    assert (
        plan.count("FileScan") == 1
        and "Or(LessThan(posting_id,5),GreaterThan(posting_id,9))" in plan
    )


def test_hot_key_rows_are_distributed_across_tasks(session):
    skewed_df = session.range(0, 9000, 1, 8).selectExpr(
        "id AS record_sequence_id",
        "'S' AS source",
        "'O' AS object_name",
        "'T' AS table_name",
        "CAST(if(id % 3 = 0, 0, id) AS STRING) AS table_key",
        "TIMESTAMP_NTZ '2024-03-01' AS source_ts",
        "'{}' AS payload_json",
        "'N' AS deleted",
        "'UnProcessed' AS status",
    )
    result_dfs = [
        classify.classify(skewed_df, skewed_df),
        classify.find_staged_records(skewed_df, skewed_df),
        skew_join(skewed_df, skewed_df.groupBy(*RECORD_KEY).count(), RECORD_KEY),
        with_key_aggregates(skewed_df, RECORD_KEY, size="count(*)"),
    ]
    for df in result_dfs:
        rows_per_task = (
            df.selectExpr("*", "spark_partition_id() AS task")
            .toArrow()["task"]
            .value_counts()
            .field("counts")
        )
        assert (
            sum(rows_per_task.to_pylist()) == 9000
            and max(rows_per_task.to_pylist()) < 1500
        )


def test_hot_key_detection_samples_only_large_inputs(spark, at_scale, odd_dir):
    (small_df,), (large_df,) = (
        read_tables(session, odd_dir, "prestage_records")
        for session in (spark, at_scale)
    )
    assert not HotKeys(small_df, RECORD_KEY)
    hot_keys_df = (
        HotKeys(large_df, RECORD_KEY)
        .hot(large_df)
        .select("source", "table_name", "table_key")
        .distinct()
    )
    assert [tuple(row) for row in hot_keys_df.collect()] == [("ERP", "T", "1")]


def test_shuffle_partitions_scale_with_backlog_size(spark):
    session = spark.newSession()
    # Inputs below the broadcast threshold are not sampled, so these rows are planned but never materialized.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000g")

    def count_shuffle_partitions(num_rows: int) -> int:
        column_names = (*RECORD_KEY, "object_name", "payload_json", "deleted", "status")
        exprs = (f"string(id) AS {name}" for name in column_names)
        df = session.range(num_rows).selectExpr(
            "id AS record_sequence_id", "timestamp_seconds(id) AS source_ts", *exprs
        )
        plan = get_physical_plan(
            drain.classify_backlog(df, df, work_table=lambda work_df: work_df)
        )
        (num_partitions,) = re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", plan
        )
        return int(num_partitions)

    assert count_shuffle_partitions(10**8) > 8 * count_shuffle_partitions(10**7)


def test_large_file_among_small_files_is_parsed_in_parallel(
    spark, store, odd_dir, tmp_path
):
    # The change records are synthetic.
    line_expr = """concat('CUSTOMER|C|ERP|T|', id, '|20240301000000|{A: "', sha2(string(id), 256), '"}|N|UnProcessed')"""
    lines_df = spark.range(20_000).selectExpr(
        "concat('landing/customer/Current/', least(id, 8), '.txt') AS file_path",
        "id AS line_number",
        f"{line_expr} AS full_string",
    )
    lines_df.coalesce(1).write.partitionBy("file_path").parquet(str(tmp_path / "lines"))
    create_staging_tables(store)
    stored_df = load_lines(
        store,
        spark.read.parquet(str(tmp_path / "lines")),
        read_objects(spark, odd_dir),
        RUN,
    ).records
    rows_per_task = [
        count
        for _, count in stored_df.selectExpr("_metadata.file_path AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 14_000
