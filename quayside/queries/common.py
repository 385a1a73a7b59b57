"""Shared run metadata and input helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.model import Run
from quayside.objects import ObjectConfig
from quayside.operators.catalog import SourceCatalog
from quayside.plans.bulk_load import BulkLoader
from quayside.plans.loads import create_job_control
from quayside.plans.second_layer import SecondLayer
from quayside.plans.staging_tables import STAGE, create_staging_tables
from quayside.session import create_work_folder
from quayside.sources.databases import ParquetDatabase
from quayside.sources.store import Store
from quayside.sources.tables import read_table, table_path

# A fixed run ID and timestamp keep the results deterministic.
RUN = Run("900001", datetime(2024, 4, 1))

# The source database backed by the tables in the input directory.
LOCAL = "LOCAL"
LOCAL_SCHEMA = "MAIN"
LOCAL_TABLES = ("source_postings", "orders", "lineitem", "customer", "events")

# Key columns, in output order.
KEY_COLUMNS = ("source", "table_name", "table_key")
STAGE_KEY_COLUMNS = ("source", "object_name", "table_name", "table_key")
STAGE_CONTENT_COLUMNS = (
    *STAGE_KEY_COLUMNS,
    "object_id",
    "source_ts",
    "payload_json",
    "deleted",
    "status",
    "txn_id",
)


def run_time() -> datetime:
    return RUN.time


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def read_objects(
    spark: SparkSession, data_dir: str, *, replacements: bool = False
) -> ObjectConfig:
    table_names = (
        ["object_params", "text_replacements"] if replacements else ["object_params"]
    )
    return ObjectConfig.read(*read_tables(spark, data_dir, *table_names))


def create_store(spark: SparkSession) -> Store:
    return Store(create_work_folder(spark))


def create_staging_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store initialized from the pre-stage and stage tables in `data_dir`."""
    store = create_store(spark)
    create_staging_tables(
        store,
        table_path(data_dir, "prestage_records"),
        table_path(data_dir, "stage_records"),
    )
    return store


def read_published_stage(store: Store) -> DataFrame:
    return store.read(STAGE).selectExpr(
        *STAGE_CONTENT_COLUMNS, "created_ts", "last_updated"
    )


def create_local_database(spark: SparkSession, data_dir: str) -> ParquetDatabase:
    return ParquetDatabase(spark, data_dir, LOCAL_TABLES)


def create_loader(
    spark: SparkSession,
    data_dir: str,
    *,
    registered_jobs: bool,
    tables: Iterable[str] = LOCAL_TABLES,
    second_layer: SecondLayer | None = None,
    catalog: SourceCatalog | None = None,
) -> BulkLoader:
    """Create a loader for the local `tables` on a new store. Job control starts empty unless `registered_jobs` is set."""
    store = create_store(spark)
    create_job_control(
        store, table_path(data_dir, "job_streams") if registered_jobs else None
    )
    databases = {LOCAL: ParquetDatabase(spark, data_dir, tables)}
    return BulkLoader(store, databases, RUN, second_layer=second_layer, catalog=catalog)
