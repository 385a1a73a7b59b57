"""Source databases for bulk loads."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql import all_of, quote_identifier
from quayside.session import run_concurrently
from quayside.sources.tables import table_path

SLICE_POSITION = "_slice_position"

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


class Database(ABC):
    # True if each scan uses a single connection, in which case only filters and simple aggregates are cheap.
    is_remote = False

    @abstractmethod
    def table_names(self, schema: str) -> Sequence[str]:
        """List the tables in a schema."""

    @abstractmethod
    def table(self, schema: str, name: str) -> DataFrame:
        """Read a full table. Raises if it cannot be read."""

    @abstractmethod
    def read_slices(self, df: DataFrame, predicates: Sequence[str]) -> DataFrame:
        """Return each row of `df` once per matching predicate, with that predicate's index as `SLICE_POSITION`."""


class ParquetDatabase(Database):
    """Parquet tables in a single directory. Table schemas are inferred and database schema names are ignored."""

    def __init__(self, spark: SparkSession, data_dir: str, names: Iterable[str]):
        self.names = tuple(names)
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def table_names(self, schema: str) -> Sequence[str]:
        return self.names

    def table(self, schema: str, name: str) -> DataFrame:
        if name not in self.names:
            raise LookupError(f"there is no table {name}")
        if name not in self._opened:
            self._opened[name] = self._spark.read.parquet(
                table_path(self._data_dir, name)
            )
        return self._opened[name]

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, defaulting to all tables."""
        selected_names = list(self.names if names is None else names)
        return dict(
            zip(
                selected_names,
                run_concurrently(
                    self._spark,
                    [partial(self.table, "", name) for name in selected_names],
                ),
            )
        )

    def read_slices(self, df: DataFrame, predicates: Sequence[str]) -> DataFrame:
        """Read all slices in a single scan, pushing down the combined predicate to skip completed ranges."""
        filter_exprs = [all_of(predicate) for predicate in predicates]
        index_exprs = ", ".join(
            f"if({filter_expr}, {index}, NULL)"
            for index, filter_expr in enumerate(filter_exprs)
        )
        filtered_df = df.filter(" OR ".join(filter_exprs))
        return filtered_df.selectExpr(
            "*", f"explode(array_compact(array({index_exprs}))) AS {SLICE_POSITION}"
        )


class JdbcDatabase(Database):
    """A JDBC source. Filters, counts and high-water marks are pushed down, and each slice is a separate query.

    `options` are Spark JDBC data source options, most importantly `url`.
    """

    is_remote = True

    def __init__(self, spark: SparkSession, catalog: str, options: Mapping[str, str]):
        self._spark = spark
        self._catalog = catalog
        spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
        for option, value in {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **options,
        }.items():
            spark.conf.set(f"spark.sql.catalog.{catalog}.{option}", value)

    def table_names(self, schema: str) -> Sequence[str]:
        tables_df = self._spark.sql(
            f"SHOW TABLES IN {quote_identifier(self._catalog)}.{quote_identifier(schema)}"
        )
        return [row.tableName for row in tables_df.collect()]

    def table(self, schema: str, name: str) -> DataFrame:
        return self._spark.table(
            ".".join(map(quote_identifier, (self._catalog, schema, name)))
        )

    def read_slices(self, df: DataFrame, predicates: Sequence[str]) -> DataFrame:
        slice_dfs = (
            df.filter(all_of(predicate)).selectExpr("*", f"{index} AS {SLICE_POSITION}")
            for index, predicate in enumerate(predicates)
        )
        return reduce(DataFrame.union, slice_dfs)
