"""Spark catalog views that expose the warehouse tables and staging models to plain SQL.

The catalog updates one entry at a time, so repointing views individually would expose a mix of two builds. Instead, the
public views never change. Each selects from a single routing view, which unions the served version of every table:

    marts.fct_stress_regimes  ->  lockstep.served  ->  lockstep.fct_stress_regimes_<digest>  ->  Parquet directories

Altering the routing view switches all views atomically, and a query resolves it only once however many views it uses.
Spark's optimiser prunes the other tables from a view's plan, so predicate pushdown and column pruning still apply.
"""

from hashlib import sha256

from pyspark.sql import SparkSession

from lockstep.session import get_shuffle_partitions
from lockstep.sources import staging
from lockstep.sources.tables import MEMBERS, PRICES, PUBLISHED_TABLES, Table

_DATABASE = "lockstep"
ROUTING_VIEW = f"{_DATABASE}.served"


def _to_sql_literal(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_published(spark: SparkSession, root: str) -> bool:
    """Return whether the views point to the warehouse at `root`. A catalog serves one warehouse at a time."""
    return (
        spark.catalog.tableExists(ROUTING_VIEW)
        and spark.catalog.getTable(ROUTING_VIEW).description == root
    )


def _map_shared_columns(table: Table) -> dict[str, str]:
    """Map the routing view's shared columns to the table's columns, e.g. `date_0` to its first date column."""
    dtypes = [dtype for _, dtype in table.fields]
    return {
        f"{dtype}_{dtypes[:index].count(dtype)}": name
        for index, (name, dtype) in enumerate(table.fields)
    }


def _build_union_branch(
    table_name: str, anchor: str, column_map: dict[str, str], source_clause: str
) -> str:
    shared_columns = sorted(
        {column for table in PUBLISHED_TABLES for column in _map_shared_columns(table)}
    )
    select_exprs = (
        f"{column_map.get(column, 'NULL::' + column.rpartition('_')[0])} AS {column}"
        for column in shared_columns
    )
    return f"SELECT {_to_sql_literal(table_name)} AS served_table, {_to_sql_literal(anchor)} AS anchor, {', '.join(select_exprs)} {source_clause}"


def _register_version_table(spark: SparkSession, table: Table, location: str) -> str:
    """Register a table version as an external table and return its name. Dropping it does not delete any files."""
    name = f"{_DATABASE}.{table.name}_{sha256(location.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet LOCATION {_to_sql_literal(location)}"
    )
    return name


def _replace_routing_view(spark: SparkSession, root: str, query: str) -> None:
    """Replace the routing view and drop unused version tables, retaining the previous ones for in-flight queries."""
    previous_ddl = ""
    if is_published(spark, root):
        (previous_ddl,) = spark.sql(f"SHOW CREATE TABLE {ROUTING_VIEW}").first()
        spark.sql(f"ALTER VIEW {ROUTING_VIEW} AS {query}")
    else:
        spark.sql(
            f"CREATE OR REPLACE VIEW {ROUTING_VIEW} COMMENT {_to_sql_literal(root)} AS {query}"
        )
    for entry in spark.sql(f"SHOW TABLES IN {_DATABASE}").collect():
        name = entry.tableName
        is_version_table = entry.tableName.rpartition("_")[0] in {
            table.name for table in PUBLISHED_TABLES
        }
        if is_version_table and name not in previous_ddl + query:
            spark.sql(f"DROP TABLE {_DATABASE}.{name}")


def publish_tables(
    spark: SparkSession, root: str, locations: dict[Table, str | None], anchor: str
) -> None:
    """Point the catalog views at the given locations for all sessions. A table without a location reads as empty."""

    def ensure_view(layer: str, name: str, query: str) -> None:
        if not spark.catalog.tableExists(f"{layer}.{name}"):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {_to_sql_literal(f'{root}/{layer}')}"
            )
            spark.sql(
                f"CREATE VIEW {layer}.{name} COMMENT {_to_sql_literal(ROUTING_VIEW)} AS {query}"
            )
        elif (
            is_first_publish
            and spark.catalog.getTable(f"{layer}.{name}").description != ROUTING_VIEW
        ):
            raise ValueError(f"the catalog already has another {layer}.{name}")

    is_first_publish = not is_published(spark, root)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_DATABASE} LOCATION {_to_sql_literal(f'{root}/catalog')}"
    )
    version_tables = {
        table: _register_version_table(spark, table, location)
        for table, location in locations.items()
        if location
    }
    branches = [
        _build_union_branch(
            table.full_name, anchor, _map_shared_columns(table), f"FROM {name}"
        )
        for table, name in version_tables.items()
    ]
    _replace_routing_view(
        spark,
        root,
        " UNION ALL ".join(branches)
        or _build_union_branch("", anchor, {}, "WHERE false"),
    )

    def build_select(table: Table, *extra_columns: str) -> str:
        select_exprs = [
            *(
                f"{column} AS {name}"
                for column, name in _map_shared_columns(table).items()
            ),
            *extra_columns,
        ]
        return f"SELECT {', '.join(select_exprs)} FROM {ROUTING_VIEW} WHERE served_table = {_to_sql_literal(table.full_name)}"

    for table in {PRICES, MEMBERS, *locations}:
        ensure_view(table.layer, table.name, build_select(table))
    for name in staging.MODELS:
        raw_subqueries = (
            f"({build_select(PRICES, 'anchor')})",
            f"({build_select(MEMBERS)})",
        )
        ensure_view(
            "staging",
            name,
            staging.statement(name, *raw_subqueries, get_shuffle_partitions(spark)),
        )
