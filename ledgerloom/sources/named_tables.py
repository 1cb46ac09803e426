"""Register warehouse tables in the Spark catalog so other sessions can query them.

The entries are external: they point to the folders of one published version and own no files. They
last for the lifetime of the application, or permanently if a metastore is configured. A session
that has already read a table must run `REFRESH TABLE` to see a newer version.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from threading import Lock

from ledgerloom.concurrency import run_concurrently
from ledgerloom.sources.filesystem import FileSystem
from ledgerloom.sources.warehouse import Warehouse

_TABLE_COMMENT = "Published by ledgerloom"
_catalog_lock = Lock()


def register_in_catalog(
    warehouse: Warehouse,
    tables: Mapping[str, str],
    views: Mapping[str, tuple[str, str]],
) -> None:
    """Create or update the catalog entry for each `schema.name`.

    `tables` maps catalog names to warehouse tables, and `views` maps them to (table, ORDER BY clause)
    pairs. Raises ValueError before changing the catalog if a table spans multiple folders or a name
    is taken by a table or view that this library did not publish.
    """
    spark = warehouse.spark
    filesystem = FileSystem(warehouse.spark, warehouse.root)

    def resolve_location(table: str) -> str:
        folder, *extra_folders = warehouse.locations(table) or [
            f"{warehouse.root}/_schemas/empty"
        ]
        if extra_folders:
            raise ValueError(
                f"{table} lies in several folders; rewrite it before naming it."
            )
        return filesystem.qualified(folder)

    source_tables = {**tables, **{name: table for name, (table, _) in views.items()}}
    locations = {name: resolve_location(table) for name, table in source_tables.items()}
    with _catalog_lock:
        existing = set(filter(spark.catalog.tableExists, source_tables))
        for name in existing:
            if spark.catalog.getTable(name).description != _TABLE_COMMENT:
                raise ValueError(f"The name {name} is taken by another table or view.")
        for schema in {
            name.partition(".")[0] for name in source_tables.keys() - existing
        }:
            schema_location = filesystem.qualified(
                f"{warehouse.root}/_schemas/{schema}"
            )
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_literal(schema_location)}"
            )
        statements = []
        comment_clause = f"COMMENT '{_TABLE_COMMENT}'"
        for name, table in tables.items():
            location_clause = f"LOCATION {_quote_sql_literal(locations[name])}"
            if name in existing:
                statements.append(f"ALTER TABLE {name} SET {location_clause}")
            else:
                definition = f"({warehouse.read(table).schema.toDDL()}) USING parquet"
                statements.append(
                    f"CREATE TABLE {name} {definition} {comment_clause} {location_clause}"
                )
        for name, (_, order_by) in views.items():
            query = f"SELECT * FROM parquet.`{locations[name].replace('`', '``')}` ORDER BY {order_by}"
            statements.append(
                f"CREATE OR REPLACE VIEW {name} {comment_clause} AS {query}"
            )
        run_concurrently(
            spark, *(partial(spark.sql, statement) for statement in statements)
        )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
