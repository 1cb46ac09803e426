"""Full refresh of the sales warehouse, from feed files to the raw, staging and production layers."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, expr, isnotnull, isnull, lag, lit

from ledgerloom.concurrency import run_concurrently
from ledgerloom.functions.amounts import MONEY_TYPE
from ledgerloom.functions.dates import wall_clock
from ledgerloom.functions.json_values import extract_scalar_tokens
from ledgerloom.operators.summaries import union_with_label, preview, row_counts
from ledgerloom.sales import marts, staging
from ledgerloom.sales.staging import BAD_VALUE, BLANK, FEEDS, MALFORMED, Feed
from ledgerloom.session import limit_listing_parallelism
from ledgerloom.sources import files
from ledgerloom.sources.json_documents import split_documents
from ledgerloom.sources.named_tables import register_in_catalog
from ledgerloom.sources.warehouse import Route, Run, Warehouse

log = logging.getLogger(__name__)

FACT_SALES = "production.fact_sales"
DIM_CUSTOMERS = "production.dim_customers"
LOAD_LOG = "production.load_log"
STAGING_CHECKS = "staging.checks"
LOADED_FILES = "staging.loaded_files"
SKIPPED_FILES = "quarantine.skipped_files"
# Counter used as a flag: 1 while the materialized reports are up to date with the fact table.
REPORTS_CURRENT = "sales.reports_current"

# Tables and report views that a refresh registers in the Spark catalog.
NAMED_TABLES = {
    **{
        name: name
        for name in (f"{layer}.{f.name}" for layer in ("raw", "staging") for f in FEEDS)
    },
    FACT_SALES: FACT_SALES,
    DIM_CUSTOMERS: DIM_CUSTOMERS,
    "production.load_audit": LOAD_LOG,
}
_REPORT_ORDER = {
    "daily_sales": "sales_date DESC NULLS FIRST",
    "top_products": "row_no",
    "customer_segments": "segment_total_value DESC NULLS FIRST, segment",
}
NAMED_VIEWS = {
    f"production.vw_{r}": (f"reports.{r}", order) for r, order in _REPORT_ORDER.items()
}

# Table name prefix for a feed's lines, keyed by parse outcome.
_RAW_TABLES = {
    "rows_loaded": "raw.",
    "malformed_lines": "quarantine.raw_",
    "blank_lines": "raw.blank_",
}
_RAW_COLUMNS = ("file_name", "landed_at", "raw_data", "position", "document")
_SALES_COLUMNS = {
    "transaction_total",
    "total_sales",
    "lifetime_value",
    "daily_total",
    "segment_total_value",
}


def refresh_sales(
    spark: SparkSession,
    source: str,
    destination: str,
    run_time: datetime | None = None,
    schema_prefix: str | None = "",
) -> DataFrame:
    """Rebuild the warehouse at `destination` and return this run's load log entries.

    `source` has one directory of JSON Lines files per feed: `customers`, `transactions` and
    `products`. Invalid lines are quarantined with their line number, and files that Spark skips
    because of their name are listed in `SKIPPED_FILES`; neither fails the load. A retry with the
    same `run_time` replaces that run's log entries.

    The output is registered in the catalog schemas `raw`, `staging` and `production`, each prefixed
    with `schema_prefix`. If it is None, only session-scoped temporary views are created.
    """
    run_time = run_time or datetime.now()
    warehouse = Warehouse(spark, destination)
    with warehouse.run() as run:
        with limit_listing_parallelism(spark):
            run_concurrently(
                spark,
                *(partial(_load_feed, run, feed, source, run_time) for feed in FEEDS),
            )
        production_tables = build_production_tables(read_staged(run))
        run.replace(FACT_SALES, production_tables["fact_sales"], layout="sales_date")
        run.replace(DIM_CUSTOMERS, production_tables["dim_customers"])
        run_concurrently(
            spark,
            partial(_record_source_files, run, source),
            partial(_log_load, run, run_time),
            partial(_store_reports, run),
        )
    catalog_tasks = (
        []
        if schema_prefix is None
        else [partial(_register_catalog_names, warehouse, schema_prefix)]
    )
    run_concurrently(spark, *catalog_tasks, partial(_log_view_previews, warehouse))
    return warehouse.read(LOAD_LOG).filter(
        col("load_timestamp") == wall_clock(run_time)
    )


def _load_feed(run: Run, feed: Feed, source: str, now: datetime) -> None:
    """Write the feed's raw, staging and quarantine tables in one pass over its files."""
    lines = _with_location_columns(files.read_lines(run.spark, f"{source}/{feed.name}"))
    routes = _raw_routes(feed) | _staging_routes(
        feed, rejected=col("reason") == BAD_VALUE
    )
    run.route(
        staging.parse_and_cast_lines(lines, feed, now),
        routes,
        append=False,
        overlap="copy",
    )


def _record_source_files(run: Run, source: str) -> None:
    run.replace(
        LOADED_FILES,
        list_feed_files({f.name: run.read(f"raw.{f.name}") for f in FEEDS}),
    )
    _number_rejected_lines(run, "quarantine.raw_", "quarantine.")
    report_skipped_files(run, source)


def _log_load(run: Run, run_time: datetime) -> None:
    """Write the staging checks and record staging and production row counts in the load log."""
    run.replace(STAGING_CHECKS, staging.compute_staging_checks(read_staged(run)))
    staging_counts = (
        run.read(STAGING_CHECKS).filter("check_name = 'row_count'").drop("check_name")
    )
    production_tables = {
        name.partition(".")[2]: run.read(name) for name in (FACT_SALES, DIM_CUSTOMERS)
    }
    entries = _build_log_entries(
        {"staging": staging_counts, "production": row_counts(production_tables)},
        run_time,
    )
    if run.has(LOAD_LOG):
        is_other_run = col("load_timestamp") != wall_clock(run_time)
        entries = run.read(LOAD_LOG).filter(is_other_run).union(entries)
    run.replace(LOAD_LOG, entries.coalesce(1))


def _store_reports(run: Run) -> None:
    for name, report in _iter_reports(run):
        run.replace(f"reports.{name}", report)
    run.counters[REPORTS_CURRENT] = 1


def _register_catalog_names(warehouse: Warehouse, schema_prefix: str) -> None:
    register_in_catalog(
        warehouse,
        {schema_prefix + name: table for name, table in NAMED_TABLES.items()},
        {schema_prefix + name: view for name, view in NAMED_VIEWS.items()},
    )


def _log_view_previews(warehouse: Warehouse) -> None:
    spark = warehouse.spark
    views = define_views(warehouse)
    first_rows = run_concurrently(spark, *(spark.table(name).first for name in views))
    log.info(
        "Refreshed %s; the views begin with %s",
        warehouse.root,
        dict(zip(views, first_rows)),
    )


def catalog_summary(spark: SparkSession, schema_prefix: str = "") -> DataFrame:
    """Return the row count and revenue of each refreshed table and view, read through the catalog."""

    def summarize_table(name: str) -> DataFrame:
        df = spark.table(name)
        metadata = spark.catalog.getTable(name)
        (revenue_col,) = _SALES_COLUMNS.intersection(df.columns) or ["NULL"]
        return df.selectExpr(
            f"'{metadata.database}' AS schema_name",
            f"'{metadata.name}' AS object_name",
            f"'{'VIEW' if metadata.tableType == 'VIEW' else 'TABLE'}' AS object_type",
            "count(*) AS row_count",
            f"CAST(sum({revenue_col}) AS {MONEY_TYPE}) AS sales_total",
        )

    return reduce(
        DataFrame.union,
        (summarize_table(schema_prefix + n) for n in NAMED_TABLES | NAMED_VIEWS),
    )


def load_json_raw(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Load the feeds under `source` into raw tables and return line counts per file."""
    warehouse = Warehouse(spark, destination)
    with warehouse.run() as run:
        with limit_listing_parallelism(spark):
            run_concurrently(
                spark, *(partial(_load_raw_feed, run, feed, source) for feed in FEEDS)
            )
        samples = {feed.name: preview(run.read(f"raw.{feed.name}")) for feed in FEEDS}
        run.replace("raw.preview", union_with_label(samples, "feed"))
        _number_rejected_lines(run, "quarantine.raw_")
        report_skipped_files(run, source)
    return build_raw_load_report(warehouse)


def load_json_documents(
    spark: SparkSession, source: str, destination: str
) -> DataFrame:
    """Load feeds like `load_json_raw`, allowing multiline documents and several documents per line.

    Returns one row per document, with its scalar value count and total string length as stored, or
    its `error_code`. Rejected documents go to `quarantine.documents_<feed>` with their start line.
    """
    warehouse = Warehouse(spark, destination)
    source_cols = ["file_name", "landed_at", "doc_no", "line_no", "raw_data"]
    with warehouse.run() as run:

        def load_feed_documents(feed: Feed) -> DataFrame:
            documents = split_documents(
                files.read_numbered_lines(spark, f"{source}/{feed.name}")
            )
            parsed = staging.parse_lines(
                documents.withColumnRenamed("reason", "error_code")
            )
            validated = parsed.withColumn(
                "error_code", coalesce("error_code", "reason")
            )
            routes = {
                f"raw.{feed.name}": Route(
                    isnull("error_code"), [*source_cols, "document"]
                ),
                f"quarantine.documents_{feed.name}": Route(
                    lit(True), [*source_cols, "error_code"]
                ),
            }
            run.route(validated, routes, append=False)
            return _build_document_report(*map(run.read, routes))

        reports = run_concurrently(
            spark, *(partial(load_feed_documents, feed) for feed in FEEDS)
        )
        report_skipped_files(run, source)
    return union_with_label(
        {feed.name: report for feed, report in zip(FEEDS, reports)}, "feed"
    )


def _build_document_report(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    length_expr = """IF(startswith(token, '"'), length(string(parse_json(token))), 0)"""
    metrics = accepted.withColumn("tokens", extract_scalar_tokens()).selectExpr(
        "file_name",
        "doc_no",
        "bigint(size(tokens)) AS value_count",
        f"aggregate(tokens, 0L, (total, token) -> total + {length_expr}) AS text_length",
    )
    errors = rejected.select("file_name", "doc_no", "error_code")
    return errors.unionByName(metrics, allowMissingColumns=True)


def report_skipped_files(run: Run, source: str | None) -> None:
    """Record feed paths that are skipped because of their name, and log a warning if there are any."""
    if source is None:
        return
    feed_dirs = {feed.name: f"{source}/{feed.name}" for feed in FEEDS}
    skipped = [
        (f, path)
        for f in feed_dirs
        for path in files.list_skipped_paths(run.spark, feed_dirs[f])
    ]
    if skipped:
        log.warning(
            "%d hidden paths are not loaded: see %s", len(skipped), SKIPPED_FILES
        )
    if skipped or run.has(SKIPPED_FILES):
        run.replace(
            SKIPPED_FILES,
            run.spark.createDataFrame(skipped, "feed string, path string"),
        )


def _load_raw_feed(run: Run, feed: Feed, source: str) -> None:
    store_raw(
        run, feed, files.read_lines(run.spark, f"{source}/{feed.name}"), append=False
    )


def _number_rejected_lines(run: Run, *prefixes: str) -> None:
    """Populate `line_no` in newly loaded quarantine tables without rereading the source text."""
    lines = (
        run.read(prefix + feed.name).select(
            lit(feed.name).alias("feed"), "file_name", "position"
        )
        for prefix, feed in product(_RAW_TABLES.values(), FEEDS)
    )
    offsets = files.compute_split_offsets(reduce(DataFrame.union, lines), "feed")
    rejected = {
        p + feed.name: run.read(p + feed.name) for p, feed in product(prefixes, FEEDS)
    }
    routes = {
        name: Route(col("origin") == name, df.columns) for name, df in rejected.items()
    }
    run.route(
        files.with_line_numbers(union_with_label(rejected, "origin"), offsets),
        routes,
        append=False,
    )


def store_raw(run: Run, feed: Feed, lines: DataFrame, *, append: bool) -> None:
    """Parse lines once into the feed's raw table, routing malformed and blank ones to separate tables.

    Each raw row keeps the original text alongside the parsed variant, which normalises numbers and
    key order. No schema is applied, so keys that staging ignores are preserved.
    """
    run.route(
        staging.parse_lines(_with_location_columns(lines)),
        _raw_routes(feed),
        append=append,
    )


def store_staged(
    run: Run, feed: Feed, lines: DataFrame, now: datetime | None, *, append: bool
) -> None:
    """Cast lines or raw rows into the feed's staging table and quarantine rejected rows in one pass."""
    routes = _staging_routes(feed, rejected=staging.is_rejected())
    run.route(
        staging.cast_lines(_with_location_columns(lines), feed, now),
        routes,
        append=append,
    )


def _raw_routes(feed: Feed) -> dict[str, Route]:
    reason = col("reason")
    quarantine_cols = [*staging.QUARANTINE_COLUMNS[:-1], "position"]
    return {
        f"raw.{feed.name}": Route(isnotnull("document"), _RAW_COLUMNS),
        f"quarantine.raw_{feed.name}": Route(reason == MALFORMED, quarantine_cols),
        f"raw.blank_{feed.name}": Route(reason == BLANK, ["file_name", "position"]),
    }


def _staging_routes(feed: Feed, rejected: Column) -> dict[str, Route]:
    return {
        f"staging.{feed.name}": Route(isnull("reason"), feed.columns),
        f"quarantine.{feed.name}": Route(
            rejected, [*staging.QUARANTINE_COLUMNS, "position"]
        ),
    }


def _with_location_columns(lines: DataFrame) -> DataFrame:
    """Add `line_no` or `position` as a null column if it is missing.

    Landed lines have only `line_no`, while lines read from files have only `position`.
    """
    for name, sql_type in (("line_no", "bigint"), ("position", files.POSITION_TYPE)):
        if name not in lines.columns:
            lines = lines.withColumn(name, lit(None).cast(sql_type))
    return lines


def list_feed_files(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return `feed, file_name, landed_at` for each distinct source file in `feeds`."""
    return (
        union_with_label(feeds, "feed")
        .select("feed", "file_name", "landed_at")
        .distinct()
    )


def read_staged(reader: Run | Warehouse) -> dict[str, DataFrame]:
    """Read the staging tables, keyed by feed name."""
    return {feed.name: reader.read(f"staging.{feed.name}") for feed in FEEDS}


def build_production_tables(staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the sales fact table and the customer dimension from the staging tables."""
    return {
        "fact_sales": marts.fact_sales(**staged),
        "dim_customers": marts.dim_customers(
            staged["customers"], staged["transactions"]
        ),
    }


def build_raw_load_report(warehouse: Warehouse) -> DataFrame:
    """Count loaded, malformed and blank lines per feed and file."""
    existing_tables = warehouse.table_names()
    lines = warehouse.spark.range(0).selectExpr(
        "'' AS feed", "'' AS file_name", "'' AS outcome"
    )
    for feed, (outcome, prefix) in product(FEEDS, _RAW_TABLES.items()):
        if prefix + feed.name in existing_tables:
            df = warehouse.read(prefix + feed.name)
            lines = lines.union(df.select(lit(feed.name), "file_name", lit(outcome)))
    count_exprs = (
        expr(f"count_if(outcome = '{outcome}') AS {outcome}") for outcome in _RAW_TABLES
    )
    return lines.groupBy("feed", "file_name").agg(*count_exprs)


def define_views(warehouse: Warehouse) -> list[str]:
    """Create temporary views for the three sales reports and return their names.

    The views read the reports materialized by the last refresh, or recompute them if a delivery
    has been loaded since.
    """
    if warehouse.counters().get(REPORTS_CURRENT):
        reports = ((name, warehouse.read(f"reports.{name}")) for name in _REPORT_ORDER)
    else:
        reports = _iter_reports(warehouse)
    for name, report in reports:
        query = f"SELECT * FROM {{report}} ORDER BY {_REPORT_ORDER[name]}"
        warehouse.spark.sql(query, report=report).createOrReplaceTempView(f"vw_{name}")
    return [f"vw_{name}" for name in _REPORT_ORDER]


def _iter_reports(reader: Run | Warehouse) -> Iterator[tuple[str, DataFrame]]:
    yield "customer_segments", marts.segment_totals(reader.read(DIM_CUSTOMERS))
    fact_sales = reader.read(FACT_SALES)
    yield "daily_sales", marts.with_order_value(marts.daily_totals(fact_sales))
    yield "top_products", marts.top_products(fact_sales)


def load_audit(
    layers: Mapping[str, Mapping[str, DataFrame]], now: datetime | None
) -> DataFrame:
    """Build one load log entry for each table in each layer."""
    return _build_log_entries(
        {name: row_counts(tables) for name, tables in layers.items()}, now
    )


def _build_log_entries(
    counts_by_layer: Mapping[str, DataFrame], now: datetime | None
) -> DataFrame:
    return union_with_label(counts_by_layer, "stage_name").select(
        wall_clock(now).alias("load_timestamp"),
        "*",
        lit(True).alias("success_indicator"),
    )


def get_load_history(load_log: DataFrame) -> DataFrame:
    """Return the load log, newest first, with each table's row count change since the previous run."""
    window = Window.partitionBy("stage_name", "table_name").orderBy("load_timestamp")
    row_change = col("row_count") - lag("row_count").over(window)
    return load_log.withColumn("row_change", row_change).orderBy(
        desc("load_timestamp"), "stage_name", "table_name"
    )
