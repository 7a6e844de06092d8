"""Load, merge and publish jobs that run on a directory of extracts.

Each job writes its tables under `output` and returns the stored result. Rerunning a job with the
same `output` safely resumes or repeats it. `output` defaults to a new directory in shared storage.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillscope.channels import acquisition
from tillscope.experiments.conversion import build_experiment_report
from tillscope.funnels.reports import compute_funnel_counts, funnel_report
from tillscope.plans import adhoc, erasure, ingest, load, merge, refresh, reports
from tillscope.sources import jdbc, schemas
from tillscope.sources.csv_export import MonthlyCsvTable
from tillscope.sources.extracts import Extracts
from tillscope.sources.folders import materialize
from tillscope.sources.stored import StoredTable
from tillscope.sources.warehouse import Warehouse
from tillscope.statements import get_job_sql


def _stored_copy(warehouse: Warehouse, extracts: Extracts, name: str) -> StoredTable:
    """Return a warehouse table, creating it from the deduplicated extract if it is missing."""
    table = warehouse.table(name)
    if not table.exists():
        extracts.require_declared_columns(name)
        table.create(schemas.SHOP_TABLES[name], extracts.table(name).distinct())
    return table


def _complete(spark: SparkSession, data_dir: str, *table_names: str) -> Extracts:
    """Return the extracts after checking `table_names` (default: shop tables) for missing columns."""
    extracts = Extracts(spark, data_dir)
    extracts.require_declared_columns(*table_names)
    return extracts


def create_shop_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the six empty, typed shop tables and describe their columns, keys and limits."""
    warehouse = Warehouse(spark, output)
    Extracts(spark, data_dir).require_declared_columns()
    load.create_tables(warehouse)
    return load.describe_tables(warehouse)


def reload_shop_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database_url: str | None = None,
) -> DataFrame:
    """Overwrite the shop tables with valid extract rows and return a row count reconciliation.

    If `database_url` is set, that database's tables are overwritten with the same rows.
    """
    warehouse = Warehouse(spark, output)
    load_summary = load.reload_tables(
        warehouse, _complete(spark, data_dir).shop_tables()
    )
    if database_url:
        jdbc.Database.at(spark, database_url).replace_shop_tables(
            load.read_loaded_tables(warehouse)
        )
    return load_summary


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: str | None = None,
    experiment: str | None = None,
) -> DataFrame:
    """Load the raw extracts, publish the reports and return their headline ratios."""
    warehouse = Warehouse(spark, output)
    budget_df = acquisition.create_budget_df(spark, budget)
    load.reload_tables(warehouse, _complete(spark, data_dir).shop_tables())
    return reports.build_headline_ratios(
        reports.publish_reports(warehouse, budget_df, experiment), budget_df
    )


def analyse_updated_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: str = "paid_search=9000,email=1200,affiliate=700",
    experiment: str = "dealer_picker",
) -> DataFrame:
    """Load the tables and compare report metrics before and after merging the user and order feeds.

    The load rejects no rows. The full reports are published from the stored tables. Afterwards,
    any analysis can be run on its own by passing `output` as its data directory.
    """
    extracts = _complete(
        spark, data_dir, *schemas.SHOP_TABLES, "user_feed", "order_feed"
    )
    warehouse = Warehouse(spark, output)
    budget_df = acquisition.create_budget_df(spark, budget)

    def publish_and_get_metrics(value_column: str) -> DataFrame:
        published = reports.publish_reports(warehouse, budget_df, experiment)
        return reports.build_key_metrics(published, budget_df).withColumnRenamed(
            "value", value_column
        )

    load.store_unchecked(warehouse, extracts.shop_tables())
    metrics_before = publish_and_get_metrics("value_before")
    merge.upsert_users(warehouse, extracts.user_feed)
    merge.upsert_orders(warehouse, extracts.order_feed)
    return metrics_before.join(publish_and_get_metrics("value_after"), "metric")


def erase_deleted_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Propagate account deletions to the stored tables, preserving booked revenue."""
    extracts = _complete(spark, data_dir, "user_feed")
    warehouse = Warehouse(spark, output)
    for name in erasure.TABLES:
        _stored_copy(warehouse, extracts, name)
    return erasure.erase_users(
        warehouse, erasure.find_deleted_users(extracts.user_feed)
    )


def format_report_metrics(
    spark: SparkSession,
    data_dir: str,
    budget: str | None = None,
    experiment: str | None = None,
) -> DataFrame:
    """Format the headline experiment, funnel and channel metrics for display."""
    extracts = Extracts(spark, data_dir)
    budget_df = acquisition.create_budget_df(spark, budget)
    return reports.format_display_metrics(
        build_experiment_report(
            extracts.sessions, extracts.assignments, extracts.orders, experiment
        ),
        compute_funnel_counts(extracts.events),
        acquisition.compute_channel_cac(extracts.users, budget_df),
        budget_df,
    )


def format_report_lines(
    spark: SparkSession, data_dir: str, budget: str | None = None
) -> DataFrame:
    """Format the gated funnel, its conversion rates and the best and worst channels for display."""
    extracts = Extracts(spark, data_dir)
    budget_df = acquisition.create_budget_df(spark, budget)
    funnel = funnel_report(extracts.split_events, extracts.users, extracts.products)
    return reports.format_summary_lines(
        funnel, acquisition.compute_channel_cac(extracts.users, budget_df)
    )


def append_new_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append late-arriving orders to the orders table, enforcing key constraints."""
    extracts = _complete(spark, data_dir, "order_feed")
    warehouse = Warehouse(spark, output)
    orders = _stored_copy(warehouse, extracts, schemas.ORDERS)
    load.append_new_orders(
        warehouse, extracts.order_feed, extracts.users, extracts.sessions
    )
    return orders.read()


def upsert_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the user feed's inserts, updates and deletes into the users table."""
    extracts = _complete(spark, data_dir, "user_feed")
    warehouse = Warehouse(spark, output)
    users = _stored_copy(warehouse, extracts, schemas.USERS)
    merge.upsert_users(warehouse, extracts.user_feed)
    return users.read()


def upsert_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each product's latest valid catalog row into the products table."""
    extracts = _complete(spark, data_dir, "catalog_feed")
    warehouse = Warehouse(spark, output)
    products = _stored_copy(warehouse, extracts, schemas.PRODUCTS)
    merge.upsert_catalog(warehouse, extracts.catalog_feed)
    return products.read()


def merge_order_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the current orders table, handling late, duplicate and out-of-order changes."""
    extracts = Extracts(spark, data_dir)
    orders = merge.CurrentOrders(Warehouse(spark, output))
    orders.start_from(extracts.orders)
    orders.merge_feed(extracts.order_feed)
    return orders.table.read()


def refresh_daily_funnel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    initial_cutoff: str = "2026-06-01",
) -> DataFrame:
    """Build the daily funnel up to a cutoff, then recompute dates affected by later arrivals."""
    events = Extracts(spark, data_dir).split_events
    funnel = refresh.DailyFunnel(Warehouse(spark, output))
    funnel.refresh(events, received_before=initial_cutoff)
    funnel.refresh(events)
    return funnel.days.read()


def ingest_event_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid lines from the app's event files and quarantine the rest with a reject reason."""
    lines = Extracts(spark, data_dir).event_export
    return ingest.ingest_event_lines(Warehouse(spark, output), lines)


def conform_user_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast raw user rows to the declared types and flag schema violations."""
    return ingest.ingest_user_feed(
        Warehouse(spark, output), Extracts(spark, data_dir).user_feed
    )


def prepare_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast raw catalog rows, flag regulated products and add a reject reason to invalid rows."""
    feed = Extracts(spark, data_dir).catalog_feed
    return ingest.ingest_catalog_feed(Warehouse(spark, output), feed)


def sql_over_shop_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    prefix: str = schemas.PREFIX,
) -> DataFrame:
    """Run a SQL statement on the six shop tables, defaulting to an activity summary per state.

    With an empty `prefix`, the statement can reference the tables as `users`, `sessions`, etc.
    """
    tables = Extracts(spark, data_dir).shop_tables()
    tables |= {
        schemas.replace_table_prefix(name, prefix): df for name, df in tables.items()
    }
    return adhoc.run_sql(spark, statement or get_job_sql(sql_over_shop_tables), tables)


def text_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the sessions as CSV partitioned by month and read them back as a typed table."""
    export_path = Warehouse(spark, output).path("session_export")
    csv_table = MonthlyCsvTable(spark, export_path, time_column="session_start")
    csv_table.replace(Extracts(spark, data_dir).sessions)
    return csv_table.read()


def database_round_trip(
    spark: SparkSession, data_dir: str, table: str = "shop_orders"
) -> DataFrame:
    """Overwrite a database table with the orders and read them back.

    Connects to `spark.tillscope.jdbc.url` if it is set, and uses an embedded database otherwise.
    """
    orders = Extracts(spark, data_dir).orders
    url = spark.conf.get(jdbc.URL_SETTING, None)
    database_context = (
        nullcontext(jdbc.Database.at(spark, url))
        if url
        else jdbc.embedded_database(spark)
    )
    with database_context as database:
        database.replace(table, orders)
        return materialize(database.read(table, orders.schema, split_on="order_id"))
