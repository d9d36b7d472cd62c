"""Multi-source contact satellite loaded from the customer snapshots and the contact feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.models.keys import record_source
from histore.models.raw_vault import SAT_CUSTOMER_CONTACT
from histore.models.staging import stage_contact_feed, stage_customers
from histore.operators.runs import get_high_water_mark, filter_after
from histore.plans.catalog import RAW_VAULT
from histore.plans.warehouse import Warehouse
from histore.sources.snapshots import CUSTOMERS, Archive
from histore.sources.tables import Table


def load_contacts(snapshots: DataFrame, feed: DataFrame, table: Table) -> None:
    """Append changes from both sources in one idempotent write, tracking history separately per source."""
    satellite = SAT_CUSTOMER_CONTACT
    existing = table.rows_if_any()
    is_from_feed = F.col("record_source") == record_source("feed", "CONTACT")
    last_snapshot_ts = (
        None
        if existing is None
        else get_high_water_mark(existing.filter(~is_from_feed), "load_ts")
    )
    snapshot_versions = satellite.new_rows(
        filter_after(stage_customers(snapshots), "load_ts", last_snapshot_ts), existing
    )
    feed_versions = satellite.new_messages(
        stage_contact_feed(feed), ["changed_at", "change_id"], existing
    )
    table.append(snapshot_versions.select(*satellite.columns).union(feed_versions))


def sat_customer_contact_multi_source(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Load and return each customer's contact history, versioned separately for the snapshots and the feed."""
    archive = Archive(spark, source_dir)
    table = Warehouse.temporary(spark).table(
        "sat_customer_contact_multi_source", RAW_VAULT
    )
    load_contacts(archive.table(CUSTOMERS), archive.table("contact_feed"), table)
    return table.read()
