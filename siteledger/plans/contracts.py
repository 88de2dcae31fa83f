"""Contract-control jobs: from workbook rows to contracts, items, bookings, bridges and
statuses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.operators import contracts as ct
from siteledger.operators import links
from siteledger.session import cut_lineage, scratch_path
from siteledger.sources.merge import latest_version, merge_upsert, stored, write_version
from siteledger.sources.staging_csv import csv_roundtrip
from siteledger.sources.tables import Tables

AS_OF = "2026-10-01"


class ContractStage:
    """The shared intermediate results of one load.

    The typed and keyed rows feed every later step (groups, headers, items, bookings), so they
    are materialised once in the shared checkpoint folder, as are the shared-booking groups.
    ``keep_slices`` does the same for the slices, for a load that reads them more than once.
    """

    def __init__(self, raw: DataFrame, keep_slices: bool = False):
        self.clean = ct.clean_rows(raw)
        self.keyed = cut_lineage(ct.with_keys(self.clean))
        self.shared = cut_lineage(ct.shared_groups(self.keyed))
        slices = ct.slice_periods(self.keyed, self.shared)
        self.slices = cut_lineage(slices) if keep_slices else slices
        self.row_slice = ct.row_slices(self.keyed, self.shared, self.slices)


def _stage(spark: SparkSession, tables_dir: str, keep_slices: bool = False) -> ContractStage:
    return ContractStage(Tables(spark, tables_dir).contract_rows, keep_slices)


def clean_contract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.clean_contract_rows(Tables(spark, tables_dir).contract_rows)


def contract_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.contract_keys(Tables(spark, tables_dir).contract_rows)


def shared_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage(spark, tables_dir).shared


def sliced_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _stage(spark, tables_dir)
    return ct.sliced_bookings(st.keyed, st.shared)


def contract_headers(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merges the contract headers into the table under ``target_dir``."""
    keyed = ct.with_keys(ct.clean_rows(Tables(spark, tables_dir).contract_rows))
    return stored(ct.contract_headers(keyed), "contracts", ["contract_key"], target_dir)


def contract_item_merge(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Writes the merged items as a new version of the table under ``target_dir``."""
    t = Tables(spark, tables_dir)
    source = ct.item_source(ct.with_keys(ct.clean_rows(t.contract_rows)), t.panels)
    base = os.path.join(target_dir or scratch_path(spark, "tables"), "items")
    target = latest_version(spark, base)
    merged = ct.merge_items(source, t.contract_items if target is None else target)
    return spark.read.parquet(write_version(merged, base)).select("item_key", "contract_no", "site_id", "face", "start_date", "end_date", "status", "net_total", "action")


def consolidate_bookings(spark: SparkSession, tables_dir: str, as_of=AS_OF, target_dir: str | None = None) -> DataFrame:
    """Returns the bookings of the workbook rows and syncs them into the table under ``target_dir``,
    which starts as the bookings table."""
    st = _stage(spark, tables_dir)
    rows = ct.booking_rows(st.keyed, st.shared, st.row_slice)
    bookings = cut_lineage(ct.consolidate_bookings(rows, as_of))
    t = Tables(spark, tables_dir)
    base = os.path.join(target_dir or scratch_path(spark, "tables"), "bookings")
    current = latest_version(spark, base)
    current = t.bookings if current is None else current.drop("_action")
    write_version(ct.sync_bookings(bookings, current, t.panels, as_of), base)
    return bookings


def booking_bridges(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Syncs the links into the bridge table under ``target_dir``; links that left the source go."""
    st = _stage(spark, tables_dir)
    links_now = ct.booking_bridges(st.keyed, st.shared, st.slices)
    return stored(links_now, "booking_bridges", ["booking_key", "link_type", "brand", "seq"], target_dir, "delete")


def contract_status_update(spark: SparkSession, tables_dir: str, as_of=AS_OF, target_dir: str | None = None) -> DataFrame:
    """Returns the status that each contract's items alone give it.  The tables under ``target_dir``
    get the items' activity and the statuses as they follow from the ones held before, where codes 9
    and 10 are final."""
    t = Tables(spark, tables_dir)
    target_dir = target_dir or scratch_path(spark, "tables")
    held = latest_version(spark, os.path.join(target_dir, "statuses"))
    stored(ct.contract_status(t.contract_items, as_of, t.contract_states if held is None else held), "statuses", ["contract_id"], target_dir)
    stored(ct.item_active_flags(t.contract_items, as_of), "item_flags", ["item_id"], target_dir)
    return ct.contract_status(t.contract_items, as_of)


def contract_row_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = _stage(spark, tables_dir, keep_slices=True)
    return ct.contract_row_checks(st.clean, st.shared, st.row_slice, st.slices)


def link_contract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return links.link_contract_rows(t.contract_rows, t.panels, t.contract_items)


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.infer_column_types(Tables(spark, tables_dir).contract_rows)


def staging_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the workbook rows as staging CSV in a run folder under the shared checkpoint
    folder and reads them back."""
    rows = Tables(spark, tables_dir).contract_rows
    return csv_roundtrip(rows, scratch_path(spark, "staging_csv"))


def contract_control_load(spark: SparkSession, tables_dir: str, as_of=AS_OF, target_dir: str | None = None) -> DataFrame:
    """The whole contract-control load.

    Workbook rows are typed and keyed once; the blocking checks run before anything is
    published; then contract headers are upserted (changed rows only), workbook items merged into
    the item table, bookings consolidated and synced into the bookings table (active contract
    bookings whose key left the source are cancelled, holds stay), bridges rebuilt, and item flags
    and contract statuses computed from the merged items; status codes 9 and 10 stay.  Each output is written as
    a new version under ``target_dir`` (a run folder under the shared checkpoint folder by
    default); the returned summary counts rows per output and action.  Loading the same rows
    again against the written versions reports every row unchanged.
    """
    t = Tables(spark, tables_dir)
    st = ContractStage(t.contract_rows, keep_slices=True)
    ct.assert_loadable(ct.contract_row_checks(st.clean, st.shared, st.row_slice, st.slices))
    target_dir = target_dir or scratch_path(spark, "contract_control")
    previous = _previous_versions(spark, target_dir)

    headers = ct.contract_headers(st.keyed)
    header_target = previous.get("contracts", headers.limit(0))
    merged_headers = merge_upsert(header_target.drop("_action"), headers, ["contract_key"], mode="changed")

    source_items = ct.item_source(st.keyed, t.panels)
    item_target = previous.get("items")
    if item_target is None:
        item_target = t.contract_items
    merged_items = cut_lineage(ct.merge_items(source_items, item_target))

    rows = ct.booking_rows(st.keyed, st.shared, st.row_slice)
    bookings = cut_lineage(ct.consolidate_bookings(rows, as_of))
    synced = ct.sync_bookings(bookings, previous.get("bookings", t.bookings).drop("_action"), t.panels, as_of)

    bridges = ct.booking_bridges(st.keyed, st.shared, st.slices)
    held = previous.get("statuses")
    if held is None:
        held = t.contract_states.groupBy(F.trim("contract_no").alias("contract_no")).agg(F.max_by("status_code", "updated_at").alias("status_code"))
    statuses = ct.contract_status(merged_items, as_of, held, key="contract_no")

    outputs = {
        "contracts": merged_headers,
        "items": merged_items.withColumnRenamed("action", "_action"),
        "bookings": synced,
        "bridges": bridges.withColumn("_action", F.lit("rebuilt")),
        "statuses": statuses.withColumn("_action", F.lit("recomputed")),
        "item_flags": ct.item_active_flags(merged_items, as_of, ct.ITEM_KEY).withColumn("_action", F.lit("recomputed")),
    }
    summary = None
    for name, df in outputs.items():
        path = write_version(df, os.path.join(target_dir, name))
        counts = spark.read.parquet(path).groupBy(F.col("_action").alias("action")).count().select(
            F.lit(name).alias("output"), "action", F.col("count").alias("n_rows"), F.lit(path).alias("path")
        )
        summary = counts if summary is None else summary.unionByName(counts)
    return summary


def _previous_versions(spark: SparkSession, target_dir: str) -> dict[str, DataFrame]:
    """The newest written version of each merged output, if any."""
    out = {}
    for name in ("contracts", "items", "bookings", "statuses"):
        current = latest_version(spark, os.path.join(target_dir, name))
        if current is not None:
            out[name] = current
    return out
