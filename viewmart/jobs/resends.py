"""Jobs that apply late-arriving and corrected log records to bronze and silver."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.functions.values import row_sum
from viewmart.jobs.quarantine import quarantine_delivery
from viewmart.operators.key_filter import KeyBloomFilter
from viewmart.operators.keyed_table import KeyedTable
from viewmart.operators.merge import MergeCounts, merge_into
from viewmart.plans.bronze import get_latest_resends, compute_resend_deltas
from viewmart.plans.silver import filter_views
from viewmart.sources.table import Table
from viewmart.workspace import materialize

log = logging.getLogger(__name__)


def apply_resends(
    bronze: Table,
    silver: KeyedTable,
    resends: DataFrame,
    quarantine: Table,
    mapping: AppMapping = DEFAULT_MAPPING,
) -> MergeCounts:
    """Apply resends to silver, then to bronze. This order makes an interrupted run safe to retry."""
    refresh_silver(bronze.read(), silver, resends, mapping)
    return merge_resends(bronze, resends, quarantine)


def merge_resends(bronze: Table, resends: DataFrame, quarantine: Table) -> MergeCounts:
    """Upsert the latest resend of each record into bronze. Resends with a null id are quarantined."""
    quarantine_delivery(materialize(resends.filter(col("_id").isNull())), quarantine)
    counts = merge_into(bronze, get_latest_resends(resends), "log_id")
    log.info("%s: updated %d records and inserted %d", bronze.path, *counts)
    return counts


def refresh_silver(
    bronze: DataFrame,
    silver: KeyedTable,
    resends: DataFrame,
    mapping: AppMapping = DEFAULT_MAPPING,
) -> DataFrame:
    """Incrementally refresh silver for the contracts affected by resends, and return the changes.

    ``bronze`` must be the table before the resends are merged, as only that shows which contract a corrected
    record previously belonged to. Totals are recomputed from bronze rather than incremented in silver, so
    the refresh is idempotent.
    """
    durations = struct(*mapping.columns)
    old = col("old")
    new = col("new")
    totals = materialize(_recompute_affected_totals(bronze, resends, mapping))
    before = silver.read(KeyBloomFilter(totals, ["contract"])).select(
        "contract", durations.alias("old")
    )
    after = totals.select(
        "contract", when(row_sum(mapping.columns) > 0, durations).alias("new")
    )
    changed_rows = after.join(before, "contract", "left").filter(~old.eqNullSafe(new))
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changes = materialize(
        changed_rows.select("contract", change_kind.alias("change_kind"), "new.*")
    )

    if not changes.isEmpty():
        upserts = changes.filter(col("change_kind") != "deleted").drop("change_kind")
        silver.replace_keys(
            changes.select("contract"),
            upserts.withColumn("most_watch", mapping.most_watched()),
        )
    return changes


def _recompute_affected_totals(
    bronze: DataFrame, resends: DataFrame, mapping: AppMapping
) -> DataFrame:
    """Return updated category durations for the contracts that gain or lose a view through the resends."""
    seconds = col("total_duration")
    view_deltas = filter_views(
        compute_resend_deltas(
            bronze, resends, ["contract", "app_name", "total_duration"]
        ),
        mapping,
    )
    contract_deltas = materialize(
        view_deltas.groupBy("contract").agg(*mapping.sums(seconds * col("copies")))
    )

    affected_views = KeyBloomFilter(contract_deltas, ["contract"]).matching(
        filter_views(bronze, mapping)
    )
    partial_totals = (
        affected_views.groupBy("contract")
        .agg(*mapping.sums(seconds))
        .unionByName(contract_deltas)
    )
    return partial_totals.groupBy("contract").agg(
        *[F.sum(name).alias(name) for name in mapping.columns]
    )
