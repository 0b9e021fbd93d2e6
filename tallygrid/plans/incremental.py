"""Incrementally update stored reports from new ledger rows and account changes.

Each table stores a ``dateloaded`` watermark per ledger. Rows past the watermark only identify the affected days,
which are then recomputed from the ledgers. Reprocessing a row is therefore idempotent, and each run also rereads
the rows loaded exactly at the watermark, in case that load was still in progress.

Account rows have no load timestamp, so each table also stores a snapshot of the accounts it used and diffs against it.
A booking can arrive arbitrarily late, so the table also keeps an index from receipts to their checkout days.

Tables that are updated together share that index and a single scan for new rows: see ``read_ledger_increment``.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    expr,
    isnull,
    last_day,
    lit,
    to_date,
    xxhash64,
)

from tallygrid.functions.labels import CONTINUING_GAP_DAYS, has_value, is_paid
from tallygrid.functions.periods import (
    DayRange,
    date_literal,
    is_in_dates,
    truncate_to_month,
    month_start,
)
from tallygrid.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    bloom_prefilter,
    semi_join_keys,
    skew_safe_join,
    union_all,
)
from tallygrid.operators.reuse import (
    checkpoint_to_parquet,
    checkpoint_with_metrics,
    run_concurrently,
)
from tallygrid.reports.payers import (
    aggregate_payer_days,
    get_payer_payments,
    summarize_payers,
)
from tallygrid.reports.payments import (
    PAYMENT_COLUMNS,
    get_active_accounts,
    filter_paid_bookings,
    get_paid_payments,
    prefilter_bookings_for_days,
    with_checkpoints,
    filter_payments_to_days,
)
from tallygrid.reports.revenue import get_account_profiles, compute_revenue_kpis
from tallygrid.sources.change_log import ChangeLog, distinct_reducer
from tallygrid.sources.schemas import (
    ACCOUNTS,
    BOOKINGS,
    CHECKOUTS,
    GIFTS,
    LEDGERS,
    MOVEMENTS,
)
from tallygrid.sources.stored_table import Partition, StoredTable
from tallygrid.sources.tables import Transform, Tables

PAYMENT_LEDGERS = (CHECKOUTS, BOOKINGS, MOVEMENTS)
PAYER_DAY_KEY = ["userid", "day", "locale"]

# Columns needed to determine which days a late-arriving row affects.
_LATE_ROW_COLUMNS = {**PAYMENT_COLUMNS, GIFTS: ("datecreated",)}


def get_load_watermarks(
    tables: Tables, ledgers: Sequence[str], cutoff: date | None = None
) -> dict[str, str]:
    """Return each ledger's latest ``dateloaded`` as a string, up to the start of ``cutoff`` (default: up to now).

    Rows with a later timestamp are still processed, but must not advance the watermark past rows yet to arrive.
    """
    upper_bound = lit(str(cutoff or datetime.now(UTC).replace(tzinfo=None))).cast(
        "timestamp_ntz"
    )
    loaded_at = col("dateloaded")
    load_times = union_all(
        tables[name].filter(loaded_at <= upper_bound).select(loaded_at.alias(name))
        for name in ledgers
    )
    latest = load_times.agg(
        *[F.max(name).cast("string").alias(name) for name in ledgers]
    ).first()
    return {name: watermark for name, watermark in latest.asDict().items() if watermark}


def read_since_watermarks(tables: Tables, watermarks: Mapping[str, str]) -> Tables:
    """Filter each ledger to the rows loaded at or after its watermark."""

    def filter_since(watermark: str) -> Transform:
        return lambda df: df.filter(
            col("dateloaded") >= lit(watermark).cast("timestamp_ntz")
        )

    return tables.changed(
        {name: filter_since(watermark) for name, watermark in watermarks.items()}
    )


class LedgerIncrement(NamedTuple):
    """The ledger-derived part of ``PendingChanges``, with the watermarks to store once it is processed."""

    late: Tables
    rebooked: DataFrame
    read_through: dict[str, str]


def read_ledger_increment(
    stored: Sequence[StoredTable],
    tables: Tables,
    ledgers: Sequence[str],
    cutoff: date | None,
) -> LedgerIncrement:
    """Read the rows that any ``stored`` table may not have processed. The first table holds the receipt index.

    Each ledger is scanned once, starting from the earliest watermark among the tables. If any table has no
    watermark for a ledger, the whole ledger is treated as new and is not checkpointed.
    """
    table_watermarks = [table.progress.get("read_through", {}) for table in stored]
    min_watermarks = {
        name: min(wm[name] for wm in table_watermarks)
        for name in ledgers
        if all(name in wm for wm in table_watermarks)
    }
    incoming = read_since_watermarks(tables, min_watermarks)
    late = with_checkpoints(
        tables,
        {
            name: incoming[name].select(*_LATE_ROW_COLUMNS[name], "dateloaded")
            for name in min_watermarks
        },
    )
    tasks = [
        partial(_advance_watermarks, min_watermarks, late, ledgers, cutoff),
        partial(_find_late_booking_days, stored, tables, late),
    ]
    new_watermarks, late_booking_days = run_concurrently(stored[0].spark, tasks)
    return LedgerIncrement(late, late_booking_days, new_watermarks)


class PendingChanges(NamedTuple):
    """Changes that a table may not have processed, and the ``progress`` to store once it has.

    ``late`` holds the new ledger rows, ``rebooked`` the ``(userid, day)`` of checkouts with late-arriving bookings,
    and ``accounts`` the IDs of changed accounts, if any.
    """

    late: Tables
    rebooked: DataFrame
    accounts: DataFrame | None
    progress: dict[str, object]


def get_pending_changes(
    table: StoredTable, loads: LedgerIncrement, profiles: DataFrame
) -> PendingChanges:
    """Combine ledger and account changes. ``profiles`` holds the account attributes the table uses, deduplicated."""
    changed_ids, snapshot_path = _find_changed_accounts(table, profiles)
    return PendingChanges(
        loads.late,
        loads.rebooked,
        changed_ids,
        {"read_through": loads.read_through, "accounts": snapshot_path},
    )


def _advance_watermarks(
    seen: dict[str, str], late: Tables, ledgers: Sequence[str], cutoff: date | None
) -> dict[str, str]:
    return seen | get_load_watermarks(late, ledgers, cutoff)


def _find_late_booking_days(
    stored: Sequence[StoredTable], tables: Tables, late: Tables
) -> DataFrame:
    """Add new checkouts to the receipt index and return the ``(userid, day)`` pairs that late bookings affect.

    Receipts are indexed by hash; a collision only causes an unnecessary recomputation of a day. Each index file
    is sorted independently, so appending needs no shuffle.
    """
    index = ChangeLog(
        stored[0].spark,
        f"{stored[0].path}/receipts",
        distinct_reducer,
        ["receipt", "userid"],
    )
    receipt_hash = xxhash64("exttransactionid").alias("receipt")
    checkouts = (late if index.exists() else tables)[CHECKOUTS].dropna(
        subset=["exttransactionid"]
    )
    entries = checkouts.filter(is_paid() & has_value()).select(
        receipt_hash, "userid", to_date("datecreated").alias("day")
    )
    index.add(entries)
    if not any(table.exists() for table in stored):
        return entries.select("userid", "day").limit(0)
    matched_entries = semi_join_keys(
        index.read(),
        filter_paid_bookings(late[BOOKINGS]).select(receipt_hash),
        "receipt",
    )
    return checkpoint_to_parquet(matched_entries.select("userid", "day"))


def _find_changed_accounts(
    table: StoredTable, profiles: DataFrame
) -> tuple[DataFrame | None, str]:
    """Return the IDs whose profiles differ from the stored snapshot, and the current snapshot's table-relative path."""
    previous_path = table.progress.get("accounts")
    changed_ids = None
    if table.exists():
        previous_profiles = profiles.limit(0)
        if previous_path:
            previous_profiles = table.spark.read.schema(profiles.schema).parquet(
                f"{table.path}/{previous_path}"
            )
        changed_ids, count = checkpoint_with_metrics(
            _diff_rows(profiles, previous_profiles).select("userid").distinct(),
            F.count("*"),
        )
        if previous_path and not count:
            return None, previous_path
        changed_ids = broadcast_if_small(changed_ids, count)
    snapshot_path = f"accounts/{uuid.uuid4().hex}"
    profiles.write.parquet(f"{table.path}/{snapshot_path}")
    return changed_ids, snapshot_path


def _diff_rows(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the symmetric difference, with ``sign`` 1 for rows only in ``current`` and -1 for those only in ``stored``."""
    signed = union_all(
        [current.withColumn("sign", lit(1)), stored.withColumn("sign", lit(-1))]
    )
    return (
        signed.groupBy(*current.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def get_affected_payer_days(tables: Tables, changes: PendingChanges) -> DataFrame:
    """Return ``(userid, day)`` for new payments, checkouts with late bookings, and all payments of changed accounts."""
    affected_dfs = [get_paid_payments(changes.late), changes.rebooked]
    if changes.accounts is not None:
        affected_dfs.append(
            get_paid_payments(tables)
            .select("userid", "day")
            .join(changes.accounts, "userid", "left_semi")
        )
    return union_all(df.select("userid", "day") for df in affected_dfs)


def get_affected_days(
    tables: Tables, changes: PendingChanges, day_filter: Column
) -> set[date]:
    """Return the days matching ``day_filter`` whose revenue may have changed. Distinct dates are few enough to collect."""
    days = (
        get_affected_payer_days(tables, changes)
        .select("day")
        .union(changes.late[GIFTS].select(to_date("datecreated")))
    )
    return {row.day for row in days.filter(day_filter).distinct().collect()}


def compute_revenue_for_days(tables: Tables, days: Collection[date]) -> DataFrame:
    """Compute the revenue report for ``days``, pruning scans by their date range and bookings by their receipts."""
    day_filter = is_in_dates("day", days)
    if days:
        day_filter &= col("day").between(
            date_literal(min(days)), date_literal(max(days))
        )
    return compute_revenue_kpis(
        prefilter_bookings_for_days(tables, day_filter), day_filter
    )


def restate_report(
    report: StoredTable, new_rows: DataFrame, replace_where: Column, **progress: object
) -> None:
    """Replace the stored rows matching ``replace_where`` with ``new_rows``, across all regions."""
    report.replace(
        report.read(like=new_rows).filter(~replace_where).unionByName(new_rows),
        **progress,
    )


def update_revenue_report(
    tables: Tables,
    report: StoredTable,
    window: DayRange,
    loads: LedgerIncrement | None = None,
    payments: Tables | None = None,
) -> None:
    """Upsert the days in ``window`` that are new or may have changed. Days outside it are left unchanged.

    ``loads`` and ``payments`` accept precomputed results of ``read_ledger_increment`` and of
    ``filter_payments_to_days`` for the window. Both must come from the same ledgers.
    """
    loads = loads or read_ledger_increment([report], tables, LEDGERS, window.end)
    changes = get_pending_changes(report, loads, get_account_profiles(tables[ACCOUNTS]))
    payments = payments or filter_payments_to_days(tables, window.holds("day"))
    window_tables = payments.changed({ACCOUNTS: lambda _: tables[ACCOUNTS]})
    stale_days = set(window.days())
    if report.exists():
        stale_days -= set(
            DayRange(*map(date.fromisoformat, report.progress["window"])).days()
        )
        stale_days |= get_affected_days(window_tables, changes, window.holds("day"))
    bounds = [window.start.isoformat(), window.end.isoformat()]
    restate_report(
        report,
        compute_revenue_for_days(window_tables, stale_days),
        is_in_dates("dt", stale_days),
        window=bounds,
        **changes.progress,
    )


def payer_history(spark: SparkSession, path: str) -> StoredTable:
    """Return the table holding the full history of ``aggregate_payer_days`` rows, partitioned by month."""
    return StoredTable(spark, path, ["month"])


def get_first_pay_days_table(history: StoredTable) -> StoredTable:
    """Return the table of first pay days associated with a ``payer_history`` table."""
    return StoredTable(history.spark, f"{history.path}/first_days")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", truncate_to_month("day"))


def _semi_join_payer_days(df: DataFrame, affected_keys: DataFrame) -> DataFrame:
    return null_safe_join(
        bloom_prefilter(df, affected_keys, "userid"),
        affected_keys,
        ["userid", "day"],
        "left_semi",
    )


def filter_ledger_to_payer_days(
    ledger: DataFrame, affected_keys: DataFrame, months: Collection[Partition]
) -> DataFrame:
    """Filter a ledger to the payer days in ``affected_keys``. ``months`` must cover them and is used to prune the scan."""
    month_filter = isnull("datecreated") if (None,) in months else lit(False)
    if month_starts := [lit(month).cast("date") for (month,) in months if month]:
        start_date = array_min(array(*month_starts))
        end_date = last_day(array_max(array(*month_starts)))
        month_filter |= to_date("datecreated").between(start_date, end_date)
    return _semi_join_payer_days(
        ledger.filter(month_filter).withColumn("day", to_date("datecreated")),
        affected_keys,
    ).drop("day")


def _filter_tables_to_payer_days(
    tables: Tables, affected_keys: DataFrame, months: Collection[Partition]
) -> Tables:
    """Keep only the rows relevant to ``affected_keys``, so that a small load avoids shuffling the rest."""
    paid_checkouts = (
        tables[CHECKOUTS].filter(is_paid()).select(*PAYMENT_COLUMNS[CHECKOUTS])
    )
    checkouts = checkpoint_to_parquet(
        filter_ledger_to_payer_days(paid_checkouts, affected_keys, months)
    )
    receipts = checkouts.select("exttransactionid").distinct()
    return tables.changed(
        {
            CHECKOUTS: lambda _: checkouts,
            MOVEMENTS: lambda movements: filter_ledger_to_payer_days(
                movements, affected_keys, months
            ),
            BOOKINGS: lambda bookings: skew_safe_join(
                bookings, receipts, ["exttransactionid"], "left_semi"
            ),
            ACCOUNTS: lambda accounts: bloom_prefilter(
                accounts, affected_keys, "userid"
            ),
        }
    )


def merge_payer_days(
    tables: Tables,
    history: StoredTable,
    cutoff: date | None = None,
    loads: LedgerIncrement | None = None,
) -> None:
    """Recompute the affected payer days and rewrite only the month partitions that actually changed.

    ``cutoff`` is the run date, if not today. ``loads`` accepts a precomputed ``read_ledger_increment`` result.
    """
    loads = loads or read_ledger_increment([history], tables, PAYMENT_LEDGERS, cutoff)
    changes = get_pending_changes(
        history, loads, get_active_accounts(tables[ACCOUNTS], "locale")
    )
    if not history.exists():
        history.replace(_with_month(aggregate_payer_days(tables)), **changes.progress)
        return

    affected_keys = checkpoint_to_parquet(
        get_affected_payer_days(tables, changes).distinct()
    )
    months = history.partitions_of(_with_month(affected_keys))
    recomputed = _with_month(
        aggregate_payer_days(
            _filter_tables_to_payer_days(tables, affected_keys, months)
        )
    )
    diff = checkpoint_to_parquet(
        _diff_rows(
            recomputed, _semi_join_payer_days(history.read(months), affected_keys)
        )
    )
    added_rows = diff.filter("sign > 0").drop("sign")
    removed_rows = diff.filter("sign < 0")
    history.upsert(
        added_rows,
        PAYER_DAY_KEY,
        removed_rows,
        prefilter_by="userid",
        **changes.progress,
    )


def _append_first_pay_days(first_days: StoredTable, loads: LedgerIncrement) -> None:
    """Append ``(userid, day)`` for each payer whose first pay day is new or earlier than the stored one."""
    incoming = (
        get_payer_payments(loads.late)
        .groupBy("userid")
        .agg(F.min("day").alias("day"))
        .dropna()
    )
    existing = first_days.read(like=incoming).toDF("known_userid", "known_day")
    join_condition = expr("userid = known_userid AND day >= known_day")
    first_days.append(
        incoming.join(existing, join_condition, "left_anti"),
        read_through=loads.read_through,
    )


def update_payers_report(
    tables: Tables,
    history: StoredTable,
    report: StoredTable,
    window: DayRange,
    loads: LedgerIncrement | None = None,
) -> None:
    """Merge pending changes into the payer history, then upsert the days in ``window`` from that history.

    A late payment of any age can change the class of its payer's next pay day, so the whole window is reclassified.
    This reads the history starting from the month before the window. For older data it only matters whether a user
    has ever paid, which the table of first pay days records. ``loads`` accepts a precomputed
    ``read_ledger_increment`` result that covers both that table and the history.
    """
    first_days = get_first_pay_days_table(history)
    loads = loads or read_ledger_increment(
        [history, first_days], tables, PAYMENT_LEDGERS, window.end
    )
    merge_tasks = [
        partial(merge_payer_days, tables, history, window.end, loads),
        partial(_append_first_pay_days, first_days, loads),
    ]
    run_concurrently(history.spark, merge_tasks)
    payer_days = history.read(
        {
            (str(month_start(day)),)
            for day in window.reaching_back(CONTINUING_GAP_DAYS).days()
        }
    )
    new_rows = summarize_payers(
        payer_days, union_all([payer_days, first_days.read()]), window
    )
    restate_report(
        report,
        new_rows,
        window.holds("dt"),
        read_through=history.progress["read_through"],
    )
