"""Restatement of the stored revenue and payers reports from an account change data capture (CDC) feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct

from tallygrid.functions.labels import first_matching_label
from tallygrid.functions.periods import DayRange
from tallygrid.operators.joins import union_all
from tallygrid.operators.reuse import checkpoint_to_parquet, run_concurrently
from tallygrid.plans.incremental import (
    LedgerIncrement,
    get_first_pay_days_table,
    read_ledger_increment,
    payer_history,
    update_payers_report,
    update_revenue_report,
)
from tallygrid.reports.facts import unpivot_reports
from tallygrid.sources.change_log import ChangeLog, distinct_reducer
from tallygrid.sources.schemas import ACCOUNTS, LEDGERS
from tallygrid.sources.stored_table import StoredTable
from tallygrid.sources.tables import Tables

PROFILE_COLUMNS = ("locale", "language", "country", "terminated", "globalspenderrank")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each account by event time, regardless of arrival order."""
    change_record = struct("changed_at", "change_id", *PROFILE_COLUMNS)
    return (
        changes.groupBy("userid")
        .agg(F.max(change_record).alias("save"))
        .select("userid", "save.*")
    )


def apply_account_changes(
    accounts_df: DataFrame, latest_changes_df: DataFrame
) -> DataFrame:
    """Upsert the latest profiles into the accounts, replacing all existing rows of each changed account."""
    return union_all(
        [
            accounts_df.join(latest_changes_df, "userid", "left_anti"),
            latest_changes_df.select("userid", *PROFILE_COLUMNS),
        ]
    )


class RestatedReports:
    """Revenue and payers reports stored in one directory with the ingested ``changes`` and a ``quarantine`` of invalid ones.

    Every step is idempotent, so an interrupted batch can simply be ingested again.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.revenue = StoredTable(spark, f"{base_dir}/revenue")
        self.payers = StoredTable(spark, f"{base_dir}/payers")
        self.changes = ChangeLog(
            spark, f"{base_dir}/changes", get_latest_changes, ["userid"]
        )
        self.quarantine = ChangeLog(
            spark, f"{base_dir}/quarantine", distinct_reducer, ["change_id"]
        )
        self._history = payer_history(spark, f"{base_dir}/payer_history")
        self._spark = spark

    def take_in(self, batch_df: DataFrame) -> None:
        reject_reason = first_matching_label(
            {"no_userid": isnull("userid"), "no_changed_at": isnull("changed_at")}, None
        )
        invalid_df = (
            batch_df.withColumn("reason", reject_reason)
            .filter(reject_reason.isNotNull())
            .distinct()
        )
        valid_df = get_latest_changes(batch_df.filter(reject_reason.isNull()))
        run_concurrently(
            self._spark,
            [
                partial(self.quarantine.add, invalid_df),
                partial(self.changes.add, valid_df),
            ],
        )

    def ledger_loads(self, tables: Tables, window: DayRange) -> LedgerIncrement:
        """Return the ledger rows that either report may not have processed yet."""
        return read_ledger_increment(
            [self.revenue, self._history, get_first_pay_days_table(self._history)],
            tables,
            LEDGERS,
            window.end,
        )

    def update(
        self,
        tables: Tables,
        window: DayRange,
        increment: LedgerIncrement | None = None,
        payments: Tables | None = None,
    ) -> None:
        """Write the initial reports, or restate the days in ``window`` with payments from accounts that have since changed.

        The results of ``ledger_loads`` and of ``filter_payments_to_days`` for the window do not depend on the accounts.
        While the ledgers are unchanged, they can be reused across updates as ``increment`` and ``payments``.
        """
        if self.changes.exists():
            accounts_df = checkpoint_to_parquet(
                apply_account_changes(
                    tables[ACCOUNTS], checkpoint_to_parquet(self.changes.current())
                )
            )
            tables = tables.changed({ACCOUNTS: lambda _: accounts_df})
        increment = increment or self.ledger_loads(tables, window)
        updates = [
            partial(
                update_revenue_report, tables, self.revenue, window, increment, payments
            ),
            partial(
                update_payers_report,
                tables,
                self._history,
                self.payers,
                window,
                increment,
            ),
        ]
        run_concurrently(self._spark, updates)

    def facts(self) -> DataFrame:
        """Return both stored reports, unpivoted to one row per metric."""
        return unpivot_reports(
            {"revenue": self.revenue.read(), "payers": self.payers.read()},
            keep_nulls=True,
        )
