"""Track each sender's crown tier as validity periods (SCD Type 2), corrected for late-arriving gifts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallygrid.analytics.crowns import get_known_daily_levels, build_tier_history
from tallygrid.operators.joins import semi_join_keys, union_all
from tallygrid.operators.reuse import checkpoint_to_parquet, checkpoint_with_metrics
from tallygrid.sources.change_log import ChangeLog, latest_version_reducer


class TierHistory:
    """Two tables in one directory: the tier ``periods`` and the daily ``levels`` they are derived from.

    A late gift can split a period, and the metrics of the parts cannot be derived from the period alone. Storing
    the levels lets a merge rebuild the periods of a load's senders without rereading the gift ledger. Merges are
    append-only: they look up those senders' levels and append the changes.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.levels = ChangeLog(
            spark, f"{base_dir}/levels", _get_max_daily_levels, ["fromuserid"]
        )
        self.periods = ChangeLog(
            spark,
            f"{base_dir}/periods",
            latest_version_reducer("fromuserid"),
            ["fromuserid"],
        )

    def merge(self, gifts: DataFrame) -> None:
        """Merge a load of gifts. This is idempotent because only each day's highest level counts."""
        new_levels = levels = checkpoint_to_parquet(get_known_daily_levels(gifts))
        if self.levels.exists():
            stored_levels = checkpoint_to_parquet(
                _get_max_daily_levels(
                    semi_join_keys(self.levels.read(), new_levels, "fromuserid")
                )
            )
            join_condition = expr(
                "fromuserid = known_sender AND day = known_day AND crown_levels <= known_level"
            )
            existing = stored_levels.toDF("known_sender", "known_day", "known_level")
            new_levels, count = checkpoint_with_metrics(
                new_levels.join(existing, join_condition, "left_anti"), F.count("*")
            )
            if not count:
                return
            levels = _get_max_daily_levels(
                union_all(
                    [
                        stored_levels.join(new_levels, "fromuserid", "left_semi"),
                        new_levels,
                    ]
                )
            )
        # Write the levels last: if the job fails before then, a retry still treats the load as new.
        self.periods.add(build_tier_history(levels))
        self.levels.add(new_levels.repartitionByRange("fromuserid"))

    def read(self) -> DataFrame:
        return self.periods.current()


def _get_max_daily_levels(levels: DataFrame) -> DataFrame:
    return levels.groupBy("fromuserid", "day").agg(
        F.max("crown_levels").alias("crown_levels")
    )
