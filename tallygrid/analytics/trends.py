"""Revenue trends: subtotals, period comparisons, anomaly detection and the monthly revenue bridge."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    dayofweek,
    explode,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from tallygrid.functions.labels import first_matching_label
from tallygrid.functions.money import safe_divide, total
from tallygrid.functions.periods import (
    DayRange,
    date_literal,
    truncate_to_month,
    month_start,
)
from tallygrid.operators.joins import union_all
from tallygrid.operators.series import fill_missing_periods
from tallygrid.reports.payers import aggregate_payer_days, get_payer_payments
from tallygrid.reports.payments import get_active_accounts, aggregate_monthly_purchases
from tallygrid.sources.schemas import ACCOUNTS
from tallygrid.sources.tables import Tables

DAYS_PER_WEEK = 7
BASELINE_WEEKS = 8
ANOMALY_THRESHOLD = 5

# Maps each cube dimension to the bit it sets in the ``rolled_up`` grouping id when it is rolled up.
GROUPING_ID_BITS = {"month": 4, "storename": 2, "txn_type": 1}


def build_revenue_cube(payments: DataFrame) -> DataFrame:
    """Aggregate payments, exact distinct payers and gross by month, store and payment type, with all subtotals."""
    dimensions = list(GROUPING_ID_BITS)
    sum_exprs = [F.sum("payments").alias("payments"), total("gross").alias("gross")]
    payments = payments.withColumn("month", truncate_to_month("day"))
    # Pre-aggregate so that only base cells, not per-payer rows, are exploded into the eight grouping sets.
    base_cells = union_all(
        [
            payments.groupBy(*dimensions).agg(*sum_exprs),
            _aggregate_base_cuboid(payments),
        ]
    )
    return (
        base_cells.withColumn(
            "rolled_up", explode(sequence(lit(0), lit(sum(GROUPING_ID_BITS.values()))))
        )
        .withColumns(
            {
                name: when(expr(f"rolled_up & {bit} = 0"), col(name))
                for name, bit in GROUPING_ID_BITS.items()
            }
        )
        .groupBy("rolled_up", *dimensions)
        .agg(
            sum_exprs[0],
            zeroifnull(F.sum(get("payers", col("rolled_up")))).alias("payers"),
            sum_exprs[1],
        )
        .withColumn("gross_per_payer", safe_divide(col("gross"), col("payers")))
    )


def _aggregate_base_cuboid(payments: DataFrame) -> DataFrame:
    """Return the cube's base cells with a ``payers`` array of subtotal contributions, indexed by ``rolled_up``.

    A payer is counted only in their first cell within each subtotal, which makes the counts additive. Every subset of
    the three dimensions is a prefix of one of their three rotations, so three sorts cover all grouping sets.
    """
    dimensions = list(GROUPING_ID_BITS)
    counts_by_grouping_id = {}
    payer_cells = (
        payments.filter(isnotnull("userid")).select("userid", *dimensions).distinct()
    )
    for rotation in range(len(dimensions)):
        sort_cols, common_prefix_col = (
            dimensions[rotation:] + dimensions[:rotation],
            f"shared{rotation}",
        )
        payer_window = Window.partitionBy("userid").orderBy(*sort_cols)
        # Count the leading columns, starting with ``userid``, that match the previous row.
        matches_previous = [
            col(name).eqNullSafe(lag(name).over(payer_window))
            for name in ("userid", *sort_cols[:-1])
        ]
        payer_cells = payer_cells.withColumn(
            common_prefix_col,
            array_position(array(*matches_previous, lit(False)), False) - 1,
        )
        for prefix_len in range(len(sort_cols) + 1):
            counts_by_grouping_id[
                sum(GROUPING_ID_BITS[name] for name in sort_cols[prefix_len:])
            ] = count_if(col(common_prefix_col) <= prefix_len)
    return payer_cells.groupBy(*dimensions).agg(
        array(
            *[
                counts_by_grouping_id[grouping_id]
                for grouping_id in sorted(counts_by_grouping_id)
            ]
        ).alias("payers")
    )


def compute_regional_gross(tables: Tables, date_range: DayRange) -> DataFrame:
    """Return ``gross`` for each ``dt`` in the range and each ``region`` that ever had a payer, filling gaps with 0."""
    payers = get_payer_payments(tables).select("userid").distinct()
    regions = (
        get_active_accounts(tables[ACCOUNTS], "locale")
        .join(payers, "userid", "left_semi")
        .select("locale")
    )
    daily_gross = (
        union_all(
            [aggregate_payer_days(tables).filter(date_range.holds("day")), regions]
        )
        .groupBy(col("locale").alias("region"), col("day").alias("dt"))
        .agg(total("gross_rev").alias("gross"))
    )
    return fill_missing_periods(daily_gross, ["region"], "dt", date_range.as_array())


def compare_periods(tables: Tables, window: DayRange) -> DataFrame:
    """Compare each region's daily gross week over week, and its month-to-date gross month over month."""
    region_window = Window.partitionBy("region").orderBy("dt")
    month_to_date = F.sum("gross").over(
        Window.partitionBy("region", truncate_to_month("dt")).orderBy("dt")
    )
    month_lag_days = datediff("dt", add_months("dt", -1))
    previous_month_to_date = coalesce(
        *[
            when(
                month_lag_days == offset,
                lag("month_to_date", offset).over(region_window),
            )
            for offset in range(28, 32)
        ]
    )
    week_ago_gross = lag("gross", DAYS_PER_WEEK).over(region_window)
    return (
        compute_regional_gross(
            tables, DayRange(month_start(window.start, -1), window.end)
        )
        .withColumn("month_to_date", month_to_date)
        .select(
            "dt",
            "region",
            "gross",
            week_ago_gross.alias("week_ago"),
            safe_divide(col("gross"), week_ago_gross).alias("week_ratio"),
            safe_divide(
                F.sum("gross").over(region_window.rowsBetween(1 - DAYS_PER_WEEK, 0)),
                lit(DAYS_PER_WEEK),
            ).alias("avg_7d"),
            "month_to_date",
            previous_month_to_date.alias("previous_month_to_date"),
        )
        .filter(window.holds("dt"))
    )


def detect_revenue_anomalies(tables: Tables, window: DayRange) -> DataFrame:
    """Flag outliers in each region's daily gross using the weekday's trailing median and median absolute deviation."""

    def median(amounts: Column) -> Column:
        sorted_amounts = sort_array(amounts)
        return (
            get(sorted_amounts, (BASELINE_WEEKS - 1) // 2)
            + get(sorted_amounts, BASELINE_WEEKS // 2)
        ) * expr("0.5")

    baseline_window = (
        Window.partitionBy("region", dayofweek("dt"))
        .orderBy("dt")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    deviation = col("gross") - col("usual")
    tolerance = col("spread") * ANOMALY_THRESHOLD
    return (
        compute_regional_gross(
            tables, window.reaching_back(BASELINE_WEEKS * DAYS_PER_WEEK)
        )
        .select(
            "dt",
            "region",
            "gross",
            collect_list("gross").over(baseline_window).alias("baseline"),
        )
        .filter(window.holds("dt"))
        .withColumn("usual", median(col("baseline")))
        .withColumn(
            "spread",
            median(transform("baseline", lambda gross: F.abs(gross - col("usual")))),
        )
        .withColumn(
            "verdict",
            first_matching_label(
                {"high": deviation > tolerance, "low": -deviation > tolerance}, "normal"
            ),
        )
        .drop("baseline")
    )


def build_revenue_bridge(checkouts: DataFrame, report_date: date) -> DataFrame:
    """Split each complete month's change in cash revenue into new, reactivation, expansion, contraction and churn."""
    buyer_window = Window.partitionBy("userid").orderBy("month")
    current_spend = col("dollars")
    previous_month = lag("month").over(buyer_window)
    is_retained = previous_month == add_months("month", -1)
    spend_change = when(
        is_retained, current_spend - lag(current_spend).over(buyer_window)
    )
    churns_next_month = (
        ~lead("month").over(buyer_window).eqNullSafe(add_months("month", 1))
    )
    components = {
        "dollars": current_spend,
        "new_dollars": when(previous_month.isNull(), current_spend),
        "returned_dollars": when(~is_retained, current_spend),
        "expansion": when(spend_change > 0, spend_change),
        "contraction": when(spend_change < 0, -spend_change),
    }
    complete_month_checkouts = checkouts.filter(
        col("datecreated") < date_literal(month_start(report_date))
    )
    buyer_components = aggregate_monthly_purchases(
        complete_month_checkouts
    ).withColumns({**components, "leaving": when(churns_next_month, current_spend)})
    monthly_totals = buyer_components.groupBy("month").agg(
        *[F.sum(name).alias(name) for name in (*components, "leaving")]
    )

    # Churned buyers' spend is recorded as lost revenue in the following month.
    month_offset = col("ahead")
    bridge = (
        monthly_totals.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(add_months("month", month_offset).alias("month"))
        .agg(
            *[
                F.sum(when(month_offset == 0, col(name))).alias(name)
                for name in components
            ],
            F.sum(when(month_offset == 1, col("leaving"))).alias("lost_dollars"),
        )
    )
    months = sequence(
        F.min("month"),
        date_literal(month_start(report_date, -1)),
        expr("INTERVAL 1 MONTH"),
    )
    return fill_missing_periods(bridge, [], "month", months)
