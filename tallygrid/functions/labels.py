"""Business rules for classifying payments and payers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, when

# Ledger codes are matched exactly: 'completed' and 'COMPLETED ' do not count as paid.
PAID_STATUSES = ("COMPLETED", "AUTHORIZED")
GIFT_SUBSCRIPTION = "BUY_GIFT_SUBSCRIPTION"
DIAMOND_RECEIPT_PREFIX = "diamond"

# Maximum gap between payments, in days, for a payer to count as continuing.
CONTINUING_GAP_DAYS = 7
PAYER_CLASSES = ("reactivated", "continuing", "new")

# Minimum level for each crown tier.
CROWN_TIERS = {"golden": 11, "pla": 6, "red": 1, "no_crown": 0}

# Language segments as (segment, languages, countries or None for any); the first match wins.
LANGUAGE_SEGMENTS = (
    ("en", ("en",), None),
    ("es", ("es",), None),
    ("de", ("de",), None),
    ("tr", ("tr",), None),
    ("mena-gulf", ("ar",), ("SA", "AE", "KW")),
    ("mena-na", ("fr", "ar"), ("MA", "DZ", "CH", "US", "ES", "IT", "GB", "CA", "FR")),
    ("mena-other", ("ar",), None),
)


def first_matching_label(
    rules: dict[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default``. Null conditions are treated as false."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def is_paid() -> Column:
    return col("status").isin(*PAID_STATUSES)


def has_diamond_receipt() -> Column:
    return col("exttransactionid").startswith(DIAMOND_RECEIPT_PREFIX)


def has_value() -> Column:
    """Check whether a checkout cost cash or diamonds, as opposed to being free."""
    return (col("amountdollars") > 0) | has_diamond_receipt()


def payment_type(cash: Column) -> Column:
    """Return 'internal' for a zero cash amount and 'external' otherwise, including null and negative amounts."""
    return first_matching_label({"internal": cash == 0}, "external")


def payer_class(day: Column, previous_day: Column) -> Column:
    return first_matching_label(
        {
            "new": previous_day.isNull(),
            "continuing": datediff(day, previous_day) <= CONTINUING_GAP_DAYS,
        },
        "reactivated",
    )


def gift_crown_level() -> Column:
    """Return the gift sender's crown level. The ledger encodes level 0 as -1; other negative values are unchanged."""
    raw_level = col("reserved_int_5")
    return when(raw_level == -1, 0).otherwise(raw_level)


def account_crown_level() -> Column:
    """Return the account's crown level, used for days without gifts. Negatives are clamped to 0; nulls stay null."""
    rank = col("globalspenderrank")
    return when(rank < 0, 0).otherwise(rank)


def crown_tier(level: Column) -> Column:
    return first_matching_label(
        {tier: level >= min_level for tier, min_level in CROWN_TIERS.items()},
        "unranked",
    )


def language_segment() -> Column:
    rules = {}
    for segment, languages, countries in LANGUAGE_SEGMENTS:
        matches_language = col("language").isin(*languages)
        rules[segment] = (
            matches_language & col("country").isin(*countries)
            if countries
            else matches_language
        )
    return first_matching_label(rules, "other")
