"""Analytics on payers, revenue, crowns and gifts.

Ledger rows are pre-aggregated to one row per account and day or month. This bounds per-account window partitions by
the number of calendar periods, even for a skewed key such as a reseller with a third of the ledger.
"""
