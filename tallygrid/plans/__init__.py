"""Multi-step jobs that maintain stored tables: sheet refreshes, incremental reports, merges and backfills.

Each job can be interrupted at any point and safely rerun with the same arguments.
"""
