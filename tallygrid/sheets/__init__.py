"""Write reports to sheets with date headers.

A sheet is modeled as a set of cells. One row contains the date headers, and three layout columns specify the
report, region and metric for each remaining row. All sheets and reports are processed in a single query plan.
"""
