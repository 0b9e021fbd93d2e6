"""Task count must scale with input size so that rows per task stay bounded."""

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tallygrid.operators import partitioning
from tallygrid.sources.schemas import CHECKOUTS
from tallygrid.sources.tables import read_stream
from tallygrid.streaming.checkouts import PayerLifecycle
from tests.builders import checkout, values, write_rows


def test_purchase_days_are_written_and_aggregated_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    write_rows(
        tmp_path / "inbox" / "1.parquet",
        CHECKOUTS,
        [checkout(userid, "2025-04-01") for userid in range(2000)],
    )
    job = PayerLifecycle(spark, str(tmp_path / "job"))
    job.catch_up(read_stream(spark, str(tmp_path / "inbox"), CHECKOUTS))

    assert values(job.read()) == [
        (userid, "2025-04-01", 5.0, None, "new") for userid in range(2000)
    ]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "job" / "result").rglob("*.parquet")
        )
        < 200
    )
    assert (
        max(
            row_count
            for _, row_count in values(job.read().groupBy(spark_partition_id()).count())
        )
        < 200
    )
