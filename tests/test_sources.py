from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error
from tallygrid.sources import change_log
from tallygrid.sources.change_log import ChangeLog, latest_version_reducer
from tallygrid.sources.published import publish
from tallygrid.sources.schemas import ACCOUNTS, GIFTS, SchemaError
from tallygrid.sources.stored_table import StoredTable
from tallygrid.sources.tables import read_table
from tallygrid.sources.workspace import fresh_folder, get_shared_dir
from tests.builders import account, to_arrow_table, make_df, gift, values


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    arrow_table = to_arrow_table(ACCOUNTS, [account(1)]).drop_columns(
        ["locale", "terminated"]
    )
    pq.write_table(
        arrow_table.append_column("terminated", [["0"]]),
        tmp_path / "users_data.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="locale is missing, expected string; terminated is string, expected int",
    ):
        read_table(spark, str(tmp_path), ACCOUNTS)


@pytest.mark.parametrize("as_int96", [False, True])
def test_timezone_aware_timestamps_are_read_in_utc(spark, tmp_path, as_int96):
    utc_timestamps = pa.array([datetime(2025, 3, 9, 2, 30, tzinfo=UTC)])
    arrow_table = (
        to_arrow_table(ACCOUNTS, [account(1)])
        .drop_columns("datecreated")
        .append_column("datecreated", utc_timestamps)
    )
    pq.write_table(
        arrow_table,
        tmp_path / "users_data.parquet",
        use_deprecated_int96_timestamps=as_int96,
    )
    assert values(read_table(spark, str(tmp_path), ACCOUNTS), "datecreated") == [
        ("2025-03-09 02:30:00",)
    ]


def test_fresh_folder_returns_unique_path_under_checkpoint_dir(spark):
    assert fresh_folder(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert fresh_folder(spark, "job") != fresh_folder(spark, "job")


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(get_shared_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn"))


def sales(spark, *rows):
    columns = dict(zip(("key", "store", "amount"), zip(*rows)))
    return spark.createDataFrame(
        pa.table(columns), "key long, store string, amount long"
    )


@pytest.fixture
def stored(spark, tmp_path):
    sales_df = sales(
        spark, (1, "a/b", 10), (None, None, 20), (3, "c", 30), (4, None, 40)
    )
    return StoredTable(spark, str(tmp_path), ["store"]).replace(
        sales_df, loads=1, owner="desk"
    )


def test_upsert_rewrites_only_affected_partitions(spark, stored):
    unaffected_folders = stored.folders([("c",)])
    snapshot_df = stored.read()
    stored.upsert(sales(spark, (None, None, 21), (5, "a/b", 50)), ["key"], loads=2)
    assert values(stored.read()) == [
        (None, None, 21),
        (1, "a/b", 10),
        (3, "c", 30),
        (4, None, 40),
        (5, "a/b", 50),
    ]
    assert stored.folders([("c",)]) == unaffected_folders
    assert stored.progress == {"loads": 2, "owner": "desk"}
    assert snapshot_df.count() == 4


def test_upsert_moves_row_across_partitions_and_drops_empty_partition(spark, stored):
    stored.upsert(sales(spark, (3, "d", 31)), ["key"], retired=stored.read([("c",)]))
    assert values(stored.read().filter("key = 3")) == [(3, "d", 31)]
    assert stored.folders([("c",)]) == []


def test_failed_write_leaves_table_and_progress_unchanged(stored):
    with pytest.raises(Exception, match="disk full"):
        stored.replace(
            stored.read().withColumn("amount", raise_error("disk full").cast("long")),
            loads=2,
        )
    assert stored.read().count() == 4
    assert stored.progress["loads"] == 1


def test_replaced_files_are_listed_as_unused_but_not_deleted(stored):
    first_write_dir = Path(stored.folders()[0]).parent
    stored.replace(stored.read().filter("key = 3"))
    assert stored.unused_folders() == [str(first_write_dir)]
    assert first_write_dir.is_dir()


def test_empty_table_preserves_columns(stored):
    empty_df = stored.replace(stored.read().limit(0)).read()
    assert (empty_df.columns, empty_df.collect()) == (["key", "store", "amount"], [])


@pytest.fixture(scope="module")
def warehouse_url(spark, tmp_path_factory):
    """Return the JDBC URL of a Derby database embedded in the Spark JVM and seeded with a small gifts table."""
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(warehouse_dir / "derby.log")
    )
    gifts_df = make_df(
        spark,
        GIFTS,
        [
            gift(n % 3 or None, "2025-03-09 02:30:00.000001", transactionid=n)
            for n in range(40)
        ],
    )
    gifts_df.write.jdbc(f"jdbc:derby:{warehouse_dir}/db;create=true", GIFTS)
    gifts_df.select(col("fromuserid").alias("userid")).write.jdbc(
        f"jdbc:derby:{warehouse_dir}/db", ACCOUNTS
    )
    return f"jdbc:derby:{warehouse_dir}/db"


def test_publish_replaces_output_only_on_success_and_retains_previous_version(
    spark, tmp_path
):
    path = str(tmp_path / "result")
    for row_count in (3, 2):
        publish(spark.range(row_count), path)
    with pytest.raises(Exception, match="broken"):
        publish(spark.range(1).selectExpr("raise_error('broken') IS NULL AS id"), path)
    [previous_version_dir] = (tmp_path / "_versions").glob("*.old")
    assert [
        spark.read.parquet(folder).count()
        for folder in (path, str(previous_version_dir))
    ] == [2, 3]


def test_publish_does_not_overwrite_unrelated_data(spark, tmp_path):
    (tmp_path / "ledger.csv").touch()
    with pytest.raises(FileExistsError, match="not an earlier result"):
        publish(spark.range(1), str(tmp_path))


def test_change_log_compaction_preserves_current_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "WRITES_PER_COMPACTION", 2)
    log = ChangeLog(spark, str(tmp_path), latest_version_reducer("id"), ["id"])
    for load_id in range(4):
        log.add(spark.range(load_id, 4).selectExpr("id", f"{load_id} AS load"))
    assert (
        values(log.current()) == [(0, 0), (1, 1), (2, 2), (3, 3)]
        and len(log.folders()) == 2
    )
