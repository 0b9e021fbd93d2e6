import pytest

from tallygrid import cli
from tests.builders import (
    account,
    account_change,
    checkout,
    gift,
    sheet_row,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command on one purchase and one gift and reads back the saved result."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    write_tables(
        tmp_path / "data",
        store_transaction=[checkout(1, "2023-04-01")],
        goodie_transaction=[gift(1, "2023-04-01", 7)],
        users_data=[account(1)],
        account_changes=[account_change(1, 1, locale="ja")],
        sheet_cells=sheet_row(4, 6, "2023-04-01"),
    )

    def run_command(command_line):
        args = [
            arg.format(data=tmp_path / "data", output=tmp_path / "output")
            for arg in command_line.split()
        ]
        cli.main([*args, "--save", str(tmp_path / "saved")])
        return spark.read.parquet(str(tmp_path / "saved"))

    return run_command


@pytest.mark.parametrize(
    "line, column, expected",
    [
        (
            "revenue_report {data} --report-date 2023-04-02 --output {output}",
            "pla_crown_rev",
            5,
        ),
        ("update_revenue {data} {output} --report-date 2023-04-02", "total_gross", 5),
        ("update_payers {data} {output} --report-date 2023-04-02", "new_payers", 1),
        ("backfill_history {data} {output}", "month", "2023-04-01"),
        ("merge_checkout_load {data} monday {output}", "deliveries", 1),
        ("merge_gift_load {data} {output}", "tier", "pla"),
        (
            "merge_account_load {data} {data} {output} --report-date 2023-04-02",
            "region",
            "ja",
        ),
        (
            "sheet_header_audit {data} --start-cell F4 --write-anchor 6 --layout-range A:C",
            "headers",
            1,
        ),
        ("follow gift_sessions {data} {output}", "bars", 10),
    ],
)
def test_commands_run_with_cli_arguments(run, line, column, expected):
    assert set(values(run(line), column)) == {(expected,)}


def test_help_lists_all_commands():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_commands())
