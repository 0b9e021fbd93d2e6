"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame

CHECKOUTS = "store_transaction"
BOOKINGS = "diamond_transactions"
MOVEMENTS = "diamond_transactions_est"
GIFTS = "goodie_transaction"
ACCOUNTS = "users_data"
REPORT_ROWS = "report_rows"
SHEET_CELLS = "sheet_cells"
REQUESTS = "report_requests"
REPORT_FILES = "report_files"
ACCOUNT_CHANGES = "account_changes"
SHEET_RANGES = "sheet_ranges"

LEDGERS = (CHECKOUTS, BOOKINGS, MOVEMENTS, GIFTS)
WAREHOUSE_TABLES = (*LEDGERS, ACCOUNTS)

TABLE_SCHEMAS = {
    CHECKOUTS: {
        "transactionid": "bigint",
        "userid": "bigint",
        "touserid": "bigint",
        "storename": "string",
        "amountdollars": "decimal(18,4)",
        "datecreated": "timestamp_ntz",
        "status": "string",
        "productid": "bigint",
        "amountbars": "bigint",
        "exttransactionid": "string",
        "dateloaded": "timestamp_ntz",
    },
    BOOKINGS: {
        "transactionid": "bigint",
        "exttransactionid": "string",
        "status": "string",
        "totaldiamonds": "decimal(18,4)",
        "datecreated": "timestamp_ntz",
        "dateloaded": "timestamp_ntz",
    },
    MOVEMENTS: {
        "transactionid": "bigint",
        "userid": "bigint",
        "totaldiamonds": "decimal(18,4)",
        "datecreated": "timestamp_ntz",
        "status": "string",
        "type": "string",
        "dateloaded": "timestamp_ntz",
    },
    GIFTS: {
        "transactionid": "bigint",
        "fromuserid": "bigint",
        "touserid": "bigint",
        "amountbars": "bigint",
        "reserved_int_5": "int",
        "datecreated": "timestamp_ntz",
        "dateloaded": "timestamp_ntz",
    },
    ACCOUNTS: {
        "userid": "bigint",
        "locale": "string",
        "language": "string",
        "country": "string",
        "terminated": "int",
        "globalspenderrank": "int",
        "datecreated": "timestamp_ntz",
    },
    REPORT_ROWS: {
        "result_id": "bigint",
        "sql_key": "string",
        "dt": "timestamp_ntz",
        "region": "string",
        "metrics": "array<struct<metric:string,raw_text:string>>",
    },
    SHEET_CELLS: {
        "spreadsheet_id": "string",
        "sheet_name": "string",
        "row_no": "int",
        "col_no": "int",
        "cell_text": "string",
    },
    REQUESTS: {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    REPORT_FILES: {"file_path": "string", "file_text": "string"},
    ACCOUNT_CHANGES: {
        "change_id": "bigint",
        "userid": "bigint",
        "locale": "string",
        "language": "string",
        "country": "string",
        "terminated": "int",
        "globalspenderrank": "int",
        "changed_at": "timestamp_ntz",
        "dateloaded": "timestamp_ntz",
    },
    SHEET_RANGES: {
        "fetch_id": "bigint",
        "spreadsheet_id": "string",
        "range_text": "string",
        "cell_values": "array<array<string>>",
    },
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark's readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the table's schema and select the declared columns.

    Passing a schema to the Parquet reader would silently fill a missing column with nulls, so the actual
    columns are compared with the declared ones instead.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in TABLE_SCHEMAS[table].items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
    return df.select(*TABLE_SCHEMAS[table])
