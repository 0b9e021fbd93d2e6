"""Read and write ledger CSV exports in the dialect used by relational warehouses.

Null is an empty field and an empty string is ``""``. Quotes are escaped by doubling, and quoted values may span lines.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources.schemas import get_schema_ddl

# Corrupt record column: holds the raw text of a record that does not match the schema, and is null otherwise.
RAW_LINE = "raw_line"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark always reads an empty field as null, but also any string equal to ``nullValue``, which defaults to the
# empty string. This sentinel uses Unicode noncharacters, so it should never match real data.
_NULL_VALUE_SENTINEL = "\uffff\ufffe"


def write_export(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory of CSV files that can be read back losslessly."""
    df.write.options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(output_dir)


def stream_exports(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream CSV files recursively from ``input_dir``, using the table's schema plus ``RAW_LINE``.

    A header that does not match the schema fails the job, since values would be loaded into the wrong columns.
    """
    reader = spark.readStream.schema(
        f"{get_schema_ddl(table)}, {RAW_LINE} string"
    ).options(**CSV_OPTIONS)
    return reader.csv(
        input_dir,
        recursiveFileLookup=True,
        enforceSchema=False,
        multiLine=True,
        nullValue=_NULL_VALUE_SENTINEL,
        columnNameOfCorruptRecord=RAW_LINE,
    )
