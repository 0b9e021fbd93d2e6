"""Queries that check and run report folders and validate requests, over a directory of Parquet tables."""

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from tallygrid.functions.periods import REPORT_DATE
from tallygrid.operators.joins import union_all
from tallygrid.operators.reuse import checkpoint_to_parquet
from tallygrid.sources.published import publish
from tallygrid.sources.schemas import REPORT_FILES, REQUESTS
from tallygrid.sources.tables import Tables, read_table
from tallygrid.sources.workspace import fresh_folder

STARTER_FOLDER = "kpi_sql"
