"""Queries for ingesting CSV files and exporting the corpus."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.selection import take_first_rows
from tonemill.plans import files
from tonemill.queries.inputs import extract_csv_files
from tonemill.sources.indexed_csv import read_export
from tonemill.sources.labeled_csv import scan_files, validate_files
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import read_table


def read_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid records from the input files into typed columns and quarantine invalid ones."""
    records = files.ingest_files(
        spark, extract_csv_files(spark, data_dir), new_scratch_path(spark, "records")
    )
    return records.drop("file_name", "position", "n_bytes")


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each input file that are malformed or unusable for training."""
    scanned = scan_files(spark, extract_csv_files(spark, data_dir))
    return validate_files(scanned, read_table(spark, data_dir, "csv_files"))


def write_indexed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full corpus as CSV with a sequential index, then read the export back."""
    output_path = new_scratch_path(spark, "export")
    files.export_corpus(read_table(spark, data_dir, "posts"), output_path)
    return read_export(spark, output_path)


INDEXED_POSTS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS idx, sentiment, ids,
       nullif(date_text, '') AS date_text, nullif(flag, '') AS flag,
       nullif(user_name, '') AS user_name, nullif(text, '') AS text
FROM posts
"""


def csv_smoke_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test CSV I/O: export the first 1,000 input records and return them with the total record count."""
    output_path = new_scratch_path(spark, "smoke")
    model_name = "sentiment"
    total = files.smoke_export(
        spark, extract_csv_files(spark, data_dir), output_path, model_name
    )
    return read_export(
        spark, files.smoke_export_path(output_path, model_name)
    ).selectExpr("*", f"{total}L AS n_total")


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 posts in file order as a preview of the corpus."""
    return take_first_rows(read_table(spark, data_dir, "posts"), ["row_id"], 1000)


FIRST_POSTS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS idx, * FROM posts ORDER BY row_id LIMIT 1000
"""
