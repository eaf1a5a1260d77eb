"""Parse stored API responses for a daily market sentiment index, from 0 (fear) to 100 (greed)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.functions.dates import parse_day_month_year
from tonemill.operators.selection import get_latest_per_key
from tonemill.operators.spreading import spread

RECORD_SCHEMA = "value string, value_classification string, timestamp string"
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# The most recently fetched response takes precedence.
REVISION_ORDER = ("fetched_at", "fetch_id")


def explode_json_records(
    df: DataFrame, payload_col: str, schema: str, field: str = "data"
) -> DataFrame:
    """Explode the array ``field`` of each payload into one row per element, with its 0-based ``pos``.

    A payload that is not exactly one complete JSON object produces no rows. An element that is not
    an object produces a row of nulls.
    """
    # A single type mismatch invalidates a typed array, so fall back to parsing each element separately.
    records = F.coalesce(
        _parse_json_array(payload_col, field, f"struct<{schema}>"),
        F.transform(
            _parse_json_array(payload_col, field, "string"),
            lambda element: F.from_json(element, schema),
        ),
    )
    exploded_df = df.select("*", F.posexplode(records).alias("pos", "_record"))
    return exploded_df.select("*", "_record.*").drop(payload_col, "_record")


def _parse_json_array(payload_col: str, field: str, element_type: str) -> Column:
    """Parse the array ``field``, returning null unless the payload is exactly one complete JSON object.

    Spark's parser accepts truncated objects and ignores trailing content. To detect both, the payload
    is wrapped in an array with a trailing sentinel, which parses only after exactly one complete value.
    """
    sentinel_sql = f"xxhash64({payload_col})"
    wrapped_sql = (
        f"""'[' || {payload_col} || ',{{"_seal":' || {sentinel_sql} || '}}]'"""
    )
    wrapper_schema = f"array<struct<`{field}`: array<{element_type}>, _seal: bigint>>"
    validator_sql = f"parts -> IF(size(parts) = 2 AND parts[1]._seal = {sentinel_sql}, parts[0].`{field}`, NULL)"
    return F.expr(
        f"transform(array(from_json({wrapped_sql}, '{wrapper_schema}', {STRICT_JSON_OPTIONS})), {validator_sql})[0]"
    )


def parse_index_records(payloads_df: DataFrame) -> DataFrame:
    """Parse all records from all responses. Malformed dates and values become null; nothing is trimmed."""
    value_sql = (
        r"CASE WHEN value RLIKE r'^0*([0-9]{1,2}|100)\z' THEN CAST(value AS int) END"
    )
    return explode_json_records(
        spread(payloads_df, "fetch_id"), "payload", RECORD_SCHEMA
    ).select(
        "fetch_id",
        "fetched_at",
        "pos",
        parse_day_month_year("timestamp").alias("index_day"),
        F.expr(f"{value_sql} AS index_value"),
        F.col("value_classification").alias("classification"),
    )


def daily_index(payloads_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each day. Ties within a response go to the first record."""
    valid_df = parse_index_records(payloads_df).filter(
        "index_day IS NOT NULL AND index_value IS NOT NULL"
    )
    latest_df = get_latest_per_key(valid_df, ["index_day"], [*REVISION_ORDER, "-pos"])
    return latest_df.select(
        "index_day", "index_value", "classification", "fetch_id", "fetched_at"
    )
