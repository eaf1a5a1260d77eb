"""Queries for the market sentiment index and its relationship to post sentiment."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import market
from tonemill.operators.scoring import score_feed
from tonemill.plans.market import DailyIndex
from tonemill.sources.market_index import daily_index, parse_index_records
from tonemill.sources.model_store import StoredModel
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import read_table
from tonemill.streaming.arrivals import in_loads


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_payloads")


def market_index_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored JSON responses into one typed row per record, skipping malformed responses."""
    return parse_index_records(_read_payloads(spark, data_dir)).drop("fetched_at")


INDEX_RECORDS_SQL = """
WITH lists AS (
    SELECT fetch_id, json_extract(if(json_valid(payload), payload, NULL), '$.data[*]') AS records
    FROM index_payloads
), records AS (SELECT fetch_id, generate_subscripts(records, 1) AS place, unnest(records) AS r FROM lists)
SELECT fetch_id, (place - 1)::INT AS pos,
       if(regexp_full_match(r ->> 'timestamp', '[0-9]{2}-[0-9]{2}-[0-9]{4}'),
          try_strptime(r ->> 'timestamp', '%d-%m-%Y')::DATE, NULL) AS index_day,
       try_cast(regexp_extract(r ->> 'value', '^0*([0-9]{1,2}|100)$', 1) AS INT) AS index_value,
       r ->> 'value_classification' AS classification
FROM records
"""


def market_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert overlapping responses into a table with one index value per day."""
    index = DailyIndex(spark, new_scratch_path(spark, "daily-index"))
    for batch in in_loads(_read_payloads(spark, data_dir), "fetch_id"):
        index.apply(batch)
    return index.read()


DAILY_INDEX_SQL = f"""
SELECT index_day, index_value, classification, fetch_id, fetched_at
FROM ({INDEX_RECORDS_SQL}) JOIN index_payloads USING (fetch_id)
WHERE index_day IS NOT NULL AND index_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY index_day ORDER BY fetched_at DESC, fetch_id DESC, pos) = 1
"""


def daily_sentiment_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feed posts with the stored model and join the daily share of positive posts to the index."""
    dated_posts = read_table(spark, data_dir, "live_posts").filter(
        "created_at IS NOT NULL"
    )
    scored = score_feed(dated_posts, StoredModel(spark, data_dir).classifier())
    return market.join_daily_index(scored, daily_index(_read_payloads(spark, data_dir)))


def sentiment_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate labelled sentiment with the index at leads and lags of up to seven days."""
    index = daily_index(_read_payloads(spark, data_dir))
    return market.compute_lagged_correlation(
        read_table(spark, data_dir, "posts"), index
    )


LAGGED_CORRELATION_SQL = f"""
WITH shares AS (
    SELECT try_strptime(concat_ws(' ', f[2], f[3], f[6]), '%b %d %Y')::DATE AS day,
           avg((sentiment > 2)::INT) AS share
    FROM (SELECT sentiment, string_split(date_text, ' ') AS f FROM posts WHERE sentiment IS NOT NULL
          AND regexp_full_match(date_text, '[^ ]+ [A-Z][a-z][a-z] [0-9][0-9] [^ ]+ [^ ]+ [0-9]{{4}}'))
    GROUP BY day
), pairs AS (SELECT index_day - day AS lag, share, index_value FROM shares JOIN ({DAILY_INDEX_SQL})
             ON index_day BETWEEN day - 7 AND day + 7)
SELECT lag::INT AS lag_days, count(share) AS n_days,
       if(count(DISTINCT share) > 1 AND count(DISTINCT index_value) > 1, corr(share, index_value), NULL)
           AS correlation
FROM range(-7, 8) lags(lag) LEFT JOIN pairs USING (lag) GROUP BY lag
"""
