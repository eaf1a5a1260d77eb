"""Test helpers for reading and comparing rows."""

import math
import os

import duckdb
import pyarrow.parquet as pq


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(df):
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row.values()) for row in rows(df)]


def unmask_ids(row):
    return [
        input_id if label == -100 else label
        for input_id, label in zip(row["input_ids"], row["labels"])
    ]


def close(a, b):
    if isinstance(a, float) and isinstance(b, float | int):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-12
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(close, a, b))
    return a == b


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0:.5g}" for value in row if isinstance(value, float)
    ]


def assert_rows(df, expected):
    """Assert that ``df`` has the expected rows in any order, with a tolerance for floats."""
    actual, expected = sorted(collect_tuples(df), key=_sort_key), sorted(
        expected, key=_sort_key
    )
    assert [pair for pair in zip(actual, expected) if not close(*pair)][:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as conn:
        for file in os.listdir(data_dir):
            conn.execute(
                f"CREATE VIEW {file.removesuffix('.parquet')} AS FROM '{data_dir}/{file}'"
            )
        result = conn.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())


def assert_binomial(count, trials, probability):
    """Assert that ``count`` is within five standard deviations of the binomial mean."""
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def expected_split_sizes(n):
    n_val = -(-n // 5)
    n_test = -(-(n - n_val) * 15 // 100)
    return {"train": n - n_val - n_test, "val": n_val, "test": n_test}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_job_count(spark):
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def collect_shuffle_stats(df):
    """Run a query planned without AQE and return the columns and row count of each shuffle."""
    df.collect()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            stats.append(
                (
                    list(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return stats
