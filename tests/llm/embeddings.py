"""Small embedding tables for tests. All values and labels are synthetic."""

import math

import numpy as np
import pyarrow as pa

from tests.llm import corpora

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
EMBEDDING_DIM = 6


def numbered(matrix, n_labels=3):
    return [
        (vec_id, vector.tolist(), vec_id % n_labels)
        for vec_id, vector in enumerate(np.float32(matrix))
    ]


def awkward():
    """Build rows with nulls in every column, invalid, zero and tiny vectors, and duplicate vectors, rows and ids."""
    rows = numbered(np.random.default_rng(0).normal(size=(120, EMBEDDING_DIM)).round(1))
    dup_vector = rows[3][1]
    tail = [1.0] * (EMBEDDING_DIM - 1)
    invalid = [
        None,
        [],
        [1.0],
        [0.5] * 5000,
        *([bad_value, *tail] for bad_value in (None, math.nan, math.inf)),
    ]
    extreme = [
        [0.0] * EMBEDDING_DIM,
        [-0.0] * EMBEDDING_DIM,
        [2.0**-140] * EMBEDDING_DIM,
        [0.0, *tail],
        [-0.0, *tail],
    ]
    rows += [(200 + 10 * i, vector, 1) for i, vector in enumerate([*invalid, *extreme])]
    rows += [(400 + i, dup_vector, i % 2) for i in range(12)]
    rows += [
        rows[10],
        rows[10],
        (10, rows[11][1], 0),
        (20, [-9.0, *tail], 2),
        (-(10**18), dup_vector, 0),
    ]
    return [
        *rows,
        (500, dup_vector, None),
        (None, dup_vector, 1),
        (None, [9.0, -9.0] * 3, 1),
        (None, None, None),
    ]


def is_valid_vector(vector, dim):
    return (
        vector is not None
        and len(vector) == dim
        and all(x is not None and math.isfinite(x) for x in vector)
    )


def table(rows):
    return corpora.table(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows],
        EMBEDDINGS_SCHEMA,
        clashing=True,
    )


def make_embeddings_df(spark, rows):
    """Build an embeddings DataFrame with extra columns that conflict with the operators' internal names."""
    extra_columns = "vector code copies block home gap row_no is_anchor windows place whitened n_links".split()
    return spark.createDataFrame(table(rows)).selectExpr(
        "*", *(f"'extra' AS {name}" for name in extra_columns)
    )
