"""Queries for fitting and scoring the neighbour-count model on a masked dataset."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators.contexts import context_weights
from tonemill.operators.neighbours import (
    FIXED_MIXTURE_SMOOTHING,
    NeighbourModel,
    compute_block_losses,
    count_observations,
    explode_selected_positions,
)
from tonemill.plans import language_model
from tonemill.queries.inputs import BLOCK_TOKEN_IDS
from tonemill.sources.scratch import new_scratch_path
from tonemill.sources.tables import read_table

OBSERVATIONS_SQL = """
positions AS (
    SELECT block_id, split, epoch, labels[i] AS token,
           coalesce(input_ids[i - 1], 8191) AS left_id, coalesce(input_ids[i + 1], 8191) AS right_id
    FROM (SELECT *, generate_subscripts(labels, 1) AS i FROM masked_blocks) WHERE labels[i] != -100
), observations AS (
    SELECT * FROM (
        SELECT epoch, unnest(['alone', 'left', 'right']) AS side,
               unnest([-1, left_id, right_id]) AS context, token
        FROM positions WHERE split = 'train')
    WHERE context != 8191
)"""

# Scores each ``held_out`` row using counts from the ``known`` rows with the same ``model``.
POSITION_LOSSES_SQL = """
counts AS (SELECT model, side, context, token, count(*) AS n FROM known GROUP BY ALL),
totals AS (SELECT model, side, context, count(*) AS n FROM known GROUP BY ALL),
losses AS (
    SELECT h.*, (coalesce(a.n, 0) + 1) / (coalesce(ta.n, 0) + 8192) AS u,
           -ln(0.4 * coalesce(coalesce(l.n, 0) / tl.n, u) + 0.4 * coalesce(coalesce(r.n, 0) / tr.n, u)
               + 0.2 * u) AS loss
    FROM held_out h
    LEFT JOIN counts a ON a.model = h.model AND a.side = 'alone' AND a.token = h.token
    LEFT JOIN counts l ON l.model = h.model AND l.side = 'left' AND l.context = left_id AND l.token = h.token
    LEFT JOIN counts r
           ON r.model = h.model AND r.side = 'right' AND r.context = right_id AND r.token = h.token
    LEFT JOIN totals ta ON ta.model = h.model AND ta.side = 'alone'
    LEFT JOIN totals tl ON tl.model = h.model AND tl.side = 'left' AND tl.context = left_id
    LEFT JOIN totals tr ON tr.model = h.model AND tr.side = 'right' AND tr.context = right_id
)"""


def fit_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-epoch unigram and neighbour co-occurrence counts for each masked token."""
    masked = read_table(spark, data_dir, "masked_blocks")
    return language_model.store_epoch_counts(
        masked, BLOCK_TOKEN_IDS, new_scratch_path(spark, "token-model")
    )


NEIGHBOUR_COUNTS_SQL = (
    f"WITH {OBSERVATIONS_SQL} SELECT *, count(*) AS n FROM observations GROUP BY ALL"
)


def token_context_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each token's neighbours by positive pointwise mutual information (PPMI)."""
    train = read_table(spark, data_dir, "masked_blocks").filter("split = 'train'")
    return context_weights(
        count_observations(
            explode_selected_positions(train, BLOCK_TOKEN_IDS, []), BLOCK_TOKEN_IDS
        )
    )


CONTEXT_WEIGHTS_SQL = f"""
WITH {OBSERVATIONS_SQL},
pairs AS (SELECT side, context, token, count(*) AS n FROM observations WHERE side != 'alone' GROUP BY ALL),
contexts AS (SELECT side, context, sum(n) ** 0.75 AS mass FROM pairs GROUP BY ALL)
SELECT token, side, context,
       ln(n / sum(n) OVER (PARTITION BY token) * (SELECT sum(mass) FROM contexts) / mass) AS ppmi
FROM pairs JOIN contexts USING (side, context) QUALIFY ppmi > 0
"""


def score_masked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-entropy of each validation and test block using a model fitted on all epochs."""
    masked = read_table(spark, data_dir, "masked_blocks")
    train = explode_selected_positions(
        masked.filter("split = 'train'"), BLOCK_TOKEN_IDS, []
    )
    model = NeighbourModel.fit(train, BLOCK_TOKEN_IDS, FIXED_MIXTURE_SMOOTHING)
    return compute_block_losses(
        masked.filter("split IN ('val', 'test')"), model, ["block_id", "epoch", "split"]
    )


BLOCK_LOSSES_SQL = f"""
WITH {OBSERVATIONS_SQL},
known AS (SELECT 0 AS model, * FROM observations),
held_out AS (SELECT 0 AS model, * FROM positions WHERE split != 'train'),
{POSITION_LOSSES_SQL}
SELECT block_id, epoch, split, count(loss) AS n, coalesce(sum(loss), 0) AS loss_sum
FROM masked_blocks LEFT JOIN losses USING (block_id, epoch, split)
WHERE split != 'train' GROUP BY ALL
"""


def token_model_epoch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation loss and perplexity per epoch from cumulative counts, and flag the best epoch."""
    masked = read_table(spark, data_dir, "masked_blocks")
    return language_model.validation_curve(
        masked, BLOCK_TOKEN_IDS, FIXED_MIXTURE_SMOOTHING
    )


VALIDATION_CURVE_SQL = f"""
WITH {OBSERVATIONS_SQL},
held_out AS (SELECT epoch AS model, * FROM positions WHERE split = 'val'),
known AS (SELECT * FROM (SELECT DISTINCT model FROM held_out) JOIN observations ON epoch <= model),
{POSITION_LOSSES_SQL},
batches AS (
    SELECT epoch, count(*) AS n, sum(loss) AS total
    FROM (SELECT block_id, epoch, (row_number() OVER (PARTITION BY epoch ORDER BY block_id) - 1) // 16 AS b
          FROM masked_blocks WHERE split = 'val')
    JOIN losses USING (block_id, epoch) GROUP BY epoch, b
)
SELECT epoch, sum(n)::BIGINT AS n, avg(total / n) AS val_loss, exp(sum(total) / sum(n)) AS perplexity,
       row_number() OVER (ORDER BY avg(total / n), epoch) = 1 AS is_best
FROM batches GROUP BY epoch
"""


def fill_masked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely token and the true token's probability at each masked test position."""
    return language_model.fill_test_blocks(
        read_table(spark, data_dir, "masked_blocks"), BLOCK_TOKEN_IDS
    )
