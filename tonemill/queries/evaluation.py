"""Evaluation reports based on classifier logits for validation and test examples."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import evaluation
from tonemill.sources.tables import read_table

SCORED_EXAMPLES_SQL = """
examples AS (
    SELECT *, if(len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]),
                 logits::DOUBLE[], NULL) AS z,
           list_max(z) AS top, (z[2] > z[1])::INT AS prediction,
           if(label IN (0, 1), top - z[label + 1] + ln(exp(z[1] - top) + exp(z[2] - top)), NULL) AS loss
    FROM (SELECT DISTINCT * FROM eval_logits)
), usable AS (SELECT *, prediction = label AS is_right FROM examples WHERE loss IS NOT NULL)"""


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's predicted class, top logit and positive-class probability."""
    return evaluation.predictions(read_table(spark, data_dir, "eval_logits"))


PREDICTIONS_SQL = f"""
WITH {SCORED_EXAMPLES_SQL}
SELECT run_key, epoch, split, row_id, prediction, top AS top_logit,
       exp(z[2] - top) / (exp(z[1] - top) + exp(z[2] - top)) AS p_positive
FROM examples
"""


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each example's cross-entropy loss, which is numerically stable for large logits."""
    return evaluation.compute_example_losses(read_table(spark, data_dir, "eval_logits"))


EXAMPLE_LOSSES_SQL = f"WITH {SCORED_EXAMPLES_SQL} SELECT run_key, epoch, split, row_id, loss FROM examples"


def evaluation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy, loss and number of skipped examples for each evaluation pass."""
    return evaluation.accuracy(read_table(spark, data_dir, "eval_logits"))


PASS_ACCURACY_SQL = f"""
WITH {SCORED_EXAMPLES_SQL},
batches AS (SELECT run_key, epoch, split, batch_no, avg(loss) AS loss FROM usable GROUP BY ALL),
means AS (SELECT run_key, epoch, split, avg(loss) AS mean_loss FROM batches GROUP BY ALL)
SELECT run_key, epoch, split, count(loss) AS n, count(*) - count(loss) AS n_skipped,
       count(loss) FILTER (prediction = label) AS n_correct, 100 * n_correct / nullif(n, 0) AS accuracy,
       mean_loss, avg(loss) AS pooled_loss
FROM examples LEFT JOIN means USING (run_key, epoch, split) GROUP BY run_key, epoch, split, mean_loss
"""


def confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for each evaluation pass."""
    return evaluation.compute_confusion_matrix(
        read_table(spark, data_dir, "eval_logits")
    )


CONFUSION_SQL = f"""
WITH {SCORED_EXAMPLES_SQL}
SELECT *, tp / nullif(tp + fp, 0) AS pos_precision, tp / nullif(tp + fn, 0) AS pos_recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT run_key, epoch, split,
             count(*) FILTER (is_right AND label = 1) AS tp,
             count(*) FILTER (NOT is_right AND label = 0) AS fp,
             count(*) FILTER (NOT is_right AND label = 1) AS fn,
             count(*) FILTER (is_right AND label = 0) AS tn
      FROM usable GROUP BY ALL)
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, a threshold-independent ranking metric, for each evaluation pass."""
    return evaluation.compute_roc_auc(read_table(spark, data_dir, "eval_logits"))


AREA_UNDER_CURVE_SQL = f"""
WITH {SCORED_EXAMPLES_SQL}
SELECT run_key, epoch, split, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank FROM usable
      WINDOW scores AS (PARTITION BY run_key, epoch, split ORDER BY z[2] - z[1]))
GROUP BY run_key, epoch, split
"""


def hardest_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most confident misclassifications of each evaluation pass, with their texts."""
    eval_logits = read_table(spark, data_dir, "eval_logits")
    posts = read_table(spark, data_dir, "posts")
    return evaluation.find_hardest_examples(eval_logits, posts)


CONFIDENT_MISTAKES_SQL = f"""
WITH {SCORED_EXAMPLES_SQL},
mistakes AS (SELECT *, z[prediction + 1] - z[label + 1] AS margin FROM usable WHERE NOT is_right)
SELECT run_key, epoch, split,
       (row_number() OVER (PARTITION BY run_key, epoch, split ORDER BY margin DESC, row_id))::INT AS place,
       row_id, label, margin, text
FROM mistakes LEFT JOIN posts USING (row_id) QUALIFY place <= 10
"""


def accuracy_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by author to check whether one high-volume account dominates the metric."""
    eval_logits = read_table(spark, data_dir, "eval_logits")
    posts = read_table(spark, data_dir, "posts")
    return evaluation.compute_accuracy_by_author(eval_logits, posts)


AUTHOR_ACCURACY_SQL = f"""
WITH {SCORED_EXAMPLES_SQL}
SELECT split, user_name, count(*) AS n, count(DISTINCT row_id) AS n_posts,
       100 * avg(is_right::INT) AS accuracy, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM usable LEFT JOIN posts USING (row_id) GROUP BY split, user_name
"""


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation predictions that flip between correct and incorrect from one epoch to the next."""
    return evaluation.count_prediction_flips(read_table(spark, data_dir, "eval_logits"))


PREDICTION_FLIPS_SQL = f"""
WITH {SCORED_EXAMPLES_SQL}
SELECT b.run_key, b.epoch,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS n_learned,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS n_forgotten,
       count(*) FILTER (a.is_right AND b.is_right) AS n_still_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS n_still_wrong
FROM usable a JOIN usable b ON a.run_key = b.run_key AND a.row_id = b.row_id AND a.epoch + 1 = b.epoch
WHERE a.split = 'val' AND b.split = 'val' GROUP BY ALL
"""


def accuracy_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each pass's accuracy to distinguish gains from noise."""
    return evaluation.compute_accuracy_interval(
        read_table(spark, data_dir, "eval_logits")
    )
