"""Compare each query that has a plain SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from tests.helpers import assert_matches_sql
from tonemill.queries import (
    batch_log,
    evaluation,
    examples,
    experiments,
    files,
    learning_curves,
    market,
    splitting,
    stored_model,
    streams,
    token_model,
)

QUERY_SQL_PAIRS = [
    (files.write_indexed_csv, files.INDEXED_POSTS_SQL),
    (files.head_sample, files.FIRST_POSTS_SQL),
    (splitting.select_text_label, splitting.TEXT_AND_LABEL_SQL),
    (splitting.make_batches, splitting.POST_BATCHES_SQL),
    (splitting.collate_batches, splitting.COLLATED_BATCHES_SQL),
    (examples.masking_audit, examples.MASKING_COUNTS_SQL),
    (token_model.fit_token_model, token_model.NEIGHBOUR_COUNTS_SQL),
    (token_model.token_context_weights, token_model.CONTEXT_WEIGHTS_SQL),
    (token_model.score_masked_tokens, token_model.BLOCK_LOSSES_SQL),
    (token_model.token_model_epoch_curve, token_model.VALIDATION_CURVE_SQL),
    (stored_model.model_tables, stored_model.WEIGHTS_WITH_TOKENS_SQL),
    (stored_model.classifier_logits, stored_model.HEAD_LOGITS_SQL),
    (evaluation.predict_class, evaluation.PREDICTIONS_SQL),
    (evaluation.cross_entropy, evaluation.EXAMPLE_LOSSES_SQL),
    (evaluation.evaluation_accuracy, evaluation.PASS_ACCURACY_SQL),
    (evaluation.confusion_report, evaluation.CONFUSION_SQL),
    (evaluation.roc_auc, evaluation.AREA_UNDER_CURVE_SQL),
    (evaluation.hardest_examples, evaluation.CONFIDENT_MISTAKES_SQL),
    (evaluation.accuracy_by_author, evaluation.AUTHOR_ACCURACY_SQL),
    (evaluation.prediction_flips, evaluation.PREDICTION_FLIPS_SQL),
    (batch_log.epoch_loss, batch_log.PASS_LOSSES_SQL),
    (batch_log.perplexity, batch_log.PERPLEXITY_SQL),
    (batch_log.running_metrics, batch_log.RUNNING_METRICS_SQL),
    (batch_log.log_metrics, batch_log.METRIC_LOG_SQL),
    (batch_log.step_timing, batch_log.STEP_TIMING_SQL),
    (batch_log.epoch_timing, batch_log.EPOCH_TIMING_SQL),
    (learning_curves.epoch_history, learning_curves.EPOCH_HISTORY_SQL),
    (learning_curves.best_epoch_by_loss, learning_curves.LOWEST_LOSS_SQL),
    (learning_curves.best_epoch_by_accuracy, learning_curves.HIGHEST_ACCURACY_SQL),
    (learning_curves.checkpoint_epochs, learning_curves.CHECKPOINTS_SQL),
    (learning_curves.resume_points, learning_curves.RESUME_POINTS_SQL),
    (learning_curves.repair_step_series, learning_curves.STEP_SERIES_SQL),
    (experiments.run_summary, experiments.RUN_SUMMARY_SQL),
    (experiments.run_leaderboard, experiments.LEADERBOARD_SQL),
    (experiments.hyperparameter_effects, experiments.HYPERPARAMETER_EFFECTS_SQL),
    (experiments.publish_latest_model, experiments.PUBLISHED_MODELS_SQL),
    (experiments.promote_best_model, experiments.MODEL_VERSIONS_SQL),
    (experiments.stage_lineage, experiments.LINEAGE_SQL),
    (market.market_index_records, market.INDEX_RECORDS_SQL),
    (market.market_index_upsert, market.DAILY_INDEX_SQL),
    (market.sentiment_index_correlation, market.LAGGED_CORRELATION_SQL),
    (streams.stream_training_progress, streams.TRAINING_PROGRESS_SQL),
    (streams.stream_best_checkpoint, streams.BEST_CHECKPOINTS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
