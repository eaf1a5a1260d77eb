"""Command-line interface. Each subcommand is a function whose parameters define its options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tonemill import queries
from tonemill.config import (
    LOG_INTERVAL,
    HeadConfig,
    MinibatchConfig,
    MlmConfig,
    RetrainingConfig,
    SentimentConfig,
)
from tonemill.models.tokenizer import Tokenizer
from tonemill.operators import drift, experiments
from tonemill.plans import datasets, files, inference, retraining, stages, tracking
from tonemill.plans.head_tuning import HeadTuning, logged_curve, tune_in_minibatches
from tonemill.plans.sentiment import HeadTraining
from tonemill.session import create_session
from tonemill.sources.labeled_csv import CsvLayout
from tonemill.sources.model_store import ModelStore, StoredModel
from tonemill.sources.tables import SCHEMAS
from tonemill.sources.versions import VersionedFolder
from tonemill.streaming import feed, ingest, runs
from tonemill.streaming.arrivals import arriving_files, arriving_rows
from tonemill.streaming.jobs import StreamConfig

COMMANDS: dict[str, Callable] = {}

HELP = {
    "csv_folder": "folder of labelled CSV files",
    "posts": "Parquet table of labelled posts",
    "live_posts": "Parquet table or arrival folder of the post feed",
    "annotations": "Parquet table or arrival folder of human verdicts",
    "batch_log": "arrival folder of per-batch results",
    "metric_points": "arrival folder of metric points",
    "run_table": "Parquet table of runs",
    "data_dir": "folder of the Parquet tables",
    "output": "folder to write to",
    "tokenizer": "stored model whose vocabulary to use",
    "base_model": "stored model to start from",
    "model": "stored model to apply",
    "model_name": "name to store the model under",
    "run_id": "name of the run; a stopped run goes on from its checkpoint",
    "lowercase": "lowercase texts before tokenizing",
    "encoder": "what of stage one the text vectors are made from: frequency (default) or context",
    "steps": "show the train steps instead, also of an unfinished run",
    "interval": "batches from one row to the next; default: %(default)r",
    "parameter": "default: %(default)r",
    "name": "a query listed in the README",
}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _tokenizer(spark: SparkSession, path: str, lowercase: bool = False) -> Tokenizer:
    saved_tokenizer = StoredModel(spark, path).tokenizer
    return (
        Tokenizer(saved_tokenizer.vocabulary, lowercase=True)
        if lowercase
        else saved_tokenizer
    )


def _get_current_examples_uri(spark: SparkSession, output: str) -> str:
    return VersionedFolder(spark, output).current().link(datasets.EXAMPLES_TABLE).uri


@command
def smoke_test(spark, csv_folder, output, model_name, layout: CsvLayout):
    """Count the labelled records and export the first 1,000 to verify input and output."""
    print(
        f"{files.smoke_export(spark, csv_folder, output, model_name, layout=layout):,} good records"
    )


@command
def ingest_csv(spark, csv_folder, output, layout: CsvLayout):
    """Ingest valid records from labelled CSV files and show the byte ranges of quarantined records."""
    files.ingest_files(spark, csv_folder, output, layout)
    return files.read_quarantine(spark, output)


@command
def export_csv(spark, posts, output):
    """Export the corpus as indexed UTF-8 CSV."""
    print(files.export_corpus(_read(spark, posts, "posts"), output))


@command
def build_mlm_dataset(
    spark, posts, tokenizer, output, config: MlmConfig, lowercase=False
):
    """Write a split, packed, masked and batched MLM dataset and print its path."""
    corpus_df = _read(spark, posts, "posts")
    datasets.build_mlm_dataset(
        corpus_df, _tokenizer(spark, tokenizer, lowercase), output, config
    )
    print(_get_current_examples_uri(spark, output))


@command
def build_sentiment_dataset(
    spark, posts, tokenizer, output, config: SentimentConfig, lowercase=False
):
    """Write a split and batched dataset of fixed-length examples and print its path."""
    corpus_df = _read(spark, posts, "posts")
    datasets.build_classification_dataset(
        corpus_df, _tokenizer(spark, tokenizer, lowercase), output, config
    )
    print(_get_current_examples_uri(spark, output))


@command
def train_language_model(
    spark,
    csv_folder,
    tokenizer,
    output,
    model_name,
    config: MlmConfig,
    layout: CsvLayout,
    run_id=None,
    lowercase=False,
):
    """Stage one: train a masked language model on labelled files and publish it."""
    loaded_tokenizer = _tokenizer(spark, tokenizer, lowercase)
    return stages.run_stage_one(
        spark, csv_folder, output, loaded_tokenizer, model_name, config, run_id, layout
    )


@command
def resume_language_model(spark, output, model_name, run_id):
    """Resume an interrupted stage-one run with its original data and parameters."""
    return stages.resume_stage_one(spark, output, model_name, run_id)


@command
def train_sentiment(
    spark,
    csv_folder,
    base_model,
    output,
    model_name,
    config: HeadConfig,
    layout: CsvLayout,
    run_id=None,
):
    """Stage two: train a sentiment head on labelled files and publish the model."""
    return stages.run_stage_two(
        spark, csv_folder, output, base_model, model_name, config, run_id, layout
    )


@command
def train_both(spark, posts, tokenizer, output, model_name, run_id, encoder=None):
    """Run both stages; the classifier is published as <model-name>-sentiment."""
    corpus_df = _read(spark, posts, "posts")
    loaded_tokenizer = _tokenizer(spark, tokenizer)
    model_names = (model_name, f"{model_name}-sentiment")
    config = HeadConfig(encoder=encoder or HeadConfig.encoder)
    return stages.run_both_stages(
        corpus_df, loaded_tokenizer, output, *model_names, run_id, head_config=config
    )


@command
def compare_encoders(spark, posts, base_model, output, model_name, config: HeadConfig):
    """Train a head on each encoder of a stage-one model and show their accuracies."""
    run = ModelStore(spark, output).run(model_name)
    stages.compare_encoders(
        _read(spark, posts, "posts"), StoredModel(spark, base_model), run, config
    )
    return stages.read_comparison(run)


@command
def search(spark, posts, base_model, output, model_name, config: HeadConfig):
    """Tune the head's optimizer and learning rate on the validation set and publish the best model."""
    training = HeadTraining(
        _read(spark, posts, "posts"), StoredModel(spark, base_model), config
    )
    return training.search(ModelStore(spark, output).run(model_name))


@command
def tune_head(
    spark, posts, base_model, output, model_name, config: SentimentConfig, run_id=None
):
    """Fine-tune a saved head with one full-batch update per epoch."""
    run = ModelStore(spark, output).run(model_name, run_id)
    HeadTuning(_read(spark, posts, "posts"), StoredModel(spark, base_model)).train(
        run, config
    )
    return logged_curve(run).orderBy("epoch")


@command
def tune_minibatches(
    spark, posts, base_model, output, model_name, config: MinibatchConfig, run_id=None
):
    """Fine-tune a saved head with mini-batch updates, at most one per batch."""
    run = ModelStore(spark, output).run(model_name, run_id)
    return tune_in_minibatches(
        _read(spark, posts, "posts"), StoredModel(spark, base_model), run, config
    )


@command
def retrain(
    spark,
    live_posts,
    annotations,
    model,
    output,
    model_name,
    run_id,
    config: RetrainingConfig,
):
    """Retrain a deployed model on human annotations, publish it if test results improve, and rescore the feed."""
    input_dfs = _read(spark, live_posts, "live_posts"), _read(
        spark, annotations, "annotations"
    )
    retraining.retrain(*input_dfs, model, output, model_name, config, run_id)
    return retraining.read_decision(
        retraining.get_candidate_run(ModelStore(spark, output), model_name, run_id)
    )


@command
def report_drift(spark, live_posts, posts, tokenizer, output=None):
    """Show the feed's daily drift from the training corpus, or write it to a new Parquet folder."""
    input_dfs = _read(spark, live_posts, "live_posts"), _read(spark, posts, "posts")
    drift_df = drift.compute_daily_drift(*input_dfs, _tokenizer(spark, tokenizer))
    return (
        drift_df.write.parquet(output)
        if output
        else drift_df.orderBy("post_day", ascending=False)
    )


@command
def list_runs(spark, output):
    """Show the parameters and test metrics of the runs in a model store."""
    return experiments.summarize_runs(
        *tracking.tracking_tables(ModelStore(spark, output))
    )


@command
def profile_run(spark, output, model_name, run_id, steps=False):
    """Show the size, loss and duration of each pass of a finished run."""
    run = ModelStore(spark, output).run(model_name, run_id)
    if steps:
        return tracking.step_profile(run).orderBy("epoch", "step")
    return tracking.pass_profile(run).orderBy("epoch", "split")


@command
def show_progress(spark, output, model_name, run_id, interval=LOG_INTERVAL):
    """Show a run's running loss, accuracy and milliseconds per batch for the batches logged so far."""
    batch_log_df = ModelStore(spark, output).run(model_name, run_id).batches.read()
    return tracking.progress_log(batch_log_df, interval).orderBy("epoch", "batch_no")


@command
def predict(spark, live_posts, model, output):
    """Score all collected posts and write the predictions."""
    return inference.predict_posts(
        _read(spark, live_posts, "live_posts"), model, output
    )


@command
def stream_ingest(
    spark, csv_folder, tokenizer, output, config: StreamConfig, layout: CsvLayout
):
    """Ingest labelled files as they arrive."""
    file_stream = arriving_files(spark, csv_folder)
    return ingest.ingest_arriving_files(
        file_stream, _tokenizer(spark, tokenizer), output, config, layout
    ).result()


@command
def stream_predictions(spark, live_posts, model, output, config: StreamConfig):
    """Score posts from the feed as they arrive."""
    post_stream = arriving_rows(spark, live_posts, "live_posts")
    return feed.store_predictions(
        post_stream, StoredModel(spark, model).classifier(), output, config
    ).result()


@command
def stream_hourly(spark, live_posts, model, output, config: StreamConfig):
    """Track the feed's predicted sentiment by hour."""
    post_stream = arriving_rows(spark, live_posts, "live_posts")
    return feed.track_hourly_sentiment(
        post_stream, StoredModel(spark, model).classifier(), output, config
    ).result()


@command
def stream_accuracy(
    spark, live_posts, annotations, model, output, config: StreamConfig
):
    """Track the model's daily accuracy against human annotations."""
    streams = arriving_rows(spark, live_posts, "live_posts"), arriving_rows(
        spark, annotations, "annotations"
    )
    return feed.monitor_accuracy(
        *streams, StoredModel(spark, model).classifier(), output, config
    ).result()


@command
def stream_progress(spark, batch_log, output, config: StreamConfig):
    """Track the progress of active training runs."""
    return runs.track_progress(
        arriving_rows(spark, batch_log, "batch_log"), output, config
    ).result()


@command
def stream_best_epochs(spark, metric_points, run_table, output, config: StreamConfig):
    """Track each run's best epoch."""
    metric_stream = arriving_rows(spark, metric_points, "metric_points")
    return runs.track_best_checkpoints(
        metric_stream, _read(spark, run_table, "runs"), output, config
    ).result()


@command
def query(spark, name, data_dir, output=None):
    """Run a predefined query and show its first rows, or write the result to a new Parquet folder."""
    result_df = queries.find(name)(spark, data_dir)
    return result_df.write.parquet(output) if output else result_df


def _get_options(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonemill")
    parser.add_argument("--master", help="Spark master, unless spark-submit has set it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        add_arg = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        ).add_argument
        for option in _get_options(function):
            if dataclasses.is_dataclass(option.annotation):
                for field in dataclasses.fields(option.annotation):
                    add_arg(
                        _format_flag(field.name),
                        type=field.type,
                        default=field.default,
                        help=HELP["parameter"],
                    )
            elif option.default is False:
                add_arg(
                    _format_flag(option.name),
                    action="store_true",
                    help=HELP[option.name],
                )
            elif isinstance(option.default, int):
                add_arg(
                    _format_flag(option.name),
                    type=int,
                    default=option.default,
                    help=HELP[option.name],
                )
            else:
                add_arg(
                    _format_flag(option.name),
                    required=option.default is option.empty,
                    help=HELP[option.name],
                )
    return parser


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_option_value(option: inspect.Parameter, parsed_args: dict) -> object:
    if dataclasses.is_dataclass(option.annotation):
        field_names = [field.name for field in dataclasses.fields(option.annotation)]
        return option.annotation(**{name: parsed_args[name] for name in field_names})
    return parsed_args[option.name]


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, create a Spark session and run the command."""
    parser = _build_parser()
    parsed_args = vars(parser.parse_args(argv))
    function = COMMANDS[parsed_args["command"]]
    try:
        option_values = [
            _get_option_value(option, parsed_args) for option in _get_options(function)
        ]
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    result_df = function(create_session(parsed_args["master"]), *option_values)
    if result_df is not None:
        result_df.show(truncate=60)
