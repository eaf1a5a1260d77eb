"""Storage for models and training runs.

A store has the following directory layout. Each leaf is replaced atomically (see ``versions``)::

    published/model=<name>/               links to the model currently published under the name
    runs/model=<name>/run=<id>/start/     the stage, parameters, base model and start time
    runs/model=<name>/run=<id>/input/     the records that the run ingested
    runs/model=<name>/run=<id>/batches/   the result and end time of every batch
    runs/model=<name>/run=<id>/metrics/   the metric log
    runs/model=<name>/run=<id>/best/      the checkpoint of the best epoch so far
    runs/model=<name>/run=<id>/last/      the checkpoint to resume from
    runs/model=<name>/run=<id>/result/    the final model, its parameters and its report
"""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonemill.config import GradientConfig
from tonemill.models.adam import Learner
from tonemill.models.classifier import Classifier, Encoder, TextEncoder
from tonemill.models.head import extract_head
from tonemill.models.pooling import EMBEDDING_LAYER, PoolingEncoder
from tonemill.models.tokenizer import Tokenizer
from tonemill.models.weights import Weights
from tonemill.sources.batch_store import BatchStore
from tonemill.sources.stored_tables import GroupTable
from tonemill.sources.tables import collect_bounded, read_table
from tonemill.sources.versions import TableData, Version, VersionedFolder

WEIGHTS, VOCABULARY = "model_weights", "bpe_vocab"
MOMENTS = ("first_moment", "second_moment")
# Encoder registry, keyed by kind. Register a custom ``Encoder`` here to save and load it.
ENCODERS: dict[str, type[Encoder]] = {PoolingEncoder.kind: PoolingEncoder}

# Tokenizers and weights are broadcast to every task, so their tables must not exceed these sizes.
MAX_VOCABULARY_ROWS = 1 << 19
MAX_WEIGHT_ROWS = 1 << 20
MAX_PARAMETERS = 1 << 27


class ModelContents(NamedTuple):
    """A serialized model: its tables by name and the metadata needed to load them."""

    tables: dict[str, TableData]
    info: dict


class ModelStore:
    """Training runs and published models stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def run(self, model: str, run_id: str | None = None) -> Run:
        """Return a handle to a run, which need not have started. Generates ``run_id`` if omitted."""
        if run_id is None:
            run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return Run(self, model, run_id)

    def scan(
        self, folders: str, table_name: str, schema: str | StructType
    ) -> DataFrame:
        """Read a table from every version of the comma-separated ``folders`` of all runs in a single scan."""
        try:
            return self.spark.read.schema(schema).parquet(
                f"{self.root}/runs/*/*/{{{folders}}}/v*/{table_name}"
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def published_path(self, model: str) -> str:
        return f"{self.root}/published/model={quote(model, safe='')}"

    def published(self, model: str) -> StoredModel:
        """Return the model published under this name. Raises ``FileNotFoundError`` for an unknown name."""
        return StoredModel(self.spark, self.published_path(model))

    def publish(self, model: str, contents: ModelContents) -> None:
        """Publish a model under this name, superseding any previous version."""
        VersionedFolder(self.spark, self.published_path(model)).save(
            contents.tables, **contents.info
        )


class Run:
    """The persisted state of one training run. Runs share no files, so they can train concurrently."""

    def __init__(self, store: ModelStore, model: str, run_id: str):
        self.store = store
        self.spark = store.spark
        self.model = model
        self.run_id = run_id
        digest = hashlib.sha256(json.dumps([model, run_id]).encode()).digest()
        self.key = int.from_bytes(digest[:8]) >> 2
        self.path = f"{store.root}/runs/model={quote(model, safe='')}/run={quote(run_id, safe='')}"
        self.start = VersionedFolder(self.spark, f"{self.path}/start")
        self.input_path = f"{self.path}/input"
        self.batches = BatchStore(self.spark, f"{self.path}/batches")
        self.metrics = GroupTable(
            self.spark, f"{self.path}/metrics", ["run_key", "epoch"]
        )
        self.best = VersionedFolder(self.spark, f"{self.path}/best")
        self.last = VersionedFolder(self.spark, f"{self.path}/last")
        self.result = VersionedFolder(self.spark, f"{self.path}/result")

    def save_best(
        self, contents: ModelContents, epoch: int, val_loss: float | None
    ) -> None:
        """Replace this run's best checkpoint. Pass any optimizer state as additional tables."""
        self.best.save(contents.tables, epoch=epoch, loss=val_loss, **contents.info)

    def best_model(self) -> StoredModel:
        """Return the best checkpoint so far. Raises ``FileNotFoundError`` if the run has none."""
        return StoredModel(self.spark, self.best.folder.uri)

    def final_model(self) -> StoredModel:
        """Return the model this run published. Raises ``FileNotFoundError`` if the run has not finished."""
        return StoredModel(self.spark, self.result.folder.uri)


class StoredModel:
    """A model in a versioned directory, or in a plain one with ``model_weights`` and ``bpe_vocab`` tables.

    In a versioned directory, ``version_number`` selects an earlier version instead of the current one.
    """

    def __init__(
        self, spark: SparkSession, path: str, version_number: int | None = None
    ):
        versions = VersionedFolder(spark, path)
        self.spark, self.path = spark, versions.folder.uri
        is_unversioned = any(
            versions.folder.has_file(f"{name}.parquet")
            for name in (VOCABULARY, WEIGHTS)
        )
        self._version = (
            None
            if is_unversioned
            else (
                versions.numbered(version_number)
                if version_number
                else versions.latest()
            )
        )
        if not is_unversioned and self._version is None:
            raise FileNotFoundError(f"no model is stored in {path}")
        self.info, self.number = (
            ({}, None) if is_unversioned else (self._version.info, self._version.number)
        )
        self.kind = self.info.get("kind", PoolingEncoder.kind)

    def table(self, name: str) -> DataFrame:
        return (
            self._version.read(name)
            if self._version
            else read_table(self.spark, self.path, name)
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        vocabulary = collect_bounded(
            self.table(VOCABULARY), MAX_VOCABULARY_ROWS, "the vocabulary"
        )
        return Tokenizer(vocabulary, self.info.get("lowercase", False))

    @cached_property
    def weights(self) -> Weights:
        if self.kind not in ENCODERS:
            raise ValueError(f"the {self.kind} model in {self.path} has no weights")
        return load_weights(self.table(WEIGHTS), ENCODERS[self.kind].dtype)

    def encoder(self) -> Encoder:
        """Load the encoder, validating that its embeddings cover the stored vocabulary."""
        if len(self.weights.get(EMBEDDING_LAYER, ())) < self.tokenizer.ids.size:
            raise ValueError(
                f"the model in {self.path} lacks embeddings for its vocabulary"
            )
        settings = self.info.get("encoder", {"start_id": self.tokenizer.ids.start})
        return ENCODERS[self.kind](self.weights, **settings)

    def text_encoder(self) -> TextEncoder:
        return TextEncoder(
            self.tokenizer,
            self.encoder(),
            self.info.get("max_len", TextEncoder.max_len),
        )

    def classifier(self) -> Classifier:
        """Build a classifier that scores raw text."""
        return Classifier(self.text_encoder(), extract_head(self.weights))


def load_weights(weights_df: DataFrame, dtype: type = np.float64) -> Weights:
    """Load a weights table. Raises ``ValueError`` if the model is too large to broadcast."""
    if (
        weights_df.coalesce(1)
        .selectExpr("coalesce(sum(size(weights) + 1), 0)")
        .first()[0]
        > MAX_PARAMETERS
    ):
        raise ValueError(
            f"the model has more than {MAX_PARAMETERS:,} parameters, too many to broadcast"
        )
    return Weights.from_table(
        collect_bounded(weights_df, MAX_WEIGHT_ROWS, "the model"), dtype
    )


def build_model_contents(
    text_encoder: TextEncoder, trained_weights: Weights | None = None
) -> ModelContents:
    """Serialize an encoder for ``StoredModel``, adding or replacing the layers in ``trained_weights``."""
    tokenizer = text_encoder.tokenizer
    encoder = text_encoder.encoder
    weights = Weights.of({**encoder.weights, **(trained_weights or {})}, encoder.dtype)
    info = {
        "kind": encoder.kind,
        "encoder": encoder.settings(),
        "lowercase": tokenizer.lowercase,
        "max_len": text_encoder.max_len,
    }
    return ModelContents(
        {WEIGHTS: weights.to_table(), VOCABULARY: tokenizer.vocabulary}, info
    )


def save_learner(folder: VersionedFolder, learner: Learner, **info) -> None:
    """Save weights and optimizer state at full precision so that training resumes exactly."""
    tables = {WEIGHTS: learner.weights.to_table()}
    for name in MOMENTS:
        tables[name] = learner.weights.like(getattr(learner, name)).to_table()
    folder.save(
        tables, steps=learner.steps, dtype=learner.weights.flat.dtype.name, **info
    )


def load_learner(checkpoint: Version, config: GradientConfig) -> Learner:
    """Restore a learner from a checkpoint written by ``save_learner``."""
    dtype = np.dtype(checkpoint.info["dtype"]).type
    steps = checkpoint.info["steps"]
    weights, first_moment, second_moment = (
        load_weights(checkpoint.read(name), dtype) for name in (WEIGHTS, *MOMENTS)
    )
    return Learner(
        weights,
        first_moment.flat,
        second_moment.flat,
        steps,
        config.optimizer_name,
        config.learning_rate,
    )
