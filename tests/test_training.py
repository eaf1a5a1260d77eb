import math
from dataclasses import replace

import numpy as np
import pytest
from tests.helpers import table, collect_tuples
from tonemill.config import HeadConfig
from tonemill.models.tokenizer import Tokenizer
from tonemill.operators.experiments import resolve_lineage
from tonemill.operators.learning_curves import (
    get_best_epoch_by_accuracy,
    find_resume_points,
)
from tonemill.plans.inference import evaluate
from tonemill.sources.model_store import StoredModel, build_model_contents
from tonemill.sources.tables import read_table


def get_split_sizes(row):
    return {split: row[f"n_{split}"] for split in ("train", "val", "test")}


def test_config_rejects_unknown_optimizer():
    with pytest.raises(ValueError, match="Adam or AdamW"):
        HeadConfig(optimizer_name="adam")


def publish_lowercasing_model(store, name, data_dir):
    """Publish a lowercasing model under ``name`` to simulate another run replacing the existing model."""
    encoder = StoredModel(store.spark, data_dir).text_encoder()
    store.publish(
        name,
        build_model_contents(
            replace(encoder, tokenizer=Tokenizer(encoder.tokenizer.vocabulary, True))
        ),
    )
