"""Configuration for the dataset and training jobs."""

from dataclasses import dataclass

SPLITS = ("train", "val", "test")
LOG_INTERVAL = 5000
STAGE_ONE_ENCODERS = ("context", "frequency")

# Decoupled weight decay for each supported optimizer.
WEIGHT_DECAY = {"Adam": 0.0, "AdamW": 0.01}


@dataclass(frozen=True, kw_only=True)
class RunConfig:
    """Settings for splitting, shuffling and batching a corpus."""

    # Seeds for sampling the validation split and then the test split.
    val_seed: int = 42
    test_seed: int = 33
    val_fraction: float = 0.2
    # Fraction of the rows that remain after the validation split is held out.
    test_fraction: float = 0.15
    # Seed for everything except the split: shuffling, masking, weight initialization and dropout.
    seed: int = 0
    epochs: int = 5
    batch_size: int = 32
    eval_batch_size: int = 16
    log_interval: int = LOG_INTERVAL
    # Number of epochs batched in one shuffle. Each needs a copy of the examples in the shared folder.
    dealt_epochs: int = 5
    # Corpus version label, recorded with the run.
    dataset: str = ""

    def __post_init__(self) -> None:
        self._require_positive(
            "epochs", "batch_size", "eval_batch_size", "log_interval", "dealt_epochs"
        )
        self._require_fraction("val_fraction", "test_fraction")

    def _require_positive(self, *field_names: str) -> None:
        for name in field_names:
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, not {getattr(self, name)}")

    def _require_fraction(self, *field_names: str) -> None:
        for name in field_names:
            if not 0 <= getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must lie in [0, 1), not {getattr(self, name)}"
                )


@dataclass(frozen=True, kw_only=True)
class MlmConfig(RunConfig):
    """Settings for stage one: masked language model training."""

    chunk_size: int = 128
    mask_probability: float = 0.15
    # Number of model updates per epoch. Batches are divided evenly among the updates.
    steps_per_epoch: int = 2

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_positive("chunk_size", "steps_per_epoch")
        self._require_fraction("mask_probability")


@dataclass(frozen=True, kw_only=True)
class GradientConfig(RunConfig):
    """Settings for gradient descent. The default learning rate suits fine-tuning pretrained weights."""

    optimizer_name: str = "AdamW"
    learning_rate: float = 5e-5

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_positive("learning_rate")
        if self.optimizer_name not in WEIGHT_DECAY:
            raise ValueError(
                f"unknown optimizer {self.optimizer_name!r}; choose {' or '.join(WEIGHT_DECAY)}"
            )


@dataclass(frozen=True, kw_only=True)
class SentimentConfig(GradientConfig):
    """Settings for stage two: binary sentiment classification."""

    val_seed: int = 10
    test_seed: int = 9
    optimizer_name: str = "Adam"
    max_len: int = 256
    dropout: float = 0.3

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_fraction("dropout")
        if self.max_len < 2:
            raise ValueError("max_len must leave room for the start and end ids")


@dataclass(frozen=True, kw_only=True)
class HeadConfig(SentimentConfig):
    """Settings for stage two with a frozen encoder. A randomly initialized head needs a higher learning rate."""

    learning_rate: float = 1e-2
    # Number of weight updates per epoch. Batches are divided evenly among the updates.
    steps_per_epoch: int = 4
    hidden_units: int = 64
    # Stage-one encoder used to compute text embeddings. Other base models supply their own encoder.
    encoder: str = "frequency"

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_positive("hidden_units", "steps_per_epoch")
        if self.encoder not in STAGE_ONE_ENCODERS:
            raise ValueError(
                f"unknown encoder {self.encoder!r}; choose {' or '.join(STAGE_ONE_ENCODERS)}"
            )


@dataclass(frozen=True, kw_only=True)
class MinibatchConfig(HeadConfig):
    """Settings for mini-batch fine-tuning of a saved head, with at most one update per batch."""

    learning_rate: float = 5e-5
    steps_per_epoch: int = 64
    dropout: float = 0.0


@dataclass(frozen=True, kw_only=True)
class RetrainingConfig(HeadConfig):
    """Settings for retraining a head. A lower learning rate avoids destabilizing its trained weights."""

    learning_rate: float = 3e-3
