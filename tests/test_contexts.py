import json

import numpy as np
import pytest

from tests.helpers import table
from tonemill.config import HeadConfig


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def test_head_config_rejects_unknown_encoder():
    with pytest.raises(ValueError, match="context or frequency"):
        HeadConfig(encoder="attention")
