"""Brute-force reference implementations that share no code with the library."""

import csv
import io
import math
import re
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import regex

from tests.helpers import table

WHITESPACE = r"\p{White_Space}"
PRETOKENIZE_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITESPACE}\p{{L}}\p{{N}}]+"
    rf"|{WHITESPACE}+(?![^{WHITESPACE}])|{WHITESPACE}+"
)


class ReferenceModel:
    """Unbatched reference implementation of the stored tokenizer, encoder and classification head."""

    def __init__(self, data_dir):
        vocabulary = table(data_dir, "bpe_vocab")
        token_to_id = {row["token"]: row["token_code"] for row in vocabulary}
        self.merges = {
            (token_to_id[row["merge_left"]], token_to_id[row["merge_right"]]): row[
                "token_code"
            ]
            for row in vocabulary
            if row["merge_left"]
        }
        self.merged = cache(self._merge)
        weight_rows = sorted(
            table(data_dir, "model_weights"), key=lambda row: row["unit_no"]
        )

        def get_layer_param(layer, name):
            return np.array([row[name] for row in weight_rows if row["layer"] == layer])

        self.embedding = get_layer_param("embedding", "weights")
        layers = ("pre_classifier", "classifier")
        self.head = [
            get_layer_param(layer, name)
            for layer in layers
            for name in ("weights", "bias")
        ]

    def _merge(self, pretoken):
        ids = [4 + byte for byte in pretoken.encode()]
        while candidates := [
            (self.merges[pair], i)
            for i, pair in enumerate(pairwise(ids))
            if pair in self.merges
        ]:
            token_id, pos = min(candidates)
            ids[pos : pos + 2] = [token_id]
        return ids

    def ids(self, text, max_len=None):
        content_ids = [
            token_id
            for pretoken in PRETOKENIZE_PATTERN.findall(text or "")
            for token_id in self.merged(pretoken)
        ]
        return [0, *content_ids[: max_len and max_len - 2], 2]

    def vector(self, text):
        x = self.embedding[self.ids(text, 256)]
        attention_weights = np.exp(x @ x[0] / 8)
        return attention_weights @ x / attention_weights.sum()

    def logits(self, text):
        w1, b1, w2, b2 = self.head
        return w2 @ np.maximum(w1 @ self.vector(text) + b1, 0) + b2

    def score(self, text):
        """Return the predicted class and the probability of the positive class."""
        z0, z1 = self.logits(text)
        return int(z1 > z0), 1 / (1 + math.exp(z0 - z1))

    def tuning_curve(self, posts, weight_decay):
        """Return the loss and accuracy after each of five full-batch AdamW steps."""
        labelled = [post for post in posts if post["sentiment"] is not None]
        x = np.array([self.vector(post["text"]) for post in labelled])
        y = np.eye(2)[[int(post["sentiment"] > 2) for post in labelled]]
        weights = [param.copy() for param in self.head]
        moment1, moment2, history = [0] * 4, [0] * 4, []

        def forward():
            hidden = np.maximum(x @ weights[0].T + weights[1], 0)
            exp_logits = np.exp(hidden @ weights[2].T + weights[3])
            return hidden, exp_logits / exp_logits.sum(1, keepdims=True)

        for step in range(1, 6):
            hidden, probs = forward()
            d_out = (probs - y) / len(x)
            d_hidden = d_out @ weights[2] * (hidden > 0)
            for i, grad in enumerate(
                [d_hidden.T @ x, d_hidden.sum(0), d_out.T @ hidden, d_out.sum(0)]
            ):
                moment1[i], moment2[i] = (
                    0.9 * moment1[i] + 0.1 * grad,
                    0.999 * moment2[i] + 0.001 * grad**2,
                )
                update = (
                    moment1[i]
                    / (1 - 0.9**step)
                    / (np.sqrt(moment2[i] / (1 - 0.999**step)) + 1e-8)
                )
                weights[i] = weights[i] * (1 - 5e-5 * weight_decay) - 5e-5 * update
            probs = forward()[1]
            is_correct = probs.argmax(1) == y.argmax(1)
            history.append(
                (
                    float(-np.log((probs * y).sum(1)).mean()),
                    float(100 * is_correct.mean()),
                )
            )
        return history

    def entropy(self, texts):
        """Return the entropy of the texts' token distribution, excluding start and end tokens."""
        counts = np.array(
            [
                *Counter(
                    token_id for text in texts for token_id in self.ids(text)[1:-1]
                ).values()
            ]
        )
        return -(counts / counts.sum() * np.log(counts / counts.sum())).sum()


def parse_csv_records(content):
    """Yield ``(error, fields)`` for each CSV record, where ``error`` is None for valid records."""

    def is_nullable_int(field, bits):
        return field == "" or (
            re.fullmatch(r"[+-]?[0-9]+", field) and -(2**bits) <= int(field) < 2**bits
        )

    for fields in filter(
        None, csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
    ):
        if len(fields) != 6:
            yield "bad_shape", fields
        elif not (is_nullable_int(fields[0], 31) and is_nullable_int(fields[1], 63)):
            yield "bad_number", fields
        else:
            yield None, [int(f) if f else None for f in fields[:2]] + [
                f or None for f in fields[2:]
            ]


def find_record_ranges(content):
    """Scan byte by byte and yield ``(offset, length, quotes_closed)`` for each CSV record."""
    start, state = 0, "field start"
    for pos, character in enumerate(content.decode("latin-1")):
        if state == "quoted":
            state = "after quote" if character == '"' else state
        elif character == '"' and state != "bare":
            state = "quoted"
        else:
            state = "field start" if character in ",\n" else "bare"
            if character == "\n":
                if length := len(content[start:pos].removesuffix(b"\r")):
                    yield start, length, True
                start = pos + 1
    if start < len(content):
        yield start, len(content) - start, state != "quoted"


def read_valid_records(data_dir):
    """Return valid records as ``(file_id, sentiment, ids, date_text, flag, user_name, text)`` in file order."""
    return [
        (file["file_id"], *fields)
        for file in sorted(
            table(data_dir, "csv_files"), key=lambda file: file["file_id"]
        )
        for error, fields in parse_csv_records(file["file_bytes"])
        if error is None
    ]


def read_distinct_posts(data_dir):
    return list(
        {post["post_id"]: post for post in table(data_dir, "live_posts")}.values()
    )
