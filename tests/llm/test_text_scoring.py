import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, rows, table
from tests.llm import plain
from tests.llm.corpora import make_unique_text
from tonemill.llm import queries
from tonemill.llm.context_tree import compute_gram_probabilities
from tonemill.llm.frames import Workspace
from tonemill.llm.text_scoring import IntHashIndex, TextScoringConfig, score_texts


class ReferenceContextTree:
    """Textbook context tree weighting: update nodes bit by bit and predict from the ratio of root probabilities."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(
            lambda: {"counts": (0, 0), "kt": 0.0, "children": 0.0, "weighted": 0.0}
        )

    def code(self, text, learn):
        data = (
            b"\n" * self.depth
            + "".join(f"{word} " for word in plain.words(text)).encode()
            + b"\n"
        )
        return sum(
            self._code_bit(
                data[pos - self.depth : pos], f"{data[pos]:08b}"[: bit_index + 1], learn
            )
            for pos in range(self.depth, len(data))
            for bit_index in range(8)
        ) / math.log(10)

    def _code_bit(self, context, bits, learn):
        bit, log_ratio = int(bits[-1]), 0.0
        for n_dropped in range(self.depth + 1):
            key = context[n_dropped:], bits[:-1]
            node = self.nodes[key]
            kt = node["kt"] + math.log(
                (node["counts"][bit] + 0.5) / (sum(node["counts"]) + 1)
            )
            children = node["children"] + log_ratio
            weighted = np.logaddexp(kt, children) - math.log(2) if n_dropped else kt
            log_ratio = weighted - node["weighted"]
            if learn:
                counts = (node["counts"][0] + 1 - bit, node["counts"][1] + bit)
                self.nodes[key] = {
                    "counts": counts,
                    "kt": kt,
                    "children": children,
                    "weighted": weighted,
                }
        return log_ratio


@pytest.mark.parametrize(
    "scoring",
    [TextScoringConfig(), TextScoringConfig(2, 3, 40), TextScoringConfig(0, 0, 0)],
)
def test_scores_match_reference_tree_regardless_of_broadcast_limits(corpus, scoring):
    texts = [
        make_unique_text(0, 50),
        "The cat\tsat. the CAT ran 😀",
        None,
        "ab " * 900,
        make_unique_text(0, 20),
        "the dog ☃",
        "",
    ]
    tree = ReferenceContextTree(scoring.depth)
    for text in texts[:4]:
        tree.code(text, learn=True)
    actual = rows(
        score_texts(corpus(texts), F.col("doc_id") < 4, scoring).orderBy("doc_id")
    )
    assert [row["score"] for row in actual] == pytest.approx(
        [tree.code(text, learn=False) for text in texts]
    )
    assert [(row["n_tokens"], row["n_known"]) for row in actual[4:]] == [
        (21, 21),
        (4, 2),
        (1, 1),
    ]


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    train_counts = {b"abca": 10**12, b"abcb": 3, b"xbcb": 70, b"zzzz": 1}
    grams = [
        context + bytes([byte])
        for context in (b"abc", b"xbc", b"zzz", b"new")
        for byte in range(256)
    ]
    counts = [
        (int.from_bytes(gram, "little"), 1, train_counts.get(gram, 0)) for gram in grams
    ]
    with Workspace(spark, "test") as workspace:
        probs_df = compute_gram_probabilities(
            spark.createDataFrame(counts, "gram long, n_all long, n_train long"),
            3,
            workspace,
        )
        totals_df = probs_df.groupBy(F.expr("gram & 16777215")).agg(
            F.expr("sum(pow(10, log10_p)) AS total")
        )
        assert [row["total"] for row in rows(totals_df)] == pytest.approx([1] * 4)


def test_unigram_baseline_matches_reference(spark, any_dir):
    docs = table(any_dir, "documents")
    tokenized = [[*plain.words(doc["text"]), None] for doc in docs]
    holdout_mask = [
        doc["doc_id"] is not None and zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1
        for doc in docs
    ]
    counts = Counter(
        token
        for tokens, is_holdout in zip(tokenized, holdout_mask)
        if not is_holdout
        for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc["doc_id"],
            is_holdout,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / total) for token in tokens),
        )
        for doc, tokens, is_holdout in zip(docs, tokenized, holdout_mask)
    ]
    scores_df = queries.context_tree_scores(spark, any_dir)
    assert_rows(scores_df.select(scores_df.columns[:6]), expected)
    assert all(
        -math.inf < row["score"] < 0 < row["bits_per_byte"] for row in rows(scores_df)
    )


def test_held_out_text_has_lower_bits_per_byte_than_reversed_text(corpus, small_dir):
    texts = [doc["text"] for doc in table(small_dir, "documents")]
    # The reversed texts are synthetic test data.
    docs_df = corpus([*texts, *(text[::-1] for text in texts[-20:])])
    scores = rows(
        score_texts(docs_df, F.col("doc_id") < len(texts) - 20).orderBy("doc_id")
    )
    forward, backward = np.array(
        [row["bits_per_byte"] for row in scores[-40:]]
    ).reshape(2, 20)
    assert np.median(forward) < 3 and (forward < backward).all()


@pytest.mark.parametrize("n", [0, 1, 2, 1024, 5000])
def test_hash_index_finds_only_indexed_keys(n):
    keys = np.random.default_rng(n).permutation(10_000) << 32
    assert IntHashIndex(keys[:n]).find(keys, keys[:n]).tolist() == [
        *range(n),
        *[-1] * (10_000 - n),
    ]
