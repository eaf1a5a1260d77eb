import re
from collections import Counter, defaultdict

import pytest

from tests.helpers import assert_rows, rows, expected_split_sizes, table
from tonemill.config import MlmConfig
from tonemill.operators.splits import draw_split
from tonemill.queries import corpus
from tonemill.sources.tables import read_table


@pytest.fixture(scope="module")
def by_sentiment(odd_dir, slow_model):
    groups = defaultdict(list)
    for post in table(odd_dir, "posts"):
        groups[post["sentiment"]].append(
            post | {"length": len(slow_model.ids(post["text"]))}
        )
    return groups


def test_block_yield(spark, odd_dir, slow_model):
    docs_df = read_table(spark, odd_dir, "documents")
    labelled = rows(draw_split(docs_df, "doc_id", MlmConfig()).label(docs_df))
    expected = []
    for split, size in expected_split_sizes(len(labelled)).items():
        n_tokens = sum(
            len(slow_model.ids(row["text"]))
            for row in labelled
            if row["split"] == split
        )
        expected.append((split, size, n_tokens, *divmod(n_tokens, 128)))
    assert_rows(corpus.block_yield(spark, odd_dir), expected)


def test_max_text_length(spark, odd_dir, by_sentiment):
    expected = []
    for sentiment, posts in by_sentiment.items():
        longest = min(posts, key=lambda post: (-post["length"], post["row_id"]))
        max_chars = max(len(post["text"] or "") for post in posts)
        expected.append(
            (sentiment, len(posts), max_chars, longest["length"], longest["row_id"])
        )
    assert_rows(corpus.max_text_length(spark, odd_dir), expected)


def test_padding_cost_report(spark, odd_dir, by_sentiment):
    lengths = [post["length"] for posts in by_sentiment.values() for post in posts]
    expected = []
    for limit in (32, 64, 128, 256, 512):
        overflows = [length - limit for length in lengths if length > limit]
        padding = sum(max(limit - length, 0) for length in lengths)
        padding_ratio = padding / (limit * len(lengths))
        expected.append(
            (
                limit,
                len(overflows),
                sum(overflows),
                padding,
                padding_ratio,
                sum(lengths) // limit,
            )
        )
    assert_rows(corpus.padding_cost_report(spark, odd_dir), expected)


def test_odd_text_token_audit(spark, odd_dir, slow_model):
    patterns = {
        "link": r"^(https?://|www\.)",
        "mention": "^@",
        "contraction": "'",
        "uppercase": "[A-Z]{2}",
        "plain": "",
    }
    token_counts = defaultdict(list)
    for post in table(odd_dir, "posts"):
        for word in re.findall(r"[^ \t\n\r]+", post["text"] or ""):
            kind = next(
                kind for kind, pattern in patterns.items() if re.search(pattern, word)
            )
            token_counts[kind].append(len(slow_model.ids(" " + word)) - 2)
    assert set(token_counts) == set(patterns)
    expected = [
        (kind, len(counts), sum(counts), sum(counts) / len(counts))
        for kind, counts in token_counts.items()
    ]
    assert_rows(corpus.odd_text_token_audit(spark, odd_dir), expected)


def test_length_quantiles(spark, odd_dir, by_sentiment):
    expected = []
    for sentiment, posts in by_sentiment.items():
        lengths = sorted(post["length"] for post in posts)
        for permille in (500, 900, 990, 999):
            expected.append(
                (
                    sentiment,
                    permille,
                    len(posts),
                    lengths[-(-len(posts) * permille // 1000) - 1],
                )
            )
    assert_rows(corpus.approx_token_length_quantiles(spark, odd_dir), expected)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_corpus_profile_is_within_error_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    posts_by_scope = defaultdict(list)
    for post in table(data_dir, "posts"):
        scope = (
            "unlabelled"
            if post["sentiment"] is None
            else ("negative", "positive")[post["sentiment"] > 2]
        )
        posts_by_scope[scope].append(post)
        posts_by_scope["all"].append(post)
    profile = {
        row["scope"]: row for row in rows(corpus.approx_corpus_profile(spark, data_dir))
    }
    assert set(profile) == set(posts_by_scope)
    for scope, posts in posts_by_scope.items():
        assert profile[scope]["n_rows"] == len(posts)
        for metric, column in (
            ("n_ids", "ids"),
            ("n_authors", "user_name"),
            ("n_texts", "text"),
        ):
            distinct_values = {post[column] for post in posts} - {None}
            assert profile[scope][metric] == pytest.approx(
                len(distinct_values), rel=0.03
            )


def test_frequent_tokens(spark, small_dir, slow_model):
    posts = table(small_dir, "posts")
    counts = Counter(
        token_id for post in posts for token_id in slow_model.ids(post["text"])[1:-1]
    )
    id_to_token = {
        row["token_code"]: row["token"] for row in table(small_dir, "bpe_vocab")
    }
    total = counts.total()
    expected = [
        (token_id, id_to_token[token_id], n, total)
        for token_id, n in counts.items()
        if 1000 * n >= total
    ]
    assert_rows(corpus.approx_frequent_tokens(spark, small_dir), expected)
