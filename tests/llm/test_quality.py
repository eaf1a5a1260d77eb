import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, rows, table, collect_tuples
from tests.llm import plain
from tests.llm.corpora import make_unique_text
from tonemill.llm import addresses, queries
from tonemill.llm.quality import (
    HostPolicy,
    fit_beta_prior,
    drop_low_quality,
    evaluate_document_quality,
    evaluate_host_quality,
)


def test_quality_signals_match_reference(spark, any_dir):
    expected = []
    for doc in table(any_dir, "documents"):
        n_words, *signals, n_repeated = plain.quality_signals(doc["text"])
        expected.append(
            (
                doc["doc_id"],
                n_words,
                *signals,
                n_repeated,
                n_words < 10 or 5 * n_repeated > n_words,
            )
        )
    quality_df = queries.host_quality(spark, any_dir)
    assert_rows(quality_df.select(quality_df.columns[:7]), expected)
    assert quality_df.filter("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in rows(queries.host_quality(spark, medium_dir))
    }
    labels = table(medium_dir, "labels")
    assert (
        np.mean([kept_by_id[label["doc_id"]] for label in labels if label["quality"]])
        > 0.95
    )
    assert (
        np.mean(
            [kept_by_id[label["doc_id"]] for label in labels if not label["quality"]]
        )
        < 0.05
    )


def test_blocks_low_quality_domain_but_not_small_sample_domain(corpus):
    source_counts = {
        "https://a.spam.example/x": (30, 2),
        "B.SPAM.example": (30, 2),
        "unlucky": (2, 1),
        None: (9, 1),
    }
    source_counts |= {f"site{i}": (i % 3, 20) for i in range(12)}
    records = [
        (text, source)
        for source, (n_bad, n_good) in source_counts.items()
        for text in ["### $$$"] * n_bad
        + [make_unique_text(seed, 30) for seed in range(n_good)]
    ]
    docs_df = corpus(*map(list, zip(*records)))
    by_domain = {
        row["domain"]: row
        for row in rows(evaluate_document_quality(docs_df))
        if not row["failed_rules"]
    }
    assert [domain for domain, row in by_domain.items() if not row["kept"]] == [
        "spam.example"
    ]
    assert (
        by_domain["site0"]["host_rate"] > 0
        and by_domain["unlucky"]["host_rate"] < 2 / 3
    )
    assert by_domain[None]["host_rate"] is None
    assert drop_low_quality(docs_df).count() == 12 * 20 + 2


def test_host_quality_reports_failure_rate_per_rule(spark):
    records = [
        ("a", ["symbols"]),
        ("a", ["symbols", "too_short"]),
        ("a", []),
        ("a", []),
    ]
    [host] = rows(
        evaluate_host_quality(
            spark.createDataFrame(records, "domain string, failed_rules array<string>")
        )
    )
    rates = dict(host["rule_rates"])
    assert (
        host["n_docs"],
        host["n_failed"],
        host["host_rate"],
        host["host_blocked"],
    ) == (4, 2, 0.5, False)
    assert (rates["symbols"], rates["too_short"], rates["repetitive"]) == (0.5, 0.25, 0)


@pytest.mark.parametrize(("margin", "blocked"), [(0.0, "cde"), (2.0, "e")])
def test_host_blocking_matches_reference_shrinkage_and_allows_ties(
    corpus, margin, blocked
):
    failures = {"a": 0, "b": 2, "tie": 4, "f": 3, "c": 5, "d": 6, "e": 8}
    docs = [
        (host, i < n_failed) for host, n_failed in failures.items() for i in range(8)
    ]
    texts = [
        "short" if fails else make_unique_text(doc_id, 30)
        for doc_id, (_, fails) in enumerate(docs)
    ]
    prior_strength = max(
        0.25 * (1 - 1 / 8) / (np.var([n / 8 for n in failures.values()]) - 0.25 / 8)
        - 1,
        2,
    )
    rates = {
        host: float((n_failed + 0.5 * prior_strength) / (8 + prior_strength))
        for host, n_failed in failures.items()
    }
    expected = [
        (
            doc_id,
            rates[host],
            host in set(blocked),
            not fails and host not in set(blocked),
        )
        for doc_id, (host, fails) in enumerate(docs)
    ]
    quality_df = evaluate_document_quality(
        corpus(texts, [host for host, _ in docs]), HostPolicy(margin=margin)
    )
    assert rates["tie"] == 0.5
    assert_rows(
        quality_df.select("doc_id", "host_rate", "host_blocked", "kept"), expected
    )


def test_fit_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 50_000)
    rates = rng.binomial(sizes, rng.beta(3, 17, len(sizes))) / sizes
    assert fit_beta_prior(
        rates.mean(), rates.var(), (1 / sizes).mean()
    ) == pytest.approx((0.15, 20), rel=0.1)


def test_extracts_host_domain_and_tld_from_urls(spark):
    # Synthetic URLs.
    expected = [
        (
            "HTTPS://me@News.Example.co.uk.:8080/a?b#c",
            "news.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        ("//m.example.de/x.html", "m.example.de", "example.de", "de"),
        ("http://10.0.0.1/", "10.0.0.1", "10.0.0.1", None),
        ("src7", "src7", "src7", None),
        ("", None, None, None),
        (None, None, None, None),
    ]
    urls_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    host = addresses.extract_host(F.col("url"))
    assert (
        collect_tuples(
            urls_df.select(
                "url", host, addresses.extract_domain(host), addresses.extract_tld(host)
            )
        )
        == expected
    )
