import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from tests.helpers import rows, table, collect_tuples
from tonemill.llm import queries
from tonemill.llm.addresses import extract_domain, extract_host, extract_tld
from tonemill.llm.language import (
    COUNTRY_TLDS_BY_LANGUAGE,
    NON_TEXT_PATTERN,
    LanguageFusionConfig,
    identify_languages,
)
from tonemill.llm.trigram_model import TrigramModel


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return TrigramModel.fit(
        queries.read(spark, medium_dir).filter("doc_id % 2 = 0"), rows_per_language=50
    )


@pytest.fixture(scope="module")
def unseen(medium_dir):
    return [
        doc
        for doc in table(medium_dir, "documents")
        if doc["doc_id"] % 2 and len(doc["text"]) > 200
    ]


def run_language_identification(spark, model, pages, config=LanguageFusionConfig()):
    """Return language predictions for synthetic ``(url, html)`` pairs, in input order."""
    page_rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages = spark.createDataFrame(page_rows, "page_id long, url string, html string")
    return rows(identify_languages(pages, model, config).orderBy("page_id"))


def accuracy(results, docs, column="lang"):
    return np.mean([row[column] == doc["lang"] for row, doc in zip(results, docs)])


def test_returns_one_prediction_per_page(spark, any_dir):
    results = rows(queries.page_languages(spark, any_dir))
    assert Counter(row["page_id"] for row in results) == Counter(
        page["page_id"] for page in table(any_dir, "pages")
    )
    assert all(row["lang"] and 0.25 <= row["probability"] <= 1 for row in results)


def test_held_out_text_overrides_incorrect_declared_language(spark, model, unseen):
    results = run_language_identification(
        spark, model, [(None, f'<html lang="en"><p>{doc["text"]}') for doc in unseen]
    )
    assert accuracy(results, unseen) > 0.98


def test_identifies_pages_without_declared_language(spark, model, medium_dir):
    pages = table(medium_dir, "pages")
    results = run_language_identification(
        spark,
        model,
        [(page["url"], page["html"].replace(" lang=", " x=", 1)) for page in pages],
    )
    labels = [re.search('lang="(..)"', page["html"])[1] for page in pages]
    assert (
        np.mean(
            [
                row["declared"] is None and row["lang"] == lang
                for row, lang in zip(results, labels)
            ]
        )
        > 0.97
    )


def test_host_prior_improves_accuracy_on_very_short_pages(spark, model, unseen):
    results = run_language_identification(
        spark,
        model,
        [(f"http://{doc['lang']}.example.com", doc["text"][50:55]) for doc in unseen],
    )
    assert accuracy(results, unseen) > max(
        accuracy(results, unseen, "text_lang") + 0.05, 0.95
    )


def test_pages_without_text_fall_back_to_priors_and_declared_language(
    spark, model, unseen
):
    text_by_lang = {doc["lang"]: doc["text"] for doc in unseen}
    context_pages = [("http://big.com", text_by_lang["en"])] * 60 + [
        ("http://www.tienda.com", text_by_lang["es"])
    ] * 20
    context_pages += [("http://fr.tienda.com", text_by_lang["fr"])] * 10
    cases = {
        (None, None): "en",
        ("http://unknown.com", ""): "en",
        ("http://unknown.de", "<p>123</p>"): "de",
        ("http://new.tienda.com", None): "es",
        (
            "http://fr.tienda.com",
            f"<script>{text_by_lang['de']}</script><!-- {text_by_lang['de']} -->",
        ): "fr",
        (None, "<HTML xml:LANG='ES-mx'>"): "es",
        (None, '<meta content="fr" http-equiv="Content-Language">'): "fr",
        (None, "<html lang=tlh>"): "en",
    }
    results = run_language_identification(spark, model, [*cases, *context_pages])[
        : len(cases)
    ]
    assert [(row["text_lang"], row["lang"]) for row in results] == [
        (None, lang) for lang in cases.values()
    ]


def test_host_prior_matches_manual_calculation(spark, model, unseen):
    german = max((doc["text"] for doc in unseen if doc["lang"] == "de"), key=len)
    pages = [
        ("http://a.site.com", None),
        *[("http://a.site.com", german)] * 2,
        ("http://b.site.com", german),
    ]
    corpus_prior = (3 + 2 / 4) / (3 + 2)
    domain_prior = (1 + 2 * corpus_prior) / (1 + 2)
    host_prior = (2 + 2 * domain_prior) / (2 + 2)
    result = run_language_identification(
        spark, model, pages, LanguageFusionConfig(smoothing=2)
    )[0]
    assert (result["lang"], result["probability"]) == ("de", pytest.approx(host_prior))


def test_ties_resolve_to_first_language_and_empty_model_returns_null(spark, model):
    assert [
        (row["lang"], row["probability"])
        for row in run_language_identification(spark, model, [(None, None)])
    ] == [("de", 0.25)]
    assert (
        run_language_identification(
            spark, TrigramModel([], np.empty(0)), [(None, "text")]
        )[0]["lang"]
        is None
    )


def test_markup_removal_preserves_following_text(spark, model, unseen):
    text_by_lang = {doc["lang"]: doc["text"] for doc in unseen}
    prefixes = [
        "<nav-bar>",
        "<footer-links>",
        "<svg><style/></svg>",
        '<script src="a"/>',
        "<nav>",
        "<footer>" * 20_000,
    ]
    prefixes += [
        f"<{tag} class=a><b>{text_by_lang['fr'] * 9}</b></{tag.upper()} >"
        for tag in ("nav", "footer", "style")
    ]
    results = run_language_identification(
        spark,
        model,
        [
            (None, f'<html lang="en">{prefix}<p>{text_by_lang["de"]}')
            for prefix in prefixes
        ],
    )
    assert [(row["text_lang"], row["lang"]) for row in results] == [("de", "de")] * len(
        prefixes
    )


def test_unknown_language_returns_null_prediction(spark, model):
    page = '<html lang="ru"><p>Это небольшая страница о погоде, написанная на другом языке.'
    [result] = run_language_identification(spark, model, [("http://example.ru", page)])
    assert [
        result[column] for column in ("declared", "text_lang", "lang", "probability")
    ] == ["ru", None, None, None]


def test_query_matches_per_page_reference_fusion(spark, any_dir):
    results = rows(queries.page_languages(spark, any_dir))
    fitted_model = TrigramModel.fit(queries.read(spark, any_dir))
    pages = table(any_dir, "pages")
    languages = fitted_model.languages
    if not pages:
        assert results == []
        return
    hosts_df = queries.read(spark, any_dir, "pages").select(
        "url", extract_host(F.col("url")).alias("host")
    )
    url_parts = collect_tuples(
        hosts_df.select(
            "url", extract_tld(F.col("host")), extract_domain(F.col("host")), "host"
        )
    )
    url_parts = {url: parts for url, *parts in url_parts}
    log_likelihoods = fitted_model.log_likelihoods(
        pa.array(
            [regex.sub(NON_TEXT_PATTERN, " ", page["html"] or "") for page in pages]
        )
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    votes = (
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * (likelihoods.min(axis=1, keepdims=True) < 1)
    )
    declared = np.array(
        [
            (re.findall(r'<html lang="?(\w+)', page["html"] or "") or [None])[0]
            for page in pages
        ]
    )
    corpus_prior = (votes.sum(axis=0) + 5 / len(languages)) / (votes.sum() + 5)

    expected = []
    for i, page in enumerate(pages):
        parts = url_parts[page["url"]]
        matches_tld = np.array(
            [parts[0] in COUNTRY_TLDS_BY_LANGUAGE[lang].split() for lang in languages]
        )
        prior = (
            0.7 * matches_tld / matches_tld.sum() + 0.3 * corpus_prior
            if matches_tld.any()
            else corpus_prior
        )
        level_masks = [
            np.array(
                [url_parts[other["url"]][level] == parts[level] for other in pages]
            )
            for level in range(3)
        ]
        for parent, child in pairwise(
            [*level_masks, np.arange(len(pages)) == i] if parts[2] else []
        ):
            prior = (votes[parent & ~child].sum(axis=0) + 5 * prior) / (
                votes[parent & ~child].sum() + 5
            )
        joint = prior * likelihoods[i]
        if declared[i] in languages:
            declared_prior = 0.9 * (np.array(languages) == declared[i]) + 0.1 / len(
                languages
            )
            declared_totals = votes[[lang in languages for lang in declared]].sum(
                axis=0
            )
            joint = (
                joint
                * (votes[declared == declared[i]].sum(axis=0) + 5 * declared_prior)
                / (declared_totals + 5)
            )
        expected.append(
            (
                page["page_id"],
                languages[joint.argmax()],
                round(float(joint.max() / joint.sum()), 6),
            )
        )
    assert Counter(
        (row["page_id"], row["lang"], round(row["probability"], 6)) for row in results
    ) == Counter(expected)
