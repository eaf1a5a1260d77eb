"""Language identification for web pages by Bayesian fusion of text, markup and URL evidence.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | address)

The text likelihood comes from a trigram model. The other two factors are estimated from the corpus
itself by aggregating the text-only predictions:

- the frequency of each declared language given the actual language, so that a template's default
  ``lang="en"`` carries little weight;
- the language distribution of each TLD, smoothed toward the corpus and the TLD's country; of each
  domain, smoothed toward its TLD; and of each host, smoothed toward its domain.

The text likelihood dominates for long texts. The other factors decide short, mixed and empty pages.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.llm.addresses import extract_domain, extract_host, extract_tld
from tonemill.llm.batches import PORTION_BYTES, byte_lengths, slice_by_weight
from tonemill.llm.frames import repartition_if_small, salted_join, materialize
from tonemill.llm.trigram_model import TrigramModel
from tonemill.models.arrays import to_lists
from tonemill.session import share

# Country-code TLDs where each language is a primary language.
COUNTRY_TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "de": "at ch de li",
    "en": "au ca ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "be ca ch fr lu mc sn",
    "it": "ch it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "by ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn hk tw",
}
# Patterns for language declarations in markup, in order of precedence.
DECLARED_LANGUAGE_PATTERNS = [
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
]
NON_TEXT_PATTERN = r"""(?isx)
    <!--.*?(?:-->|\z)
    # Code runs to its closing tag or, as in a browser, to the end. A tag that closes itself holds none.
  | <(script|style)(?=[\s/>])[^<>]*+(?<!/)>.*?(?:</\1(?=[\s/>])[^<>]*+>|\z)
    # Navigation is left out only where it is closed.
  | <(nav|footer)(?=[\s/>])[^<>]*+(?<!/)>(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>
  | <[^<>]*+>
  | &\#?\w++;
"""
# A text's language is unknown if a random-byte baseline beats every known language by this many nats.
FOREIGN_MARGIN = 20.0
ADDRESS_LEVELS = ["suffix", "domain", "host"]


@dataclass(frozen=True)
class LanguageFusionConfig:
    """Prior hyperparameters for language identification.

    ``smoothing`` is the pseudo-count, in pages, of each group's prior. ``declaration_trust`` and
    ``country_trust`` are the prior probabilities that the declared language and the language implied
    by a country-code TLD are correct.
    """

    smoothing: float = 5.0
    declaration_trust: float = 0.9
    country_trust: float = 0.7

    def __post_init__(self):
        if not (
            self.smoothing > 0
            and 0 <= self.declaration_trust < 1
            and 0 <= self.country_trust < 1
        ):
            raise ValueError("smoothing must be positive, and each trust lie in [0, 1)")


def identify_languages(
    pages_df: DataFrame,
    model: TrigramModel,
    config: LanguageFusionConfig = LanguageFusionConfig(),
) -> DataFrame:
    """Predict the language of each ``(page_id, url, html)`` row.

    Returns ``page_id``, ``host``, the ``declared`` language, the text-only prediction ``text_lang``,
    and the fused prediction ``lang`` with its posterior ``probability``. Ties are broken
    alphabetically.

    Missing evidence is skipped: null or empty html gives a null ``text_lang``, a null url falls back to
    the corpus prior, and a declared language the model does not support is reported but ignored.
    Duplicate rows are counted separately. Predictions are null if the text is clearly in none of the
    model's languages, or if the model has no languages.
    """
    host = extract_host(F.col("url"))
    declarations = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in DECLARED_LANGUAGE_PATTERNS
    ]
    parsed_df = repartition_if_small(
        pages_df.select("page_id", "url", "html"), "page_id"
    ).select(
        "page_id",
        host.alias("host"),
        F.lower(F.coalesce(*declarations)).alias("declared"),
        "html",
    )
    if not model.languages:
        return parsed_df.drop("html").selectExpr(
            "*",
            "string(NULL) AS text_lang",
            "string(NULL) AS lang",
            "double(NULL) AS probability",
        )

    evidence_df = materialize(
        _with_text_likelihoods(parsed_df, model), "language-evidence"
    )
    labels = F.lit(model.languages)
    corpus_prior, declaration_probs = _compute_corpus_statistics(
        evidence_df, model.languages, config
    )
    with_prior_df = _with_address_prior(
        evidence_df, model.languages, corpus_prior, config
    )
    declared_idx = F.array_position(labels, F.col("declared")).cast("int")
    joint = _multiply_elementwise(
        _multiply_elementwise(F.col("prior"), F.col("text_odds")),
        _matrix_literal(declaration_probs)[F.coalesce(declared_idx, F.lit(0))],
    )
    return with_prior_df.withColumn("joint", joint).select(
        "page_id",
        "host",
        "declared",
        F.when(F.array_max("votes") > 0, _argmax_label(labels, F.col("votes"))).alias(
            "text_lang"
        ),
        F.when(
            F.col("text_odds").isNotNull(), _argmax_label(labels, F.col("joint"))
        ).alias("lang"),
        (F.array_max("joint") / _array_sum(F.col("joint"))).alias("probability"),
    )


def _with_text_likelihoods(df: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace ``html`` with ``text_odds`` (likelihoods relative to the maximum) and ``votes``.

    ``votes`` is the text-only posterior, or all zeros if the text is uninformative. Text in an unknown
    language gets null ``text_odds`` and zero votes. Also adds ``domain`` and ``suffix``.
    """
    broadcast_model = share(df.sparkSession, model)

    def compute_likelihood_ratios(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_weight(byte_lengths(texts), PORTION_BYTES):
                log_likelihoods = broadcast_model.value.log_likelihoods(texts[chunk])
                ratios = np.exp(
                    log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
                )
                yield to_lists(ratios).take(
                    pa.array(
                        np.arange(len(log_likelihoods)),
                        mask=log_likelihoods.max(axis=1) < -FOREIGN_MARGIN,
                    )
                )

    odds = F.arrow_udf(compute_likelihood_ratios, "array<double>")(
        F.regexp_replace("html", NON_TEXT_PATTERN, " ")
    )
    df = df.withColumn("text_odds", odds).drop("html")
    df = df.withColumn(
        "weight",
        (F.array_min("text_odds") < 1).cast("int") / _array_sum(F.col("text_odds")),
    )
    zero_votes = F.array_repeat(F.lit(0.0), len(model.languages))
    new_cols = {
        "votes": F.coalesce(
            F.transform("text_odds", lambda ratio: ratio * F.col("weight")), zero_votes
        ),
        "domain": extract_domain(F.col("host")),
        "suffix": extract_tld(F.col("host")),
    }
    return df.withColumns(new_cols).drop("weight")


def _compute_corpus_statistics(
    evidence_df: DataFrame, languages: list[str], config: LanguageFusionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus language distribution and the P(declared | language) matrix.

    Row 0 of the matrix covers missing or unsupported declarations; the other rows follow ``languages``.
    """
    n_languages = len(languages)
    declared_idx = F.coalesce(
        F.array_position(F.lit(languages), F.col("declared")), F.lit(0)
    )
    votes = np.zeros((n_languages + 1, n_languages))
    for idx, total in (
        evidence_df.groupBy(declared_idx)
        .agg(_sum_vectors("votes", n_languages))
        .collect()
    ):
        votes[idx] = total
    declaration_prior = (
        config.declaration_trust * np.eye(n_languages)
        + (1 - config.declaration_trust) / n_languages
    )
    declaration_probs = (votes[1:] + config.smoothing * declaration_prior) / (
        votes[1:].sum(axis=0) + config.smoothing
    )
    corpus_prior = (votes.sum(axis=0) + config.smoothing / n_languages) / (
        votes.sum() + config.smoothing
    )
    return corpus_prior, np.vstack([np.ones(n_languages), declaration_probs])


def _with_address_prior(
    evidence_df: DataFrame,
    languages: list[str],
    corpus_prior: np.ndarray,
    config: LanguageFusionConfig,
) -> DataFrame:
    """Add a ``prior`` column, smoothed hierarchically from the corpus down to the host.

    To avoid double counting, each level excludes the votes of the page's group at the next finer
    level, and the host level excludes the page itself.
    """
    n_languages = len(languages)
    hosts_df = (
        evidence_df.filter("host IS NOT NULL")
        .groupBy(*ADDRESS_LEVELS)
        .agg(_sum_vectors("votes", n_languages).alias("host_votes"))
    )
    hierarchy_df = hosts_df = materialize(hosts_df, "language-hosts")
    for level in ADDRESS_LEVELS[:-1]:
        totals_df = hosts_df.groupBy(level).agg(
            _sum_vectors("host_votes", n_languages).alias(f"{level}_votes")
        )
        hierarchy_df = materialize(
            salted_join(hierarchy_df, totals_df, level, "host"), "language-hosts"
        )
    df = salted_join(
        evidence_df, hierarchy_df.drop(*ADDRESS_LEVELS[:-1]), "host", "page_id"
    )

    country_tlds = sorted(
        {
            suffix
            for lang in languages
            for suffix in COUNTRY_TLDS_BY_LANGUAGE.get(lang, "").split()
        }
    )
    base_priors = [corpus_prior]
    for tld in country_tlds:
        is_primary = np.array(
            [
                tld in COUNTRY_TLDS_BY_LANGUAGE.get(lang, "").split()
                for lang in languages
            ]
        )
        base_priors.append(
            config.country_trust * is_primary / is_primary.sum()
            + (1 - config.country_trust) * corpus_prior
        )
    tld_idx = F.array_position(
        F.lit(country_tlds).cast("array<string>"), F.col("suffix")
    ).cast("int")
    df = df.withColumn(
        "prior", _matrix_literal(np.array(base_priors))[F.coalesce(tld_idx, F.lit(0))]
    )

    vote_cols = [f"{level}_votes" for level in ADDRESS_LEVELS]
    for parent_col, child_col in zip(vote_cols, [*vote_cols[1:], "votes"]):
        df = df.withColumn(
            "others",
            F.zip_with(
                parent_col, child_col, lambda a, b: F.greatest(a - b, F.lit(0.0))
            ),
        )
        df = df.withColumn("mass", _array_sum(F.col("others")) + config.smoothing)
        smoothed = F.zip_with(
            "others", "prior", lambda n, p: (n + config.smoothing * p) / F.col("mass")
        )
        df = df.withColumn("prior", F.coalesce(smoothed, "prior"))
    return df


def _matrix_literal(matrix: np.ndarray) -> Column:
    return F.from_json(F.lit(json.dumps(matrix.tolist())), "array<array<double>>")


def _sum_vectors(col_name: str, size: int) -> Column:
    return F.expr(f"array({', '.join(f'sum({col_name}[{i}])' for i in range(size))})")


def _array_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _argmax_label(labels: Column, scores: Column) -> Column:
    return F.element_at(
        labels, F.array_position(scores, F.array_max(scores)).cast("int")
    )
