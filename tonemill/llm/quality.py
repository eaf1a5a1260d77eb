"""Rule-based quality filtering for documents and their hosts.

A host whose documents mostly fail the rules is unlikely to have good ones, even among those that
pass. Failure rates of small hosts are noisy, so each is shrunk toward the mean host rate using a beta
prior fitted to all hosts (empirical Bayes). Uses only built-in Spark functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.llm.addresses import extract_domain, extract_host
from tonemill.llm.frames import (
    get_column,
    growing,
    repartition_if_small,
    row_key,
    salted_join,
    materialize,
)

WHITESPACE = r"\x20\x09-\x0D"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]

# Each rule is a SQL predicate on the signals that is true when a document fails.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 1 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = 2.0, 1000.0


@dataclass(frozen=True)
class HostPolicy:
    """Quality rules and thresholds for blocking hosts.

    A host is blocked if its smoothed failure rate exceeds both ``max_failure_rate`` and the mean
    host rate by more than ``margin`` posterior standard deviations. ``address`` names the
    column that holds a document's URL, host or source name.
    """

    rules: Mapping[str, str] = field(default_factory=RULES.copy)
    max_failure_rate: float = 0.5
    margin: float = 2.0
    address: str = "source"


def evaluate_document_quality(
    docs: DataFrame, policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``domain``, the ``SIGNALS`` and the check results.

    ``failed_rules`` lists the rules it fails, ``host_rate`` and ``host_blocked`` describe its
    domain, and ``kept`` is true if it passes every rule and its domain is not blocked.

    A null text has no words and fails as too short. A document without an address is evaluated on the
    rules alone and has a null ``host_rate``. Duplicate rows are counted individually.
    """
    return _evaluate_quality(docs, policy).drop("key")


def drop_low_quality(docs: DataFrame, policy: HostPolicy = HostPolicy()) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_document_quality`` marks as ``kept``."""
    rejected = growing(
        materialize(
            _evaluate_quality(docs, policy).filter("NOT kept").select("key"), "rejected"
        )
    )
    return docs.join(
        rejected,
        row_key(docs, get_column(docs, policy.address)) == rejected["key"],
        "left_anti",
    )


def evaluate_host_quality(
    rule_results: DataFrame, policy: HostPolicy = HostPolicy()
) -> DataFrame:
    """Aggregate rows of ``domain`` and ``failed_rules`` into one row per domain.

    Returns ``n_docs``, ``n_failed``, ``host_rate`` (the smoothed rate of failing any rule),
    ``rule_rates`` (a map of smoothed failure rates by rule) and ``host_blocked``.
    """
    failures = [
        F.size("failed_rules") > 0,
        *(F.array_contains("failed_rules", name) for name in policy.rules),
    ]
    host_counts = rule_results.filter("domain IS NOT NULL").groupBy("domain")
    host_counts = host_counts.agg(
        F.count("*").alias("n_docs"),
        F.array(*map(F.count_if, failures)).alias("failures"),
    )
    host_counts = materialize(host_counts, "host-failures")
    priors = _fit_priors(host_counts, len(failures))
    rate, *rule_rates = [
        (F.col("failures")[i] + mean * strength) / (F.col("n_docs") + strength)
        for i, (mean, strength) in enumerate(priors)
    ]
    prior_mean, strength = priors[0]
    posterior_std = F.sqrt(rate * (1 - rate) / (F.col("n_docs") + strength + 1))
    return host_counts.select(
        "domain",
        "n_docs",
        F.col("failures")[0].alias("n_failed"),
        rate.alias("host_rate"),
        F.map_from_arrays(F.lit(list(policy.rules)), F.array(*rule_rates)).alias(
            "rule_rates"
        ),
        (
            rate - policy.margin * posterior_std
            > max(policy.max_failure_rate, prior_mean)
        ).alias("host_blocked"),
    )


def fit_beta_prior(
    mean: float, variance: float, mean_inverse_size: float
) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) from the moments of the raw host rates.

    The observed variance combines sampling noise, which is inversely proportional to host size, with
    true differences between hosts. Only the variance in excess of sampling noise weakens the prior.
    """
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    bernoulli_var = mean * (1 - mean)
    excess_var = variance - bernoulli_var * mean_inverse_size
    if excess_var <= 0 or mean_inverse_size >= 1:
        return mean, max_strength
    return mean, min(
        max(bernoulli_var * (1 - mean_inverse_size) / excess_var - 1, min_strength),
        max_strength,
    )


def _fit_priors(host_counts: DataFrame, n_rates: int) -> list[tuple[float, float]]:
    """Fit a beta prior for each failure rate, weighting hosts equally so one large host cannot dominate."""
    rates = [F.col("failures")[i] / F.col("n_docs") for i in range(n_rates)]
    moments = host_counts.select(
        F.array(*map(F.avg, rates)),
        F.array(*map(F.var_pop, rates)),
        F.avg(1 / F.col("n_docs")),
    )
    means, variances, inverse_size = moments.first()
    return [
        fit_beta_prior(mean or 0.0, variance or 0.0, inverse_size or 1.0)
        for mean, variance in zip(means, variances)
    ]


def _evaluate_quality(docs: DataFrame, policy: HostPolicy) -> DataFrame:
    address = get_column(docs, policy.address)
    keyed_docs = docs.select(
        "doc_id",
        "text",
        row_key(docs, address).alias("key"),
        extract_host(address).alias("host"),
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in policy.rules.items()))
    )
    rule_results = _with_signals(repartition_if_small(keyed_docs)).select(
        "doc_id",
        "key",
        extract_domain(F.col("host")).alias("domain"),
        *SIGNALS,
        failed_rules.alias("failed_rules"),
    )
    rule_results = materialize(rule_results, "quality-signals")
    hosts = evaluate_host_quality(rule_results, policy).select(
        "domain", "host_rate", "host_blocked"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return salted_join(rule_results, hosts, "domain", "key").select(
        *rule_results.columns,
        "host_rate",
        is_blocked.alias("host_blocked"),
        ((F.size("failed_rules") == 0) & ~is_blocked).alias("kept"),
    )


def _with_signals(df: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns. Each expensive array gets its own column so it is computed only once."""
    text = F.coalesce("text", F.lit(""))
    tokenized = df.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE}]+"), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
            ),
        }
    )
    tokenized = tokenized.withColumn("windows", _word_ngrams(F.col("words")))
    tokenized = tokenized.withColumn(
        "ordered", _sort_ngrams_if_repeated(F.col("windows"))
    )
    tokenized = tokenized.withColumn("repeats", _repeated_positions(F.col("ordered")))
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
    }
    return tokenized.withColumns(
        {name: value.cast("long") for name, value in signals.items()}
    )


def _word_ngrams(words: Column) -> Column:
    def build_ngram(word: Column, index: Column) -> Column:
        return F.concat_ws(
            " ", word, *(words[index + offset] for offset in range(1, WINDOW_WORDS))
        )

    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))),
        build_ngram,
    )


def _sort_ngrams_if_repeated(ngrams: Column) -> Column:
    """Return the n-grams with their positions, sorted so duplicates are adjacent, or null if all are distinct."""
    indexed = F.transform(
        ngrams, lambda ngram, index: F.struct(ngram.alias("window"), index.alias("at"))
    )
    return F.when(
        F.size(F.array_distinct(ngrams)) < F.size(ngrams), F.sort_array(indexed)
    )


def _repeated_positions(sorted_ngrams: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(sorted_ngrams, index - 1)
        next_entry = F.get(sorted_ngrams, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams beginning at ``starts``, which must be sorted."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.coalesce(
        F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )
