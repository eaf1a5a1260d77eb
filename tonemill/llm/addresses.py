"""Column expressions for parsing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s]*+)"
)
# A domain is registered under a TLD, or under a generic second-level domain of a ccTLD, such as co.uk.
DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*+))$"
)


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, or null if there is none."""
    return F.nullif(
        F.rtrim(F.regexp_extract(F.lower(url), HOST_PATTERN, 1), F.lit(".")), F.lit("")
    )


def extract_domain(host: Column) -> Column:
    """Extract the registered domain. IP addresses and single-label hosts are returned unchanged."""
    return F.coalesce(
        F.nullif(F.regexp_extract(host, DOMAIN_PATTERN, 1), F.lit("")), host
    )


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain, or null for IP addresses and single-label hosts."""
    return F.nullif(F.regexp_extract(host, r"\.([a-z][^.]*+)$", 1), F.lit(""))
