"""Brute-force reference implementations of the corpus operators."""

import itertools
import re
import string
import struct
import zlib
from collections import Counter

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPACED = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text, pattern=SPACED):
    return re.findall(pattern, (text or "").translate(ASCII_LOWERCASE_TABLE))


def runs(items, ngram_size):
    return [
        tuple(items[start : start + ngram_size])
        for start in range(len(items) - ngram_size + 1)
    ]


def windows(items, ngram_size):
    return runs(items, min(ngram_size, len(items))) if items else []


def ids_crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def quality_signals(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = re.findall(SPACED, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(SPACED, line)]
    counts = Counter(runs(tokens, 5))
    covered = {
        start + k
        for start, ngram in enumerate(runs(tokens, 5))
        if counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def find_benchmark_matches(text, items, ngram_size=10):
    """Return the positions of contaminated words and the ids of the matching benchmark items."""
    tokens = words(text, ALPHANUMERIC)
    item_ids_by_ngram = {}
    for item in items:
        for item_ngram in windows(words(item["text"], ALPHANUMERIC), ngram_size):
            item_ids_by_ngram.setdefault(item_ngram, set()).add(item["item_id"])
    matched_positions, matched_ids = set(), set()
    for length in {len(item_ngram) for item_ngram in item_ids_by_ngram}:
        for start, ngram in enumerate(runs(tokens, length)):
            if ngram in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[ngram]
    return sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def cluster_by_jaccard(texts, ngram_size=5, threshold=0.8):
    """Return each text's cluster, as a set of text indices, and its degree in the similarity graph."""
    shingles = [set(windows(words(text), ngram_size)) for text in texts]
    clusters = [{i} for i in range(len(texts))]
    degrees = [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return clusters, degrees


def repeated_spans(contents, length=200):
    """For each byte string, yield the maximal spans covered by repeated substrings and the remaining bytes."""
    substrings = [
        [content[pos : pos + length] for pos in range(len(content) - length + 1)]
        for content in contents
    ]
    counts = Counter(itertools.chain.from_iterable(substrings))
    for content, doc_substrings in zip(contents, substrings):
        mask = bytearray(len(content))
        for pos, substring in enumerate(doc_substrings):
            if counts[substring] > 1:
                mask[pos : pos + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_repeated in zip(content, mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"x+", mask)], remaining
