"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Texts are deduplicated, and each distinct text gets a MinHash signature.
2. Texts that match in a band of the signature are candidates. Each pair is assigned to its first
   matching band, so that it is evaluated only once.
3. Candidate signatures are compared incrementally, and a pair is pruned once its posterior probability
   of reaching the threshold falls below a tolerance.
4. The remaining pairs are verified on their exact shingle sets.

Pairs are never materialized as rows. They are compared in *tiles* of bounded size (see ``tiling``), which
emit each text's link count and one edge per text, enough to preserve the connected components.

In a large group of near-duplicates, steps 3 and 4 first run against one representative text, the centre.
Jaccard distance obeys the triangle inequality, so the texts within half the maximum distance of the centre
are all linked to each other. The links inside such a *core* are counted exactly, in linear time.
The core and less similar texts, such as pages generated from one template, form the centre's *cluster* (the
``family`` column). These texts are also pruned and verified in tiles, but once for all bands, and on their
``differences`` from the centre: each text is shuffled once, to its centre, and never to a cluster tile.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.llm import minhash, tiling
from tonemill.llm.batches import (
    PORTION_BYTES,
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    mark_run_starts,
    lengths_to_segment_ids,
    split_batches_by_bytes,
    ranges,
    slice_by_weight,
    rebatch_by_group,
)
from tonemill.llm.components import connected_components
from tonemill.llm.differences import (
    DIFFERENCE_SCHEMA,
    CentreComparison,
    ShingleDifferences,
)
from tonemill.llm.frames import (
    NULL_ID_SENTINEL,
    Workspace,
    growing,
    repartition_if_small,
    row_key,
    materialize,
)
from tonemill.llm.links import TileLinks, links_schema
from tonemill.llm.tiling import CENTRE_TILE_KEYS, TILE_KEYS
from tonemill.llm.words import TokenizedTexts
from tonemill.session import get_task_count

# A band is four 16-bit hashes, so it fits in one 64-bit integer.
HASHES_PER_BAND = 4
PAIRS_PER_BATCH = 1 << 17
SIGNATURES_PER_BATCH = 1 << 14
# Minimum similarity to the centre for cluster membership. Such texts match in two of 32 bands on
# average, so comparing them all once is cheaper than comparing them bucket by bucket.
MIN_CENTRE_SIMILARITY = 0.5


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity join settings. The defaults miss a pair exactly at the threshold a few times in a million."""

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    n_bands: int = 32
    chunk_texts: int = 512
    chunk_words: int = 1 << 19
    chunk_differences: int = 4096

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold must lie in (0, 1] and tolerance in [0, 1)")
        sizes = (
            self.shingle_words,
            self.chunk_texts,
            self.chunk_words,
            self.chunk_differences,
        )
        if min(sizes) < 1 or not 1 <= self.n_bands <= 250:
            raise ValueError("sizes must be positive, with at most 250 bands")

    @property
    def n_hashes(self) -> int:
        return HASHES_PER_BAND * self.n_bands

    def n_chunks(self, n_texts: Column, n_words: Column) -> Column:
        """Return the number of chunks needed for the given text and word counts."""
        return self._filled(n_texts, n_words, self.chunk_texts)

    def n_family_chunks(self, n_texts: Column, n_words: Column) -> Column:
        """Return the number of chunks for a cluster. These hold differences from the centre, so more texts fit."""
        return self._filled(n_texts, n_words, self.chunk_differences)

    def _filled(self, n_texts: Column, n_words: Column, max_texts: int) -> Column:
        chunk_count = F.ceil(
            F.greatest(n_texts / max_texts, n_words / self.chunk_words)
        )
        return F.least(chunk_count, n_texts).cast("int")


def find_similar_documents(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    threshold. Words are split on whitespace, with A-Z lowercased; a text shorter than a shingle is
    one shingle. ``n_links`` counts the other rows linked to this one, of which ``n_copies`` have
    identical words. ``class_id`` is the smallest ``doc_id`` in the connected component.

    A null text, or one without words, has no links. Duplicate rows count as copies of each other.
    Null ids sort last, so ``class_id`` is null only if every id in the component is null.
    """
    return _cluster_documents(docs, config, count_links=True).select(
        "doc_id",
        F.nullif("root.id", F.lit(NULL_ID_SENTINEL)).alias("class_id"),
        "n_links",
        "n_copies",
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the first row of each connected component of near-duplicates, also deduplicating identical rows."""
    root_keys_df = (
        _cluster_documents(docs, config, count_links=False)
        .filter("key = root")
        .select("key")
    )
    keyed_df = docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    root_rows_df = keyed_df.join(growing(root_keys_df), "key", "left_semi")
    return (
        root_rows_df.withColumn("twin_no", row_number)
        .filter("twin_no = 1")
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, config: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``key``, the smallest key in its component as ``root``, and its link and copy counts.

    Without ``count_links`` only the components are exact: any text linked to a centre goes into its core,
    and a tile skips pairs that it has already connected.
    """
    core_threshold = (1 + config.threshold) / 2 if count_links else config.threshold
    texts_df = docs.select("doc_id", "text", row_key(docs).alias("key"))
    with Workspace(docs.sparkSession, "similarity") as workspace:
        sketches_df = workspace.keep(
            _sketch_texts(repartition_if_small(texts_df), config)
        )
        distinct_df = workspace.keep(
            sketches_df.filter("n_words > 0")
            .groupBy("digest", "n_words", "signature")
            .agg(F.min("key").alias("node"), F.count("*").alias("copies"))
        )
        members_df = workspace.keep(
            _find_bucket_members(distinct_df, texts_df, config, workspace)
        )
        in_hot_bucket = F.exists("buckets", lambda bucket: bucket["n_chunks"] > 1)
        hot_members_df = workspace.keep(
            _with_centre_differences(
                members_df.filter(in_hot_bucket), config, core_threshold
            )
        )
        all_members_df = hot_members_df.unionByName(
            members_df.filter(~in_hot_bucket).drop("text"), allowMissingColumns=True
        )
        pruned_df = workspace.keep(
            _prune_candidates(
                tiling.assign_bucket_tiles(all_members_df, config.n_chunks, workspace),
                config,
            )
        )
        candidates_df = pruned_df.join(
            growing(members_df.select("node", "copies", "text")), "node"
        )
        clustered_df = hot_members_df.filter("centre IS NOT NULL")
        verified_df = workspace.keep(
            _verify_candidates(candidates_df, config, count_links)
            .unionByName(
                _find_group_links(
                    tiling.assign_cluster_tiles(
                        clustered_df, config.n_family_chunks, workspace
                    ),
                    config,
                    count_links,
                )
            )
            .unionByName(_find_core_links(clustered_df.filter("in_core"), workspace))
        )
        roots_df = connected_components(
            verified_df.filter("node != root").select("node", "root"), workspace
        )
        links_df = verified_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes_df = (
            distinct_df.select("digest", "node", "copies")
            .join(links_df, "node", "left")
            .join(roots_df, "node", "left")
        )
        duplicates_df = workspace.keep(nodes_df.filter("copies > 1 OR n_links > 0"))
        components_df = sketches_df.join(
            growing(duplicates_df), "digest", "left"
        ).selectExpr(
            "doc_id",
            "key",
            "coalesce(root, node, key) AS root",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(copies - 1, 0) AS n_copies",
        )
        return materialize(components_df, "similarity-classes")


def _sketch_texts(texts_df: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Replace each text with its MinHash signature, its word count and a digest of its words."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            words = TokenizedTexts(batch["text"])
            signatures = minhash.compute_signatures(
                words, config.shingle_words, config.n_hashes
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": batch["key"],
                    "digest": [
                        hashlib.sha256(text).digest()[:16]
                        for text in words.texts().to_pylist()
                    ],
                    "n_words": words.counts,
                    "signature": to_binary_array(
                        signatures, np.arange(len(batch) + 1) * config.n_hashes
                    ),
                }
            )

    schema = texts_df.schema[:1].add(texts_df.schema["key"])
    return texts_df.mapInArrow(
        sketch_partition,
        schema.add("digest", "binary")
        .add("n_words", "long")
        .add("signature", "binary"),
    )


def _find_bucket_members(
    distinct_df: DataFrame,
    texts_df: DataFrame,
    config: JaccardJoinConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the distinct texts that share an LSH bucket with another, with those ``buckets`` and the ``text``."""
    return (
        tiling.find_shared_buckets(
            distinct_df, config.n_bands, config.n_chunks, workspace
        )
        .join(growing(distinct_df.drop("digest")), "node")
        .join(growing(texts_df.selectExpr("key AS node", "text")), "node")
        .withColumn(
            "twin_no", F.row_number().over(Window.partitionBy("node").orderBy("node"))
        )
        .filter("twin_no = 1")
        .drop("twin_no")
    )


def _with_centre_differences(
    members_df: DataFrame, config: JaccardJoinConfig, core_threshold: float
) -> DataFrame:
    """Replace each text in a hot bucket with its cluster's ``centre`` and its difference from that centre.

    ``centre`` is null if their similarity is too low, and ``in_core`` is true if it reaches ``core_threshold``.
    """
    cluster_threshold = min(MIN_CENTRE_SIMILARITY, core_threshold)
    min_matches = minhash.required_matches(
        cluster_threshold, config.tolerance, config.n_hashes
    )

    def compare_to_centres(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, CENTRE_TILE_KEYS, PORTION_BYTES, "text"):
            centre_rows, _ = _run_bounds(
                mark_run_starts(*(batch[name].to_numpy() for name in CENTRE_TILE_KEYS))
            )
            member_rows = np.flatnonzero(
                ~batch["is_centre"].to_numpy(zero_copy_only=False)
            )
            _, candidates = minhash.prune_candidate_pairs(
                _decode_signatures(batch),
                centre_rows[member_rows],
                member_rows,
                min_matches,
            )
            comparison = CentreComparison(
                batch["text"], centre_rows, config.shingle_words
            )
            similarity = np.zeros(len(batch))
            similarity[candidates] = comparison.similarities(candidates)
            columns = {name: batch[name] for name in base_schema.names}
            columns["centre"] = batch["node"].take(
                pa.array(centre_rows, mask=similarity < cluster_threshold)
            )
            columns["in_core"] = similarity >= core_threshold
            yield pa.record_batch(
                columns
                | comparison.differences(
                    np.flatnonzero(similarity >= cluster_threshold)
                )
            ).take(member_rows)

    base_schema = members_df.drop("text").schema
    schema = f"{base_schema.toDDL()}, centre {base_schema['node'].dataType.simpleString()}, in_core boolean, {DIFFERENCE_SCHEMA}"
    tiles_df = tiling.assign_centre_tiles(members_df).repartition(*CENTRE_TILE_KEYS)
    return tiles_df.sortWithinPartitions(
        *CENTRE_TILE_KEYS, F.desc("is_centre")
    ).mapInArrow(compare_to_centres, schema)


def _find_group_links(
    members_df: DataFrame, config: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Prune the pairs in each cluster tile, and verify the rest using their differences from the centre."""
    min_matches = minhash.required_matches(
        config.threshold, config.tolerance, config.n_hashes
    )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in rebatch_by_group(batches, TILE_KEYS, limit=1):
            signatures = _decode_signatures(tile)
            differences = ShingleDifferences(tile, config.shingle_words)
            links = TileLinks(tile)
            chunk = tile["chunk"].to_numpy()
            is_single_chunk = tile["low"][0] == tile["high"][0]
            for row in range(len(tile) - 1):
                candidates = (
                    row
                    + 1
                    + np.flatnonzero((chunk[row + 1 :] != chunk[row]) | is_single_chunk)
                )
                candidates = (
                    candidates if count_links else links.unconnected(row, candidates)
                )
                _, candidates = minhash.prune_candidate_pairs(
                    signatures, np.full(len(candidates), row), candidates, min_matches
                )
                links.add(
                    row,
                    candidates[
                        differences.similarities(row, candidates) >= config.threshold
                    ],
                )
            yield links.report()

    # These tiles are compute-heavy for their size, so AQE must not coalesce their partitions.
    tiles_df = members_df.repartition(
        get_task_count(members_df.sparkSession), *TILE_KEYS
    )
    return tiles_df.sortWithinPartitions(*TILE_KEYS, "node").mapInArrow(
        find_links, links_schema(members_df)
    )


def _find_core_links(core_members_df: DataFrame, workspace: Workspace) -> DataFrame:
    """For each text in a core, return the core's smallest node as ``root`` and the text's link count in the core."""
    cores_df = workspace.keep(
        core_members_df.groupBy("centre").agg(
            F.min("node").alias("root"), F.sum("copies").alias("n_rows")
        )
    )
    return core_members_df.join(cores_df, "centre", "left").selectExpr(
        "node", "root", "n_rows - copies AS n_links"
    )


def _decode_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return (
        byte_view(batch["signature"])[0].copy().view(np.uint16).reshape(len(batch), -1)
    )


def _prune_candidates(tiles_df: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the members of each tile that are in a candidate pair after pruning.

    ``seat`` is a member's index within its tile, and ``partners`` is a bitmap of the higher indices
    that this member must be verified against.
    """
    min_matches = minhash.required_matches(
        config.threshold, config.tolerance, config.n_hashes
    )

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in rebatch_by_group(batches, TILE_KEYS, SIGNATURES_PER_BATCH):
            yield _prune_tiles(members, min_matches)

    schema = (
        tiles_df.schema[: len(TILE_KEYS) + 1]
        .add("seat", "long")
        .add("partners", "binary")
    )
    return (
        tiles_df.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "chunk")
        .mapInArrow(prune_partition, schema)
    )


def _prune_tiles(
    members: pa.RecordBatch, min_matches: dict[int, int]
) -> pa.RecordBatch:
    bucket, low, high, chunk, cluster = (
        members[name].to_numpy() for name in [*TILE_KEYS, "chunk", "family"]
    )
    band = bucket % (1 << tiling.BAND_BITS)
    signatures = _decode_signatures(members)
    bands = np.ascontiguousarray(signatures.view(np.uint64).T)
    row = np.arange(len(members))
    tile_start, tile_end = _run_bounds(mark_run_starts(bucket, low, high))
    _, chunk_end = _run_bounds(mark_run_starts(bucket, low, high, chunk))
    # Within one chunk, pair each member with those after it; across two, pair the low chunk with the high one.
    first_candidate = np.where(low == high, row + 1, chunk_end)
    n_candidates = tile_end - first_candidate

    bitmap_offsets = lengths_to_offsets((tile_end - tile_start + 7) >> 3)
    bits = np.zeros(8 * bitmap_offsets[-1], bool)
    is_candidate = np.zeros(len(members), bool)
    for part in slice_by_weight(n_candidates, PAIRS_PER_BATCH):
        left = np.repeat(row[part], n_candidates[part])
        right = ranges(first_candidate[part], n_candidates[part])
        should_compare = (_first_common_band(bands, left, right) == band[left]) & (
            cluster[left] != cluster[right]
        )
        left, right = minhash.prune_candidate_pairs(
            signatures, left[should_compare], right[should_compare], min_matches
        )
        bits[8 * bitmap_offsets[left] + right - tile_start[right]] = True
        is_candidate[left] = is_candidate[right] = True
    indexed_members = members.select([*TILE_KEYS, "node"]).append_column(
        "seat", pa.array(row - tile_start)
    )
    return indexed_members.append_column(
        "partners", to_binary_array(np.packbits(bits), bitmap_offsets)
    ).filter(is_candidate)


def _run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each row's run."""
    offsets = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    run_ids = lengths_to_segment_ids(np.diff(offsets))
    return offsets[run_ids], offsets[run_ids + 1]


def _first_common_band(
    bands: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    first_band = np.full(len(left), -1)
    unmatched_pairs = np.arange(len(left))
    for band_index, band in enumerate(bands):
        is_match = band[left[unmatched_pairs]] == band[right[unmatched_pairs]]
        first_band[unmatched_pairs[is_match]] = band_index
        unmatched_pairs = unmatched_pairs[~is_match]
    return first_band


def _verify_candidates(
    df: DataFrame, config: JaccardJoinConfig, count_links: bool
) -> DataFrame:
    """Verify candidate pairs, returning each linked text's link count and smallest connected node per tile."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in rebatch_by_group(batches, TILE_KEYS, PORTION_BYTES, "text"):
            yield _verify_tiles(members, config, count_links)

    return (
        df.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "node")
        .mapInArrow(verify_partition, links_schema(df))
    )


def _verify_tiles(
    members: pa.RecordBatch, config: JaccardJoinConfig, count_links: bool
) -> pa.RecordBatch:
    shingle_sets = _build_shingle_sets(members["text"], config.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    index_in_tile = members["seat"].to_numpy()
    bitmaps, bitmap_offsets = byte_view(members["partners"])
    tile_start, _ = _run_bounds(
        mark_run_starts(*(members[name].to_numpy() for name in TILE_KEYS))
    )
    tile_offset = 8 * bitmap_offsets[tile_start]
    row_lookup = np.zeros(8 * len(bitmaps), np.int32)
    row_lookup[tile_offset + index_in_tile] = np.arange(len(members))

    links = TileLinks(members)
    in_current_set = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, bool)
    for row, shingles in enumerate(shingle_sets):
        set_bits = np.flatnonzero(
            np.unpackbits(bitmaps[bitmap_offsets[row] : bitmap_offsets[row + 1]])
        )
        candidates = row_lookup[tile_offset[row] + set_bits]
        candidates = candidates if count_links else links.unconnected(row, candidates)
        if not len(candidates):
            continue
        in_current_set[shingles] = True
        is_shared = in_current_set[
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        in_current_set[shingles] = False
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        links.add(
            row,
            candidates[
                n_shared / (len(shingles) + sizes[candidates] - n_shared)
                >= config.threshold
            ],
        )
    return links.report()


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted, collision-free integer ids."""
    words = TokenizedTexts(texts)
    text_ids, starts, lengths = words.windows(shingle_words)
    pairs = np.sort(text_ids << 32 | words.window_numbers(starts, lengths))
    pairs = pairs[mark_run_starts(pairs)]
    return np.split(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(1, len(texts)))
    )
