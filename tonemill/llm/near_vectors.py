"""Near-duplicate detection for embeddings: an exact cosine similarity self-join with an 8-bit prefilter.

1. Vectors are deduplicated, and each distinct vector is quantised with an error bound.
2. The vectors are hash-partitioned into blocks of bounded size. A *tile* multiplies the quantised
   codes of two blocks, and the error bounds (see ``quantised``) accept or reject nearly every pair.
3. Only vectors in an uncertain pair are fetched in full precision, and only those pairs are
   recomputed.

Pairs are never materialized as rows: a tile emits each vector's link count, plus one edge per vector
to preserve connectivity. All block pairs are compared, so no link is missed and compute is quadratic
in the number of distinct vectors. Tiles run in waves, which keeps shuffle disk usage linear.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.llm import quantised
from tonemill.llm.batches import to_binary_array, byte_view
from tonemill.llm.components import connected_components
from tonemill.llm.frames import (
    NULL_ID_SENTINEL,
    Workspace,
    growing,
    salted_join,
    materialize,
)
from tonemill.llm.vectors import VectorFormat

# A tile pairs block ``home`` with block ``(home + gap) % n_blocks``.
TILE_KEYS = ["gap", "home"]
LINKS_SCHEMA = "node struct<id long, content long>, root struct<id long, content long>, n_links long"
SCREENED_SCHEMA = (
    f"{LINKS_SCHEMA}, gap int, home int, is_home boolean, is_doubtful boolean"
)
VALUES_PER_BATCH = 1 << 20
MIN_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class CosineJoinConfig:
    """Only ``threshold`` affects the result. A wave shuffles each code ``2 * gaps_per_wave`` times."""

    threshold: float = 0.9
    block_bytes: int = 4 << 20
    gaps_per_wave: int = 4

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.block_bytes, self.gaps_per_wave) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and the sizes must be positive"
            )


def find_near_duplicate_vectors(
    df: DataFrame, config: CosineJoinConfig = CosineJoinConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their double-precision cosine similarity meets the threshold; exact duplicates
    always are. ``n_links`` counts the other rows linked to this one, ``component_id`` is the smallest id
    in its connected component, and ``kept`` is true for the rows with that id.

    Invalid and zero vectors have no links. Repeated rows count as exact duplicates and get the same
    result. Null ids sort last, so ``component_id`` is null only if every id in the component is null.
    """
    vector_format = VectorFormat.of(df)
    embeddings = df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    packed = vector_format.pack(
        embeddings, lambda matrix: matrix.any(axis=1), keep_damaged=True
    )
    digest = "unhex(sha1(vector)) AS digest"
    with Workspace(df.sparkSession, "near-vectors") as workspace:
        by_vector = packed.filter("vector IS NOT NULL").groupBy("vector")
        grouped = by_vector.agg(
            F.expr(f"coalesce(min(vec_id), {NULL_ID_SENTINEL}) AS id"),
            F.expr("count(*) AS copies"),
        )
        nodes = grouped.selectExpr(
            "struct(id, xxhash64(vector) AS content) AS node",
            "copies",
            "vector",
            digest,
        )
        distinct = workspace.keep(_with_quantised_codes(nodes, vector_format))

        links = _find_all_links(distinct, vector_format, config, workspace)
        roots = connected_components(
            links.filter("node != root").select("node", "root"), workspace
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        with_counts = distinct.select("digest", "node", "copies").join(
            growing(link_counts), "node", "left"
        )
        duplicates = workspace.keep(
            with_counts.filter("copies > 1 OR n_links > 0").join(
                growing(roots), "node", "left"
            )
        )
        result = salted_join(
            workspace.keep(packed.selectExpr("vec_id", digest)),
            duplicates,
            "digest",
            "vec_id",
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            f"nullif(coalesce(root.id, node.id, vec_id), IF(vec_id IS NULL, {NULL_ID_SENTINEL}, NULL)) AS component_id",
        )
        return materialize(
            result.selectExpr("*", "vec_id <=> component_id AS kept"),
            "vector-components",
        )


def _with_quantised_codes(nodes: DataFrame, vector_format: VectorFormat) -> DataFrame:
    @F.arrow_udf("binary")
    def quantise_vectors(vectors: pa.Array) -> pa.Array:
        codes = quantised.quantise(vector_format.unpack(vectors))
        return to_binary_array(
            codes.view(np.uint8), np.arange(len(codes) + 1) * codes.itemsize
        )

    return nodes.withColumn("code", quantise_vectors("vector"))


def _find_all_links(
    nodes: DataFrame,
    vector_format: VectorFormat,
    config: CosineJoinConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return node-to-root edges in ``LINKS_SCHEMA``. Sum ``n_links`` over a node's rows to get its link count."""
    n_rows = nodes.count()
    n_cores = nodes.sparkSession.sparkContext.defaultParallelism
    min_parallel_blocks = min(math.isqrt(4 * n_cores), n_rows // MIN_BLOCK_ROWS)
    n_blocks = max(
        1 + n_rows * vector_format.width // config.block_bytes, min_parallel_blocks
    )

    def screen(tile: pa.Table) -> pa.Table:
        return _screen_tile(_sort_by_node(tile), vector_format, config.threshold)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_uncertain_pairs(
            _sort_by_node(tile), vector_format, config.threshold
        )

    gaps, links = range(n_blocks // 2 + 1), None
    for wave_start in gaps[:: config.gaps_per_wave]:
        tile_rows = _replicate_to_tiles(
            nodes, n_blocks, gaps[wave_start : wave_start + config.gaps_per_wave]
        )
        screened = workspace.keep(
            tile_rows.groupBy(*TILE_KEYS).applyInArrow(screen, SCREENED_SCHEMA)
        )
        new_links = screened.filter("n_links > 0").select("node", "root", "n_links")
        uncertain = screened.filter("is_doubtful").select(*TILE_KEYS, "is_home", "node")
        if not uncertain.isEmpty():
            with_vectors = uncertain.join(growing(nodes.drop("digest")), "node")
            new_links = new_links.union(
                workspace.keep(
                    with_vectors.groupBy(*TILE_KEYS).applyInArrow(verify, LINKS_SCHEMA)
                )
            )
        if links is not None:
            new_links = workspace.keep(
                links.union(new_links)
                .groupBy("node", "root")
                .agg(F.sum("n_links").alias("n_links"))
            )
        links = new_links
    return links


def _replicate_to_tiles(nodes: DataFrame, n_blocks: int, gaps: range) -> DataFrame:
    """Replicate each vector to its block's tiles for ``gaps``. Blocks ``n_blocks / 2`` apart are paired only once."""
    return (
        nodes.selectExpr(
            "node", "copies", "code", f"int(pmod(node.content, {n_blocks})) AS block"
        )
        .selectExpr("*", f"explode(sequence({gaps[0]}, {gaps[-1]})) AS gap")
        .selectExpr(
            "*",
            f"explode(array_distinct(array(block, pmod(block - gap, {n_blocks})))) AS home",
        )
        .filter(f"2 * gap < {n_blocks} OR home < gap")
        .selectExpr(*TILE_KEYS, "home = block AS is_home", "node", "copies", "code")
    )


def _sort_by_node(tile: pa.Table) -> pa.RecordBatch:
    ids, content_hashes = tile["node"].flatten()
    return (
        tile.take(np.lexsort([content_hashes.to_numpy(), ids.to_numpy()]))
        .combine_chunks()
        .to_batches()[0]
    )


def _iter_candidate_pairs(
    tile: pa.RecordBatch, vector_format: VectorFormat, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    codes = byte_view(tile["code"])[0].view(quantised.code_dtype(vector_format.width))
    if tile["gap"][0].as_py() == 0:
        yield from quantised.iter_candidate_pairs(codes, None, threshold)
        return
    is_home = tile["is_home"].to_numpy(zero_copy_only=False)
    left = np.flatnonzero(is_home)
    right = np.flatnonzero(~is_home)
    for a, b, is_certain in quantised.iter_candidate_pairs(
        codes[left], codes[right], threshold
    ):
        yield left[a], right[b], is_certain


def _screen_tile(
    tile: pa.RecordBatch, vector_format: VectorFormat, threshold: float
) -> pa.Table:
    """Link the pairs that the error bounds confirm, and flag vectors in uncertain pairs for verification."""
    is_uncertain = np.zeros(len(tile), bool)

    def iter_certain_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for a, b, is_certain in _iter_candidate_pairs(tile, vector_format, threshold):
            is_uncertain[a[~is_certain]] = is_uncertain[b[~is_certain]] = True
            yield a[is_certain], b[is_certain]

    links = _summarize_links(tile, iter_certain_pairs())
    tile_columns = {name: tile[name] for name in [*TILE_KEYS, "is_home"]}
    return pa.table(links | tile_columns | {"is_doubtful": is_uncertain}).filter(
        (links["n_links"] > 0) | is_uncertain
    )


def _verify_uncertain_pairs(
    tile: pa.RecordBatch, vector_format: VectorFormat, threshold: float
) -> pa.Table:
    """Verify uncertain pairs in full precision. Bounds depend only on a pair's codes, so they match the first pass."""
    vectors = vector_format.unpack(tile["vector"])
    batch_size = max(VALUES_PER_BATCH // vector_format.width, 1)

    def iter_verified_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for a, b, is_certain in _iter_candidate_pairs(tile, vector_format, threshold):
            uncertain = np.flatnonzero(~is_certain)
            for batch in np.split(
                uncertain, range(batch_size, len(uncertain), batch_size)
            ):
                matched = batch[
                    quantised.rowwise_cosine_similarity(
                        vectors[a[batch]], vectors[b[batch]]
                    )
                    >= threshold
                ]
                yield a[matched], b[matched]

    links = _summarize_links(tile, iter_verified_pairs())
    return pa.table(links).filter(links["n_links"] > 0)


def _summarize_links(
    tile: pa.RecordBatch, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> dict:
    """Count the rows that ``pairs`` link to each vector, and find its component's smallest node with union-find."""
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for a, b in pairs:
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        while (needs_merge := root[a] != root[b]).any():
            a, b = root[a[needs_merge]], root[b[needs_merge]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
    return {"node": tile["node"], "root": tile["node"].take(root), "n_links": n_links}
