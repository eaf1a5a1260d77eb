"""Partition the pairwise comparisons within MinHash buckets into tiles of bounded size.

Each bucket is split into chunks, and a *tile* compares two chunks. An *assignment* maps one text,
identified by ``node``, to one tile. A *large bucket* (``crowd`` in the SQL expressions) has several
chunks and would need a tile for every pair of them, so each of its texts is first compared with a
single centre text. Texts similar to the same centre form a *cluster*, whose members are compared once
in dedicated tiles rather than in each of their large buckets. A large bucket then needs tiles only for
pairs with a text outside its largest cluster, and a cluster only for pairs with a text outside its
*core*: the texts so close to the centre that they need not be compared with each other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.llm.frames import Workspace, growing

TILE_KEYS = ["bucket", "low", "high"]
CENTRE_TILE_KEYS = ["bucket", "chunk"]
# A bucket key is a single integer so Spark can radix sort it: the band's hash, with the band index in the low bits.
BAND_BITS = 8
# A text skips a leader if another one leads more than this many times as many of its large buckets.
MIN_SHARE_DIVISOR = 4

# Maps a text count and a total word count to the number of chunks required.
ChunkCountFn = Callable[[Column, Column], Column]


def find_shared_buckets(
    texts: DataFrame, n_bands: int, count_chunks: ChunkCountFn, workspace: Workspace
) -> DataFrame:
    """Return, for each ``node`` that matches another in a signature band, the list of shared ``buckets``.

    A bucket's ``leader`` is the minimum hash of its nodes, which identifies a pseudo-random member.
    ``following`` is the total number of texts in the large buckets that this node leads.
    """
    band_hashes = [
        F.xxhash64(F.substring("signature", 8 * band + 1, 8)) for band in range(n_bands)
    ]
    buckets = [
        F.shiftleft(band_hash, BAND_BITS) + band
        for band, band_hash in enumerate(band_hashes)
    ]
    entries = texts.select(
        "node", "n_words", F.explode(F.array(*buckets)).alias("bucket")
    )
    texts_per_leader = F.sum(F.expr("IF(n_chunks > 1, texts, 0)")).over(
        Window.partitionBy("leader")
    )
    shared_buckets = workspace.keep(
        entries.groupBy("bucket")
        .agg(
            F.expr("count(*) AS texts"),
            F.expr("sum(n_words) AS words"),
            F.expr("min(xxhash64(node)) AS leader"),
        )
        .filter("texts > 1")
        .withColumn("n_chunks", count_chunks(F.col("texts"), F.col("words")))
        .select("bucket", "n_chunks", "leader", texts_per_leader.alias("following"))
    )
    by_node = entries.join(growing(shared_buckets), "bucket").groupBy("node")
    return by_node.agg(
        F.collect_list(F.struct(*shared_buckets.columns)).alias("buckets")
    )


def assign_centre_tiles(members: DataFrame) -> DataFrame:
    """Assign each text in a large bucket to one tile with its centre, whose row is flagged ``is_centre``.

    Among the leaders of a sufficient share of a text's large buckets, the one with the highest ``following``
    becomes its centre. This skips outlier leaders, so that a group of similar texts picks the same centre.
    Leaders emit their own assignments, which avoids a join.
    """
    with_votes = members.selectExpr(
        "*", "filter(buckets, bucket -> bucket.n_chunks > 1) AS crowds"
    ).selectExpr(
        "*",
        "transform(crowds, crowd -> size(filter(crowds, other -> other.leader = crowd.leader))) AS votes",
    )
    rank_expr = f"struct(n * {MIN_SHARE_DIVISOR} >= array_max(votes) AS fair, crowd.following, crowd.leader, crowd AS crowd)"
    best_bucket_expr = (
        f"array_max(zip_with(crowds, votes, (crowd, n) -> {rank_expr})).crowd"
    )
    member_rows = with_votes.selectExpr("*", f"{best_bucket_expr} AS crowd").selectExpr(
        "*", "int(pmod(xxhash64(node), crowd.n_chunks)) AS chunk", "false AS is_centre"
    )
    leaders = with_votes.selectExpr(
        "*", "explode(filter(crowds, crowd -> crowd.leader = xxhash64(node))) AS crowd"
    )
    centre_rows = leaders.selectExpr(
        "*", "explode(sequence(0, crowd.n_chunks - 1)) AS chunk", "true AS is_centre"
    )
    return member_rows.unionByName(centre_rows).select(
        "crowd.bucket", "chunk", "is_centre", *members.columns
    )


def assign_bucket_tiles(
    members: DataFrame, count_chunks: ChunkCountFn, workspace: Workspace
) -> DataFrame:
    """Return tile assignments covering every pair in a bucket, except pairs within its largest cluster.

    ``members`` is a materialized table whose ``centre`` is null for unclustered texts. Two assignments
    have the same ``family`` only if their texts belong to the same cluster.
    """
    entries = members.selectExpr(
        "node", "n_words", "signature", "centre", "inline(buckets)"
    )
    large = entries.filter("n_chunks > 1")
    small = entries.filter("n_chunks = 1").selectExpr(
        "*", "NULL AS main", "1 AS n_outer", "0 AS n_inner"
    )
    assignments = _assign_tiles(
        large.join(
            workspace.keep(_compute_bucket_layouts(large, count_chunks)),
            "bucket",
            "left",
        ).unionByName(small)
    )
    cluster_id_expr = "xxhash64(coalesce(centre, node), centre IS NULL) AS family"
    return assignments.selectExpr(
        *TILE_KEYS, "node", "chunk", cluster_id_expr, "signature"
    )


def assign_cluster_tiles(
    members: DataFrame, count_chunks: ChunkCountFn, workspace: Workspace
) -> DataFrame:
    """Return tile assignments covering every pair in a cluster, except pairs where both are ``in_core``.

    Each cluster is treated as a bucket, and each text is weighted by the size of its diff from the centre.
    """
    passthrough_cols = ["node", "copies", "signature", "n_shingles", "lost", "gained"]
    entries = members.selectExpr(
        *passthrough_cols,
        "xxhash64(centre) AS bucket",
        "IF(in_core, centre, NULL) AS centre",
        "n_changed AS n_words",
    )
    assignments = _assign_tiles(
        entries.join(
            workspace.keep(_compute_bucket_layouts(entries, count_chunks)),
            "bucket",
            "left",
        )
    )
    return assignments.select(*TILE_KEYS, "chunk", *passthrough_cols)


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Assign each entry to a chunk and emit one row per tile that involves that chunk.

    Outer chunks are numbered first and pair with every chunk. Inner chunks, which hold the texts of the
    main centre, pair only with outer chunks.
    """
    chunk_expr = "IF(centre = main, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer))"
    return (
        entries.selectExpr(
            "*",
            f"int({chunk_expr}) AS chunk",
            "IF(centre = main, n_outer, n_outer + n_inner) AS n_met",
        )
        .selectExpr(
            "*", "explode(IF(n_met > 0, sequence(0, n_met - 1), NULL)) AS other"
        )
        .selectExpr("*", "least(chunk, other) AS low", "greatest(chunk, other) AS high")
    )


def _compute_bucket_layouts(
    entries: DataFrame, count_chunks: ChunkCountFn
) -> DataFrame:
    """Return each bucket's ``main`` centre and chunk counts for its texts (``n_inner``) and the rest (``n_outer``)."""
    by_centre = entries.groupBy("bucket", "centre")
    centre_stats = by_centre.agg(
        F.expr("count(*) AS texts"), F.expr("sum(n_words) AS words")
    )
    size_expr = "struct(IF(centre IS NULL, 0, texts) AS texts, IF(centre IS NULL, 0, words) AS words, centre)"
    bucket_stats = centre_stats.groupBy("bucket").agg(
        F.expr(f"max({size_expr}) AS largest"),
        F.expr("sum(texts) AS texts"),
        F.expr("sum(words) AS words"),
    )
    return bucket_stats.select(
        "bucket",
        F.col("largest.centre").alias("main"),
        count_chunks(
            F.expr("texts - largest.texts"), F.expr("words - largest.words")
        ).alias("n_outer"),
        count_chunks(F.col("largest.texts"), F.col("largest.words")).alias("n_inner"),
    )
