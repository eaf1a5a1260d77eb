"""Mining hard negatives: rows of another label that score nearly, but not quite, like a positive.

All rows are dealt into shards of bounded size, whatever their labels and values, and each shard is
stored as one R-tree (see ``rtree``). Anchors meet the trees in blocks, first to find their positives
and then the negatives in each positive's window of scores. A tree returns only its best few per
search, so pairs never become rows, and the result is that of scoring every anchor against every row.
Blocks run in waves, which keeps the shuffle on disk linear in the table.
"""

import math
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tonemill.llm.batches import lengths_to_segment_ids, ranges
from tonemill.llm.frames import Workspace, growing, materialize
from tonemill.llm.rtree import RTree, RangeQueries
from tonemill.llm.vectors import VectorFormat, from_bytes, serialize_arrays
from tonemill.operators.selection import top_per_group

MAX_SCORE = 1 << 61
# From this many shards on, searching some ahead of the others halves the matches, which pays for the extra job.
MIN_PRESEARCH_SHARDS = 16
MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(["row_no", "anchor_id", "window_no", "vec_id", "score"], pa.int64())
)


@dataclass(frozen=True)
class MiningConfig:
    """A negative scores from ``lowest_share`` to ``highest_share`` of its positive, both as exact decimals.

    The upper margin keeps out unlabelled positives. The fields from ``shard_numbers`` on only divide
    the work: the numbers in a shard's vectors, the anchors in a block, and the sizes of a tree's boxes.
    """

    scale: int = 256
    n_positives: int = 5
    n_negatives: int = 3
    lowest_share: float = 0.5
    highest_share: float = 0.95
    shard_numbers: int = 1 << 20
    block_anchors: int = 4096
    blocks_per_wave: int = 4
    leaf_size: int = 128
    fanout: int = 16

    def __post_init__(self):
        counts = (
            self.scale,
            self.n_positives,
            self.n_negatives,
            self.shard_numbers,
            self.block_anchors,
        )
        if min(*counts, self.blocks_per_wave, self.leaf_size, self.fanout - 1) < 1:
            raise ValueError("counts and sizes must be positive, and fanout at least 2")
        if not 0 <= self.lowest_share <= self.highest_share <= 1:
            raise ValueError("the shares must ascend within [0, 1]")

    def integers(self, vectors: np.ndarray) -> np.ndarray:
        return np.floor(self.scale * vectors).astype(np.int64)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Training triples from ``(vec_id, embedding, label)``, for the rows where ``is_anchor`` holds.

    A component x counts as ``floor(scale * x)``, and a row's score is its inner product with the
    anchor. Higher scores come first, ties by smaller id. An anchor's positives are the first rows of
    its integer label under another id. For each, the first rows of other labels within the window are
    returned: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. A positive that scores below 0 has an empty window.

    A row takes no part if its id or label is null, or its vector is damaged or so large that scores
    could leave 64 bits. Repeated rows each count, as anchors too. A null condition counts as false.
    """
    known = rows.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        is_anchor.alias("is_anchor"),
        "embedding",
    ).where("vec_id IS NOT NULL AND label IS NOT NULL")
    form = VectorFormat.of(known)
    largest = math.isqrt(MAX_SCORE // form.width) / mining.scale
    packed = form.pack(known, lambda matrix: (np.abs(matrix) < largest).all(axis=1))
    with Workspace(rows.sparkSession, "negatives") as work:
        points = work.keep(packed.withColumn("row_no", F.monotonically_increasing_id()))
        forest = _ShardedRTreeIndex(points, form, mining, work)
        anchors = work.keep(points.where("is_anchor").drop("is_anchor"))
        blocks = range(1 + anchors.count() // mining.block_anchors)
        mined = []
        anchors = anchors.selectExpr(
            "*", f"int(pmod(xxhash64('block', row_no), {len(blocks)})) AS block"
        )
        for first in blocks[:: mining.blocks_per_wave]:
            wave = blocks[first : first + mining.blocks_per_wave]
            in_wave = anchors.where(F.col("block").between(wave[0], wave[-1]))
            mined.append(
                work.keep(_mine_anchor_blocks(in_wave, wave, forest, mining, work))
            )
        return materialize(reduce(DataFrame.union, mined), "hard-negatives")


class _ShardedRTreeIndex:
    """All rows as a stored table with one tree per shard. A tree numbers its points by ascending id."""

    def __init__(
        self,
        points: DataFrame,
        form: VectorFormat,
        mining: MiningConfig,
        work: Workspace,
    ):
        def pack(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            labels = shard["label"].to_numpy()
            tree = RTree.pack(
                mining.integers(form.unpack(shard["vector"])),
                mining.leaf_size,
                mining.fanout,
                labels,
            )
            content = serialize_arrays(ids, labels, *tree)
            return pa.table({"shard": shard["shard"][:1], "tree": [content]})

        self.form = form
        self.mining = mining
        self.work = work
        self.n_shards = 1 + form.n_vectors * form.width // mining.shard_numbers
        shard = f"int(pmod(xxhash64(row_no), {self.n_shards})) AS shard"
        shards = points.selectExpr(shard, "vec_id", "label", "vector").groupBy("shard")
        self.trees = work.keep(shards.applyInArrow(pack, "shard int, tree binary"))

    def best(
        self, anchors: DataFrame, blocks: range, k: int, same_label: bool
    ) -> DataFrame:
        """For each of each anchor's ``windows``, its first ``k`` matches in all shards, with their ``place``.

        The square root of all shards, the *scouts*, are searched first. The others start from the k-th score
        found there, so they prune from their first box on, and the matches that travel grow only with that root.
        """

        def first(matches: DataFrame) -> DataFrame:
            return top_per_group(
                matches, ["row_no", "window_no"], [F.desc("score"), "vec_id"], k
            )

        shards = range(self.n_shards)
        n_scouts = math.isqrt(self.n_shards)
        if self.n_shards < MIN_PRESEARCH_SHARDS:
            return first(self._matches(anchors, blocks, shards, k, same_label))
        scouted = self.work.keep(
            first(self._matches(anchors, blocks, shards[:n_scouts], k, same_label))
        )
        narrowed = _tighten_lower_bounds(anchors, scouted.where(f"place = {k}"))
        return first(
            self._matches(narrowed, blocks, shards[n_scouts:], k, same_label).union(
                scouted[MATCHES_SCHEMA.names]
            )
        )

    def _matches(
        self, anchors: DataFrame, blocks: range, shards: range, k: int, same_label: bool
    ) -> DataFrame:
        form, mining = self.form, self.mining

        def search(stored: pa.Table, block: pa.Table) -> pa.Table:
            if not (len(stored) and len(block)):
                return MATCHES_SCHEMA.empty_table()
            return _search_shard(
                stored["tree"][0],
                block,
                mining.integers(form.unpack(block["vector"])),
                k,
                same_label,
            )

        trees = self.trees.where(F.col("shard").between(shards[0], shards[-1]))
        trees = trees.selectExpr(
            "*", f"explode(sequence({blocks[0]}, {blocks[-1]})) AS block"
        )
        visits = anchors.selectExpr(
            "*", f"explode(sequence({shards[0]}, {shards[-1]})) AS shard"
        )
        meetings = trees.groupBy("shard", "block").cogroup(
            visits.groupBy("shard", "block")
        )
        return meetings.applyInArrow(search, from_arrow_schema(MATCHES_SCHEMA))


def _tighten_lower_bounds(anchors: DataFrame, reached: DataFrame) -> DataFrame:
    """Let each window begin at the ``score`` that it has ``reached``, if any. An equal score may still win a tie."""
    floors = reached.groupBy("row_no").agg(
        F.expr("map_from_entries(collect_list(struct(window_no, score))) AS floors")
    )
    raised = "struct(greatest(own.lowest, try_element_at(floors, bigint(number))) AS lowest, own.highest AS highest)"
    windows = F.expr(f"transform(windows, (own, number) -> {raised})")
    return (
        anchors.join(growing(floors), "row_no", "left")
        .withColumn("windows", windows)
        .drop("floors")
    )


def _mine_anchor_blocks(
    anchors: DataFrame,
    blocks: range,
    forest: _ShardedRTreeIndex,
    mining: MiningConfig,
    work: Workspace,
) -> DataFrame:
    any_score = (
        f"array(struct({-MAX_SCORE}L AS lowest, {MAX_SCORE}L AS highest)) AS windows"
    )
    positives = work.keep(
        forest.best(
            anchors.selectExpr("*", any_score),
            blocks,
            mining.n_positives,
            same_label=True,
        )
    )

    low, high = (
        f"score * {Decimal(str(share)):f}BD"
        for share in (mining.lowest_share, mining.highest_share)
    )
    window = f"struct(place, bigint(ceil({low})) AS lowest, bigint(floor({high})) AS highest)"
    windows = positives.groupBy("row_no").agg(
        F.expr(f"sort_array(collect_list({window})) AS windows")
    )
    negatives = forest.best(
        anchors.join(growing(windows), "row_no"),
        blocks,
        mining.n_negatives,
        same_label=False,
    )

    named = [
        "row_no",
        "place - 1L AS window_no",
        "vec_id AS positive_id",
        "score AS positive_score",
    ]
    return negatives.join(
        growing(positives.selectExpr(*named)), ["row_no", "window_no"]
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _search_shard(
    stored: pa.Scalar, anchors: pa.Table, vectors: np.ndarray, k: int, same_label: bool
) -> pa.Table:
    ids, labels, *tree = from_bytes(stored)
    row_nos, own_ids, own_labels = (
        anchors[name].to_numpy() for name in ("row_no", "vec_id", "label")
    )

    def admits(anchor: np.ndarray, point: np.ndarray) -> np.ndarray:
        if same_label:
            return (own_labels[anchor] == labels[point]) & (
                own_ids[anchor] != ids[point]
            )
        return own_labels[anchor] != labels[point]

    def may_admit(
        anchor: np.ndarray, least: np.ndarray, greatest: np.ndarray
    ) -> np.ndarray:
        own = own_labels[anchor]
        return (
            (least <= own) & (own <= greatest)
            if same_label
            else (least != own) | (greatest != own)
        )

    windows = anchors["windows"].combine_chunks()
    n_windows = windows.value_lengths().to_numpy()
    lowest, highest = (
        windows.flatten().field(name).to_numpy() for name in ("lowest", "highest")
    )
    searches = RangeQueries(
        vectors, lengths_to_segment_ids(n_windows), lowest, highest, admits, may_admit
    )
    search, point, score = RTree(*tree).search(searches, k)
    anchor = searches.query[search]
    return pa.table(
        [
            row_nos[anchor],
            own_ids[anchor],
            ranges(0, n_windows)[search],
            ids[point],
            score,
        ],
        schema=MATCHES_SCHEMA,
    )
