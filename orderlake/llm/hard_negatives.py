"""Mine hard negatives: vectors of another label that score nearly as high as a positive.

Vectors are compared by inner product.  For each anchor the search first finds its
positives, the best vectors of its own label, and then for each positive the best
vectors of other labels within a band below the positive's score.

The search prunes by coordinates instead of scoring every pair:

1. Vectors are grouped in buckets by length, longest first.  Anchor length times the
   largest length of a bucket bounds all its scores.
2. Each bucket has a sorted list of values per coordinate, of vectors scaled to length 1.
3. The anchor's least score of interest is an angle.  On each of the anchor's largest
   coordinates it leaves a range of feasible values.  Only vectors inside all these
   ranges are scored, exactly.

The least score of interest rises with each better result.  Anchors are split into blocks
and vectors into shards, and each pair of the two is a task that streams through its buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root

#: Most anchors of a block; it is held in memory.
BLOCK_ANCHORS = 16_384
#: Vectors of a shard, and shards at least.
SHARD_VECTORS = 500_000
LEAST_SHARDS = 12
#: Vectors of similar length that are searched together.
BUCKET_VECTORS = 2_048
#: Coordinates per anchor whose ranges are intersected.
FOCUS = 6

_EXACT = 2.0 ** 53


def _matrix(column: pa.ListArray) -> np.ndarray:
    """One row per vector, short ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and the vectors scaled to length 1."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return lengths, vectors / np.maximum(lengths, 1e-300)[:, None]


class _Want:
    """The best ``k`` results with scores from ``low`` to ``high``."""

    def __init__(self, k: int, low: float, high: float):
        self.k, self.low, self.high, self.best = k, low, high, []

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(fit):
            fit = fit[np.lexsort((ids[fit], -scores[fit]))[:self.k]]
            self.best = sorted([*self.best, *zip((-scores[fit]).tolist(), ids[fit].tolist())])[:self.k]
            if len(self.best) == self.k:
                self.low = max(self.low, -self.best[-1][0])


class _Block:
    """Anchors of a task, with what each is looking for."""

    def __init__(self, table: pa.Table, k: int, band: tuple[int, int] | None):
        self.ids, self.labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        self.vectors, self.same = _matrix(table.column("vector").combine_chunks()), band is None
        if band is None:
            self.wants = [[_Want(k, -np.inf, np.inf)] for _ in self.ids]
        else:
            least, most = band
            self.wants = [[_Want(k, -(-least * p // 100), most * p // 100) for p in scores]
                          for scores in table.column("positives").to_pylist()]

    def search(self, table: pa.Table) -> None:
        """Search one bucket."""
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        anchors, vectors = _same_width(self.vectors, _matrix(table.column("vector").combine_chunks()))
        lengths, units = _scaled(vectors)
        anchor_lengths, anchor_units = _scaled(anchors)
        longest = lengths.max(initial=0.0)
        order = np.argsort(units, axis=0)
        lists = np.take_along_axis(units, order, axis=0)
        if longest * anchor_lengths.max(initial=0.0) < _EXACT:  # sums of whole numbers are exact as doubles
            anchors, vectors = anchors.astype(np.float64), vectors.astype(np.float64)
        for i, wants in enumerate(self.wants):
            least = min((w.low for w in wants if w.low <= w.high), default=np.inf)
            most = anchor_lengths[i] * longest
            if least > most * (1 + 1e-9):
                continue
            near = np.arange(len(ids)) if least <= 0 else \
                _feasible(anchor_units[i], min(1.0, least / most), order, lists)
            near = near[((labels[near] == self.labels[i]) == self.same) & (ids[near] != self.ids[i])]
            scores = (vectors[near] @ anchors[i]).astype(np.int64)
            for want in wants:
                want.offer(scores, ids[near])

    def found(self) -> Iterator[pa.RecordBatch]:
        rows = [(anchor, place, other, -score) for anchor, wants in zip(self.ids.tolist(), self.wants)
                for place, want in enumerate(wants) for score, other in want.best]
        for start in range(0, len(rows), 100_000):
            columns = zip(*rows[start:start + 100_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["anchor_id", "place", "other_id", "score"])


def _feasible(anchor: np.ndarray, cosine: float, order: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """Positions of the vectors that can reach ``cosine``, judged by the anchor's largest coordinates."""
    angle = np.arccos(cosine * (1 - 1e-9))
    focus = np.argsort(-np.abs(anchor))[:FOCUS]
    hits = np.zeros(len(order), np.int8)
    for f in focus:
        own = np.arccos(np.clip(anchor[f], -1, 1))
        low, high = np.cos(min(np.pi, own + angle)) - 1e-9, np.cos(max(0.0, own - angle)) + 1e-9
        hits[order[np.searchsorted(lists[:, f], low):np.searchsorted(lists[:, f], high, side="right"), f]] += 1
    return np.flatnonzero(hits == len(focus))


def _search_tiles(k: int, band: tuple[int, int] | None):
    """Stream through tiles; in each, the anchors come first and then the vectors, longest first."""
    def run(batches):
        tile, anchors, block = None, [], None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = table.column("tile").to_numpy() * 2 + table.column("searched").to_numpy(zero_copy_only=False)
            bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else [0]
            for start, end in zip(bounds[:-1], bounds[1:]):
                if keys[start] // 2 != tile:
                    if block:
                        yield from block.found()
                    tile, anchors, block = keys[start] // 2, [], None
                if keys[start] % 2 == 0:
                    anchors.append(table.slice(start, end - start))
                    continue
                if block is None and anchors:
                    block = _Block(pa.concat_tables(anchors), k, band)
                for part in range(start, end, BUCKET_VECTORS) if block else ():
                    block.search(table.slice(part, min(end - part, BUCKET_VECTORS)))
        if block:
            yield from block.found()
    return run


def _best(vectors: DataFrame, anchors: DataFrame, blocks: int, shards: int, k: int,
          band: tuple[int, int] | None) -> DataFrame:
    """The best ``k`` per anchor and place: (anchor_id, place, other_id, score, rank)."""
    def spread(rows, searched, block, shard):
        return rows.select((block * shards + shard).alias("tile"), F.lit(searched).alias("searched"), "id", "label",
                           "vector", F.col("positives") if not searched else F.lit(None).cast("array<bigint>"),
                           F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x).alias("square"))

    def own(count):
        return F.pmod(F.xxhash64("id"), F.lit(count))

    def every(count):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    tiles = spread(anchors.withColumn("shard", every(shards)), False, own(blocks), F.col("shard")).union(
        spread(vectors.withColumn("block", every(blocks)), True, F.col("block"), own(shards)))
    found = tiles.repartition(blocks * shards, "tile").sortWithinPartitions("tile", "searched", F.desc("square")) \
        .drop("square").mapInArrow(_search_tiles(k, band), "anchor_id bigint, place bigint, other_id bigint, score bigint")
    ranked = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, n_positives: int = 5, n_negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Hard negatives of every row for which ``is_anchor`` holds.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers.
    An anchor's positives are the ``n_positives`` other rows of its label with the highest
    scores.  Each positive gets the ``n_negatives`` rows of other labels with the highest
    scores from ``least_percent`` to ``most_percent`` of the positive's.  Ties go to the
    smaller id.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; positives without any negative are left out.

    Ids and labels are whole numbers.  Rows with a null id or label, a null vector, or null
    or non-finite components take no part.  Rows that repeat an id count once, as the one
    with the smallest label and vector.  Missing components of shorter vectors are zero.
    Scores have to fit in 64 bits.  An empty table gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    unusable = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
                         & ~unusable)
    rows = rows.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.struct(F.col(label_col).cast("bigint").alias("label"), F.transform(
            vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").checkpoint()
    anchors = rows.where("anchor").drop("anchor")
    counts = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, shards = max(1, -(-counts[1] // BLOCK_ANCHORS)), max(LEAST_SHARDS, -(-counts[0] // SHARD_VECTORS))

    no_scores = anchors.withColumn("positives", F.lit(None).cast("array<bigint>"))
    positives = _best(rows, no_scores, blocks, shards, n_positives, None).select(
        "anchor_id", (F.col("rank") - 1).cast("bigint").alias("place"), F.col("other_id").alias("positive_id"),
        F.col("score").alias("positive_score")).checkpoint()
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("positives"))
    negatives = _best(rows, anchors.join(scores, "id"), blocks, shards, n_negatives, (least_percent, most_percent))
    return positives.join(negatives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
