"""Similarity join of texts on the Jaccard similarity of their word n-grams.

The join finds every pair of different n-gram sets whose similarity reaches
the threshold and groups the texts that such links connect.  It never
compares all texts with each other:

1. *Size bands.*  Similar sets have similar sizes, so sets meet only inside a
   band of sizes (and the sets just above it).
2. *Tiles.*  Within a band, two linked sets differ in at most ``k`` n-grams.
   The space of n-gram hashes is cut into more than ``k`` ranges, so the sets
   agree fully on at least one range.  Sets that agree on a range fall into one
   tile; sets without company are done.  This step loses no link.
3. *Bitmap signatures.*  Each set is hashed into a bitmap of n-gram parities.
   Bits that differ between two bitmaps are n-grams that differ, so a bit count
   bounds the overlap from above and drops most pairs.  Tiles hold bitmaps only,
   which take a small part of the texts' space.
4. *Exact check.*  Texts travel only for sets that are left, in new tiles of sets that
   may be linked.  Pairs there intersect their sorted n-gram arrays.

Equal sets collapse to one before step 2, so a huge group of copies costs one
set.  A pair whose texts are already connected needs no check, so a large group
of near copies costs about one check per text rather than one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.grouped import map_groups
from orderlake.llm.words import mix, ngram_sets
from orderlake.operators.graph import bipartite_components
from orderlake.session import checkpoint_root

#: Growth of the size bands.  Wider bands need more hash ranges for their
#: smaller sets, narrower ones make more sets visit two bands.
BAND_GROWTH = 1.6
#: Most n-grams and most sets on one side of a tile; bounds a task's memory.
BLOCK_NGRAMS = 2_000_000
BLOCK_SETS = 4_096


def _filled_ranges(n_grams: int, ranges: int) -> float:
    """Hash ranges that nearly every set of ``n_grams`` fills: the mean less three deviations."""
    empty, both_empty = (1 - 1 / ranges) ** n_grams, (1 - 2 / ranges) ** n_grams
    variance = ranges * empty + ranges * (ranges - 1) * both_empty - (ranges * empty) ** 2
    return ranges * (1 - empty) - 3 * math.sqrt(max(0.0, variance))


def _bands(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """(first size, hash ranges, spare ranges) per band, up to the one with size ``largest``.

    Sizes below the first band are too small for a link between different sets.
    """
    ratio = (100 - percent) / percent
    first = math.ceil(percent / (100 - percent))
    out = []
    while first <= largest:
        following = max(first + 1, math.ceil(first * BAND_GROWTH))
        differ = math.floor((following - 1) * ratio + 1e-9)
        # With enough ranges even the smallest sets fill more of them than can differ.
        ranges = differ + 2
        while _filled_ranges(first, ranges) < differ + 1 and ranges < 4 * following:
            ranges += 1 + ranges // 64
        out.append((first, ranges, ranges - differ - 1))
        first = following
    return out


def _range_keys(grams: np.ndarray, percent: int, bands: list, firsts: np.ndarray) -> np.ndarray:
    """One key per hash range of a set, for its own band and the band below if it reaches there.

    Two linked sets agree on more ranges than are spare.  Ranges that are
    empty in a set are left out unless the set has more of them than that.
    """
    keys = []
    own = int(np.searchsorted(firsts, len(grams), side="right")) - 1
    for band in (own, own - 1):
        if band < 0 or band < own and percent * len(grams) > 100 * (bands[own][0] - 1):
            continue
        _, ranges, spare = bands[band]
        at = ((grams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        salt = np.uint64((band << 40) + 1)
        keys.append(mix(np.add.reduceat(mix(grams + salt), starts) + at[starts]))
        if ranges - len(starts) > spare:
            empty = np.setdiff1d(np.arange(ranges, dtype=np.uint64), at[starts])
            keys.append(mix(mix(empty + salt) + np.uint64(7)))
    return np.concatenate(keys) if keys else grams[:0]


def _digest(grams: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit digests of a set."""
    if not len(grams):
        return 0, 0
    whole = np.array([grams.sum(), mix(grams).sum()], dtype=np.uint64) + np.uint64(len(grams))
    return tuple(mix(whole).view(np.int64).tolist())


def _describe_sets(n: int):
    def run(batches):
        for batch in batches:
            sizes, first, second, bitmaps = [], [], [], []
            for grams in ngram_sets(batch.column(1), n):
                a, b = _digest(grams)
                sizes.append(len(grams))
                first.append(a)
                second.append(b)
                bitmaps.append(_parity_bitmap(grams).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(bitmaps, pa.binary())],
                ["id", "n_grams", "digest", "digest2", "bitmap"])
    return run


def _emit_ranges(n: int, percent: int):
    def run(batches):
        bands, firsts = [], np.zeros(0, np.int64)
        for batch in batches:
            seen, digests, keys = set(), [], []
            for grams in ngram_sets(batch.column(0), n):
                digest = _digest(grams)
                if len(grams) < 2 or digest in seen:
                    continue
                seen.add(digest)
                if not bands or len(grams) >= bands[-1][0]:
                    bands = _bands(percent, 4 * len(grams) + 100)
                    firsts = np.array([b[0] for b in bands])
                own = _range_keys(grams, percent, bands, firsts)
                keys.append(own)
                digests.append(np.full(len(own), digest[0], np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(digests))],
                    ["range_key", "digest"])
    return run


def _parity_bitmap(grams: np.ndarray) -> np.ndarray:
    """Bit b is the parity of the n-grams hashed to b; there are about as many bits as n-grams."""
    bits = 1 << (max(64, len(grams)) - 1).bit_length()
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _connect(table: pa.Table, sizes: np.ndarray, bitmaps: list[np.ndarray], percent: int,
             confirm: Callable[[int, int], bool]) -> Iterator[pa.RecordBatch]:
    """Links that connect a tile's sets just as all its links do.

    A pair is linked if its bitmaps allow it and ``confirm`` agrees.
    """
    order = np.argsort(sizes, kind="stable")
    ids, side = table.column("id").to_numpy()[order], table.column("side").to_numpy()[order]
    sizes, bitmaps = sizes[order], [bitmaps[i] for i in order]
    ends = np.searchsorted(sizes, 100 * sizes // percent, side="right")
    group, one_sided = np.arange(len(ids)), side.min() == side.max()
    left, right, folded, first = [], [], np.zeros((0, 0), np.uint64), 0
    for i in range(len(ids) - 1):
        near = np.arange(i + 1, ends[i])
        near = near[(group[near] != group[i]) & (one_sided | (side[near] != side[i]))]
        if not len(near):
            continue
        if folded.shape[1] != len(bitmaps[i]):  # larger sets have longer bitmaps; fold those to this length
            first = i
            folded = np.array([np.bitwise_xor.reduce(b.reshape(-1, len(bitmaps[i])), axis=0) for b in bitmaps[i:]])
        differ = np.bitwise_count(folded[near - first] ^ folded[i - first]).sum(axis=1, dtype=np.int64)
        near = near[(100 + percent) * differ <= (100 - percent) * (sizes[near] + sizes[i])]
        while len(near):
            j, near = near[0], near[1:]
            if confirm(order[i], order[j]):
                left.append(ids[i])
                right.append(ids[j])
                group[group == group[j]] = group[i]
                near = near[group[near] != group[i]]
    if left:
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])


def _possible_links(percent: int):
    def run(table: pa.Table):
        if len(table) > 1:
            bitmaps = [np.frombuffer(b, np.uint64) for b in table.column("bitmap").to_pylist()]
            yield from _connect(table, table.column("n_grams").to_numpy(), bitmaps, percent, lambda i, j: True)
    return run


def _exact_links(n: int, percent: int):
    def run(table: pa.Table):
        if len(table) < 2:
            return
        sets = list(ngram_sets(table.column("text").combine_chunks(), n))

        def linked(i, j):
            both = np.concatenate([sets[i], sets[j]])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            return 100 * shared >= percent * (len(both) - shared)

        yield from _connect(table, np.array([len(s) for s in sets]), list(map(_parity_bitmap, sets)), percent, linked)
    return run


def _tiles(members: DataFrame) -> DataFrame:
    """Assign the members of each cell (id, cell, n_grams) to tiles of bounded size.

    A cell that fits is one tile.  A larger one is cut by size band and then by
    hash into blocks, and each pair of blocks whose sizes can match is a tile.
    """
    members = members.withColumn(
        "band", F.floor(F.log("n_grams") / math.log(BAND_GROWTH)).cast("int"))
    blocks = F.ceil(F.greatest(F.sum("n_grams") / BLOCK_NGRAMS, F.count(F.lit(1)) / BLOCK_SETS)).cast("int")
    banded = members.groupBy("cell", "band").agg(
        blocks.alias("blocks"), F.sum("n_grams").alias("grams"), F.count(F.lit(1)).alias("sets"))
    whole = banded.groupBy("cell").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks"),
        ((F.sum("grams") > BLOCK_NGRAMS) | (F.sum("sets") > BLOCK_SETS)).alias("cut")).where("cut")
    placed = members.join(whole, "cell", "left")
    count = F.coalesce(F.col("blocks")[F.col("band")], F.lit(1))
    above = F.coalesce(F.col("blocks")[F.col("band") + 1], F.lit(0))
    below = F.coalesce(F.col("blocks")[F.col("band") - 1], F.lit(0))
    own = F.pmod(F.xxhash64("id"), count).cast("int")

    def numbers(n):
        return F.filter(F.sequence(F.lit(0), n), lambda i: i < n)

    def tile(low_band, low, high_band, high, side):
        return F.struct(F.xxhash64("cell", low_band, low, high_band, high).alias("tile"), side.alias("side"))

    band, zero, one = F.col("band"), F.lit(0), F.lit(1)
    tiles = F.when(F.col("cut").isNull(), F.array(F.struct(F.xxhash64("cell").alias("tile"), zero.alias("side")))) \
        .otherwise(F.concat(
            F.transform(numbers(count), lambda i: tile(
                band, F.least(i, own), band, F.greatest(i, own), F.when(i < own, one).otherwise(zero))),
            F.transform(numbers(above), lambda i: tile(band, own, band + 1, i, zero)),
            F.transform(numbers(below), lambda i: tile(band - 1, i, band, own, one))))
    return placed.select("id", F.explode(tiles).alias("t")).select("id", "t.tile", "t.side")


def _components(links: DataFrame) -> DataFrame:
    """(id, component) of all ends of the links (a, b)."""
    return bipartite_components(links.select("a", F.explode(F.array("a", "b")).alias("id")), "a", "id")


def ngram_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 n: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by n-gram similarity; returns (id, n_shingles, component_id).

    Two texts link when the Jaccard similarity of their sets of distinct word
    ``n``-grams is at least ``percent`` / 100.  ``component_id`` is the smallest
    id reachable through links, the text's own id included.  Null, empty and
    blank texts have no n-grams and link with nothing, not even each other.
    A text shorter than ``n`` words has one n-gram, its whole word sequence.
    Ids must be unique non-null whole numbers; other columns are ignored.  An
    empty input gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    described = docs.mapInArrow(
        _describe_sets(n), "id bigint, n_grams bigint, digest bigint, digest2 bigint, bitmap binary").checkpoint()
    sets = described.drop("bitmap")
    unique = sets.where("n_grams > 0").groupBy("digest", "digest2", "n_grams").agg(F.min("id").alias("first"))

    # Sets that agree on a hash range with others; the smallest digest stands for the tile.
    # Sorting finds it with a single shuffle of the ranges, by far the largest table here.
    ranges = docs.select("text").mapInArrow(_emit_ranges(n, percent), "range_key bigint, digest bigint")
    lead = F.first("digest").over(
        Window.partitionBy("range_key").orderBy("digest").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    meets = ranges.select("digest", lead.alias("cell")).where("cell < digest").distinct() \
        .select("cell", F.explode(F.array("cell", "digest")).alias("digest")).distinct()
    members = unique.join(meets, "digest").select(F.col("first").alias("id"), "cell", "n_grams").checkpoint()
    tiles = _tiles(members).join(described.select("id", "n_grams", "bitmap"), "id")
    possible = map_groups(tiles, "tile", _possible_links(percent), "a bigint, b bigint").distinct().checkpoint()

    cells = _components(possible).withColumnRenamed("component", "cell")
    members = cells.join(sets.select("id", "n_grams"), "id").checkpoint()
    tiles = _tiles(members).join(docs, "id").select("tile", "side", "id", "text")
    links = map_groups(tiles, "tile", _exact_links(n, percent), "a bigint, b bigint").distinct().checkpoint()
    groups = _components(links).withColumnRenamed("id", "first")

    classes = unique.join(groups, "first", "left").select(
        "digest", "digest2", "n_grams", F.coalesce("component", "first").alias("component"))
    return sets.join(classes, ["digest", "digest2", "n_grams"], "left").select(
        F.col("id").alias(id_col), F.col("n_grams").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return ngram_groups(spark.read.parquet(f"{root}/documents.parquet"), n=4, percent=85)


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of similar texts: the one with the smallest id.

    Null texts and texts without words are like no other and stay.  Ids have to be unique.
    An empty table gives an empty result.
    """
    groups = ngram_groups(docs, id_col, text_col).where(F.col("component_id") == F.col(id_col))
    return docs.join(groups.select(id_col), id_col, "left_semi")
