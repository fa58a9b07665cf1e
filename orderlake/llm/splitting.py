"""Random splits with exact counts, in SQL expressions.

Dealing shuffled items to bins fills a matrix: how many items of each group
land in each bin.  Given the group sizes and the bin sizes, that matrix follows a
multivariate hypergeometric law.  It can be drawn first, from the counts alone,
and the items dealt afterwards, each group by itself.  A tree of binary splits
draws it: the bins are halved again and again, and every split gives each
group its number of items on the left side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most groups of one matrix: its draws depend on each other and run in one task.
MAX_GROUPS = 4096


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series from 16 on."""
    series = (n + 0.5) * F.log(n) - n + 0.9189385332046727 + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n < 16, F.log(F.factorial(F.least(n, F.lit(20.0)).cast("int")).cast("double"))).otherwise(series)


def hypergeometric(chance: Column, good: Column, bad: Column, draws: Column) -> Column:
    """Number of good items among ``draws`` from ``good + bad``, for a uniform ``chance`` in [0, 1).

    All counts are doubles with whole values.  The distribution function is
    summed up from nine standard deviations below the mean, with nothing to speak of before.
    """
    total = good + bad
    mean = draws * good / total
    deviation = F.sqrt(mean * bad / total * (total - draws) / F.greatest(total - 1, F.lit(1.0)))
    lowest = F.greatest(F.lit(0.0), draws - bad, F.floor(mean - 9 * deviation - 3).cast("double"))
    highest = F.least(draws, good, F.ceil(mean + 9 * deviation + 3).cast("double"))

    def choose(n, k):
        return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)

    def search(low):
        first = F.exp(choose(good, low) + choose(bad, draws - low) - choose(total, draws))
        start = F.struct(low.alias("k"), first.alias("p"), (chance - first).alias("left"))

        def step(state, _):
            k, p = state["k"], state["p"]
            following = p * (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
            return F.when(state["left"] < 0, state).otherwise(F.struct(
                (k + 1).alias("k"), following.alias("p"), (state["left"] - following).alias("left")))

        steps = F.sequence(low.cast("bigint") + 1, highest.cast("bigint"))
        return F.when(highest <= low, low).otherwise(F.aggregate(steps, start, step, lambda state: state["k"]))

    return F.when((total == 0) | (draws == 0), F.lit(0.0)).otherwise(F.transform(F.array(lowest), search)[0])


def _split(counts: Column, left_size: Column, node: Column, seed: int) -> Column:
    """For each of ``counts``, its items among the ``left_size`` on the left side."""
    def draw(state, count):
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), node, F.size(state["drawn"])), 11) / float(1 << 53)
        taken = hypergeometric(chance, count, state["rest"] - count, state["left"])
        return F.transform(F.array(taken), lambda t: F.struct(
            (state["rest"] - count).alias("rest"), (state["left"] - t).alias("left"),
            F.concat(state["drawn"], F.array(t)).alias("drawn")))[0]

    start = F.struct(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b).alias("rest"), left_size.alias("left"),
                     F.array().cast("array<double>").alias("drawn"))
    return F.aggregate(counts, start, draw, lambda state: state["drawn"])


def split_counts(groups: DataFrame, group: str, count: str, bins: int, seed: int) -> DataFrame:
    """Deal ``count`` items of each group to equal bins; returns (group, ends array<bigint>).

    Bin ``b`` gets the group's items from ``ends[b - 1]`` (0 for the first) up to
    ``ends[b]``.  Bin sizes differ by at most one.  There must be at most
    ``MAX_GROUPS`` groups.
    """
    row = groups.agg(F.sort_array(F.collect_list(F.struct(
        F.col(group).alias("g"), F.col(count).cast("double").alias("n")))).alias("all"))
    nodes = row.select(F.col("all.g").alias("names"), F.col("all.n").alias("counts"), F.lit(0).alias("low"),
                       F.lit(bins).alias("high"), F.aggregate("all.n", F.lit(0.0), lambda a, b: a + b).alias("total"))
    width = bins
    while width > 1:
        middle = F.floor((F.col("low") + F.col("high") + 1) / 2).cast("int")

        def start(at):
            return F.floor(F.col("total") * at / bins)

        size = (start(middle) - start(F.col("low"))).cast("double")
        drawn = _split(F.col("counts"), size, F.col("low") * (bins + 1) + F.col("high"), seed)
        nodes = nodes.withColumn("middle", middle).withColumn("drawn", F.when(
            F.col("high") - F.col("low") > 1, drawn).otherwise(F.col("counts")))
        left = F.struct("low", F.col("middle").alias("high"), F.col("drawn").alias("counts"))
        right = F.struct(F.col("middle").alias("low"), "high", F.zip_with(
            "counts", "drawn", lambda a, b: a - b).alias("counts"))
        nodes = nodes.select("names", "total", F.explode(F.array(left, right)).alias("n")) \
            .select("names", "total", "n.*").where("low < high")
        width = (width + 1) // 2
    cells = nodes.select("low", F.explode(F.arrays_zip("names", "counts")).alias("c"))
    up_to = Window.partitionBy("c.names").orderBy("low")
    return cells.select(F.col("c.names").alias(group), "low",
                        F.sum("c.counts").over(up_to).cast("bigint").alias("end")) \
        .groupBy(group).agg(F.sort_array(F.collect_list("end")).alias("ends"))


def random_order_totals(df: DataFrame, group: str, id_col: str, weight: str, out: str, buckets: int,
                        seed: int) -> DataFrame:
    """Put each group's rows in random order and add up the ``weight`` of the rows before each.

    The order depends on the id and the seed alone.  Rows are ordered by hashed
    bucket first, so a group of any size spreads over ``buckets`` tasks; bucket totals
    give each its start.  ``df`` is read twice.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(buckets)))
    totals = keyed.groupBy(F.col(group).alias("_g"), F.col("_bucket").alias("_b")).agg(F.sum(weight).alias("_w"))
    starts = totals.select("_g", "_b", F.coalesce(F.sum("_w").over(
        Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_bucket").orderBy(F.xxhash64(F.lit(seed + 1), id_col), id_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return local.join(starts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b"))) \
        .withColumn(out, (F.col("_start") + F.col("_inside")).cast("bigint")) \
        .drop("_bucket", "_g", "_b", "_start", "_inside")


def bucket_count(rows: int, rows_per_bucket: int = 10_000) -> int:
    """Number of hashed buckets that spreads ``rows`` evenly."""
    return max(1, min(MAX_GROUPS, -(-rows // rows_per_bucket)))
