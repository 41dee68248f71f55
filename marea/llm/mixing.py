"""Mixing sources to target weights, written as output shards.

1. Every source gets a target number of words by its weight. No source gives
   more than a few passes over itself; what it can't give is shared among the
   others.
2. Each source's documents are dealt into blocks by hash, which makes the
   order of the blocks a random permutation. The target fixes how many blocks
   the mix draws: its quota.
3. A splitting tree halves the range of output shards again and again. Each
   step splits the quotas of all sources between the halves with a
   multivariate hypergeometric draw, as if the blocks had been shuffled.
4. Each shard takes its share as the next blocks in line, and sorts its
   documents by a random key.

The tree works on block counts alone. A source has about as many blocks as
the square root of its documents, so neither a block nor a list of blocks
becomes large. All of it is DataFrame work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marea.operators.joins import bounded_broadcast
from marea.session import pin

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Works out `value` once and hands it to `use`."""
    return F.transform(F.array(value), use)[0]


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, moved up by seven so that it also holds for small n."""
    x = n + F.lit(8.0)
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    product = F.lit(1.0)
    for k in range(1, 8):
        product = product * (n + F.lit(float(k)))
    return series - F.log(product)


def hypergeometric(good: Column, total: Column, drawn: Column, uniform: Column) -> Column:
    """How many of `drawn` items are good, of `total` items with `good` good
    ones: the value at which the distribution function passes `uniform`.

    Sums the probabilities within ten standard deviations of the mean."""
    good, total, drawn = (c.cast("double") for c in (good, total, drawn))
    start = F.struct(good.alias("g"), total.alias("n"), drawn.alias("m"), uniform.alias("u"))

    def bounds(a: Column) -> Column:
        mean = a["m"] * a["g"] / F.greatest(a["n"], F.lit(1.0))
        reach = 10 * F.sqrt(F.greatest(mean * (1 - a["g"] / F.greatest(a["n"], F.lit(1.0))), F.lit(0.0))) + 10
        return F.struct(
            a["g"].alias("g"), a["n"].alias("n"), a["m"].alias("m"), a["u"].alias("u"),
            F.greatest(F.lit(0.0), a["m"] - a["n"] + a["g"], F.floor(mean - reach).cast("double")).alias("lo"),
            F.least(a["g"], a["m"], F.ceil(mean + reach).cast("double")).alias("hi"))

    def choose(n: Column, k: Column) -> Column:
        return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)

    def walk(a: Column) -> Column:
        first = F.exp(choose(a["g"], a["lo"]) + choose(a["n"] - a["g"], a["m"] - a["lo"]) - choose(a["n"], a["m"]))

        def step(s: Column, k: Column) -> Column:
            ratio = (a["g"] - k) * (a["m"] - k) / ((k + 1) * (a["n"] - a["g"] - a["m"] + k + 1))
            return F.struct((s["p"] * ratio).alias("p"), (s["below"] + s["p"]).alias("below"),
                            F.when(s["below"] <= a["u"], k.cast("double")).otherwise(s["k"]).alias("k"))

        values = F.sequence(a["lo"].cast("long"), a["hi"].cast("long"))
        state = F.struct(first.alias("p"), F.lit(0.0).alias("below"), a["lo"].alias("k"))
        return F.aggregate(values, state, step)["k"].cast("long")

    return _let(_let(start, bounds), walk)


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Splits quotas among shards: rows (shard, counts) from one row with the
    array `counts`, one entry per source. Shards differ by one block at most."""
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    nodes = quotas.select(F.lit(0).alias("lo"), F.lit(shards).alias("hi"), "counts", total.alias("all"))
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        middle = F.expr("(lo + hi) div 2").cast("int")
        slots = F.floor(middle * F.col("all") / shards) - F.floor(F.col("lo") * F.col("all") / shards)
        state = F.struct(total.alias("n"), slots.cast("long").alias("m"), F.array().cast("array<bigint>").alias("taken"))

        def draw(s: Column, good: Column) -> Column:
            source = F.size(s["taken"])
            uniform = F.pmod(F.xxhash64(F.lit(seed), "lo", "hi", source), F.lit(1 << 50)) / float(1 << 50)
            return _let(hypergeometric(good, s["n"], s["m"], uniform), lambda k: F.struct(
                (s["n"] - good).alias("n"), (s["m"] - k).alias("m"), F.concat(s["taken"], F.array(k)).alias("taken")))

        left = F.aggregate("counts", state, draw)["taken"]
        halves = nodes.withColumn("left", left).withColumn("half", F.explode(F.expr(
            "if(hi - lo > 1, array(0, 1), array(2))")))
        nodes = halves.select(
            F.when(F.col("half") == 1, middle).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("half") == 0, middle).otherwise(F.col("hi")).alias("hi"),
            F.when(F.col("half") == 0, F.col("left")).when(
                F.col("half") == 1, F.zip_with("counts", "left", lambda c, k: c - k)).otherwise(F.col("counts")).alias("counts"),
            "all")
    return nodes.select(F.col("lo").alias("shard"), "counts")


def source_targets(sizes: DataFrame, weights: Sequence[float], passes: int) -> DataFrame:
    """Per source: rank, source_size, docs, target.

    Sources in code point order, null last, take the weights in turn. Targets
    add up to the size of all sources and end at `passes` times the source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    # One row per source, so a window over all of them stays small.
    ranked = sources.withColumn("rank", F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("rank") % len(weights) + 1)
    ranked = ranked.withColumn("weight", weight).withColumn("most", (passes * F.col("source_size")).cast("double"))
    # Sources reach their limit in the order of limit over weight. Before each
    # one: what is left to share, and the weight that still shares it.
    fill = W.orderBy(F.col("most") / F.col("weight"), "rank")
    before = fill.rowsBetween(W.unboundedPreceding, -1)
    everything = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(fill.rowsBetween(0, W.unboundedFollowing))
    level = ranked.withColumn("level", left / sharing).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # The first source below its limit sets the level of all that follow.
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return level.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(
        F.least(shared * F.col("weight"), F.col("most")))).drop("weight", "most", "level", "full")


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    return docs.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text"))


class Mix:
    """A mix of `docs` (doc_id, text, source, any other columns).

    weights: by source, repeated in turn. passes: most times that a document
    is used. A document without text has size 0. Rows that repeat an id and a
    text are always taken equally often. An empty table gives an empty mix.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = (1, 2, 3), passes: int = 3,
                 shards: int = 64, seed: int = 17):
        self.docs, self.seed = docs, seed
        self.sizes = pin(_keyed(docs, seed).select("doc_id", "source", word_count(F.col("text")).alias("size"), "key"), "sizes")
        sources = source_targets(self.sizes, weights, passes)
        size = F.greatest("source_size", F.lit(1))
        whole = F.least(F.floor(F.col("target") / size), F.lit(passes))
        self.sources = pin(sources.select(
            F.col("source").alias("of"), "rank", "source_size", "target", F.ceil(F.sqrt("docs")).cast("int").alias("blocks"),
            whole.cast("int").alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("rest")), "sources")
        self.blocks = pin(self._blocks(shards), "blocks")

    def _located(self, rows: DataFrame) -> DataFrame:
        joined = rows.join(bounded_broadcast(self.sources), _same("source", "of"))
        return joined.withColumn("block", F.pmod("key", "blocks").cast("int"))

    def _blocks(self, shards: int) -> DataFrame:
        """(rank, block) → the shards that draw the block, pass by pass, and
        the last key that the final pass takes where it ends within the block."""
        located = self._located(self.sizes)
        words = located.groupBy("rank", "block", "whole", "rest").agg(F.sum("size").alias("words"))
        line = W.partitionBy("rank").orderBy("block")
        blocks = (words.withColumn("at", F.row_number().over(line) - 1)
                  .withColumn("before", F.sum("words").over(line) - F.col("words"))
                  .withColumn("count", F.count("*").over(W.partitionBy("rank")))
                  .withColumn("draws", F.col("whole") + (F.col("before") < F.col("rest")).cast("int")))
        blocks = pin(blocks, "blocks")

        quotas = blocks.groupBy("rank").agg(F.sum("draws").cast("long").alias("quota")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "quota"))).alias("q")).select(
            F.col("q.quota").alias("counts"))
        shares = split_quotas(quotas.where(F.size("counts") > 0), shards, self.seed)
        shares = shares.select("shard", F.posexplode("counts").alias("rank", "share"))
        ends = (shares.withColumn("end", F.sum("share").over(W.partitionBy("rank").orderBy("shard")))
                .groupBy("rank").agg(F.sort_array(F.collect_list("end")).alias("ends")))

        ending = F.col("before") + F.col("words") > F.col("rest")
        cut = blocks.where((F.col("before") < F.col("rest")) & ending).select(
            F.col("rank").alias("r"), F.col("block").alias("b"), (F.col("rest") - F.col("before")).alias("room"))
        inside = located.join(bounded_broadcast(cut), (F.col("rank") == F.col("r")) & (F.col("block") == F.col("b")))
        reached = F.sum("size").over(W.partitionBy("rank").orderBy("key"))
        last = (inside.withColumn("fits", reached - F.col("size") / 2 <= F.col("room"))
                .groupBy("rank", "block").agg(F.coalesce(
                    F.max(F.when(F.col("fits"), F.col("key"))), F.lit(-(1 << 63))).alias("last_key")))
        drawn = F.transform(F.expr("if(draws > 0, sequence(0, draws - 1), array())"), lambda p: F.size(F.filter(
            "ends", lambda e: e <= p * F.col("count") + F.col("at"))))
        return (blocks.join(ends, "rank").join(last, ["rank", "block"], "left")
                .select(F.col("rank").alias("r"), F.col("block").alias("b"), "whole", drawn.alias("drawn"), "last_key"))

    def place(self, rows: DataFrame) -> DataFrame:
        """`rows` (source, key, ...) with source_size, target and `shards`,
        the output shard of each copy that the mix takes."""
        located = self._located(rows).drop("whole")
        placed = located.join(bounded_broadcast(self.blocks), (F.col("rank") == F.col("r")) & (F.col("block") == F.col("b")))
        taken = F.when(F.col("key") > F.col("last_key"), F.slice("drawn", F.lit(1), F.col("whole"))).otherwise(F.col("drawn"))
        return placed.withColumn("shards", taken).select(*rows.columns, "source_size", "target", "shards")

    def report(self) -> DataFrame:
        """Per document: doc_id, size, source_size, target (its source's),
        taken (words, repeats counted) and shards."""
        return self.place(self.sizes).select(
            "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")

    def texts(self) -> DataFrame:
        """The mixed documents, one row per copy, with the output `shard`.
        Each shard is stored together, in random order."""
        rows = self.docs.select(F.struct(*[c for c in self.docs.columns if c != "shard"]).alias("row"), "doc_id", "text", "source")
        placed = self.place(_keyed(rows, self.seed).select("row", "source", "key"))
        copies = placed.select("*", F.posexplode("shards").alias("copy", "shard"))
        return (copies.withColumn("order", F.xxhash64(F.lit(self.seed), "key", "copy"))
                .repartition("shard").sortWithinPartitions("shard", "order")
                .select("row.*", "shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix of all documents takes each one, with the sources weighted 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return Mix(docs.select("doc_id", "text", "source")).report()
