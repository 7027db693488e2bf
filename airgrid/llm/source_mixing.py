"""Mix sources to target weights and deal the mix over output shards.

The documents of a source lie in a random but fixed order, end to end, as one line
of words. A source gives the first words of its line up to its target, going round
again where the target exceeds the line. That stretch is divided into blocks. How
many blocks of each source an output shard gets comes from a splitting tree: the
block counts of a node are dealt to its two halves by a multivariate hypergeometric
draw, down to single shards, so all quotas add up exactly and every shard has close
to the overall mix. Each shard then takes its quota from the source's permuted
blocks, and is shuffled by itself.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from airgrid.llm.text import documents, word_count
from airgrid.session import shared_dir

SHARD_PART_BITS = 8
LANES = 4096  # parts of a source's line that are ordered separately
WEIGHTS = (5.0, 2.0, 1.0)


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, at most ``most`` times a source.

    What a source cannot give is shared among the others by weight, until none exceeds its limit.
    """
    limits = [most * size for size in sizes]
    out, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[k] for k in open_)
        over = {k for k in open_ if weights[k] / total * left > limits[k]}
        for k in sorted(over or open_):
            out[k] = limits[k] if over else weights[k] / total * left
        left -= sum(out[k] for k in over)
        open_ = open_ - over if over else set()
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Block counts per source for each shard; over all shards they add up to ``quotas``."""
    if shards == 1:
        return [quotas]
    near = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * near // shards, method="marginals")
    return split_quotas(left, near, rng) + split_quotas(quotas - left, shards - near, rng)


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
             shards: int = 64, blocks_per_shard: int = 64, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    Sizes are words. ``copies`` lists each time the mix takes the document: from which pass over
    the source, how many of its words and for which shard. Only the last document of a source's
    stretch is taken in part. ``weights`` repeat over the sources in code-point order, a missing
    source last. Columns of the same names are replaced. Null texts have size 0 and are never
    taken; an empty table stays empty. Runs over the same rows agree.

    One row per source reaches the driver; documents are ordered by window over hashed lanes,
    so a source that holds most rows is not sorted in one task.
    """
    spark, kept = docs.sparkSession, docs.drop("size", "source_size", "target", "taken", "copies")
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("~"))
    placed = kept.withColumns({"size": word_count(F.col("text")), "_source": source})
    placed = placed.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    placed = placed.withColumn("_lane", F.shiftrightunsigned("_order", 64 - LANES.bit_length() + 1).cast("int"))
    shared_dir(spark)
    lanes = placed.groupBy("_source", "_lane").agg(F.sum("size").alias("_words")).checkpoint()
    sources = sorted((r["_source"], r["_words"]) for r in
                     lanes.groupBy("_source").agg(F.sum("_words").alias("_words")).collect())
    if not sources:
        sources = [("~", 0)]

    sizes = [size for _, size in sources]
    wanted = targets(sizes, [w for w, _ in zip(cycle(weights), sources, strict=False)], share, most)
    block = max(1, int(sum(wanted)) // (shards * blocks_per_shard))
    quotas = np.array([-(-round(words) // block) for words in wanted], dtype=np.int64)
    rng = np.random.default_rng(seed)
    parts = np.array(split_quotas(quotas, shards, rng))
    owners = [rng.permutation(np.repeat(np.arange(shards), parts[:, k])).tolist() for k in range(len(sources))]
    table = spark.createDataFrame(
        [(name, size, float(t), round(t), owner) for (name, size), t, owner in zip(sources, wanted, owners, strict=True)],
        "_source string, source_size long, target double, _take long, _owners array<int>")

    lane_start = lanes.select("_source", "_lane", (F.sum("_words").over(
        W.partitionBy("_source").orderBy("_lane")) - F.col("_words")).alias("_lane_start"))
    before = F.sum("size").over(W.partitionBy("_source", "_lane").orderBy("_order", "doc_id")
                                .rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    lined = placed.withColumn("_start", before).join(lane_start, ["_source", "_lane"])
    # One row per source with at most shards * blocks_per_shard blocks between them.
    lined = lined.join(F.broadcast(table), "_source").withColumn("_start", F.col("_start") + F.col("_lane_start"))

    def copy(turn):
        at = F.col("_start") + turn * F.col("source_size")
        words = F.greatest(F.least(F.col("size"), F.col("_take") - at), F.lit(0).cast("long"))
        return F.struct(turn.cast("int").alias("turn"), words.alias("words"),
                        F.get("_owners", F.floor(at / block).cast("int")).alias("shard"))

    turns = F.sequence(F.lit(0), F.lit(max(0, int(np.ceil(most)) - 1)))
    copies = F.filter(F.transform(turns, copy), lambda c: c["words"] > 0)
    lined = lined.withColumn("copies", copies)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return lined.select(*[f"`{c}`" for c in kept.columns], "size", "source_size", "target", taken.alias("taken"),
                        "copies")


def mix_sources(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each time a document is taken.

    Rows lie in random order within their shard, a large shard in several partitions. A document taken in part keeps
    its first words, joined by single spaces. Settings are those of ``plan_mix``.
    """
    rows = plan_mix(docs, seed=seed, **settings).withColumn("_copy", F.explode("copies"))
    words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]+)")), 1,
                                 F.col("_copy.words").cast("int")), " ")
    rows = rows.withColumn("text", F.when(F.col("_copy.words") < F.col("size"), words).otherwise(F.col("text")))
    order = F.xxhash64(F.lit(seed), "doc_id", "_copy.turn")
    # A shard may be larger than a task should be, so its order is divided too.
    shuffled = rows.repartition("_copy.shard", F.shiftright(order, 64 - SHARD_PART_BITS)).sortWithinPartitions("_copy.shard", order)
    return shuffled.select(*[f"`{c}`" for c in docs.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, by source weight."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
