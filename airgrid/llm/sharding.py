"""Place rows on shards through a lookup table that shards fill by turns.

Each shard has its own permutation of the table's slots. The shards take turns,
and at its turn a shard claims the first slot of its permutation that is still
free. Slots therefore spread evenly over shards (counts differ by one at most),
and when a shard is added or removed only few slots change hands. A row's key
hashes to a slot, so placing it is one probe of a broadcast table whose size is
fixed by ``table_size``, whatever the number of rows.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.text import documents

TABLE_SIZE = 65_537  # prime, so that every step size visits every slot


def claim_slots(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claims it."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > table_size:
        raise ValueError("shards must be distinct names, at least one and at most one a slot")
    if any(table_size % n == 0 for n in range(2, int(table_size ** 0.5) + 1)):
        raise ValueError("table_size must be prime")
    slot = [crc32(f"start:{name}".encode()) % table_size for name in shards]
    step = [crc32(f"step:{name}".encode()) % (table_size - 1) + 1 for name in shards]
    owner = [-1] * table_size
    for turn in range(table_size):
        shard = turn % len(shards)
        while owner[slot[shard]] >= 0:
            slot[shard] = (slot[shard] + step[shard]) % table_size
        owner[slot[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as rows (slot, shard)."""
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, table_size)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", names[F.col("owner").cast("int")].alias("shard"))


def assign_shards(df: DataFrame, keys: list[str], shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard``, without a shuffle.

    Equal keys share a shard. Rows whose keys are all null are spread by their other columns,
    so that they don't pile up on one shard. Columns of ``df`` named ``slot`` or ``shard`` are
    replaced. An empty table stays empty.
    """
    rows = df.drop("slot", "shard")
    spread = [F.col(f"`{name}`") for name, kind in rows.dtypes if not kind.startswith(("map", "variant"))]
    key = F.when(F.coalesce(*[F.col(f"`{k}`").cast("string") for k in keys]).isNull(), F.xxhash64(*spread)) \
        .otherwise(F.xxhash64(*[F.col(f"`{k}`") for k in keys]))
    placed = rows.withColumn("slot", F.pmod(key, F.lit(table_size)).cast("int"))
    table = slot_table(df.sparkSession, shards, table_size)
    return placed.join(F.broadcast(table), "slot").select(*[f"`{c}`" for c in rows.columns], "slot", "shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard among 64, by its id."""
    return assign_shards(documents(spark, data_dir), ["doc_id"], [f"shard-{n:03d}" for n in range(64)])
