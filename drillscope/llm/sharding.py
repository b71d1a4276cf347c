"""Deal records over shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillscope.llm.ranks import with_rank

#: Jumps tried at most. Shard numbers at least double every other jump on average; ending the
#: search early would only leave a key in a shard that it had before.
JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key.

    Each key has a fixed rising series of shard numbers at which it jumps while shards are
    added; it lies in the last of them that exists. There is no table of ranges, and one more
    shard takes about ``1 / (shards + 1)`` of the keys, all into itself.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / draw).alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, JUMPS))), start, jump, lambda at: at["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot, grown_shard) for every row.

    ``size`` is the text's bytes plus one, ``slot`` numbers the rows of a shard from 0, and
    ``grown_shard`` is the shard once there is one more. Null texts count as empty. Repeated rows
    share a shard, and so do rows without an id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = rows.withColumn("shard", jump_shard(F.col("id"), shards)).withColumn("grown_shard", jump_shard(F.col("id"), shards + 1))
    return with_rank(placed, "shard", ["id"], "slot")
