"""Stable placement of rows on named shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime
size.  The shards take turns, each claiming its next free slot, until the
table is full.  Loads then differ by at most one slot, and removing a shard
moves few slots of the others.  A row's key hashes to a slot, so placing a row is
one lookup in a broadcast table of fixed size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the index of the shard that claimed it.  ``size`` must be a prime above len(shards)."""
    if not shards or len(set(shards)) < len(shards) or len(shards) >= size:
        raise ValueError("shards need distinct names, at least one and fewer than the table has slots")
    wanted, steps = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        wanted.append(int.from_bytes(digest[:8], "little") % size)
        steps.append(int.from_bytes(digest[8:], "little") % (size - 1) + 1)
    table, free = [-1] * size, size
    while free:
        for shard, step in enumerate(steps):
            slot = wanted[shard]
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot] = shard
            wanted[shard] = (slot + step) % size
            free -= 1
            if not free:
                break
    return table


def place_on_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", spread: str = "text",
                    size: int = TABLE_SIZE) -> DataFrame:
    """All columns of ``rows`` with ``slot`` and ``shard`` added, replacing columns of those names.

    Rows with the same key share a shard.  A null key is no key: such rows are
    spread by a hash of the column ``spread``, and only rows where both are null meet in
    one slot.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, size))], "slot int, shard string")
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(spread))
    return (rows.drop("slot", "shard").withColumn("slot", F.pmod(hashed, F.lit(size)).cast("int"))
            .join(F.broadcast(table), "slot"))


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed rows as one folder per shard, each in about ``files_per_shard`` files."""
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)
