"""Consistent hashing of documents to named shards via a lookup table, so resharding moves few documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.frames import aggregate

# Must be prime. With at least 100 slots per shard, each shard is within 1% of its target share.
NUM_SLOTS = 65_537


def build_lookup_table(
    weights: Mapping[str, float], slots: int = NUM_SLOTS
) -> list[str]:
    """Build the slot-to-shard lookup table from per-shard `weights` using weighted Maglev hashing.

    Each shard has a preference list of slots derived only from its name. Shards claim their next free slot in
    round-robin order, with lower-weight shards skipping some rounds. Adding or removing a shard leaves the other
    preference lists unchanged, so few slots are reassigned among the other shards.
    """
    if slots < max(len(weights), 2) or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            "the number of slots must be a prime, and at least the number of shards"
        )
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be shards, and their weights must be positive")
    max_weight = max(weights.values())
    preferences = {shard: _permute_slots(shard, slots) for shard in sorted(weights)}
    credit = dict.fromkeys(weights, 0.0)
    slot_to_shard: dict[int, str] = {}
    while len(slot_to_shard) < slots:
        for shard, preferred_slots in preferences.items():
            credit[shard] += weights[shard] / max_weight
            if credit[shard] >= 1 and len(slot_to_shard) < slots:
                credit[shard] -= 1
                slot_to_shard[
                    next(slot for slot in preferred_slots if slot not in slot_to_shard)
                ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    docs: DataFrame, weights: Mapping[str, float], *, slots: int = NUM_SLOTS
) -> DataFrame:
    """Add or replace the `slot` and `shard` columns without a shuffle.

    The slot is a hash of `doc_id`, so assignments are stable across text edits and duplicate rows are co-located.
    Rows with a null id are hashed by text instead. The broadcast lookup table has `slots` rows.
    """
    lookup_table = pa.table(
        {
            "slot": pa.array(range(slots), pa.int64()),
            "shard": build_lookup_table(weights, slots),
        }
    )
    lookup_df = docs.sparkSession.createDataFrame(lookup_table)
    slot = F.expr(
        f"pmod(if(doc_id IS NULL, xxhash64(text), xxhash64(CAST(doc_id AS BIGINT))), {slots})"
    )
    return (
        docs.drop("shard").withColumn("slot", slot).join(F.broadcast(lookup_df), "slot")
    )


def write_shards(
    docs: DataFrame,
    weights: Mapping[str, float],
    location: str,
    *,
    slots: int = NUM_SLOTS,
) -> DataFrame:
    """Write the rows as Parquet partitioned by shard and read them back. `location` must not already exist.

    Large shards are split across tasks, even if skewed to a single id. Each file is sorted by slot, which gives a
    pseudorandom order.
    """
    sharded = assign_shards(docs, weights, slots=slots)
    sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(location)
    return docs.sparkSession.read.schema(sharded.schema).parquet(location)


def build_shard_manifest(sharded: DataFrame) -> DataFrame:
    """Return the `documents` count, total `text_bytes` and an order-independent `checksum` for each `shard`."""
    return aggregate(
        sharded,
        ["shard"],
        documents="count(*)",
        text_bytes="coalesce(sum(octet_length(text)), 0)",
        checksum="sum(CAST(xxhash64(doc_id, text) AS DECIMAL(38, 0)))",
    )


def _permute_slots(shard: str, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. Because `slots` is prime, any stride visits each slot exactly once."""
    offset = xxh64_intdigest(shard.encode(), 0) % slots
    stride = 1 + xxh64_intdigest(shard.encode(), 1) % (slots - 1)
    return ((offset + i * stride) % slots for i in range(slots))
