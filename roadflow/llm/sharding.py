"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in SQL functions alone.

A key's shard follows from the key and the shard count, with no ring table. Growing from n to
n + 1 shards moves one key in n + 1, and only into the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    lit,
    raise_error,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from roadflow.llm.numbering import with_group_row_number

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
# Its halves, the lower one signed, so that neither overflows when multiplied by 32 bits.
_MULTIPLIER_LOW = (_MULTIPLIER + 2**31) % 2**32 - 2**31
_MULTIPLIER_HIGH = (_MULTIPLIER - _MULTIPLIER_LOW) >> 32

# A key jumps about ln(shards) times. The odds of this many are below 1e-50, and it would raise.
_MAX_JUMPS = 128


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(2**32 - 1)


def _make_jump_state(
    high: Column, low: Column, shard: Column, target: Column
) -> Column:
    fields = {"high": high, "low": low, "shard": shard, "target": target}
    return struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def _advance_jump_state(walk: Column) -> Column:
    """Move to the target shard, step the generator and draw the next target.

    ANSI arithmetic does not wrap around, so the generator's state is held in two 32-bit halves.
    """
    low = walk["low"] * _MULTIPLIER_LOW + 1
    crossed = _low_32_bits(walk["high"] * _MULTIPLIER_LOW) + _low_32_bits(
        walk["low"] * _MULTIPLIER_HIGH
    )
    high = _low_32_bits(crossed + shiftright(low, 32))
    target = (walk["target"] + 1) * (2.0**31 / (shiftright(high, 1) + 1))
    return _make_jump_state(high, _low_32_bits(low), walk["target"], target)


def jump_hash(key: Column, shards: int) -> Column:
    """The shard of a 64-bit key, bit for bit as the published algorithm gives it."""
    if not 0 < shards < 2**31:
        raise ValueError(f"shards must be a positive 32-bit integer, not {shards}.")
    key = key.cast("long")
    unsettled = raise_error(lit("A key did not settle on a shard."))
    return aggregate(
        sequence(lit(1), lit(min(shards, _MAX_JUMPS))),
        _make_jump_state(
            shiftrightunsigned(key, 32), _low_32_bits(key), lit(None), lit(0)
        ),
        lambda walk, _: when(
            walk["target"] < shards, _advance_jump_state(walk)
        ).otherwise(walk),
        lambda walk: when(walk["target"] < shards, unsettled).otherwise(walk["shard"]),
    ).cast("int")


def shard_for_key(key: str, shards: int) -> Column:
    """The shard for a key column of any type, which is first hashed with ``xxhash64``."""
    return jump_hash(xxhash64(key), shards)


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Rows with equal keys, null ones too, share a shard and get different slots. Texts of any
    length are only carried along. No task has to hold a whole shard.
    """
    return with_group_row_number(
        rows.withColumn("shard", shard_for_key(key, shards)), "shard", "slot"
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the rows of ``assign_shards`` to a new folder, as files of consecutive slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
