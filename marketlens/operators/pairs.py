"""Generate pairs of members within each group, using tiles of bounded size.

The output is quadratic in group size, so callers should first exclude anything they can count
without pairs. Large groups are split so that their pairs are never generated in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from marketlens.operators.frames import spread
from marketlens.operators.running import find_oversized_groups

MEMBERS_PER_BLOCK = 128


def generate_member_pairs(
    df: DataFrame, group_key: str, member_key: str, block_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return one (`low`, `high`) row per member pair in each group. Input rows must be distinct and non-null."""
    oversized = find_oversized_groups(df, [group_key], block_size)
    if oversized is None:
        return generate_small_group_pairs(df, group_key, member_key)
    small_pairs = generate_small_group_pairs(
        df.join(oversized, group_key, "left_anti"), group_key, member_key
    )
    return small_pairs.unionByName(
        _explode_tile_pairs(
            _build_tiles(
                df.join(oversized, group_key), group_key, member_key, block_size
            )
        )
    )


def generate_small_group_pairs(
    df: DataFrame, group_key: str, member_key: str
) -> DataFrame:
    """Generate pairs like `generate_member_pairs`. The caller must ensure that every group fits in one block."""
    return _explode_tile_pairs(
        df.groupBy(group_key).agg(array(collect_list(member_key)).alias("blocks"))
    )


def _explode_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Explode each tile into the pairs within its single block or across its two blocks."""
    has_two_blocks = size("blocks") == 2
    return (
        tiles.select("blocks", explode(element_at("blocks", 1)).alias("one"))
        .select(
            "one",
            has_two_blocks.alias("two_blocks"),
            explode(element_at("blocks", -1)).alias("other"),
        )
        .where(col("two_blocks") | (col("one") < col("other")))
        .select(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
    )


def _build_tiles(
    df: DataFrame, group_key: str, member_key: str, block_size: int
) -> DataFrame:
    """Hash-partition large groups into blocks and return one row per block and per pair of blocks."""
    block_count = ceil(col("group_rows") / block_size)
    blocks = df.groupBy(
        group_key,
        block_count.alias("block_count"),
        pmod(xxhash64(member_key), block_count).alias("block"),
    ).agg(collect_list(member_key).alias("members"))
    paired_block = explode(sequence(lit(0), col("block_count") - 1))
    replicated = blocks.withColumn("partner", paired_block).withColumn(
        "tile", sort_array(array("block", "partner"))
    )
    tiles = (
        spread(replicated, group_key, "tile")
        .groupBy(group_key, "tile")
        .agg(collect_list("members").alias("blocks"))
    )
    # Drop incomplete tiles, which occur when no member hashes to one of the two blocks.
    return tiles.where(size("blocks") == size(array_distinct("tile"))).select("blocks")
