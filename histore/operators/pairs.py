"""Exact co-occurrence counts for items sharing at least two baskets, avoiding pair explosion in huge baskets.

Uses prefix filtering (Chaudhuri et al., ICDE 2006). With baskets ordered by size, the smaller of two
baskets shared by a pair cannot be either item's largest. Each item can therefore be excluded from its
largest basket during candidate generation without losing any pair. The largest basket overall then
generates no pairs, and the others only pair items that also occur in larger baskets. One lookup per
candidate adds the excluded basket back to the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.operators.joins import null_safe_join
from histore.session import checkpoint, repartition_by_key


def find_cooccurring_pairs(
    df: DataFrame, basket_col: str, item_col: str, block_size: int = 256
) -> DataFrame:
    """Return every pair ``item_a < item_b`` that shares two or more baskets. Nulls are ignored.

    ``shared`` counts the shared baskets, ``baskets_a`` and ``baskets_b`` the baskets containing each item, and
    ``baskets`` all baskets. ``block_size`` only controls how finely the work on a large basket is partitioned.
    """
    members_df = (
        df.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item")
        .dropna()
        .distinct()
    )
    basket_sizes_df = members_df.groupBy("basket").agg(F.expr("count(*) AS size"))
    members_df = checkpoint(null_safe_join(members_df, basket_sizes_df, ["basket"]))
    item_stats_df = members_df.groupBy("item").agg(
        F.expr("count(*) AS baskets"), F.expr("max(struct(size, basket)) AS largest")
    )
    prefix_df = null_safe_join(
        members_df,
        item_stats_df,
        ["item"],
        also="size > 1 AND basket <> largest.basket",
    )

    # `low` is the item whose largest basket is smaller. Only that basket can be shared but not yet counted.
    candidates_df = (
        _generate_tiled_pairs(prefix_df, block_size)
        .selectExpr(
            "low.item AS low_item",
            "low.baskets AS low_baskets",
            "low.largest.basket AS basket",
            "high.item AS item",
            "high.baskets AS high_baskets",
        )
        .groupBy("low_item", "low_baskets", "basket", "item", "high_baskets")
        .count()
    )
    pair_counts_df = null_safe_join(
        candidates_df, members_df, ["basket", "item"], "left"
    ).selectExpr(
        "least(low_item, item) AS item_a",
        "greatest(low_item, item) AS item_b",
        "count + IF(size IS NULL, 0, 1) AS shared",
        "IF(low_item < item, low_baskets, high_baskets) AS baskets_a",
        "IF(low_item < item, high_baskets, low_baskets) AS baskets_b",
    )
    return pair_counts_df.filter("shared >= 2").withColumn(
        "baskets", members_df.agg(F.count_distinct("basket")).scalar()
    )


def _generate_tiled_pairs(members_df: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs within each basket, one tile (a pair of blocks) at a time."""
    blocked_df = members_df.selectExpr(
        "basket",
        "struct(largest, item, baskets) AS member",
        f"ceil(size / {block_size}) AS blocks",
        "pmod(xxhash64(item), blocks) AS block",
    )
    replicated_df = blocked_df.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS partner"
    ).selectExpr(
        "*",
        "least(block, partner) AS first_block",
        "greatest(block, partner) AS second_block",
    )
    tile_key = ["basket", "first_block", "second_block"]
    tiles_df = (
        repartition_by_key(replicated_df, *tile_key)
        .groupBy(*tile_key)
        .agg(
            F.expr("collect_list(member) FILTER (WHERE block = first_block) AS firsts"),
            F.expr(
                "collect_list(member) FILTER (WHERE block = second_block) AS seconds"
            ),
        )
    )
    return (
        tiles_df.selectExpr(
            "first_block < second_block AS apart", "seconds", "explode(firsts) AS first"
        )
        .selectExpr("apart", "first", "explode(seconds) AS second")
        .filter("apart OR first.item < second.item")
        .selectExpr("least(first, second) AS low", "greatest(first, second) AS high")
    )
