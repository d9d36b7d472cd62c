"""Prefix filtering for exact set similarity joins without an all-pairs comparison.

See Xiao et al., "Efficient similarity joins for near duplicate detection" (2008), and Sandes et al., "Bitmap filter"
(2020). When every set is sorted by ascending shingle frequency, similar sets must share a shingle in their prefixes.
Documents that share only boilerplate have prefixes of unique shingles, so they produce no candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.llm.frames import Store
from histore.operators.joins import null_safe_join

_BITMAP_COLUMNS = [f"bits_{i}" for i in range(4)]


def build_prefix_index(
    shingle_sets: DataFrame, threshold_pct: int, store: Store
) -> DataFrame:
    """Return one row per ``node`` and shared ``shingle`` in its prefix, given each node's ``shingles`` array.

    ``rest`` is the number of shingles from that position onward, ``size`` is the set size, and ``own`` is the number
    of shingles unique to the set. The bitmap columns hold the parity of the shared shingles in each of 256 buckets.
    """
    shingles = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = null_safe_join(
        shingles, shingles.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    word_index = f"pmod(shiftright(shingle, 6), {len(_BITMAP_COLUMNS)})"
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    sorted_sets = shared_shingles.groupBy("node", "size").agg(
        F.expr("sort_array(collect_list(struct(count, shingle))).shingle AS shared"),
        F.expr("size - count(*) AS own"),
        *(
            F.expr(f"bit_xor(IF({word_index} = {i}, {bit_mask}, 0L)) AS {name}")
            for i, name in enumerate(_BITMAP_COLUMNS)
        ),
    )
    prefix_length = f"size * {100 - threshold_pct} div 100 + 1 - own"
    prefixes = store(
        sorted_sets.filter(f"{prefix_length} > 0").withColumn(
            "shared", F.expr(f"slice(shared, 1, int({prefix_length}))")
        )
    )
    entries = prefixes.selectExpr(
        "node",
        "size",
        "own",
        *_BITMAP_COLUMNS,
        "posexplode(shared) AS (place, shingle)",
    )
    return entries.withColumn("rest", F.expr("size - own - place")).drop("place")


def find_cross_component_candidates(
    prefixes: DataFrame, threshold_pct: int, store: Store
) -> DataFrame:
    """Return candidate pairs (``node``, ``other``) covering all similar nodes in different components (``part``).

    Each shingle's largest component appears on only one side of the join, so a large cluster of duplicates is never
    self-joined.
    """
    component_stats = prefixes.groupBy("shingle", "part").agg(
        F.expr("count(*) AS members"), F.expr("min(size) AS smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.expr("max(struct(members, part)).part AS main"),
        F.expr("min(smallest) AS smallest"),
        F.expr("count(*) AS n"),
    )
    probes = null_safe_join(
        prefixes, shingle_stats.filter("n > 1"), ["shingle"]
    ).filter(
        f"part <> main AND {100 + threshold_pct} * rest >= {threshold_pct} * (size + smallest)"
    )
    hamming_lower_bound = " + ".join(
        [
            "a.own + b.own",
            *(f"bit_count(a.{name} ^ b.{name})" for name in _BITMAP_COLUMNS),
        ]
    )
    join_condition = f"""a.shingle <=> b.shingle AND (b.part = a.main OR b.part < a.part)
        AND {100 + threshold_pct} * least(a.rest, b.rest) >= {threshold_pct} * (a.size + b.size)
        AND {100 + threshold_pct} * ({hamming_lower_bound}) <= {100 - threshold_pct} * (a.size + b.size)"""
    # Materialize first: Spark only splits a skewed shingle key if both join sides come directly from a shuffle.
    pairs = store(probes).alias("a").join(prefixes.alias("b"), F.expr(join_condition))
    return pairs.selectExpr(
        "least(a.node, b.node) AS node", "greatest(a.node, b.node) AS other"
    ).distinct()
