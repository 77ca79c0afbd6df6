"""Frequent itemsets of bounded size, extended one item at a time using basket bitmaps.

MLlib's FP-growth has no size limit, so thirty items that always occur together would produce a
billion itemsets. Here two frequent itemsets that differ in their last item are joined into a larger
one (Eclat; Zaki, 2000), so the cost scales with the output size rather than the basket size. Each
itemset row includes its bitmaps, so infrequent ones are pruned before being shuffled or stored.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.joins import join_dimension
from musterbook.scratch import materialize


def find_frequent_itemsets(
    bitmaps: DataFrame,
    partners: DataFrame,
    scope: Sequence[str],
    page: Sequence[str],
    min_support: int,
    max_size: int,
) -> DataFrame:
    """Find itemsets of 2 to `max_size` items in at least `min_support` baskets of one scope.

    Args:
        bitmaps: one row per `scope`, `page` and `item`. A page covers up to 64 baskets, and the
            long `baskets` has a bit set for each basket that contains the item.
        partners: `item` and `partner` in both directions, for at least all frequent pairs.

    Returns:
        The `scope` columns, the array `items` in no particular order, and `support`.
    """
    oriented_pairs = materialize(_orient_pairs_by_degree(materialize(partners)))
    page_key = F.to_json(F.array(*(F.col(name).cast("string") for name in page)))
    pages = materialize(
        bitmaps.groupBy(*scope, "item")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(page_key, "baskets"))).alias(
                "pages"
            )
        )
        .filter(_count_support(F.map_values("pages")) >= min_support)
    )
    # Never broadcast collection columns: they take far more memory than their file size suggests.
    pages = pages.hint("merge")
    partner_pages = pages.withColumnsRenamed(
        {"item": "partner", "pages": "partner_pages"}
    )
    itemsets = join_dimension(
        join_dimension(oriented_pairs, pages, "item"),
        partner_pages,
        [*scope, "partner"],
    ).select(
        *scope,
        F.array("item").alias("stem"),
        F.struct("partner_degree", "partner").alias("last"),
        _shared_baskets("pages", "partner_pages").alias("baskets"),
    )
    items = F.array_append("stem", F.col("last.partner"))
    results = []
    for _ in range(max_size - 1):
        itemsets = itemsets.withColumn("support", _count_support("baskets"))
        itemsets = materialize(itemsets.filter(F.col("support") >= min_support))
        results.append(itemsets.select(*scope, items.alias("items"), "support"))
        siblings = itemsets.drop("support").withColumnsRenamed(
            {"last": "next", "baskets": "others"}
        )
        itemsets = (
            join_dimension(itemsets, siblings.hint("merge"), [*scope, "stem"])
            .filter(F.col("last") < F.col("next"))
            .select(
                *scope,
                items.alias("stem"),
                F.col("next").alias("last"),
                F.zip_with("baskets", "others", _intersect_bitmaps).alias("baskets"),
            )
        )
    return reduce(DataFrame.union, results)


def _count_support(bitmaps: Column | str) -> Column:
    return F.aggregate(
        bitmaps, F.lit(0).cast("long"), lambda acc, bits: acc + F.bit_count(bits)
    )


def _intersect_bitmaps(bits: Column, other_bits: Column) -> Column:
    return bits.bitwiseAND(F.coalesce(other_bits, F.lit(0)))


def _shared_baskets(pages: str, other_pages: str) -> Column:
    """Intersect bitmaps for each of `pages` in key order, aligning itemsets with one first item."""
    intersections = F.map_zip_with(
        pages,
        other_pages,
        lambda _, bits, other_bits: _intersect_bitmaps(bits, other_bits),
    )
    non_null_pages = F.map_filter(intersections, lambda _, bits: bits.isNotNull())
    return F.sort_array(F.map_entries(non_null_pages))["value"]


def _orient_pairs_by_degree(partners: DataFrame) -> DataFrame:
    """Keep the direction of each pair that points to the higher-degree item.

    Every itemset is then built in exactly one order, and an item that co-occurs with all others
    comes last, where it has no remaining extensions.
    """
    degrees = partners.groupBy("item").count()
    with_degrees = join_dimension(partners, degrees.toDF("item", "degree"), "item")
    with_degrees = join_dimension(
        with_degrees, degrees.toDF("partner", "partner_degree"), "partner"
    )
    degree_diff = F.col("partner_degree") - F.col("degree")
    is_ascending = (degree_diff > 0) | (
        (degree_diff == 0) & (F.col("item") < F.col("partner"))
    )
    return with_degrees.filter(is_ascending).select("item", "partner", "partner_degree")
