"""Market basket analysis for campaigns: product lift and frequent product pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from tillmark.functions.measures import is_purchase, safe_divide
from tillmark.operators.calendar import campaign_windows, join_distinct_labels
from tillmark.operators.joins import lookup_join, with_group_totals
from tillmark.plans.lines import POS_JOIN_KEYS, join_lines_to_windows, sale_lines
from tillmark.scratch import materialize
from tillmark.session import shuffle_partitions
from tillmark.vocabulary import VENUES

_VENUE_COLUMN = "event_store_type"
_BASKET_KEYS = ["original_order_id", _VENUE_COLUMN]
_PRODUCT_KEYS = ["sku_code", _VENUE_COLUMN]


def compute_product_lift(order_lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each product's unit share in a campaign with its baseline share outside campaigns."""
    lines = sale_lines(order_lines).filter(is_purchase()).dropna(subset="sku_code")
    units = (
        join_distinct_labels(
            lines,
            campaign_windows(calendar, named="event_name"),
            POS_JOIN_KEYS,
            "date_id",
            ["event_name"],
            "left",
        )
        .groupBy("event_name", "sku_code")
        .agg(F.sum("sales_qty").alias("units"))
    )
    units_with_totals = with_group_totals(
        materialize(units, "product-units"), ["event_name"], all_units=F.sum("units")
    )
    shares = units_with_totals.select(
        *units.columns, safe_divide("units", "all_units").alias("unit_share")
    )
    baseline = shares.filter(isnull("event_name")).select(
        "sku_code", col("unit_share").alias("usual_share")
    )
    return (
        shares.dropna(subset="event_name")
        .join(baseline, "sku_code", "left")
        .fillna({"usual_share": 0.0})
        .select(
            *shares.columns,
            "usual_share",
            safe_divide("unit_share", "usual_share").alias("lift_ratio"),
        )
    )


def find_frequent_pairs(
    order_lines: DataFrame,
    calendar: DataFrame,
    min_baskets: int = 3,
    chunk_size: int = 64,
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders at a venue, with their lift.

    Counts are exact for baskets of any size. Pruning and chunking keep pair generation scalable:

    * Products in fewer than ``min_baskets`` baskets are filtered out first.
    * A frequent pair must occur outside the ``min_baskets - 1`` largest baskets. Those baskets, such
      as a catch-all order id, generate no candidates; they only add to the counts of pairs found elsewhere.
    * Other large baskets are split into chunks of about ``chunk_size`` products, and the chunk pairs
      are distributed across the cluster. Pairs are pre-aggregated in the task that generates them.
    """
    lines = (
        sale_lines(order_lines)
        .filter(is_purchase())
        .dropna(subset=["original_order_id", "sku_code"])
    )
    items = (
        join_lines_to_windows(lines, campaign_windows(calendar, *VENUES))
        .select(*_BASKET_KEYS, "sku_code")
        .distinct()
    )
    items = materialize(items, "basket-items")
    basket_sizes = materialize(
        items.groupBy(*_BASKET_KEYS).agg(count("*").alias("size")), "basket-sizes"
    )

    # Safe to broadcast: at most `min_baskets - 1` rows for each of the two venues.
    size_window = Window.partitionBy(_VENUE_COLUMN).orderBy(
        desc("size"), "original_order_id"
    )
    largest_baskets = basket_sizes.withColumn(
        "giant", row_number().over(size_window)
    ).filter(col("giant") < min_baskets)
    items = items.join(broadcast(largest_baskets.drop("size")), _BASKET_KEYS, "left")
    products = items.groupBy(*_PRODUCT_KEYS).agg(
        count("*").alias("baskets"), collect_set("giant").alias("giants")
    )
    products = materialize(
        products.filter(col("baskets") >= min_baskets), "basket-products"
    )

    candidate_items = lookup_join(
        items.filter(isnull("giant")),
        products.select(*_PRODUCT_KEYS),
        _PRODUCT_KEYS,
        "left_semi",
    )
    pairs = _count_pairs(candidate_items, basket_sizes, chunk_size)
    for side in "ab":
        renamed_products = products.toDF(
            f"sku_{side}", _VENUE_COLUMN, f"baskets_{side}", f"giants_{side}"
        )
        pairs = pairs.join(renamed_products, [_VENUE_COLUMN, f"sku_{side}"])
    venue_totals = basket_sizes.groupBy(_VENUE_COLUMN).agg(
        count("*").alias("all_baskets")
    )
    lift = safe_divide(
        _multiply_counts("baskets", "all_baskets"),
        _multiply_counts("baskets_a", "baskets_b"),
    )
    return (
        pairs.withColumn(
            "baskets", col("count") + size(array_intersect("giants_a", "giants_b"))
        )
        .filter(col("baskets") >= min_baskets)
        .join(broadcast(venue_totals), _VENUE_COLUMN)
        .select(
            _VENUE_COLUMN,
            "sku_a",
            "sku_b",
            "baskets",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )


def _multiply_counts(left_col: str, right_col: str) -> Column:
    return col(left_col).cast("double") * col(right_col)


def _count_pairs(
    items: DataFrame, basket_sizes: DataFrame, chunk_size: int
) -> DataFrame:
    large_baskets = basket_sizes.filter(col("size") > chunk_size).select(
        *_BASKET_KEYS, ceil(col("size") / chunk_size).alias("chunks")
    )
    items_with_chunk_count = lookup_join(
        items, large_baskets, _BASKET_KEYS, "left"
    ).fillna({"chunks": 1})
    # Replicate each product to every chunk pair that includes its chunk. A small basket has only one chunk pair.
    chunk_pairs = (
        items_with_chunk_count.withColumn(
            "chunk", pmod(xxhash64("sku_code"), col("chunks"))
        )
        .withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .repartition(
            shuffle_partitions(items.sparkSession), *_BASKET_KEYS, "low", "high"
        )
        .groupBy(*_BASKET_KEYS, "low", "high")
        .agg(
            collect_list(when(col("chunk") == col("low"), col("sku_code"))).alias(
                "low_skus"
            ),
            collect_list(when(col("chunk") == col("high"), col("sku_code"))).alias(
                "high_skus"
            ),
        )
    )
    return (
        chunk_pairs.withColumn("one", explode("low_skus"))
        .withColumn("another", explode("high_skus"))
        .filter((col("low") < col("high")) | (col("one") < col("another")))
        .groupBy(
            _VENUE_COLUMN,
            least("one", "another").alias("sku_a"),
            greatest("one", "another").alias("sku_b"),
        )
        .count()
    )
