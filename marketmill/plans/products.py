"""Product co-purchase analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from marketmill.functions import measures as m
from marketmill.operators.ranking import top_n_per_group
from marketmill.operators.skew import select_keys_to_salt, salted_join
from marketmill.sources.scratch import checkpointed


def frequently_bought_together(transactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each product's top related products by number of shared buyers, requiring at least two.

    Any qualifying pair has a shared buyer other than the product's ``busiest`` buyer (the one with the largest basket).
    Candidate pairs are therefore generated from the other buyers only, and the busiest is counted with a lookup join.
    This avoids a quadratic self-join on an outlier's basket, such as a bot that bought a third of the catalogue.
    """
    valid_sales = transactions.filter(
        m.is_completed() & (col("buyer_id") != "") & (col("product_id") != "")
    )
    purchases = checkpointed(valid_sales.select("buyer_id", "product_id").distinct())
    basket_sizes = checkpointed(purchases.groupBy("buyer_id").count())
    hot_buyer_keys = select_keys_to_salt(basket_sizes, "buyer_id")
    product_stats = checkpointed(
        salted_join(purchases, basket_sizes, "buyer_id", "inner", hot_buyer_keys)
        .groupBy("product_id")
        .agg(
            count("*").alias("product_buyers"),
            F.max(struct("count", "buyer_id"))["buyer_id"].alias("busiest"),
        )
        .filter(col("product_buyers") > 1)
    )
    hot_product_keys = select_keys_to_salt(
        product_stats, "product_id", "product_buyers"
    )
    eligible_purchases = checkpointed(
        salted_join(purchases, product_stats, "product_id", "inner", hot_product_keys)
    )
    related_purchases = eligible_purchases.select(
        "buyer_id", col("product_id").alias("related_product_id")
    )
    pairs = (
        eligible_purchases.filter(col("buyer_id") != col("busiest"))
        .join(related_purchases, "buyer_id")
        .filter(col("related_product_id") != col("product_id"))
        .groupBy(
            "product_id",
            "product_buyers",
            col("busiest").alias("buyer_id"),
            "related_product_id",
        )
        .count()
        .join(
            related_purchases.withColumn("by_busiest", lit(1)),
            ["buyer_id", "related_product_id"],
            "left",
        )
        .withColumn("shared_buyers", col("count") + m.null_to_zero("by_busiest"))
        .filter(col("shared_buyers") > 1)
    )
    ranked = top_n_per_group(
        pairs,
        "product_id",
        [desc("shared_buyers"), "related_product_id"],
        limit,
        "list_rank",
    )
    share = m.percent(col("shared_buyers"), col("product_buyers")).alias("share_pct")
    return ranked.select(
        "product_id",
        "list_rank",
        "related_product_id",
        "shared_buyers",
        "product_buyers",
        share,
    )
