"""Which products customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlytics.sources.warehouse import kept


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products found in one order, with how often and against chance.

    An order is all lines of a trade number. A product counts once in it, so the set of an
    order's products is no larger than the catalogue. Orders with the same set are counted
    first, and only distinct sets are taken apart into pairs.
    """
    orders = lines.groupBy("trade_no").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    sets = kept(orders.groupBy("products").agg(F.count("*").alias("n")), "product-sets")
    single = (sets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("orders")))
    of = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    firsts = sets.where(F.size("products") > 1).select("n", "products", F.explode("products").alias("product_a"))
    pairs = (firsts.select("n", "product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_both")))
    all_orders = sets.agg(F.sum("n")).first()[0] or 0
    both, a, b = (F.col(c) for c in ("orders_both", "orders_a", "orders_b"))
    return (pairs.join(of("a"), "product_a").join(of("b"), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                    (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"),
                    (both.cast("double") * all_orders / (a.cast("double") * b)).alias("lift")))
