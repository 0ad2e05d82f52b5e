"""Products to recommend to each customer, from what others bought together."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestream.plans.customers import products_bought_together
from salestream.plans.inputs import clean_rows, named_rows, reuse
from salestream.settings import TOP_N


def ranked_partners(pairs: DataFrame, min_together: int = 2) -> DataFrame:
    """(because_of, product_name, strength, place): the partners of each product, strongest first."""
    a, b = F.col("product_a"), F.col("product_b")
    both = F.explode(F.array(F.struct(a.alias("because_of"), b.alias("product_name")),
                             F.struct(b.alias("because_of"), a.alias("product_name"))))
    together = F.col("orders_together").cast("double")
    strength = together * together / (F.col("orders_a").cast("double") * F.col("orders_b"))
    links = pairs.filter(F.col("orders_together") >= min_together).select(strength.alias("strength"), both.alias("link"))
    strongest = Window.partitionBy("because_of").orderBy(F.desc("strength"), "product_name")
    return links.select("link.*", "strength").withColumn("place", F.row_number().over(strongest))


def unowned(links: DataFrame, bought: DataFrame) -> DataFrame:
    """(customer_id, product_name, best): each product met by ``links`` and not bought, with its strongest reason."""
    best = F.min(F.struct((-F.col("strength")).alias("order"), "because_of")).alias("best")
    return links.groupBy("customer_id", "product_name").agg(best).join(bought, ["customer_id", "product_name"], "left_anti")


def links_to_weigh(bought: DataFrame, partners: DataFrame, top: int = TOP_N, near: int = 4) -> DataFrame:
    """(customer_id, because_of, product_name, strength): the links that can bring a customer one of their ``top`` products.

    Of the partners of one product only the first ``top`` that the customer lacks can be recommended, and at
    most as many as they have bought stand before those. So a customer of few products meets few partners,
    however many a best-seller has. For customers of many products the first ``near`` partners of each are looked
    at beforehand: once these hold ``top`` products that the customer lacks, no link weaker than all of them counts.
    """
    owned = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("owned"))
    reasons = bought.withColumnRenamed("product_name", "because_of")
    first = unowned(reasons.join(partners.filter(F.col("place") <= near), "because_of"), bought)
    order = Window.partitionBy("customer_id").orderBy("best.order", "product_name")
    floors = first.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).groupBy("customer_id").agg(
        F.min(F.when(F.col("rank") == top, -F.col("best.order"))).alias("floor"))
    bounds = owned.join(floors, "customer_id", "left")
    strong = F.col("strength") >= F.coalesce("floor", F.lit(0.0))
    return reasons.join(bounds, "customer_id").join(partners, "because_of").filter(
        (F.col("place") <= F.col("owned") + top) & strong).select("customer_id", "because_of", "product_name", "strength")


def recommend(bought: DataFrame, partners: DataFrame, top: int = TOP_N) -> DataFrame:
    """Up to ``top`` products for each customer that go with those bought, without those bought.

    ``bought`` has distinct (customer_id, product_name).
    """
    found = unowned(links_to_weigh(bought, partners, top), bought)
    order = Window.partitionBy("customer_id").orderBy("best.order", "product_name")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "customer_id", "rank", "product_name", (-F.col("best.order")).alias("score"), F.col("best.because_of").alias("because_of"))


def product_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations for every customer on the topic.

    Customers and orders are both drawn from the clean rows, so the columns they need are kept on disk until both
    are, and the topic is parsed once.
    """
    clean = clean_rows(spark, tables_dir).select("Order_ID", "Customer_ID", "Product_Name").persist(StorageLevel.DISK_ONLY)
    try:
        named = named_rows(clean).filter(F.col("Customer_ID") != "")
        bought = reuse(named.select(F.col("Customer_ID").alias("customer_id"), F.col("Product_Name").alias("product_name")).distinct())
        partners = reuse(ranked_partners(products_bought_together(spark, tables_dir, clean)))
    finally:
        clean.unpersist()
    return recommend(bought, partners)
