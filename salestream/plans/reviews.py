"""What customers complain about: words that stand out in reviews with low ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestream.functions.text import name_key
from salestream.plans.inputs import reuse
from salestream.plans.topic import dedup_clean_sales

WORD = r"[\p{L}\p{M}\p{Nd}]+"
LOW_RATING = 2


def complaint_words(sales: DataFrame) -> DataFrame:
    """Per category and word of a low review: low and all reviews with it, and how far it leans to low ones (lift).

    Every review also counts once under the word NULL, so one aggregation gives the totals of the categories too.
    """
    rated = sales.filter(F.col("Review_Rating_int").between(1, 5) & F.col("Review_Text").isNotNull())
    words = F.array_distinct(F.regexp_extract_all(name_key(F.col("Review_Text")), F.lit(WORD), F.lit(0)))
    reviews = rated.select(F.col("Product_Category").alias("category"), words.alias("words"),
                           (F.col("Review_Rating_int") <= LOW_RATING).alias("low"))
    with_total = F.when(F.size("words") > 0, F.array_append("words", F.lit(None).cast("string")))
    each = reviews.select("category", "low", F.explode(with_total).alias("word"))
    counts = reuse(each.groupBy("category", "word").agg(F.count_if("low").alias("low_reviews"),
                                                        F.count(F.lit(1)).alias("reviews")))
    whole = counts.filter(F.col("word").isNull()).select(
        F.col("category").alias("of"), (F.col("low_reviews") / F.col("reviews")).alias("low_share"))
    found = counts.filter(F.col("word").isNotNull() & (F.col("low_reviews") > 0))
    lift = F.col("low_reviews") / F.col("reviews") / F.col("low_share")
    return found.join(whole, F.col("category").eqNullSafe(F.col("of"))).select(
        "category", "word", "low_reviews", "reviews", lift.alias("lift"))


def review_complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint words of all reviews on the topic, each delivery counted once."""
    return complaint_words(dedup_clean_sales(spark, tables_dir))
