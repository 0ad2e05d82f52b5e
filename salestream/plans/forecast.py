"""Daily units forecast per product category: seasonal level model on the order-date series.

The series is the units sold per category and order date, with missing days as
zero. The forecast for a future day is the mean of the last ``level_days`` days
times the weekday factor (that weekday's mean over the last ``season_weeks``
weeks divided by the mean of those weeks). Categories are compared trimmed and
lower-cased, since the same category arrives in several spellings. Everything
is windowed per category, so the work spreads over categories and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestream.plans.inputs import clean_rows, reuse
from salestream.settings import BATCH_ORIGIN


def category_daily_series(clean: DataFrame) -> DataFrame:
    """(category, order_date, units) with every day between a category's first and last sale."""
    key = F.coalesce(F.lower(F.trim(F.col("Product_Category"))), F.lit("unknown"))
    daily = clean.groupBy(key.alias("category"), F.col("Order_Date").alias("order_date")).agg(
        F.sum(F.col("Quantity_int").cast("long")).alias("units"))
    spans = daily.groupBy("category").agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    grid = spans.select("category", F.explode(F.sequence("lo", "hi")).alias("order_date"))
    return grid.join(daily, ["category", "order_date"], "left").select(
        "category", "order_date", F.coalesce("units", F.lit(0)).cast("long").alias("units"))


def arrived_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units by category text, order date and arrival, without orders dated after the last arrival day."""
    clean = clean_rows(spark, tables_dir, with_batch=True)
    sums = reuse(clean.groupBy("Product_Category", "Order_Date", "batch_id").agg(
        F.sum(F.col("Quantity_int").cast("long")).alias("Quantity_int")))
    last = F.date_add(F.lit(BATCH_ORIGIN).cast("date"), F.max("batch_id").cast("int"))
    return sums.filter(F.col("Order_Date") <= sums.agg(last).scalar())


def seasonal_forecast(series: DataFrame, horizon: int = 14, level_days: int = 28,
                      season_weeks: int = 8) -> DataFrame:
    """(category, forecast_date, units_forecast) for ``horizon`` days after each category's last day."""
    last = series.groupBy("category").agg(F.max("order_date").alias("last_day"))
    recent = series.join(last, "category").withColumn("age", F.datediff("last_day", "order_date"))
    level = recent.filter(F.col("age") < level_days).groupBy("category").agg(F.avg("units").alias("level"))
    season = recent.filter(F.col("age") < season_weeks * 7)
    season_mean = season.groupBy("category").agg(F.avg("units").alias("season_mean"))
    dow = season.groupBy("category", F.dayofweek("order_date").alias("dow")).agg(F.avg("units").alias("dow_mean"))
    factor = dow.join(season_mean, "category").select(
        "category", "dow", F.when(F.col("season_mean") > 0, F.col("dow_mean") / F.col("season_mean"))
        .otherwise(F.lit(1.0)).alias("factor"))
    days = last.select("category", F.explode(F.sequence(F.date_add("last_day", 1),
                                                        F.date_add("last_day", horizon))).alias("forecast_date"))
    days = days.withColumn("dow", F.dayofweek("forecast_date"))
    return (days.join(level, "category").join(factor, ["category", "dow"], "left")
            .select("category", "forecast_date",
                    (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("units_forecast")))


def daily_units_forecast(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    """Forecast of daily units per category for the ``horizon`` days after the history ends."""
    series = category_daily_series(arrived_orders(spark, tables_dir))
    return seasonal_forecast(series, horizon=horizon)


def holdout_error(spark: SparkSession, tables_dir: str, holdout: int = 14) -> DataFrame:
    """Mean absolute error per category on the last ``holdout`` days, against a last-value baseline."""
    series = category_daily_series(arrived_orders(spark, tables_dir))
    last = series.groupBy("category").agg(F.max("order_date").alias("last_day"))
    marked = series.join(last, "category").withColumn("age", F.datediff("last_day", "order_date"))
    train = marked.filter(F.col("age") >= holdout).select("category", "order_date", "units")
    test = marked.filter(F.col("age") < holdout).select("category", F.col("order_date").alias("forecast_date"),
                                                        F.col("units").alias("actual"))
    fc = seasonal_forecast(train, horizon=holdout)
    w = Window.partitionBy("category").orderBy(F.desc("order_date"))
    naive = train.withColumn("r", F.row_number().over(w)).filter("r = 1").select("category", F.col("units").alias("naive"))
    joined = test.join(fc, ["category", "forecast_date"]).join(naive, "category")
    return joined.groupBy("category").agg(
        F.avg(F.abs(F.col("units_forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"))
