"""Learned jobs on the lake with Spark MLlib: features are DataFrame columns,
models are MLlib pipelines, so training and scoring run on executors.

Rows are split into training and test sets by a rule on their id (ids are
hex digests, so the split is effectively random and reproducible); nothing of
a test row's label is used to build features or fit models.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IDF, NGram, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.config import broadcast_if_small, cut_lineage
from feedlake.functions.geo import haversine_km
from feedlake.functions.text import strip_marks
from feedlake.functions.timeutil import days_between
from feedlake.operators.orders import distinct_lines, one_per_order
from feedlake.operators.quality import zip_centroids


def is_test(id_col: str) -> Column:
    """Held-out rows: ids ending in hex digit ``e`` or ``f`` (one in eight)."""
    return F.lower(F.substring(F.col(id_col), -1, 1)).isin("e", "f")


def _order_lines_features(lines: DataFrame, products: DataFrame) -> DataFrame:
    prods = products.select("product_id", F.coalesce("weight_g", F.lit(0.0)).alias("weight_g"),
                            F.coalesce("photos", F.lit(0)).alias("photos"))
    return (distinct_lines(lines).join(broadcast_if_small(prods), "product_id", "left")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("price").alias("items_value"),
                 F.sum("freight_value").alias("freight_value"),
                 F.count_distinct("seller_id").alias("n_sellers"),
                 F.count_distinct("product_id").alias("n_products"),
                 F.sum(F.coalesce("weight_g", F.lit(0.0))).alias("weight_g"),
                 F.min("seller_id").alias("main_seller")))


def low_review_scores(orders: DataFrame, lines: DataFrame, reviews: DataFrame, buyers: DataFrame,
                      products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Probability that an order's review is low (score 1 or 2), for held-out orders.

    Features are order facts only: delivery time and lateness against the
    estimate, whether it was delivered at all, basket size and value, freight
    share, and buyer and seller states.  A logistic regression is fit on the
    training orders.
    """
    o = one_per_order(orders)
    label = reviews.groupBy("order_id").agg(F.min("score").alias("min_score"))
    facts = (o.join(_order_lines_features(lines, products), "order_id", "left")
             .join(broadcast_if_small(buyers.select("customer_id", F.col("state").alias("buyer_state"))),
                   "customer_id", "left")
             .join(broadcast_if_small(sellers.select(F.col("seller_id").alias("main_seller"),
                                                     F.col("state").alias("seller_state"))),
                   "main_seller", "left"))
    delivered = F.col("delivered_at").isNotNull()
    feats = facts.select(
        "order_id",
        F.coalesce(days_between(F.col("purchased_at"), F.col("delivered_at")), F.lit(0.0)).alias("days"),
        F.coalesce(F.datediff(F.to_date("delivered_at"), F.col("estimated_delivery")), F.lit(0))
        .cast("double").alias("days_late"),
        F.coalesce((F.to_date("delivered_at") > F.col("estimated_delivery")).cast("double"), F.lit(0.0))
        .alias("late"),
        (~delivered).cast("double").alias("undelivered"),
        F.col("order_status").isin("canceled", "unavailable").cast("double").alias("cancelled"),
        F.coalesce("n_lines", F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce("n_sellers", F.lit(0)).cast("double").alias("n_sellers"),
        F.log1p(F.coalesce("items_value", F.lit(0.0))).alias("log_value"),
        F.coalesce(F.col("freight_value") / (F.col("items_value") + 1), F.lit(0.0)).alias("freight_share"),
        F.coalesce("buyer_state", F.lit("?")).alias("buyer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"))
    data = cut_lineage(feats.join(label, "order_id", "inner").withColumn(
        "label", (F.col("min_score") <= 2).cast("double")))
    numeric = ["days", "days_late", "late", "undelivered", "cancelled", "n_lines", "n_sellers",
               "log_value", "freight_share"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["buyer_state", "seller_state"], outputCols=["bs_i", "ss_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["bs_i", "ss_i"], outputCols=["bs_v", "ss_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["bs_v", "ss_v"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=40, regParam=0.01),
    ])
    model = pipeline.fit(data.where(~is_test("order_id")))
    scored = model.transform(data.where(is_test("order_id")).drop("label", "min_score"))
    return scored.select("order_id", vector_to_array("probability")[1].alias("p_low"))


def delivery_days_predictions(orders: DataFrame, lines: DataFrame, buyers: DataFrame,
                              sellers: DataFrame, products: DataFrame,
                              geolocation: DataFrame) -> DataFrame:
    """Predicted days from purchase to delivery for held-out delivered orders.

    Only facts known at purchase are used: the promised estimate, the
    distance and states of seller and buyer, basket size, weight and freight,
    and the purchase calendar.  A gradient-boosted tree model with absolute
    loss is fit on the training orders.
    """
    o = one_per_order(orders)
    cent = zip_centroids(geolocation).select("zip_prefix", "lat", "lng")
    b = (buyers.select("customer_id", "zip_prefix", F.col("state").alias("buyer_state"))
         .join(cent, "zip_prefix", "left")
         .select("customer_id", "buyer_state", F.col("lat").alias("b_lat"), F.col("lng").alias("b_lng")))
    s = (sellers.select(F.col("seller_id").alias("main_seller"), "zip_prefix",
                        F.col("state").alias("seller_state"))
         .join(cent, "zip_prefix", "left")
         .select("main_seller", "seller_state", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")))
    labelled = o.where((F.col("order_status") == "delivered") & F.col("delivered_at").isNotNull())
    facts = (labelled.join(broadcast_if_small(b), "customer_id", "inner")
             .join(_order_lines_features(lines, products), "order_id", "left")
             .join(broadcast_if_small(s), "main_seller", "left"))
    dist = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("b_lat"), F.col("b_lng"))
    data = cut_lineage(facts.select(
        "order_id",
        days_between(F.col("purchased_at"), F.col("delivered_at")).alias("label"),
        F.datediff(F.col("estimated_delivery"), F.to_date("purchased_at")).cast("double").alias("promised"),
        F.coalesce(dist, F.lit(-1.0)).alias("distance_km"),
        F.coalesce((F.col("buyer_state") == F.col("seller_state")).cast("double"), F.lit(0.0))
        .alias("same_state"),
        F.coalesce("n_lines", F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce("weight_g", F.lit(0.0)).alias("weight_g"),
        F.coalesce("freight_value", F.lit(0.0)).alias("freight_value"),
        F.coalesce("items_value", F.lit(0.0)).alias("items_value"),
        F.month("purchased_at").cast("double").alias("month"),
        F.dayofweek("purchased_at").cast("double").alias("weekday"),
        F.hour("purchased_at").cast("double").alias("hour"),
        F.coalesce("buyer_state", F.lit("?")).alias("buyer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state")))
    numeric = ["promised", "distance_km", "same_state", "n_lines", "weight_g", "freight_value",
               "items_value", "month", "weekday", "hour"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["buyer_state", "seller_state"], outputCols=["bs_i", "ss_i"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["bs_i", "ss_i"], outputCol="features"),
        GBTRegressor(lossType="absolute", maxIter=25, maxDepth=4, stepSize=0.15, seed=7,
                     maxBins=64),
    ])
    model = pipeline.fit(data.where(~is_test("order_id")))
    scored = model.transform(data.where(is_test("order_id")))
    return scored.select("order_id", F.col("prediction").alias("predicted_days"))


def review_text(col: Column) -> Column:
    """Comment text folded so that case, accents and padding do not matter."""
    return F.trim(F.regexp_replace(F.lower(strip_marks(col)), r"\s+", " "))


def low_review_text_scores(reviews: DataFrame) -> DataFrame:
    """Probability that a review is low (score 1 or 2) from its title and comment alone.

    Text is folded (case, accents, spacing), tokenised into words and word
    pairs, hashed and IDF-weighted, and a logistic regression is fit on the
    training reviews.
    """
    rows = reviews.distinct().where(F.col("comment_text").isNotNull())
    text = review_text(F.concat_ws(" ", F.coalesce("comment_title", F.lit("")), F.col("comment_text")))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    data = cut_lineage(rows.select("review_id", "order_id", words.alias("words"),
                                   (F.col("score") <= 2).cast("double").alias("label")))
    pipeline = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf1", numFeatures=1 << 14),
        HashingTF(inputCol="pairs", outputCol="tf2", numFeatures=1 << 14),
        VectorAssembler(inputCols=["tf1", "tf2"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(maxIter=40, regParam=0.02),
    ])
    train = data.where(~is_test("review_id"))
    model = pipeline.fit(train)
    test = data.where(is_test("review_id")).drop("label")
    scored = model.transform(test)
    per_row = scored.select("review_id", "order_id", vector_to_array("probability")[1].alias("p"))
    return per_row.groupBy("review_id", "order_id").agg(F.avg("p").alias("p_low"))


def rfm_segments(rfm: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """K-means segments of persons on standardised log recency, frequency and monetary value."""
    feats = rfm.select("customer_unique_id", "recency_days", "frequency", "monetary",
                       F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("r"),
                       F.log1p(F.col("frequency").cast("double")).alias("f"),
                       F.log1p(F.col("monetary")).alias("m"))
    feats = cut_lineage(feats)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("customer_unique_id", "segment", "recency_days",
                                         "frequency", "monetary")
