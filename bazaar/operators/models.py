"""Learned models: late-delivery risk at purchase time and behavioural customer segments.

Both train with Spark ML on features built as DataFrame aggregations, so
feature building and training scale out with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.geo import haversine_km
from bazaar.functions.parse import parse_money
from bazaar.operators.customers import rfm_measures
from bazaar.operators.geo import zip_centroids
from bazaar.plans import publish
from bazaar.plans.dimensions import valid_orders
from bazaar.plans.rules import is_realized
from bazaar.session import cut_lineage

# The published table of models that are trained as of a date.
LATE_MODEL = "late_delivery_as_of"

# Share of example orders held out of training, chosen by a hash of the order id.
HOLDOUT_BUCKETS = 5

NUMERIC_FEATURES = (
    "promised_days",
    "purchase_month_index",
    "month_of_year",
    "day_of_week",
    "hour",
    "items",
    "sellers",
    "price_total",
    "freight_total",
    "freight_ratio",
    "weight_total",
    "same_state",
    "distance_km",
    "customer_zip_region",
)
CATEGORICAL_FEATURES = ("customer_state", "seller_state")
# What a month was like says nothing about months to come.
LASTING_FEATURES = tuple(f for f in NUMERIC_FEATURES if f not in ("purchase_month_index", "month_of_year"))


def is_held_out(order_id: F.Column) -> F.Column:
    """True for the fifth of orders kept out of training (stable across runs)."""
    return F.pmod(F.xxhash64(order_id), F.lit(HOLDOUT_BUCKETS)) == 0


def delivery_examples(fact_reviews: DataFrame) -> DataFrame:
    """Delivered valid orders with a known on-time flag, one per order, labelled late = not on time."""
    return (
        fact_reviews.where(is_realized() & F.col("is_on_time").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.when(F.col("is_on_time"), F.lit(0.0)).otherwise(F.lit(1.0))).alias("late"))
    )


def purchase_features(raw, stg_orders: DataFrame) -> DataFrame:
    """Per order, features known when the order is placed (never delivery, carrier or review facts)."""
    purchased = F.col("order_purchase_timestamp")
    orders = (
        valid_orders(stg_orders)
        .groupBy("order_id")
        .agg(
            F.first("customer_id").alias("customer_id"),
            F.min(purchased).alias("purchased"),
            F.min("order_estimated_delivery_date").alias("estimated"),
        )
        .select(
            "order_id",
            "customer_id",
            F.datediff(F.to_date("estimated"), F.to_date("purchased")).alias("promised_days"),
            (F.year("purchased") * 12 + F.month("purchased")).alias("purchase_month_index"),
            F.month("purchased").alias("month_of_year"),
            F.dayofweek("purchased").alias("day_of_week"),
            F.hour("purchased").alias("hour"),
        )
    )
    buyers = raw.order_customers.groupBy("customer_id").agg(
        F.first("customer_state").alias("customer_state"),
        F.first("customer_zip_code_prefix").alias("czip"),
    )
    cent = zip_centroids(raw.geolocation)
    sellers = raw.sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("szip"))
    products = raw.products.select("product_id", F.col("product_weight_g").cast("double").alias("weight"))
    items = (
        raw.order_items.select(
            "order_id", "seller_id", "product_id",
            parse_money("price").cast("double").alias("price"),
            parse_money("freight_value").cast("double").alias("freight"),
        )
        .join(sellers, on="seller_id", how="left")
        .join(products, on="product_id", how="left")
    )
    with_buyer = orders.join(buyers, on="customer_id", how="left")
    c1 = cent.select(F.col("zip_prefix").alias("czip"), F.col("lat").alias("clat"), F.col("lng").alias("clng"))
    c2 = cent.select(F.col("zip_prefix").alias("szip"), F.col("lat").alias("slat"), F.col("lng").alias("slng"))
    item_geo = (
        items.join(with_buyer.select("order_id", "customer_state", "czip"), on="order_id")
        .join(c1, on="czip", how="left")
        .join(c2, on="szip", how="left")
        .withColumn("km", haversine_km(F.col("clat"), F.col("clng"), F.col("slat"), F.col("slng")))
    )
    per_order = item_geo.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("price").alias("price_total"),
        F.sum("freight").alias("freight_total"),
        F.sum("weight").alias("weight_total"),
        F.max((F.col("seller_state") == F.col("customer_state")).cast("int")).alias("same_state"),
        F.avg("km").alias("distance_km"),
        F.min("seller_state").alias("seller_state"),
    )
    return (
        with_buyer.join(per_order, on="order_id", how="left")
        .withColumn("freight_ratio", F.col("freight_total") / F.greatest(F.col("price_total"), F.lit(0.01)))
        .withColumn("customer_zip_region", F.substring("czip", 1, 2).try_cast("int"))
        .drop("customer_id", "czip")
    )


def _pipeline(numeric: tuple[str, ...] = NUMERIC_FEATURES) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    assembler = VectorAssembler(
        inputCols=list(numeric) + [f"{c}_idx" for c in CATEGORICAL_FEATURES], outputCol="features"
    )
    gbt = GBTClassifier(
        labelCol="late", featuresCol="features", maxIter=20, maxDepth=5, maxBins=64, seed=7, checkpointInterval=10
    )
    return Pipeline(stages=[*indexers, assembler, gbt])


def _without_gaps(features: DataFrame) -> DataFrame:
    """Fill unknown features with values of their own, which the trees can split on."""
    return features.fillna(-1.0, subset=list(NUMERIC_FEATURES)).fillna("?", subset=list(CATEGORICAL_FEATURES))


def score_orders(raw, stg_orders: DataFrame, model_path: str) -> DataFrame:
    """order_id and late_probability of every valid order, by the model saved at model_path.

    Needs only what is known when an order is placed, so it scores orders
    that are still under way.
    """
    scored = PipelineModel.load(model_path).transform(_without_gaps(purchase_features(raw, stg_orders)))
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))


def outcomes_before(stg_orders: DataFrame, moment: str) -> DataFrame:
    """Orders whose lateness was settled before a moment: order_id and late (1.0 or 0.0).

    They were bought, due and delivered by then. What is due later is left
    out even if delivered, because only its punctual orders are known yet.
    """
    times = [F.col(f"order_{c}") for c in ("purchase_timestamp", "estimated_delivery_date", "delivered_customer_date")]
    settled = is_realized()
    for time in times:
        settled = settled & (time < F.lit(moment).cast("timestamp_ntz"))
    return stg_orders.where(settled).groupBy("order_id").agg(F.max((times[2] > times[1]).cast("double")).alias("late"))


def train_as_of(raw, stg_orders: DataFrame, moment: str, root: str) -> None:
    """Learn late deliveries from what had happened before `moment`, and publish the model under root.

    The model becomes the current one for score_new_orders. Rows are
    ordered by order id first, so the same past gives the same model.
    """
    spark = stg_orders.sparkSession
    outcomes = outcomes_before(stg_orders, moment)
    past = stg_orders.join(outcomes.select("order_id"), on="order_id", how="left_semi")
    examples = _without_gaps(outcomes.join(purchase_features(raw, past), on="order_id"))
    examples = cut_lineage(examples.repartition("order_id").sortWithinPartitions("order_id"))
    if examples.isEmpty():
        raise ValueError(f"no order was delivered before {moment}, so there is nothing to learn from")
    version = publish.new_version()
    _pipeline(LASTING_FEATURES).fit(examples).write().save(publish.version_path(root, LATE_MODEL, version))
    publish.publish(spark, root, version)


def score_new_orders(raw, stg_orders: DataFrame, since: str, root: str) -> DataFrame:
    """order_id and late_probability of the valid orders placed since a moment, by the current model under root."""
    version = publish.current_version(stg_orders.sparkSession, root, LATE_MODEL)
    if version is None:
        raise FileNotFoundError(f"no late-delivery model under {root}; train one with train_as_of")
    new = stg_orders.where(F.col("order_purchase_timestamp") >= F.lit(since).cast("timestamp_ntz"))
    return score_orders(raw, new, publish.version_path(root, LATE_MODEL, version))


def late_delivery_model(raw, stg_orders: DataFrame, fact_reviews: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on four fifths of the delivered orders and score every example order.

    Returns order_id, late_probability, late and held_out; the fitted model is
    saved to model_path (a new folder) when given, for `score_orders`.
    """
    examples = delivery_examples(fact_reviews).join(purchase_features(raw, stg_orders), on="order_id")
    examples = _without_gaps(examples)
    # Features feed training and scoring; materialise them once (boosting also checkpoints there).
    examples = cut_lineage(examples.withColumn("held_out", is_held_out(F.col("order_id"))))
    training = examples.where(~F.col("held_out"))
    if training.isEmpty():
        return examples.select(
            "order_id", F.lit(None).cast("double").alias("late_probability"), "late", "held_out"
        ).limit(0)
    model: PipelineModel = _pipeline().fit(training)
    if model_path:
        model.write().save(model_path)
    scored = model.transform(examples)
    return scored.select(
        "order_id",
        vector_to_array("probability")[1].alias("late_probability"),
        "late",
        "held_out",
    )


def area_under_roc(scored: DataFrame, score: str = "late_probability", label: str = "late") -> float:
    """Area under the ROC curve of `score` against a 0/1 `label` (ties count one half).

    Spark ML's evaluator sorts scores with a distributed sort and integrates
    the curve over all distinct thresholds, so no step orders all rows in one
    task.
    """
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)))


def customer_segments(fact_sales: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster buying people into k segments by recency, frequency and monetary value.

    Measures are log-scaled and standardised before k-means, so one very
    large spender does not define a segment alone. Segments are numbered by
    descending mean monetary value (0 is the most valuable).
    """
    m = rfm_measures(fact_sales).where(F.col("recency_days").isNotNull()).select(
        "customer_key",
        "recency_days",
        "frequency",
        F.round("monetary_exact", 2).cast("double").alias("monetary"),
    )
    feats = m.select(
        "*",
        F.log1p(F.col("recency_days").cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("mv"),
    )
    feats = cut_lineage(feats)
    if feats.isEmpty():
        return feats.select(
            "customer_key", "recency_days", "frequency", "monetary", F.lit(None).cast("bigint").alias("segment")
        )
    assembler = VectorAssembler(inputCols=["r", "f", "mv"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    clustered = model.transform(feats).select("customer_key", "recency_days", "frequency", "monetary", "cluster")
    order = clustered.groupBy("cluster").agg(F.avg("monetary").alias("mean_monetary"))
    ranked = order.withColumn("segment", F.row_number().over(Window.orderBy(F.col("mean_monetary").desc(), "cluster")) - 1)
    return clustered.join(F.broadcast(ranked.select("cluster", "segment")), on="cluster").select(
        "customer_key", "recency_days", "frequency", "monetary", F.col("segment").cast("bigint").alias("segment")
    )
