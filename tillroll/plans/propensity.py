"""Return propensity model for sold order lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import ratio
from tillroll.functions.periods import delivered_before
from tillroll.operators.lookups import StarSchema
from tillroll.operators.order_lines import when_sale, sold_lines
from tillroll.sources.tables import store

# Features from the product and site dimensions, plus those derived from the line's transactions.
LOOKUP_FEATURES = ["dept_id", "cat_id", "issvc", "chnl_id"]
FEATURES = [*LOOKUP_FEATURES, "is_replacement", "discount_band"]

DISCOUNT_BANDS = 5
NUM_HASHED_FEATURES = 512
# The ridge penalty, as the precision of a normal prior on each coefficient.
PRIOR_PRECISION = 2.0


def return_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 2, 4)
) -> DataFrame:
    """Predict the return probability of each line first sold at or after ``cutoff``, alongside its actual outcome.

    A logistic regression is trained on the sales and returns delivered before ``cutoff``. All features are
    categorical, so the training data is aggregated to one weighted row per feature combination before fitting.
    """
    star = StarSchema.at(spark, data_dir)
    labeled_lines = star.look_up(
        store(_build_labeled_lines(star.transactions, cutoff), "sold_lines"),
        *LOOKUP_FEATURES,
    )
    training = (
        labeled_lines.filter("sold_early")
        .groupBy(FEATURES)
        .agg(F.count("*").alias("lines"), F.count_if("returned_early").alias("returns"))
    )
    scored = _fit_and_score(
        store(training, "return_rates"), labeled_lines.filter("NOT sold_early")
    )
    return scored.select("order_id", "line_id", "was_returned", "return_probability")


def _build_labeled_lines(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return sold lines with features and labels. Features of lines sold before ``cutoff`` use only pre-cutoff rows."""
    is_before_cutoff = delivered_before(cutoff)
    is_return = F.isnotnull("returned_units")
    sold_before_cutoff = F.bool_or(when_sale(is_before_cutoff))

    def get_point_in_time_value(feature: Column) -> Column:
        return F.when(
            sold_before_cutoff, F.min(F.when(is_before_cutoff, when_sale(feature)))
        ).otherwise(F.min(when_sale(feature)))

    discount_rate = ratio(
        "discount_dollars", F.col("sales_dollars") + F.col("discount_dollars")
    )
    line_features = {
        "sku_id": F.col("sku_id"),
        "pos_site_id": F.col("pos_site_id"),
        "is_replacement": F.isnotnull("original_order_id"),
        "discount_band": F.width_bucket(
            F.zeroifnull(discount_rate), F.lit(0), F.lit(1), DISCOUNT_BANDS
        ),
    }
    return sold_lines(
        transactions,
        sold_before_cutoff.alias("sold_early"),
        F.bool_or(is_return).alias("was_returned"),
        F.bool_or(is_return & is_before_cutoff).alias("returned_early"),
        *(
            get_point_in_time_value(feature).alias(name)
            for name, feature in line_features.items()
        ),
    )


def _fit_and_score(training: DataFrame, lines_to_score: DataFrame) -> DataFrame:
    line_count, return_count = training.agg(F.sum("lines"), F.sum("returns")).first()
    if not return_count or return_count == line_count:
        return lines_to_score.withColumn(
            "return_probability", F.lit(1.0 if return_count else 0.0)
        )
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="lines",
        regParam=PRIOR_PRECISION / return_count,
        predictionCol="return_probability",
    )
    model = Pipeline(stages=[hasher, regression]).fit(
        training.withColumn("label", ratio("returns", "lines"))
    )
    return model.transform(lines_to_score)
