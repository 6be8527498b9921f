"""Imputation of interest rates missing from loan statements."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofyear,
    expr,
    lit,
    nullifzero,
    substring,
    when,
    year,
)

from lendmart.functions.keys import loan_id
from lendmart.functions.text import clean_code
from lendmart.storage.scratch import materialize

# Loans whose key starts with one of these digits are held out of training for evaluation.
_HOLDOUT_HASH_DIGITS = ("0", "1", "2")

_CATEGORICAL_COLUMNS = ("loan_type", "currency_of_commitment")
_NUM_HASH_FEATURES = 512
# Linear spline knots: the years at which the rate trend can change slope.
_KNOTS = range(1946, 2040, 2)
_REG_PARAM = 0.01


def estimate_rates(balances_df: DataFrame) -> DataFrame:
    """Estimate the rate of each loan in one month's balances from its loan type, currency and approval date.

    A ridge regression is fitted on the loans whose ``role`` is ``train``. If there are none, all estimates are null.
    """
    split = (
        when(nullifzero("interest_rate").isNull(), "hidden")
        .when(substring(loan_id(), 1, 1).isin(*_HOLDOUT_HASH_DIGITS), "test")
        .otherwise("train")
    )
    pricing_date = coalesce(
        "board_approval_date", "agreement_signing_date", "effective_date_most_recent"
    )
    loans_df = materialize(
        balances_df.select(
            "loan_number",
            split.alias("role"),
            col("interest_rate").alias("reported_rate"),
            (year(pricing_date) + dayofyear(pricing_date) / 366).alias("year"),
            *(
                clean_code(col_name).alias(col_name)
                for col_name in _CATEGORICAL_COLUMNS
            ),
        ),
        "priced-loans",
    ).withColumn("era", _build_date_spline_features())

    train_df = loans_df.filter("role = 'train'")
    if train_df.isEmpty():
        predictions_df = loans_df.withColumn("estimated_rate", lit(None).cast("double"))
    else:
        stages = [
            FeatureHasher(
                inputCols=list(_CATEGORICAL_COLUMNS),
                outputCol="codes",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            VectorAssembler(inputCols=["codes", "era"], outputCol="features"),
            LinearRegression(
                labelCol="reported_rate",
                predictionCol="estimated_rate",
                regParam=_REG_PARAM,
            ),
        ]
        predictions_df = Pipeline(stages=stages).fit(train_df).transform(loans_df)
    return predictions_df.select(
        "loan_number", "role", "reported_rate", "estimated_rate"
    )


def _build_date_spline_features() -> Column:
    """Build a piecewise linear spline basis over time, where each ramp rises from 0 to 1 between adjacent knots."""
    ramps = [
        f"least(greatest((year - {knot}) / {_KNOTS.step}, 0D), 1D)" for knot in _KNOTS
    ]
    return array_to_vector(expr(f"array(double(year IS NULL), {', '.join(ramps)})"))
