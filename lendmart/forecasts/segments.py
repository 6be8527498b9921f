"""K-means segmentation of loans by lifecycle stage."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from lendmart.functions.money import clamp, safe_divide
from lendmart.session import run_concurrently
from lendmart.storage.scratch import materialize

DEFAULT_NUM_SEGMENTS = 5

_SHARE_COLUMNS = {
    "disbursed_share": "disbursed_amount_usd",
    "cancelled_share": "cancelled_amount_usd",
    "repaid_share": "repaid_to_bank_usd",
}
# K-means can converge to a poor local minimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def cluster_loans(
    balances_df: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Cluster one month's loans by the shares of their principal that are disbursed, cancelled and repaid."""
    shares = [
        clamp(safe_divide(amount, "original_principal_amount_usd")).alias(name)
        for name, amount in _SHARE_COLUMNS.items()
    ]
    profiles_df = (
        balances_df.filter("original_principal_amount_usd > 0")
        .select("loan_number", *shares)
        .dropna()
    )
    features_df = materialize(profiles_df, "profiles").withColumn(
        "features", array_to_vector(array(*_SHARE_COLUMNS))
    )
    if features_df.isEmpty():
        return features_df.withColumn("cluster", lit(0)).drop("features")

    fit_tasks = [
        partial(
            KMeans(k=num_segments, seed=seed, predictionCol="cluster").fit, features_df
        )
        for seed in _SEEDS
    ]
    best_model = min(
        run_concurrently(features_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
