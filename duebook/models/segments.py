"""Customer segmentation for collection strategies."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log1p, struct

from duebook.models.scaling import Scaler
from duebook.models.splits import SEED
from duebook.models.trees import feature_vector, repartition_deterministically
from duebook.storage import checkpoint

# Maps each clustering feature to its source column in the customer table.
CLUSTER_FEATURES = {
    "z_saldo": "saldo_total_cliente",
    "z_mora": "max_dias_mora",
    "z_productos": "num_productos",
}


def cluster_customers(customers: DataFrame, k: int = 6, seed: int = SEED) -> DataFrame:
    """Cluster customers by balance, days past due and product count.

    Customers with null days past due are excluded. The features are long-tailed, so they are
    log-transformed and standardised before running k-means.
    """
    log_features_df = checkpoint(
        customers.filter(col("max_dias_mora").isNotNull()).select(
            "identificacion",
            *(
                log1p(greatest(source_col, lit(0))).alias(name)
                for name, source_col in CLUSTER_FEATURES.items()
            ),
        )
    )
    point = struct(*CLUSTER_FEATURES)
    customer_count, has_distinct_points = log_features_df.agg(
        count("*"), F.min(point) < F.max(point)
    ).first()
    if not has_distinct_points:
        # MLlib fails on fewer than two distinct points.
        zero_features = dict.fromkeys(CLUSTER_FEATURES, lit(0.0))
        return log_features_df.withColumns(zero_features).withColumn("segment", lit(0))

    scaler = Scaler.fit(log_features_df, list(CLUSTER_FEATURES))
    scaled_df = (
        repartition_deterministically(
            log_features_df, ["identificacion"], customer_count
        )
        .withColumns({name: scaler.scaled(name) for name in CLUSTER_FEATURES})
        .withColumn("features", feature_vector(list(CLUSTER_FEATURES)))
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment").fit(
        scaled_df
    )
    return model.transform(scaled_df).drop("features")
