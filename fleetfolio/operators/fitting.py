"""Fit small models on large tables: per-group quadratic regression, decision trees and k-means."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.operators.joins import join_null_safe
from fleetfolio.sources.scratch import stage, stage_with_metrics


def fit_quadratics(
    df: DataFrame, keys: Sequence[str], x: str, y: str, min_distinct: int = 3
) -> DataFrame:
    """Fit a least-squares quadratic of `y` on `x` for each key.

    Returns the keys, `samples`, `curve` (the input to `evaluate_quadratic`) and `rmse`. Keys with fewer than
    `min_distinct` distinct x values are dropped. The fit uses only sums, so it scales to groups of any size.
    Values are centred on the group means for numerical stability when the range of x is narrow.
    """
    points = df.groupBy(*keys, F.col(x).alias("x")).agg(
        F.count("*").alias("n"), F.avg(y).alias("y"), F.var_pop(y).alias("scatter")
    )
    points = stage(points)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("n")) / F.sum("n")

    group_means = (
        points.groupBy(*keys)
        .agg(
            weighted_mean(F.col("x")).alias("x0"),
            weighted_mean(F.col("y")).alias("y0"),
            F.count("*").alias("distinct_x"),
        )
        .filter(F.col("distinct_x") >= max(min_distinct, 3))
    )
    u = F.col("x") - F.col("x0")
    v = F.col("y") - F.col("y0")
    moments = {
        "uu": u * u,
        "uuu": u * u * u,
        "uuuu": u * u * u * u,
        "uv": u * v,
        "uuv": u * u * v,
    }
    moments["vv"] = v * v + F.col("scatter")
    group_moments = (
        join_null_safe(points, group_means, keys, "inner")
        .groupBy(*keys, "x0", "y0")
        .agg(
            F.sum("n").alias("samples"),
            *(weighted_mean(value).alias(name) for name, value in moments.items())
        )
    )
    # The basis 1, u, u^2 - projection * u - uu is orthogonal over the samples, so each term is fitted separately.
    uu, uuu, uuuu, uv, uuv, vv = map(F.col, moments)
    projection = F.try_divide(uuu, uu)
    slope = F.try_divide(uv, uu)
    c2 = F.try_divide(uuv - projection * uv, uuuu - projection * uuu - uu * uu)
    curve = F.struct(
        "x0",
        (F.col("y0") - c2 * uu).alias("c0"),
        (slope - c2 * projection).alias("c1"),
        c2.alias("c2"),
    )
    mse = vv - slope * uv - c2 * (uuv - projection * uv)
    return group_moments.select(
        *keys,
        "samples",
        curve.alias("curve"),
        F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rmse")
    )


def evaluate_quadratic(curve: Column, x: float) -> Column:
    offset = x - curve["x0"]
    return curve["c0"] + offset * (curve["c1"] + offset * curve["c2"])


def _log_scale_bin(name: str) -> Column:
    """Map a numeric column to signed, order-preserving log bins from -129 to 129, spaced by a factor of sqrt(2)."""
    value = F.nanvl(F.col(name).cast("double"), F.lit(0.0))
    exponent = F.least(
        F.greatest(F.floor(2 * F.log2(F.abs(value))), F.lit(-64)), F.lit(64)
    )
    return F.signum(value) * (exponent + 65)


def with_tree_probability(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    output_col: str,
    max_depth: int = 6,
) -> DataFrame:
    """Fit a decision tree on all of `train_df` and add the predicted probability of the boolean `label` to `df`.

    Training rows are counted per cell of a log-scale grid in one pass, and the tree is fitted on the cells with
    the counts as weights. Nothing is sampled, so the model is independent of row order and partitioning. The
    probability is 0 or 1 if the training data has a single class, and 0.5 if it is empty.
    """
    feature_bins = F.array(*map(_log_scale_bin, features))
    cell_counts, metrics = stage_with_metrics(
        train_df.groupBy(
            feature_bins.alias("cell"), F.col(label).cast("double").alias("label")
        ).count(),
        cells=F.count("*"),
        labels=F.collect_set("label"),
    )
    if len(metrics["labels"]) < 2:
        return df.withColumn(output_col, F.lit(max(metrics["labels"], default=0.5)))
    # Spark samples rows to find candidate splits only when there are more than maxBins squared of them.
    estimator = DecisionTreeClassifier(
        weightCol="count", maxDepth=max_depth, maxBins=math.isqrt(metrics["cells"]) + 64
    )
    examples = cell_counts.withColumn("features", array_to_vector(F.col("cell")))
    model = estimator.fit(
        examples.withMetadata("label", {"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    scored = model.transform(df.withColumn("features", array_to_vector(feature_bins)))
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def assign_clusters(
    df: DataFrame, features: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Fit k-means on the standardised `features` and add each row's cluster ID.

    Identical points share a cluster, and no cluster is empty given at least `num_clusters` distinct points.
    NaNs and values too large to square are imputed with the mean.
    """
    valid_values = {name: F.when(F.abs(name) < 1e100, F.col(name)) for name in features}
    stat_exprs = {
        name: F.array(F.avg(x), F.stddev_pop(x), F.max(x) - F.min(x))
        for name, x in valid_values.items()
    }
    df, feature_stats = stage_with_metrics(df, **stat_exprs)
    scaled_cols = [
        F.zeroifnull(F.try_divide(valid_values[name] - mean, F.lit(stddev)))
        for name, (mean, stddev, value_range) in feature_stats.items()
        if value_range
    ]
    if not scaled_cols:
        return df.withColumn(output_col, F.lit(0))
    points = df.select(array_to_vector(F.array(*scaled_cols)).alias("features"))
    model = KMeans(k=num_clusters, seed=0, maxIter=50, tol=1e-3).fit(points)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    def find_nearest() -> Column:
        distances = (
            sum(F.pow(col - coord, 2) for col, coord in zip(scaled_cols, centroid))
            for centroid in centroids
        )
        candidates = (
            F.struct(dist.alias("distance"), F.lit(i).alias("number"))
            for i, dist in enumerate(distances)
        )
        return F.array_min(F.array(*candidates))

    # Random initialisation can leave a cluster empty. Reseed it with the point farthest from its nearest centroid.
    while True:
        farthest = F.max(F.struct(find_nearest()["distance"], F.array(*scaled_cols)))
        used_ids, (distance, point) = df.agg(
            F.collect_set(find_nearest()["number"]), farthest
        ).first()
        centroids = [centroids[cluster_id] for cluster_id in sorted(used_ids)]
        if len(centroids) == num_clusters or distance == 0:
            return df.withColumn(output_col, find_nearest()["number"])
        centroids.append(point)
