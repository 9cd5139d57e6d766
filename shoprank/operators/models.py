"""Learning how strongly each signal predicts purchases, with Spark MLlib.

Hold-out sides and cross-validation folds come from an MD5 hash of the seed and the key, so
membership depends on nothing else: reruns, other partitionings and added keys never move a
row. Each fit is an MLlib job over the (small, per-key) training table; independent fits of a
search run concurrently from a thread pool, and only metrics and importances reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.session import checkpoint_dir, reliable_checkpoint

FEATURES_COL = "features"
LABEL_COL = "label"
PREDICTION_COL = "prediction"
MLLIB_MAX_DEPTH = 30
# Concurrent fits of a search. Each fit of a per-key table is bound by the latency of its
# many small jobs, so more fits than cores in flight keep the executors busy.
PARALLELISM = 16
TRAINING_PARTITIONS = 2


# ---- hashed splits and folds ------------------------------------------------------------

def hash_unit(*parts: Column | str) -> Column:
    """A number in [0, 1) from the MD5 of the parts joined by ':' (60 bits of the digest)."""
    text = F.concat_ws(":", *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("double") / F.lit(float(2**60))


def assign_split(df: DataFrame, key: str, test_share: float = 0.3, seed: int = 123) -> DataFrame:
    """Add ``split`` ('train' or 'test'); a key is 'test' when its hash is below ``test_share``."""
    u = hash_unit(F.lit(str(seed)), key)
    return df.withColumn("split", F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def assign_folds(df: DataFrame, key: str, k: int, repeats: int = 1, seed: int = 123) -> DataFrame:
    """One row per (key, repeat) with ``fold`` in 0..k-1; repeats are hashed independently."""
    rep = df.select(key).withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    return rep.withColumn("fold", fold_of(key, k, F.col("repeat"), seed)).select(key, F.col("repeat").cast("int"), "fold")


def fold_of(key: str, k: int, repeat: Column | None = None, seed: int = 123) -> Column:
    """The fold of a key among ``k``, as a number from 0."""
    u = hash_unit(F.lit(str(seed)), F.lit(1) if repeat is None else repeat, key)
    return F.floor(u * k).cast("int")


# ---- tables to vectors ------------------------------------------------------------------

def assemble(df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()) -> DataFrame:
    """``features`` vector and ``label`` columns for MLlib, plus any ``keep`` columns."""
    vec = VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL)
    return vec.transform(df).select(*keep, FEATURES_COL, F.col(label).cast("double").alias(LABEL_COL))


def compact(df: DataFrame) -> DataFrame:
    """Cache a training table, which has one row per key, in few partitions, so that each MLlib pass runs few tasks.

    The rows are checkpointed first, or the aggregates that make them would run in those few tasks
    too. MLlib draws samples by partition, so their number does not depend on the data.
    """
    return reliable_checkpoint(df.sparkSession, df).repartition(TRAINING_PARTITIONS).cache()


# ---- metrics ----------------------------------------------------------------------------

def regression_metrics(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """R², MAE and RMSE of ``prediction`` against ``label`` (per group of ``by``).

    R² is NULL for fewer than two rows or a constant label."""
    e = F.col(LABEL_COL) - F.col(PREDICTION_COL)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.when(
            (F.count(F.lit(1)) >= 2) & (F.var_pop(LABEL_COL) > 0),
            1 - F.avg(e * e) / F.var_pop(LABEL_COL),
        ).alias("r2"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    ]
    return pred.groupBy(*by).agg(*aggs) if by else pred.agg(*aggs)


def metrics_row(pred: DataFrame) -> dict:
    row = regression_metrics(pred).first()
    return {"n": row["n"], "r2": row["r2"], "mae": row["mae"], "rmse": row["rmse"]}


# ---- estimators -------------------------------------------------------------------------

@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 100
    max_depth: int = 0  # 0 means unlimited, capped at MLlib's maximum
    max_features: int = 3
    min_rows_per_leaf: int = 1
    min_rows_to_split: int = 2  # not applied by ``forest``, as MLlib has no counterpart
    seed: int = 123


@dataclass(frozen=True)
class BoostedParams:
    max_depth: int = 6
    learning_rate: float = 0.3
    num_rounds: int = 100
    feature_fraction: float = 1.0
    seed: int = 123
    first_rate: float | None = None  # of the first tree, if not the learning rate; not applied by ``boosted``, which always takes it whole


@dataclass(frozen=True)
class HuberParams:
    alpha: float = 0.0001
    epsilon: float = 1.35
    max_iter: int = 100
    tol: float = 0.00001


@dataclass(frozen=True)
class LinearParams:
    penalty: float = 0.0
    l1_share: float = 0.0
    of_sum: bool = False  # the penalty is held against the summed squared errors, not their mean


def _depth(d: int) -> int:
    return MLLIB_MAX_DEPTH if d <= 0 or d > MLLIB_MAX_DEPTH else d


def forest(p: ForestParams) -> RandomForestRegressor:
    return RandomForestRegressor(
        numTrees=p.num_trees, maxDepth=_depth(p.max_depth), featureSubsetStrategy=str(p.max_features),
        minInstancesPerNode=p.min_rows_per_leaf, bootstrap=True, seed=p.seed, maxMemoryInMB=1024,
        cacheNodeIds=True,
    )


#: Clicks, wishlist and cart signals.
SIGNAL_FEATURES = 3


def boosted(p: BoostedParams) -> GBTRegressor:
    # As a whole number: of three features MLlib rounds a share of 0.7 up to all of them.
    strategy = "all" if p.feature_fraction >= 1.0 else str(max(1, int(p.feature_fraction * SIGNAL_FEATURES)))
    return GBTRegressor(
        lossType="squared", maxDepth=_depth(p.max_depth), stepSize=p.learning_rate, maxIter=p.num_rounds,
        featureSubsetStrategy=strategy, seed=p.seed, maxMemoryInMB=1024,
    )


def huber(p: HuberParams, n_rows: int) -> LinearRegression:
    """Huber-loss linear regression with an intercept; ``alpha`` penalises the summed loss, so
    MLlib's averaged objective takes ``alpha / n_rows``."""
    return LinearRegression(
        loss="huber", epsilon=p.epsilon, regParam=p.alpha / max(n_rows, 1), elasticNetParam=0.0,
        maxIter=p.max_iter, tol=p.tol, fitIntercept=True, standardization=False,
    )


def ridge(alpha: float, n_rows: int) -> LinearRegression:
    """Minimises sum of squared errors + alpha * |w|^2 (intercept unpenalised), exactly."""
    return LinearRegression(
        regParam=alpha / max(n_rows, 1), elasticNetParam=0.0, fitIntercept=True,
        standardization=False, solver="normal",
    )


def family_defaults(n_rows: int) -> dict[str, object]:
    """The compared regressor families, each with default settings."""
    return {
        "linear": LinearRegression(solver="normal", standardization=False),
        "ridge": ridge(1.0, n_rows),
        "lasso": LinearRegression(regParam=1.0, elasticNetParam=1.0, standardization=False),
        "elastic_net": LinearRegression(regParam=1.0, elasticNetParam=0.5, standardization=False),
        "huber": huber(HuberParams(), n_rows),
        "decision_tree": DecisionTreeRegressor(seed=123),
        "random_forest": RandomForestRegressor(seed=123),
        "boosted_trees": GBTRegressor(seed=123),
    }


def fit(estimator, train: DataFrame):
    if train.isEmpty():
        raise ValueError("no training rows: a constant signal leaves the training table empty")
    return estimator.fit(train)


def run_parallel(tasks: Sequence[Callable[[], object]], parallelism: int = PARALLELISM) -> list:
    """Run independent fits concurrently; each submits its own small Spark jobs."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


# ---- importances ------------------------------------------------------------------------

def tree_importances(model, features: Sequence[str]) -> dict[str, float]:
    """Impurity-based importances (nonnegative, summing to 1; 0 for an unused feature)."""
    vec = model.featureImportances.toArray()
    return {f: float(vec[i]) if i < len(vec) else 0.0 for i, f in enumerate(features)}


def linear_coefficients(model, features: Sequence[str]) -> dict[str, float]:
    coef = model.coefficients.toArray()
    return {f: float(coef[i]) for i, f in enumerate(features)}


def split_importances(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """Per feature: the number of splits on it, the mean loss reduction per split and its
    share of all splits. The model's nodes are read back as a table: the saved model's node
    data is Parquet, one row per node."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/models/{uuid.uuid4().hex}"
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("nodeData.*")
    splits = (
        nodes.where(F.col("leftChild") >= 0)
        .groupBy(F.col("split.featureIndex").alias("feature_index"))
        .agg(F.count(F.lit(1)).alias("splits"), F.avg(F.col("gain") * F.col("rawCount")).alias("gain"))
    )
    names = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "feature_index int, feature string")
    per_feature = names.join(splits, "feature_index", "left").select(
        "feature_index", "feature", F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits"), "gain"
    )
    total = per_feature.agg(F.sum("splits").alias("_total"))
    return (
        per_feature.crossJoin(F.broadcast(total))
        .select("feature_index", "feature", "splits", "gain",
                F.when(F.col("_total") > 0, F.col("splits") / F.col("_total")).alias("weight"))
        .orderBy("feature_index").drop("feature_index")
    )


def ridge_normal_equations(df: DataFrame, features: Sequence[str], label: str, alpha: float) -> tuple[float, dict[str, float]]:
    """Exact ridge fit: minimise sum (y - b - w.x)^2 + alpha * |w|^2, intercept unpenalised.

    One aggregate over the rows gives the centred Gram matrix and cross-products (a few
    numbers per feature pair); the small system is solved on the driver.
    """
    import numpy as np

    fs = list(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(label).alias("sy")]
    aggs += [F.sum(f).alias(f"s_{i}") for i, f in enumerate(fs)]
    aggs += [F.sum(F.col(f) * F.col(label)).alias(f"sxy_{i}") for i, f in enumerate(fs)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"sxx_{i}_{j}") for i, a in enumerate(fs) for j, b in enumerate(fs) if j >= i]
    row = df.agg(*aggs).first()
    n = row["n"]
    if n < 2:
        raise ValueError("ridge regression needs at least two rows")
    mean_x = np.array([row[f"s_{i}"] / n for i in range(len(fs))])
    mean_y = row["sy"] / n
    gram = np.zeros((len(fs), len(fs)))
    for i in range(len(fs)):
        for j in range(i, len(fs)):
            gram[i, j] = gram[j, i] = row[f"sxx_{i}_{j}"] - n * mean_x[i] * mean_x[j]
    cross = np.array([row[f"sxy_{i}"] - n * mean_x[i] * mean_y for i in range(len(fs))])
    w = np.linalg.solve(gram + alpha * np.eye(len(fs)), cross)
    return float(mean_y - mean_x @ w), {f: float(w[i]) for i, f in enumerate(fs)}
