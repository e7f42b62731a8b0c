"""Models for EMIR positions: break prediction, reporter clustering and outlier detection."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmill.functions.values import apply_sign
from regmill.operators.ordered import with_rank
from regmill.operators.skew import lookup_join
from regmill.reports.basis import POSITION_KEY, get_daily_positions, latest_positions
from regmill.session import run_concurrently
from regmill.storage import materialize

INTERACTING_FEATURES = ("asset_class", "is_cleared", "trade_confirmation_type")
BREAK_FEATURES = (*INTERACTING_FEATURES, "contract_type")
HOLDOUT_ID_SUFFIXES = ("0", "4", "8", "C")
ASSET_CLASSES = ("INTR", "CURR", "EQUI", "COMM", "CRDT")

_NUM_HASHED_FEATURES = 1 << 12
_PRIOR_VARIANCE = 0.25
_MIN_PROBABILITY = 1e-6
# 90% of a normal distribution lies within this many standard deviations of the mean.
_ABS_Z_SCORE_P90 = 1.645
_MIN_SPREAD = 1e-6
_MIN_HISTORY_SIZE = 3


def predict_break_probabilities(raw_df: DataFrame) -> DataFrame:
    """Predict each position's probability of a reconciliation break using logistic regression.

    Positions whose trade ID ends in one of HOLDOUT_ID_SUFFIXES are excluded from training. All
    features are categorical, so the model is trained on counts per feature combination, and the
    cost of fitting and scoring is independent of the number of positions.
    """
    flag = F.col("reconciliation_flag")
    label = F.when(flag == "NREC", 1).when(flag == "RECO", 0)
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(F.substring("trade_id", -1, 1).isin(*HOLDOUT_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    profile = F.struct(*BREAK_FEATURES).alias("profile")
    positions = latest_positions(raw_df, "reconciliation_flag", *BREAK_FEATURES).select(
        *POSITION_KEY, label.alias("label"), split.alias("split"), profile
    )
    positions = materialize(positions, "positions")
    counts = materialize(
        positions.groupBy("profile", "split", "label").count(), "profiles"
    )
    scores = _score_profiles(
        counts.select("profile").distinct(), counts.filter("split = 'train'")
    )
    scored_positions = lookup_join(positions, scores, ["profile"])
    return scored_positions.select(*POSITION_KEY, "label", "split", "probability")


def _score_profiles(profiles: DataFrame, training_counts: DataFrame) -> DataFrame:
    """Add a `probability` strictly between 0 and 1, learned from counts per profile and label."""
    counts_by_label = dict(training_counts.groupBy("label").sum("count").collect())
    num_samples = sum(counts_by_label.values())
    if len(counts_by_label) < 2:
        return profiles.withColumn(
            "probability", F.lit((counts_by_label.get(1, 0) + 1) / (num_samples + 2))
        )
    feature_groups = [[name] for name in BREAK_FEATURES] + [INTERACTING_FEATURES]
    categorical_features = {
        "_".join(names): F.to_json(F.struct(*(f"profile.{name}" for name in names)))
        for names in feature_groups
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(categorical_features),
        outputCol="features",
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (_PRIOR_VARIANCE * num_samples),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = regression.fit(
        hasher.transform(training_counts.withColumns(categorical_features))
    )
    predictions = model.transform(
        hasher.transform(profiles.withColumns(categorical_features))
    )
    raw_probability = vector_to_array(F.col("probability"))[1]
    probability = _MIN_PROBABILITY + raw_probability * (1 - 2 * _MIN_PROBABILITY)
    return predictions.select("profile", probability.alias("probability"))


def cluster_reporters(
    raw_df: DataFrame, num_clusters: int = 5, restarts: int = 8
) -> DataFrame:
    """Cluster reporters by their asset class mix and share of cleared positions.

    K-means is sensitive to initialisation, so seeds run concurrently and the lowest-cost fit is kept.
    """
    conditions = {
        f"{name.lower()}_share": F.col("asset_class") == name for name in ASSET_CLASSES
    }
    conditions["cleared_share"] = F.col("is_cleared")
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions.items()
    )
    positions_by_reporter = latest_positions(
        raw_df, "asset_class", "is_cleared"
    ).groupBy("reporter_lei")
    profiles = materialize(
        positions_by_reporter.agg(F.count("*").alias("positions"), *shares), "profiles"
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.array(*conditions)))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct points than clusters.
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=3,
            solver="row",
            predictionCol="segment",
        )
        return k_means.fit(features_df)

    models = run_concurrently(raw_df.sparkSession, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def find_valuation_outliers(raw_df: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Find outliers in daily valuations, ranking the most anomalous first.

    Each valuation is divided by the trade's notional. The ratio is compared with its peer group
    (same asset class and contract type) and with the position's historical median, unless that
    median is itself an outlier. Both spreads are estimated from quantiles, which are robust to
    outliers. `score` is the larger of the two distances, in standard deviations.
    """
    valuations = materialize(_compute_valuation_ratios(raw_df), "valuations")
    ratio, position_median, peer_median = map(
        F.col, ("share", "own_median", "peer_median")
    )
    quantiles = F.percentile_approx(ratio, [0.05, 0.5, 0.95])
    peer_stats = valuations.groupBy("peer_group").agg(
        quantiles[1].alias("peer_median"),
        ((quantiles[2] - quantiles[0]) / 2).alias("peer_spread"),
        F.percentile_approx(
            F.nullif(F.abs(ratio - position_median), F.lit(0)), 0.9
        ).alias("own_spread"),
    )
    history_baseline = F.when(
        _standardized_distance(position_median, peer_median, "peer_spread") < threshold,
        position_median,
    )
    scores = {
        "peer_score": _standardized_distance(ratio, peer_median, "peer_spread"),
        "history_score": _standardized_distance(ratio, history_baseline, "own_spread"),
    }
    expected_value = F.coalesce(history_baseline, peer_median) * F.col(
        "notional_first_leg_amount"
    )
    outliers = (
        lookup_join(valuations, peer_stats, ["peer_group"])
        .withColumns(scores)
        .select(
            *POSITION_KEY,
            "reporting_ts",
            "file_path",
            "peer_group.*",
            "notional_first_leg_amount",
            "reported_value",
            expected_value.alias("expected_value"),
            *scores,
            F.greatest(*scores).alias("score"),
        )
        .filter(F.col("score") >= threshold)
    )
    scored_outliers = outliers.withColumn("plausibility", threshold / F.col("score"))
    return with_rank(scored_outliers, "plausibility", "anomaly_rank").drop(
        "plausibility"
    )


def _compute_valuation_ratios(raw_df: DataFrame) -> DataFrame:
    """Compute daily value-to-notional ratios (`share`) and, given enough history, their baselines.

    When a notional changes, the value may scale with it or stay constant. The baseline `own_median`
    is the closer of these two expected ratios, so that neither case is flagged as an outlier.
    """
    peer_columns = ("asset_class", "contract_type")
    signed_value = apply_sign(F.col("contract_value"), F.col("contract_value_sign"))
    notional = F.col("notional_first_leg_amount").cast("double")
    ratio = signed_value / notional
    position_window = Window.partitionBy(*POSITION_KEY)
    median_ratio = F.median(ratio).over(position_window)
    constant_value_ratio = F.median(signed_value).over(position_window) / notional
    is_median_ratio_closer = F.abs(ratio - median_ratio) <= F.abs(
        ratio - constant_value_ratio
    )
    baseline = F.when(is_median_ratio_closer, median_ratio).otherwise(
        constant_value_ratio
    )
    return (
        get_daily_positions(
            raw_df, "notional_first_leg_amount", "contract_value_sign", *peer_columns
        )
        .filter(signed_value.isNotNull() & (notional > 0))
        .select(
            *POSITION_KEY,
            "reporting_ts",
            "file_path",
            F.struct(*peer_columns).alias("peer_group"),
            "notional_first_leg_amount",
            signed_value.alias("reported_value"),
            ratio.alias("share"),
            F.when(
                F.count("*").over(position_window) >= _MIN_HISTORY_SIZE, baseline
            ).alias("own_median"),
        )
    )


def _standardized_distance(value: Column, centre: Column, spread_column: str) -> Column:
    """Return the distance from `centre` in standard deviations, or null if the spread is null."""
    return (
        F.abs(value - centre) * _ABS_Z_SCORE_P90 / (F.col(spread_column) + _MIN_SPREAD)
    )
