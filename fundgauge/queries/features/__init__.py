"""Queries for the model's features, labels and their diagnostics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundgauge.model import scaling
from fundgauge.operators import feature_analysis, features
from fundgauge.sources.inputs import read_input, read_inputs

DRIFT_BASELINE_END = date(2025, 1, 1)


def _read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "fund_metrics")


def _read_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return features.training_rows(_read_metrics(spark, folder))


def engineered_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored metrics with the three trend ratios added and nulls filled per fund."""
    return features.build_features(_read_metrics(spark, folder))


def return_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each metric row from strong sell to strong buy by its five-bar forward return."""
    return features.compute_return_labels(_read_metrics(spark, folder))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled feature rows used to train the model."""
    return features.training_set(_read_metrics(spark, folder))


def latest_complete_row(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fund's latest complete feature row, which is used for scoring."""
    return features.get_latest_complete_rows(_read_metrics(spark, folder))


def funds_insufficient_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalogued funds that cannot be rated, with their missing features."""
    funds, metrics = read_inputs(spark, folder, "funds", "fund_metrics")
    return features.find_unscorable_funds(
        funds, features.get_latest_feature_values(metrics)
    )


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored rows per fund and in total, before and after labelling and cleaning."""
    return features.compute_run_counts(_read_metrics(spark, folder))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stored rating to its fund's features as of the run date, without look-ahead."""
    table_names = ("recommendations", "fund_metrics")
    return features.point_in_time_features(*read_inputs(spark, folder, *table_names))


def feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's training mean and population standard deviation for the scaler."""
    return scaling.compute_feature_statistics(_read_training_rows(spark, folder))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize training and scoring rows to z-scores using the training statistics."""
    metrics = _read_metrics(spark, folder)
    return scaling.standardized_features(
        features.training_rows(metrics), features.get_latest_complete_rows(metrics)
    )


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of the five training classes per category and month."""
    funds = read_input(spark, folder, "funds")
    return feature_analysis.compute_label_distribution(
        _read_training_rows(spark, folder), funds
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the features' correlations with each other and with the future return."""
    return feature_analysis.compute_feature_correlations(
        _read_training_rows(spark, folder)
    )


def feature_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's daily rank correlation with next week's return across funds."""
    return feature_analysis.feature_rank_correlation(_read_metrics(spark, folder))


def feature_drift(
    spark: SparkSession, folder: str, baseline_end: date = DRIFT_BASELINE_END
) -> DataFrame:
    """Compute each feature's monthly drift from its distribution before ``baseline_end``."""
    return feature_analysis.feature_drift(_read_metrics(spark, folder), baseline_end)


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each feature and of the future return."""
    return feature_analysis.compute_feature_quantiles(
        _read_training_rows(spark, folder)
    )
