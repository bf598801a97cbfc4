"""Z-score standardization using each feature's mean and population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from fundgauge.functions.sql import literal
from fundgauge.schemas import BAR_KEY, FEATURES


def compute_feature_statistics(df: DataFrame) -> DataFrame:
    """Compute each feature's mean, standard deviation and scale from complete feature rows.

    A constant feature has its exact value as the mean, a standard deviation of 0 and a scale of 1.
    Empty input returns no rows.
    """
    moments = ", ".join(
        f"""struct('{name}' AS feature, {position} AS position,
                   if(min({name}) = max({name}), min({name}), avg({name})) AS mean_value,
                   if(min({name}) = max({name}), 0D, stddev_pop({name})) AS deviation)"""
        for position, name in enumerate(FEATURES, 1)
    )
    return (
        df.selectExpr("count(*) AS training_rows", f"array({moments}) AS moments")
        .filter("training_rows > 0")
        .selectExpr("training_rows", "inline(moments)")
        .selectExpr(
            "feature",
            "position",
            "training_rows",
            "mean_value",
            "deviation",
            "if(deviation = 0, 1D, deviation) AS scale_value",
        )
    )


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales, and the number of rows they were fitted on."""

    means: Sequence[float]
    scales: Sequence[float]
    rows: int

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit on complete feature rows. Empty input returns an identity scaler."""
        statistics = sorted(
            compute_feature_statistics(df).collect(), key=lambda row: row.position
        )
        if not statistics:
            return cls([0.0] * len(FEATURES), [1.0] * len(FEATURES), 0)
        return cls(
            [row.mean_value for row in statistics],
            [row.scale_value for row in statistics],
            statistics[0].training_rows,
        )

    def z_scores(self) -> dict[str, str]:
        """Return the SQL expression for each feature's z-score."""
        return {
            name: f"({name} - {literal(mean)}) / {literal(scale)}"
            for name, mean, scale in zip(FEATURES, self.means, self.scales, strict=True)
        }

    def point(self) -> str:
        """Return a SQL expression for the array of all z-scores, in feature order."""
        return f"array({', '.join(self.z_scores().values())})"


def standardized_features(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Standardize and union the training and scoring rows, using training statistics for both."""
    scaler = Scaler.fit(training_df)
    z_score_exprs = [
        f"{z_score} AS {name}" for name, z_score in scaler.z_scores().items()
    ]
    standardized = training_df.selectExpr(
        "'train' AS row_use", *BAR_KEY, *z_score_exprs, "label"
    ).unionByName(
        scoring_df.selectExpr(
            "'score' AS row_use", *BAR_KEY, *z_score_exprs, "int(NULL) AS label"
        )
    )
    return standardized if scaler.rows else standardized.filter("false")
