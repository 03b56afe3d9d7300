"""Linear models that are scored with a native SQL expression and can be stored as rows of a terms table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scoreloom.errors import MissingDataError
from scoreloom.functions.arrays import array_literal
from scoreloom.functions.numeric import pairwise_sum, finite_or_zero
from scoreloom.models.absorbed_levels import crowded_indicators, fit_absorbing
from scoreloom.models.base import Dataset, Model, Trainer
from scoreloom.models.least_squares import fetch_triangles, solve
from scoreloom.operators.feature_set import FeatureSet, Signature

INTERCEPT = "intercept"

# Models with up to this many terms use one expression per term. Larger models aggregate over an array.
MAX_INLINE_TERMS = 100


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear model with an intercept and one weight per scaled feature. Predictions are not clipped.

    The terms table stores the intercept as the weight of a feature that is always 1 and is scaled like any other;
    ``constant`` is the scaled value of that feature.
    """

    flavor: ClassVar[str] = "linear"
    intercept: float
    weights: tuple[float, ...]
    constant: float = 1.0

    @classmethod
    def from_terms(cls, terms: Iterable[Row], feature_set: FeatureSet) -> LinearModel:
        """Build a model from a single run's rows in the terms table."""
        rows = sorted(terms, key=lambda term: (term.term_no, term.feature))
        inputs = {
            term.feature: feature_set.feature(
                term.feature, term.train_mean, term.train_std
            )
            for term in rows
        }
        weights = {term.feature: term.weight for term in rows}
        bias = inputs.pop(INTERCEPT, feature_set.feature(INTERCEPT))
        intercept = weights.pop(INTERCEPT, 0.0)
        return cls(
            Signature(tuple(inputs.values())),
            intercept,
            tuple(weights.values()),
            (1 - bias.mean) / bias.scale,
        )

    def to_terms(self, run_id: str) -> list[dict[str, Any]]:
        """Convert the model to rows of the terms table."""
        scalers = [
            (1 - self.constant, 1.0),
            *[(feature.mean, feature.scale) for feature in self.signature.features],
        ]
        return [
            dict(
                run_id=run_id,
                term_no=term_no,
                feature=name,
                train_mean=mean,
                train_std=scale,
                weight=weight,
            )
            for term_no, ((name, weight), (mean, scale)) in enumerate(
                zip(self.coefficients.items(), scalers)
            )
        ]

    @property
    def coefficients(self) -> dict[str, float]:
        """The intercept and weights, keyed by feature name."""
        return {
            INTERCEPT: self.intercept,
            **dict(zip(self.signature.names, self.weights)),
        }

    def without_scaler(self) -> LinearModel:
        return replace(super().without_scaler(), constant=1.0)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        if len(self.weights) > MAX_INLINE_TERMS:
            return super().score(df, output_col)
        return df.withColumn(output_col, self._combine(self.signature.inputs(df)))

    def predict(
        self, prepared_df: DataFrame, output_col: str = "predicted"
    ) -> DataFrame:
        if len(self.weights) > MAX_INLINE_TERMS:
            terms = F.zip_with(
                "features",
                array_literal(self.weights, "double"),
                lambda value, weight: value * weight,
            )
            total = F.aggregate(
                terms,
                F.lit(self.intercept * self.constant),
                lambda acc, term: acc + term,
            )
            return prepared_df.withColumn(output_col, total)
        return prepared_df.withColumn(
            output_col,
            self._combine(F.get("features", i) for i in range(len(self.weights))),
        )

    def write(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {"intercept": self.intercept, "weights": self.weights}

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        signature: Signature,
        details: dict[str, Any],
    ) -> LinearModel:
        return cls(signature, details["intercept"], tuple(details["weights"]))

    def _combine(self, inputs: Iterable[Column]) -> Column:
        return (
            pairwise_sum(value * weight for value, weight in zip(inputs, self.weights))
            + self.intercept * self.constant
        )


@dataclass(frozen=True)
class LeastSquares(Trainer):
    """Ordinary least squares with an intercept and no regularization."""

    model_type: ClassVar[str] = "linear_regression"

    def fit(self, dataset: Dataset) -> LinearModel:
        if indicators := crowded_indicators(dataset.signature):
            intercept, weights = fit_absorbing(dataset, indicators)
        elif blocks := fetch_triangles(dataset.rows, F.lit(0)):
            intercept, weights = solve(blocks[0])
        else:
            raise MissingDataError("there are no rows to train on")
        return LinearModel(dataset.signature, intercept, tuple(weights.tolist()))


def pack_model_terms(terms_df: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Pack each run's terms into a ``model`` struct that can be joined to records to score many models at once.

    The scaler is folded into the weights, leaving a bias, a slope per numeric feature and a map per categorical column.
    """
    name = F.col("feature")
    slope = F.col("weight") / F.when(F.col("train_std") == 0, 1.0).otherwise(
        F.col("train_std")
    )
    bias = F.sum(slope * ((name == INTERCEPT).cast("double") - F.col("train_mean")))
    slopes = [
        F.sum(F.when(name == column, slope).otherwise(0.0)).alias(column)
        for column in feature_set.numeric
    ]
    level_maps = []
    for column in feature_set.categorical:
        entry = F.when(
            name.startswith(f"{column}_"),
            F.struct(F.substr(name, F.lit(len(column) + 2)), slope),
        )
        level_maps.append(F.map_from_entries(F.collect_list(entry)).alias(column))
    return terms_df.groupBy("run_id").agg(
        F.struct(bias.alias(INTERCEPT), *slopes, *level_maps).alias("model")
    )


def score_packed_model(
    model: Column, fields: Mapping[str, Column], feature_set: FeatureSet
) -> Column:
    """Score a record's fields with a model struct from :func:`pack_model_terms`."""
    inputs = {**fields, **feature_set.derived(fields)}
    numeric_terms = [finite_or_zero(inputs[c]) * model[c] for c in feature_set.numeric]
    level_terms = [
        F.coalesce(F.try_element_at(model[c], inputs[c]), F.lit(0.0))
        for c in feature_set.categorical
    ]
    return pairwise_sum([model[INTERCEPT], *numeric_terms, *level_terms])
