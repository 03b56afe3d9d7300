"""Feature definitions and model input signatures."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.arrays import (
    array_literal,
    array_position_or_zero,
    one_hot_slices,
)
from scoreloom.functions.numeric import finite_or_zero, is_finite
from scoreloom.operators.cleaning import (
    CATEGORICAL_TYPES,
    NUMERIC_TYPES,
    columns_of_type,
)

# Columns with up to this many levels use one expression per level. Higher-cardinality columns use an array lookup.
MAX_INLINE_LEVELS = 32


@dataclass(frozen=True)
class Feature:
    """A model input (a numeric column or a one-hot indicator for one level) and its scaling parameters from training.

    ``is_text`` marks a raw string column for models that handle categories natively. Its numeric value is always 0.
    """

    name: str
    column: str | None
    level: str | None = None
    mean: float = 0.0
    scale: float = 1.0
    is_text: bool = False

    def scaled(self, raw_value: float) -> float:
        """Standardize a raw value with the training mean and scale."""
        return (raw_value - self.mean) / self.scale

    def text(self, dtypes: Mapping[str, str]) -> Column:
        """Return the source column as a string, or null if the column is missing."""
        return (F.col(self.column) if self.column in dtypes else F.lit(None)).cast(
            "string"
        )

    def value(self, dtypes: Mapping[str, str]) -> Column:
        """Return the scaled feature, given a DataFrame's column types. Missing values or columns are scaled as 0."""
        scaled_zero = self.scaled(0.0)
        scaled_one = self.scaled(1.0)
        if self.column not in dtypes or self.is_text:
            return F.lit(scaled_zero)
        if self.level is not None:
            return F.when(
                F.equal_null(self.column, F.lit(self.level)), scaled_one
            ).otherwise(scaled_zero)
        return (
            finite_or_zero(self.column, dtypes[self.column]) - self.mean
        ) / self.scale


@dataclass(frozen=True)
class Signature:
    """A model's ordered features, with everything needed to apply the training preprocessing to new rows."""

    features: tuple[Feature, ...]

    @classmethod
    def of_columns(cls, columns: Iterable[str]) -> Signature:
        """Build a signature that uses the given columns as unscaled features."""
        return cls(tuple(Feature(name, name) for name in columns))

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        return [feature.name for feature in self.features]

    @property
    def text_places(self) -> list[int]:
        """The indices of the text features."""
        return [index for index, feature in enumerate(self.features) if feature.is_text]

    def without_scaler(self) -> Signature:
        """Return a copy of the signature with scaling disabled."""
        return Signature(
            tuple(replace(feature, mean=0.0, scale=1.0) for feature in self.features)
        )

    def inputs(self, df: DataFrame) -> list[Column]:
        """Return the feature expressions. Nothing is fitted on ``df``, so a row gets the same values in any batch."""
        dtypes = dict(df.dtypes)
        return [feature.value(dtypes) for feature in self.features]

    def texts(self, df: DataFrame) -> Column:
        """Return the text features as an array column."""
        dtypes = dict(df.dtypes)
        return F.array(
            *[feature.text(dtypes) for feature in self.features if feature.is_text]
        ).cast("array<string>")

    def prepare(self, df: DataFrame) -> DataFrame:
        """Assemble the ``features`` array column. The query plan does not grow with a column's cardinality."""
        dtypes = dict(df.dtypes)
        segments = []
        inline_exprs = []
        for column, group in groupby(
            self.features, lambda feature: feature.level is not None and feature.column
        ):
            group = list(group)
            if column in dtypes and len(group) > MAX_INLINE_LEVELS:
                off, on = (
                    array_literal([feature.scaled(raw) for feature in group], "double")
                    for raw in (0.0, 1.0)
                )
                pos = array_position_or_zero(
                    array_literal([feature.level for feature in group], "string"),
                    F.col(column),
                )
                segments = [
                    *segments,
                    F.array(*inline_exprs),
                    *one_hot_slices(off, on, pos),
                ]
                inline_exprs = []
            else:
                inline_exprs += [feature.value(dtypes) for feature in group]
        features = (
            F.concat(*segments, F.array(*inline_exprs))
            if segments
            else F.array(*inline_exprs)
        )
        return df.withColumn("features", features.cast("array<double>"))


@dataclass(frozen=True)
class FeatureSet:
    """The key, label and feature columns of a table.

    ``derived`` computes the numeric features that are not stored, using a record's fields. ``texts`` lists the string
    columns that a model may use without encoding.
    """

    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    drop_first: bool = True
    derived: Callable[[Mapping[str, Column]], dict[str, Column]] = lambda fields: {}
    texts: tuple[str, ...] = ()

    @classmethod
    def by_types(
        cls, df: DataFrame, key: str, label: str, exclude: Collection[str] = ()
    ) -> FeatureSet:
        """Infer a feature set from all numeric, boolean and string columns except the key, label and ``exclude``."""
        excluded = [key, label, *exclude]
        numeric, categorical = (
            columns_of_type(df, types, excluded)
            for types in (NUMERIC_TYPES, CATEGORICAL_TYPES)
        )
        return cls(key, label, tuple(numeric), tuple(categorical))

    def derive(self, df: DataFrame) -> DataFrame:
        """Add the derived inputs as columns."""
        return df.withColumns(self.derived({name: F.col(name) for name in df.columns}))

    def labelled(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a finite label and add the derived features."""
        return self.derive(df.where(is_finite(self.label)))

    def feature(self, name: str, mean: float = 0.0, scale: float = 1.0) -> Feature:
        """Resolve a stored feature name to a :class:`Feature`. Its raw value is always 0 if no known column matches."""
        if name in self.texts:
            return Feature(name, name, is_text=True)
        column = name if name in self.numeric else None
        level = None
        for candidate in self.categorical:
            if column is None and name.startswith(f"{candidate}_"):
                column = candidate
                level = name.removeprefix(f"{candidate}_")
        return Feature(name, column, level, mean, scale or 1.0)

    def signature(self, names: Iterable[str]) -> Signature:
        """Build a signature from the named features, without scaling."""
        return Signature(tuple(map(self.feature, names)))
