"""Model inputs, with segments, encodings and imputation values fitted on training rows only.

The fitted state grows with the assortment, so it is kept in tables and applied through joins.
It is saved with the model, so scoring uses exactly the same preprocessing as training.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import null_to_zero
from shelfcast.operators.features import DEMAND_LEVELS, DEMAND_TARGET, category_means
from shelfcast.operators.ordering import compute_exact_medians, with_row_number
from shelfcast.operators.segments import build_product_segments, with_segments
from shelfcast.operators.skew import salted_left_join
from shelfcast.schemas import DAY_KEY, FEATURES_SCHEMA
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize

# The inputs of the two models, in feature vector order.
CATEGORICAL_INPUTS = ["store_type", "category", "brand", "abc_class", "xyz_class"]
DEMAND_NUMERIC_INPUTS = [
    "day_of_week",
    "weekend_flag",
    "month",
    "week_no",
    *DEMAND_LEVELS,
    "rolling_std_7",
    "days_of_inventory",
    "inventory_to_demand_ratio",
    "reorder_gap",
    "discount_pct",
    "price_change",
    "promotion_flag",
    "festival_flag",
    "holiday",
    "temp_c",
    "rain_mm",
    "local_event",
    "shelf_life_days",
    "lead_days",
    "floor_area_sqft",
    "avg_daily_customers",
    "cv_demand",
]
STOCKOUT_NUMERIC_INPUTS = [
    *DEMAND_LEVELS,
    "rolling_std_7",
    "day_of_week",
    "weekend_flag",
    "month",
    "week_no",
    "festival_flag",
    "holiday",
    "local_event",
    "days_of_inventory",
    "inventory_to_demand_ratio",
    "reorder_gap",
    "avg_discount_pct",
    "promotion_flag",
    "price_change",
    "shelf_life_days",
    "lead_days",
    "cv_demand",
    "temp_c",
    "rain_mm",
]
ENCODED_COLUMNS = {name: f"{name}_enc" for name in CATEGORICAL_INPUTS}
STOCKOUT_INPUTS = [*STOCKOUT_NUMERIC_INPUTS, *ENCODED_COLUMNS.values()]

UNSEEN_CODE = -1
# The columns that determine all of a row's categorical codes and segment inputs.
_DIMENSION_COLUMNS = ["product_id", "store_type", "category", "brand"]
_SEGMENT_INPUTS = ["cv_demand", "abc_class", "xyz_class"]
_MEDIAN_IMPUTED_INPUTS = ["rolling_std_7", "cv_demand"]
_TRAINING_COLUMNS = [DEMAND_TARGET, "stockout_flag", "revenue", "corrected_demand"]
# The feature table columns read by training and scoring.
MODEL_COLUMNS = [
    name
    for name in FEATURES_SCHEMA.names
    if name
    in {
        *DAY_KEY,
        *_DIMENSION_COLUMNS,
        *DEMAND_NUMERIC_INPUTS,
        *STOCKOUT_NUMERIC_INPUTS,
        *_TRAINING_COLUMNS,
    }
]


@dataclass(frozen=True)
class Encodings:
    """Lookup tables of product segments and the code per ``level`` of a categorical ``input``."""

    segments: DataFrame
    levels: DataFrame

    @classmethod
    def learn(cls, train: DataFrame) -> Encodings:
        """Segment the products and ordinal-encode each input's values from 0 in ascending order."""
        segments = materialize(
            build_product_segments(train).select("product_id", *_SEGMENT_INPUTS)
        )
        combinations = train.select(*_DIMENSION_COLUMNS).distinct()
        values = (
            with_segments(combinations, segments, "abc_class", "xyz_class")
            .unpivot([], CATEGORICAL_INPUTS, "input", "level")
            .dropna()
            .distinct()
        )
        code = (F.col("position") - 1).cast("int").alias("code")
        levels = with_row_number(values, ["level"], by=["input"]).select(
            "input", "level", code
        )
        return cls(segments, materialize(levels))

    def apply(
        self, df: DataFrame, category_lookup: DataFrame | None = None
    ) -> DataFrame:
        """Add the segment inputs and an ``_enc`` code per categorical input (-1 if unseen).

        These and the columns of ``category_lookup`` are resolved once per product and store
        type, then added to ``df`` in a single join that is salted to handle skewed products.
        """
        keyed_df = df.withColumn("listing", F.struct(*_DIMENSION_COLUMNS))
        key_counts = df.groupBy(*_DIMENSION_COLUMNS).agg(F.count("*").alias("n_rows"))
        enriched = with_segments(key_counts, self.segments, *_SEGMENT_INPUTS)
        for name, encoded_name in ENCODED_COLUMNS.items():
            codes = self.levels.filter(F.col("input") == name).select("level", "code")
            enriched = enriched.join(codes.toDF(name, encoded_name), name, "left")
        if category_lookup is not None:
            enriched = enriched.join(category_lookup, "category", "left")
        lookup = enriched.withColumn("listing", F.struct(*_DIMENSION_COLUMNS)).drop(
            *_DIMENSION_COLUMNS
        )
        lookup = materialize(lookup.fillna(UNSEEN_CODE, list(ENCODED_COLUMNS.values())))
        return salted_left_join(keyed_df, lookup, "listing", "n_rows", DAY_KEY).drop(
            "listing"
        )

    @cached_property
    def level_counts(self) -> dict[str, int]:
        """The number of levels of each categorical input."""
        counts = dict(self.levels.groupBy("input").count().collect())
        return {name: counts.get(name, 0) for name in CATEGORICAL_INPUTS}


@dataclass(frozen=True)
class FillValues:
    """Imputation values for missing inputs of the stock-out model."""

    category_means: DataFrame
    medians: dict[str, float]

    @classmethod
    def learn(cls, train: DataFrame, encodings: Encodings) -> FillValues:
        """Compute the mean demand per category and the medians of the two dispersion inputs."""
        product_counts = train.groupBy("product_id").agg(F.count("*").alias("weight"))
        daily_std = train.select("rolling_std_7", F.lit(1).alias("weight"))
        dispersion = (
            with_segments(product_counts, encodings.segments, "cv_demand")
            .unionByName(daily_std, allowMissingColumns=True)
            .unpivot(["weight"], _MEDIAN_IMPUTED_INPUTS, "input", "value")
        )
        means, medians = run_concurrently(
            train.sparkSession,
            lambda: category_means(train),
            lambda: compute_exact_medians(
                dispersion, "value", by=["input"], weight="weight"
            ).collect(),
        )
        return cls(means, dict(medians))

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute null lags and means with ``category_mean``, and dispersion inputs with medians."""
        fills = {name: F.coalesce(name, "category_mean") for name in DEMAND_LEVELS}
        fills |= {
            name: F.coalesce(name, F.lit(median))
            for name, median in self.medians.items()
        }
        return df.withColumns(fills).drop("category_mean")


def indicator_name(input_name: Column, level: Column) -> Column:
    """Return the one-hot indicator name for a level, formatted as 'column=value'."""
    return F.concat(input_name, F.lit("="), level)


def _as_doubles(names: list[str]) -> dict[str, Column]:
    return {name: null_to_zero(name).cast("double") for name in names}


def with_demand_inputs(df: DataFrame, encodings: Encodings) -> DataFrame:
    """Build the demand model's inputs from feature rows. Null numeric inputs become 0.

    ``indicators`` lists the active one-hot inputs. The first level of each categorical input is
    dropped so that the indicators are not collinear with an intercept.
    """
    indicators = [
        F.when(F.col(encoded_name) > 0, indicator_name(F.lit(name), F.col(name)))
        for name, encoded_name in ENCODED_COLUMNS.items()
    ]
    return encodings.apply(df).withColumns(
        {
            **_as_doubles(DEMAND_NUMERIC_INPUTS),
            "indicators": F.array_compact(F.array(*indicators)),
        }
    )


def with_stockout_inputs(
    df: DataFrame, encodings: Encodings, fill_values: FillValues
) -> DataFrame:
    """Build the stock-out model's inputs from feature rows. Nulls left by imputation become 0."""
    imputed_df = fill_values.apply(encodings.apply(df, fill_values.category_means))
    return imputed_df.withColumns(_as_doubles(STOCKOUT_NUMERIC_INPUTS))
