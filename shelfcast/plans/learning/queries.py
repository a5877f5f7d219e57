"""Queries for model training and inference.

Ensembles default to 200 or 300 trees, as in the training jobs. Pass a smaller ``trees`` value
for a faster run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from shelfcast.jobs.layout import OutputFolder
from shelfcast.models.forecast_errors import FORECAST, residual_histogram
from shelfcast.models.splits import is_holdout
from shelfcast.models.training import TrainingSettings
from shelfcast.operators.features import DEMAND_TARGET, STOCKOUT_LABEL
from shelfcast.plans.derived import DerivedTables, create_scratch_output
from shelfcast.schemas import DAY_KEY
from shelfcast.session import run_concurrently
from shelfcast.sources.raw import read_raw
from shelfcast.sources.scratch import materialize, new_scratch_path
from shelfcast.sources.tables import write_table

# The candidate model used when a query needs one model rather than a comparison.
SINGLE_CANDIDATE = "tree"


def _materialize_features(
    spark: SparkSession, raw_folder: str
) -> tuple[OutputFolder, DataFrame]:
    output = create_scratch_output(spark)
    return output, write_table(
        DerivedTables(spark, raw_folder).features, output.features
    )


def _materialize_labelled_features(
    spark: SparkSession, raw_folder: str
) -> tuple[OutputFolder, DataFrame]:
    output = create_scratch_output(spark)
    return output, write_table(
        DerivedTables(spark, raw_folder).labelled_features, output.features
    )
