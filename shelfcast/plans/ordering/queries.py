"""Queries that compute today's replenishment orders without a trained model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import date_literal
from shelfcast.operators import policy_backtest, risk_views
from shelfcast.operators.panel import with_stores
from shelfcast.operators.segments import build_product_segments
from shelfcast.plans.derived import DerivedTables, create_scratch_output
from shelfcast.schemas import REORDER_PLAN_SCHEMA, SERIES_KEY
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import read_table
