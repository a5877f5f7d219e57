"""Model persistence: the fitted pipeline, its lookup tables, and a manifest."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import MapType

from shelfcast.schemas import DOUBLE, INT, STRING, build_schema
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import create_small_dataframe
from shelfcast.sources.tables import is_write_complete, write_table
from shelfcast.sources.versions import VersionedFolder

_MANIFEST_SCHEMA = build_schema(
    kind=STRING, candidate=STRING, fill_values=MapType(STRING, DOUBLE)
)
INPUT_SLOTS_SCHEMA = build_schema(slot=INT, feature=STRING)
_TABLE_SCHEMAS = {
    "inputs": INPUT_SLOTS_SCHEMA,
    "segments": build_schema(
        product_id=STRING, cv_demand=DOUBLE, abc_class=STRING, xyz_class=STRING
    ),
    "levels": build_schema(input=STRING, level=STRING, code=INT),
    "category_means": build_schema(category=STRING, category_mean=DOUBLE),
}


class ModelNotFoundError(FileNotFoundError):
    """Raised when a path has no model of the requested kind, or the save is incomplete."""


@dataclass(frozen=True)
class ModelFolder:
    """Versioned storage for one model of the given ``kind``."""

    spark: SparkSession
    path: str
    kind: str

    def save(
        self,
        candidate: str,
        pipeline_model: PipelineModel,
        tables: Mapping[str, DataFrame],
        fill_values: Mapping[str, float] | None = None,
    ) -> None:
        """Save the model as a new version and make it current once all writes complete."""
        manifest = {
            "kind": self.kind,
            "candidate": candidate,
            "fill_values": fill_values or {},
        }
        with VersionedFolder(self.spark, self.path).next_version() as version_path:
            pipeline_model.write().overwrite().save(version_path)
            outputs = {
                f"{version_path}/tables/{name}": df for name, df in tables.items()
            }
            outputs[f"{version_path}/manifest"] = create_small_dataframe(
                self.spark, [manifest], _MANIFEST_SCHEMA
            )
            write_tasks = [
                partial(write_table, df, path) for path, df in outputs.items()
            ]
            run_concurrently(self.spark, *write_tasks)

    def manifest(self) -> Row:
        """Read the candidate name and fill values; raise if no complete model of this kind exists."""
        if self._slot and is_write_complete(self.spark, f"{self._slot}/manifest"):
            manifest = (
                self.spark.read.schema(_MANIFEST_SCHEMA)
                .parquet(f"{self._slot}/manifest")
                .first()
            )
            if manifest.kind == self.kind:
                return manifest
        raise ModelNotFoundError(
            f"There is no finished {self.kind} model at {self.path}"
        )

    def predictor(self) -> PipelineModel:
        """Load the fitted pipeline."""
        return PipelineModel.load(self._slot)

    def table(self, name: str) -> DataFrame:
        """Read one of the tables saved with the model."""
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            f"{self._slot}/tables/{name}"
        )

    @cached_property
    def _slot(self) -> str | None:
        return VersionedFolder(self.spark, self.path).current()
