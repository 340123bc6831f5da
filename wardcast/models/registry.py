"""Model registry: stores trained models by handle, with their training and model selection metadata.

The catalog is a warehouse table with the ``model_catalog`` schema, so every catalog job also works on
models trained here. Model artifacts are written before the catalog row is published, so a listed model can
be loaded. Weights stay in the artifacts regardless of size; only externally trained models store theirs in
the catalog. A warehouse without its own catalog starts from the ``model_catalog`` file in its root directory.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.literals import create_literal_df, create_empty_df
from wardcast.functions.metrics import DEFAULT_METRIC
from wardcast.models.daily_forecasters import FORECASTERS, DailyForecaster
from wardcast.models.features import WEEKLY_FEATURES
from wardcast.models.linear import LinearModel
from wardcast.models.regressor import Regressor
from wardcast.models.series_forecasters import SERIES_FORECASTERS, SeriesForecaster
from wardcast.models.trees import TREE_CLASSES, TreeModel
from wardcast.sources import files
from wardcast.sources.schemas import TABLE_SCHEMAS, feature_key
from wardcast.sources.tables import read_table
from wardcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Model = Regressor | DailyForecaster | SeriesForecaster

CATALOG = "model_catalog"

_MODEL_CLASSES = {
    **dict.fromkeys(("linear", "poisson"), LinearModel),
    **dict.fromkeys(TREE_CLASSES, TreeModel),
    **dict.fromkeys(FORECASTERS, DailyForecaster),
    **dict.fromkeys(SERIES_FORECASTERS, SeriesForecaster),
}


def weekly_algorithm() -> Column:
    """Extract a catalog row's algorithm. Null unless it is a regressor registered here with only weekly features."""
    return F.get_json_object("model_metadata", "$.weekly_algorithm")


class ModelRegistry:
    """Registers, loads and deletes the models in a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._metadata: dict[str, dict] = {}
        self._loaded: dict[str, Model] = {}

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> "ModelRegistry":
        """Open the registry in ``data_dir``, which must already contain a catalog."""
        registry = cls(Warehouse(spark, data_dir))
        if not registry._has_catalog():
            raise FileNotFoundError(f"there is no {CATALOG} in {data_dir}")
        return registry

    def _has_catalog(self) -> bool:
        return self.warehouse.exists(CATALOG) or files.exists(
            self.spark, self.warehouse.path(f"{CATALOG}.parquet")
        )

    def catalog(self) -> DataFrame:
        """Return the catalog, with one row per model."""
        if self._has_catalog():
            return read_table(self.spark, self.warehouse.root, CATALOG)
        return create_empty_df(self.spark, TABLE_SCHEMAS[CATALOG])

    def adopt(self, catalog_df: DataFrame) -> None:
        """Initialize the catalog with a copy of ``catalog_df``, unless a catalog already exists."""
        if not self._has_catalog():
            self.warehouse.replace(CATALOG, catalog_df)

    def entry(self, handle: str) -> DataFrame:
        """Return the catalog row for ``handle``."""
        return self.catalog().filter(F.col("model_handle") == handle)

    def register(
        self,
        model: Model,
        train_table: str,
        target: str,
        trials: Sequence[dict] = (),
        metric: str = DEFAULT_METRIC,
    ) -> str:
        """Save a model that predicts the ``target`` column, add it to the catalog and return its new handle."""
        model_id = self._next_id()
        folder = f"{model_id}_{uuid.uuid4().hex[:8]}"
        metadata = {
            "optimization_metric": metric,
            "selected_column_names": sorted(map(feature_key, model.feature_names)),
            "trials": list(trials),
            "target": target,
            "algorithm": model.algorithm,
            "weekly_algorithm": (
                model.algorithm if _takes_weekly_features(model) else None
            ),
            "root": self.warehouse.root,
            "folder": folder,
            "parameters": model.save(self.warehouse.path("_models", folder)),
        }
        entry = {
            "model_id": model_id,
            "model_handle": f"{train_table}_{folder}",
            "train_table_name": train_table,
            "task_name": model.task,
            "built_at": datetime.now(UTC)
            .replace(tzinfo=None)
            .isoformat(timespec="milliseconds"),
            "model_metadata": json.dumps(metadata, default=str),
        }
        files.write_file(
            self.spark,
            self.warehouse.path("_models", folder, "model.json"),
            entry["model_metadata"],
        )
        entry_df = create_literal_df(self.spark, [entry], TABLE_SCHEMAS[CATALOG])
        self.warehouse.replace(CATALOG, self.catalog().unionByName(entry_df))
        log.info(
            "registered a %s model under the handle %s",
            model.algorithm,
            entry["model_handle"],
        )
        return entry["model_handle"]

    def _next_id(self) -> int:
        # Deleted models keep their folders, so IDs that stored predictions may reference are never reused.
        used_ids = [
            int(name.split("_")[0])
            for name in files.list_names(self.spark, self.warehouse.path("_models"))
        ]
        if self._has_catalog():
            used_ids.append(
                self.catalog().agg(F.zeroifnull(F.max("model_id"))).first()[0]
            )
        return max(used_ids, default=0) + 1

    def metadata(self, handle: str) -> dict:
        """Return a model's training metadata, including its ``model_id``."""
        if handle not in self._metadata:
            folder = F.get_json_object("model_metadata", "$.folder").alias("folder")
            row = (
                self.entry(handle).select("model_id", "model_metadata", folder).first()
            )
            if row is None:
                raise LookupError(f"there is no model {handle!r} in the catalog")
            if row.folder is None:
                raise LookupError(
                    f"{handle!r} was trained elsewhere; only the serving jobs can use its weights"
                )
            self._metadata[handle] = json.loads(row.model_metadata) | {
                "model_id": row.model_id
            }
        return self._metadata[handle]

    def load(self, handle: str) -> Model:
        """Load the model saved under ``handle`` and cache it until ``unload`` is called."""
        if handle not in self._loaded:
            metadata = self.metadata(handle)
            folder = self.warehouse.path("_models", metadata["folder"])
            algorithm = metadata["algorithm"]
            if not files.exists(self.spark, folder):
                # The catalog row was copied, so the artifacts are in the warehouse where the model was trained.
                folder = f"{metadata['root']}/_models/{metadata['folder']}"
            self._loaded[handle] = _MODEL_CLASSES[algorithm].load(
                self.spark, folder, algorithm, metadata["parameters"]
            )
        return self._loaded[handle]

    def unload(self) -> None:
        """Clear the model and metadata caches."""
        self._metadata.clear()
        self._loaded.clear()

    def latest_handle(self, train_table: str) -> str | None:
        """Return the handle of the latest model trained on ``train_table``, or None if there is none."""
        models_df = self.catalog().filter(F.col("train_table_name") == train_table)
        return models_df.agg(F.max_by("model_handle", "model_id")).first()[0]

    def store_importance(
        self, handle: str, importance: dict[str, float | None]
    ) -> None:
        """Write a model's per-feature permutation importance to its catalog row."""
        scores = {feature_key(name): score for name, score in importance.items()}
        explanation = F.when(
            F.col("model_handle") == handle,
            json.dumps({"permutation_importance": scores}),
        )
        updated_df = self.catalog().withColumn(
            "model_explanation", F.coalesce(explanation, "model_explanation")
        )
        self.warehouse.replace(CATALOG, updated_df)

    def delete(self, model_id: int | None) -> DataFrame:
        """Remove a model from the catalog, if present, and return the updated catalog. Its artifacts are kept."""
        self.unload()
        return self.warehouse.replace(
            CATALOG, self.catalog().filter(~F.col("model_id").eqNullSafe(model_id))
        )


def _takes_weekly_features(model: Model) -> bool:
    return (
        isinstance(model, Regressor)
        and set(model.features.numbers) <= set(WEEKLY_FEATURES.numbers)
        and set(model.features.categories) <= set(WEEKLY_FEATURES.categories)
    )
