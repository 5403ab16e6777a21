"""Save and load models by id on any file system supported by Spark."""

import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any, Self

from pyspark.ml import classification, regression
from pyspark.sql import SparkSession

from spendcast.models.boosting import BoostedOdds, BoostedValues
from spendcast.models.encoding import Categories, Encoding, Scale
from spendcast.models.forests import StoredForest
from spendcast.models.tasks import REGRESSION, Task, get_task
from spendcast.models.training import Model
from spendcast.models.two_stage import TwoStageModel
from spendcast.settings import Settings
from spendcast.sources import files
from spendcast.sources.scratch import unique_name
from spendcast.sources.warehouse import Warehouse

_MODEL_CARD_FILE = "card.json"
_STAGES = ("returns", "value")
_NODE_TABLE_CLASSES = {
    cls.__name__: cls for cls in (StoredForest, BoostedValues, BoostedOdds)
}


class ModelNotFoundError(LookupError):
    """Raised when the requested model is not in the store."""


@dataclass(frozen=True)
class ModelStore:
    """A directory of saved models, each with a JSON model card holding its encoding and feature settings.

    The card is written last and acts as a commit marker, so partially saved models are ignored.
    Each task has one *active* model, which is used for scoring when no model id is given.
    """

    spark: SparkSession
    root: str

    @classmethod
    def of(cls, warehouse: Warehouse) -> Self:
        """Return the model store for a warehouse."""
        return cls(warehouse.spark, warehouse.file_path("models"))

    def save(
        self,
        model: Model | TwoStageModel,
        model_id: str | None = None,
        settings: Settings | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> str:
        """Save a model with its feature settings and return its id, generating one if none is given.

        Logs reference models by id, so an existing model is never overwritten.
        """
        model_id = model_id or unique_name(
            f"{model.task.mode}_{datetime.now(UTC):%Y%m%d_%H%M%S}"
        )
        if self.exists(model_id):
            raise FileExistsError(f"A model {model_id} is already saved in {self.root}")
        if isinstance(model, TwoStageModel):
            card = {
                "stages": [
                    self._save_part(getattr(model, stage), model_id)
                    for stage in _STAGES
                ]
            }
        else:
            card = self._save_part(model, model_id)
        card |= {
            "mode": model.task.mode,
            "settings": settings and asdict(settings),
            "notes": dict(notes or {}),
        }
        files.write_text(
            self.spark,
            self._path(model_id, _MODEL_CARD_FILE),
            json.dumps(card, indent=2),
        )
        return model_id

    def exists(self, model_id: str) -> bool:
        """Return whether a fully saved model with this id exists."""
        return files.exists(self.spark, self._path(model_id, _MODEL_CARD_FILE))

    def ids(self) -> list[str]:
        """List the ids of all fully saved models."""
        return [
            name
            for name in files.list_names(self.spark, self.root)
            if self.exists(name)
        ]

    def card(self, model_id: str) -> dict[str, Any]:
        """Read a model's metadata from its model card."""
        if not self.exists(model_id):
            raise ModelNotFoundError(f"There is no model {model_id} in {self.root}")
        return files.read_config_file(
            self.spark, self._path(model_id, _MODEL_CARD_FILE)
        )

    def load(self, model_id: str) -> Model | TwoStageModel:
        """Load a model using only its saved files."""
        card = self.card(model_id)
        if "stages" in card:
            return TwoStageModel(
                *(self._load_part(stage, model_id) for stage in card["stages"])
            )
        return self._load_part(card, model_id)

    def settings_of(self, model_id: str) -> Settings:
        """Return the settings used to build a model's training features."""
        if not (saved_settings := self.card(model_id)["settings"]):
            raise ValueError(
                f"Model {model_id} was saved without the settings of its features"
            )
        return Settings.from_mapping(saved_settings)

    def activate(self, model_id: str) -> None:
        """Set the active model for this model's task, leaving the other task unaffected."""
        files.write_text(
            self.spark, self._pointer(self.card(model_id)["mode"]), model_id
        )

    def active_id(self, task: Task = REGRESSION) -> str:
        """Return the id of the task's active model."""
        if not files.exists(self.spark, self._pointer(task.mode)):
            raise ModelNotFoundError(
                f"No {task.mode} model is active; train one first or pass its id"
            )
        return files.read_text(self.spark, self._pointer(task.mode))

    def _pointer(self, mode: str) -> str:
        return f"{self.root}-active/{mode}"

    def _save_part(self, model: Model, model_id: str) -> dict[str, Any]:
        folder = unique_name("part")
        encoder = model.encoding
        model.fitted.save(self._path(model_id, f"{folder}/estimator"))
        if encoder.categories:
            encoder.categories.table.write.parquet(
                self._path(model_id, f"{folder}/categories")
            )
        return {
            "mode": model.task.mode,
            "family": model.family,
            "params": model.params,
            "estimator": type(model.fitted).__name__,
            "folder": folder,
            "scales": encoder.scales,
            "indicators": encoder.indicators,
            "text_columns": encoder.categories and encoder.categories.columns,
            "slot_counts": encoder.slot_counts,
        }

    def _load_part(self, card: Mapping[str, Any], model_id: str) -> Model:
        task = get_task(card["mode"])
        folder = self._path(model_id, card["folder"])
        categories = None
        if card["text_columns"]:
            categories = Categories(
                tuple(card["text_columns"]),
                self.spark.read.parquet(f"{folder}/categories"),
            )
        scales = {name: Scale(*scale) for name, scale in card["scales"].items()}
        encoder = Encoding(scales, card["indicators"], categories, card["slot_counts"])
        if card["estimator"] in _NODE_TABLE_CLASSES:
            fitted = _NODE_TABLE_CLASSES[card["estimator"]].load(
                self.spark, f"{folder}/estimator"
            )
        else:
            model_class = getattr(
                regression if task == REGRESSION else classification, card["estimator"]
            )
            fitted = model_class.load(f"{folder}/estimator")
        return Model(task, encoder, fitted, card["family"], card["params"])

    def _path(self, model_id: str, relative_path: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", model_id):
            raise ValueError(f"{model_id!r} is not a valid model id")
        return f"{self.root}/{model_id}/{relative_path}"
