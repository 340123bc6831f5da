"""Base class for regressors."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from wardcast.models.features import Encoding, Features


@dataclass(frozen=True)
class Regressor(ABC):
    """A trained model that predicts in two stages: encode each feature independently, then score the encoded values.

    Attribution methods rely on this split to encode a row once and score many feature coalitions.
    """

    task: ClassVar[str] = "regression"

    algorithm: str
    encoding: Encoding

    @property
    def features(self) -> Features:
        return Features(tuple(self.encoding.scales), self.encoding.categories)

    @property
    def feature_names(self) -> tuple[str, ...]:
        return self.encoding.names

    @property
    def is_additive(self) -> bool:
        """Whether a prediction is a constant plus the sum of the encoded features."""
        return False

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, replacing any existing one."""
        df = df.drop("prediction")
        return self.score(self.encoding.apply(df)).select(*df.columns, "prediction")

    @abstractmethod
    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to rows that are already encoded."""

    @abstractmethod
    def save(self, folder: str) -> dict:
        """Write the model's tables under ``folder`` and return its other parameters as a JSON-serializable dict."""

    @classmethod
    @abstractmethod
    def load(
        cls, spark: SparkSession, folder: str, algorithm: str, saved: dict
    ) -> "Regressor":
        """Load a model written by ``save``."""
