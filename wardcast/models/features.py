"""Feature definitions and numeric encoding for regressors."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardcast.operators.joins import lookup_join

CODES_SCHEMA = "feature string, category string, code double"


@dataclass(frozen=True)
class Features:
    """Names of the numeric and categorical feature columns.

    ``wide`` names the high-cardinality categorical feature, whose number of distinct values grows with the data.
    """

    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    wide: str | None = None

    @classmethod
    def of(
        cls, df: DataFrame, exclude: Collection[str], wide: str | None = None
    ) -> "Features":
        """Infer features from the schema, skipping ``exclude``. Non-numeric columns are treated as categorical."""
        fields = [field for field in df.schema if field.name not in exclude]
        numeric_cols = tuple(
            field.name for field in fields if isinstance(field.dataType, NumericType)
        )
        return cls(
            numeric_cols,
            tuple(field.name for field in fields if field.name not in numeric_cols),
            wide,
        )

    @property
    def names(self) -> tuple[str, ...]:
        return self.numbers + self.categories

    def only(self, names: Collection[str]) -> "Features":
        """Return a copy restricted to the given features."""
        return Features(
            tuple(name for name in self.numbers if name in names),
            tuple(name for name in self.categories if name in names),
            self.wide if self.wide in names else None,
        )

    def without(self, *names: str) -> "Features":
        """Return a copy without the given features."""
        return self.only(set(self.names) - set(names))


WEEKLY_FEATURES = Features(
    numbers=("n_change", "n_current"),
    categories=("year_text", "week_text", "ward_text", "primary_type"),
    wide="ward_text",
)


def number_of(feature: str, logarithmic: bool = False) -> Column:
    """Cast a numeric feature to double, optionally applying signed log1p. Null and non-finite values become 0."""
    value_sql = f"if(abs(double(`{feature}`)) < double('inf'), double(`{feature}`), 0)"
    return F.expr(
        f"signum({value_sql}) * ln(1 + abs({value_sql}))" if logarithmic else value_sql
    )


def category_of(feature: str) -> Column:
    """Cast a categorical feature to string. Nulls become the empty string."""
    return F.expr(f"coalesce(string(`{feature}`), '')")


def code_column(feature: str) -> str:
    """Return the name of the column that holds a feature's encoded value."""
    return f"{feature}_code"


@dataclass(frozen=True)
class Encoding:
    """Encodes each feature as a single numeric value, its code.

    Numeric features are optionally log-transformed, then scaled. Categorical features are joined to the ``codes``
    lookup table, so a model supports any number of wards. Unseen values are encoded as 0. ``n_codes`` holds the
    lookup table's row count per feature, and ``text_bytes`` the total size of its category strings.
    """

    scales: dict[str, float]
    n_codes: dict[str, int]
    codes: DataFrame
    text_bytes: int | None = None
    logarithmic: bool = False

    @property
    def categories(self) -> tuple[str, ...]:
        return tuple(self.n_codes)

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.scales, *self.categories)

    def only(self, names: Collection[str]) -> "Encoding":
        """Return a copy restricted to the given features."""
        return replace(
            self,
            scales={
                name: scale for name, scale in self.scales.items() if name in names
            },
            n_codes={
                name: cardinality
                for name, cardinality in self.n_codes.items()
                if name in names
            },
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add an encoded column for each feature."""
        for feature in self.categories:
            lookup_df = self.codes.filter(F.col("feature") == feature).selectExpr(
                "category AS _category", f"code AS `{code_column(feature)}`"
            )
            df = df.withColumn("_category", category_of(feature))
            df = lookup_join(
                df,
                lookup_df,
                ["_category"],
                "left",
                self.n_codes[feature],
                self.text_bytes,
            )
            df = df.drop("_category")
        numeric = {
            code_column(name): number_of(name, self.logarithmic) * scale
            for name, scale in self.scales.items()
        }
        categorical = {
            name: F.zeroifnull(name) for name in map(code_column, self.categories)
        }
        return df.withColumns(numeric | categorical)

    def save(self, folder: str) -> dict:
        """Write the lookup table under ``folder`` and return the other fields as a JSON-serializable dict."""
        self.codes.hint("rebalance").write.parquet(f"{folder}/codes")
        return {
            name: getattr(self, name)
            for name in ("scales", "n_codes", "text_bytes", "logarithmic")
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, saved: dict) -> "Encoding":
        """Load an encoding written by ``save``."""
        return cls(
            codes=spark.read.schema(CODES_SCHEMA).parquet(f"{folder}/codes"), **saved
        )
