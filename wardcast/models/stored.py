"""Linear models defined by the ``weights`` column of a catalog row.

A prediction is the sum of the intercept, each numeric feature times its weight, and the weight of each
category that matches exactly. Duplicate entries are summed, and unmatched entries contribute nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.literals import create_literal_df
from wardcast.models.features import WEEKLY_FEATURES, Encoding
from wardcast.models.linear import LinearModel
from wardcast.operators.joins import sum_text_bytes
from wardcast.runtime import materialize
from wardcast.sources.schemas import FEATURE_KEYS

INTERCEPT = "intercept"

# Features whose weights apply regardless of category.
NON_CATEGORICAL_KEYS = [
    INTERCEPT,
    *[FEATURE_KEYS[name] for name in WEEKLY_FEATURES.numbers],
]


def extract_model_terms(models_df: DataFrame) -> DataFrame:
    """Sum ``weight`` per model, feature and category. The intercept and numeric features get an empty category."""
    category = F.when(F.col("feature").isin(NON_CATEGORICAL_KEYS), "").otherwise(
        F.col("category")
    )
    return (
        models_df.select("model_id", F.inline_outer("weights"))
        .groupBy("model_id", "feature", category.alias("category"))
        .agg(F.zeroifnull(F.sum("weight")).alias("weight"))
    )


def linear_model_from_terms(terms_df: DataFrame) -> LinearModel:
    """Build a linear model from the output of ``extract_model_terms``. A model with no terms predicts 0."""
    terms_df = materialize(terms_df)
    text_bytes, (intercept, *slopes), cardinalities = terms_df.agg(
        sum_text_bytes("category"),
        F.array(
            *[
                F.expr(f"coalesce(sum(weight) FILTER (WHERE feature = '{key}'), 0)")
                for key in NON_CATEGORICAL_KEYS
            ]
        ),
        F.array(
            *[
                F.count_if(F.col("feature") == FEATURE_KEYS[name])
                for name in WEEKLY_FEATURES.categories
            ]
        ),
    ).first()
    column_name = _map_feature_names({key: name for name, key in FEATURE_KEYS.items()})
    encoding = Encoding(
        scales=dict(zip(WEEKLY_FEATURES.numbers, slopes)),
        n_codes=dict(zip(WEEKLY_FEATURES.categories, cardinalities)),
        codes=terms_df.select(
            column_name.alias("feature"), "category", F.col("weight").alias("code")
        ),
        text_bytes=text_bytes,
    )
    return LinearModel("linear", encoding, intercept)


def linear_model_to_terms(model_id: int, model: LinearModel) -> DataFrame:
    """Convert a linear model of the weekly features to the ``extract_model_terms`` schema, using its encoding table."""
    encoding = model.encoding
    weights = {INTERCEPT: model.intercept} | {
        FEATURE_KEYS[name]: slope for name, slope in encoding.scales.items()
    }
    categorical_df = encoding.codes.filter(
        F.col("feature").isin(list(encoding.categories))
    )
    terms_df = create_literal_df(
        categorical_df.sparkSession,
        [
            {"feature": key, "category": "", "weight": weight}
            for key, weight in weights.items()
        ],
        "feature string, category string, weight double",
    ).union(categorical_df.select(_map_feature_names(FEATURE_KEYS), "category", "code"))
    return terms_df.selectExpr(f"{model_id}L AS model_id", "*")


def _map_feature_names(mapping: dict[str, str]) -> Column:
    return F.expr(
        "CASE feature "
        + " ".join(f"WHEN '{old}' THEN '{new}'" for old, new in mapping.items())
        + " END"
    )
