"""Strict JSON parsing and serialization.

Each document is parsed once into a variant. The accessors return null on a type mismatch
instead of coercing the value, so the string "0.5" is not read as a number.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.runtime import evaluate_once

# The end-of-input sentinel is random so that input data cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: Column | str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, yielding null for invalid or truncated JSON or trailing content.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is wrapped
    in an array with a sentinel, which parses as the second element only if the input is exactly one value.

    JSON allows duplicate keys, with the last value taking precedence. Spark supports this only through a
    session config, which is enabled here unless it has already been set.
    """
    conf = df.sparkSession.conf
    if conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        conf.set(_ALLOW_DUPLICATE_KEYS_CONF, True)
    wrapped_df = evaluate_once(
        df,
        output_col,
        F.try_parse_json(F.concat(F.lit("["), json_col, F.lit(f',"{_END_SENTINEL}"]'))),
    )
    is_valid = F.try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL
    return evaluate_once(
        wrapped_df,
        output_col,
        F.when(is_valid, F.try_variant_get(output_col, "$[0]", "variant")),
    )


def json_number(document: Column | str, path: str = "$") -> Column:
    """Extract the number at ``path`` as a double."""
    return F.to_json(F.try_variant_get(document, path, "variant")).try_cast("double")


def json_string(document: Column | str, path: str = "$") -> Column:
    """Extract the unquoted string at ``path``."""
    is_string = (
        F.schema_of_variant(F.try_variant_get(document, path, "variant")) == "STRING"
    )
    return F.when(is_string, F.try_variant_get(document, path, "string"))


def get_json_array(document: Column | str, path: str = "$") -> Column:
    """Extract the array at ``path`` as an array of variants."""
    return F.try_variant_get(document, path, "array<variant>")


def get_json_string_array(document: Column | str, path: str = "$") -> Column:
    """Extract the array at ``path``, returning null unless every element is a string."""
    strings = F.transform(
        get_json_array(document, path), lambda element: json_string(element)
    )
    return F.when(F.forall(strings, F.isnotnull), strings)


def is_json_object(document: Column | str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a JSON object."""
    return F.try_variant_get(document, path, "map<string,variant>").isNotNull()


def build_json_object(fields: dict[str, Column], pretty: bool = False) -> Column:
    """Serialize ``fields`` as a JSON object, preserving key order and null values."""
    struct = F.struct(*[value.alias(key) for key, value in fields.items()])
    return F.to_json(
        struct, {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
    )
