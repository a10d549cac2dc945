"""Parse the JSON Lines result files of past studies.

Each study's files are laid out as ``<scenario>/<dataset>.json/<file>.json``. A *record* is a line
in one of these files that contains exactly one complete JSON object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    regexp_extract,
    to_json,
    when,
)

from roadflow.operators.projection import with_column_no_pushdown
from roadflow.schemas import RESULT_SCHEMAS, to_ddl

_RESULT_PATH_PATTERN = r"\A([^/]+)/([^/]+)\.json/[^/]+\.json\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Source files do not always match the declared types of these fields, e.g. "1", 4.0, "...000Z".
_RAW_FIELD_TYPES = {
    "cluster_num": "string",
    "interval_index": "double",
    "datetime": "string",
}


def _is_json_object(line: Column) -> Column:
    """Check that the line is exactly one JSON object with no trailing content.

    ``from_json`` stops after the first value and ignores the rest. Wrapping the line in an array
    that ends with a null sentinel forces the parser to consume the whole line.
    """
    parsed = from_json(
        concat(lit('{"items":['), line, lit(",null]}")),
        "items array<struct<>>, fault string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )
    return to_json(parsed).eqNullSafe('{"items":[{},null]}')


def parse_result_records(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse one dataset's records into ``study_id``, ``scenario`` (from the path) and its fields."""
    schema = RESULT_SCHEMAS[dataset]
    raw_schema = {
        name: _RAW_FIELD_TYPES.get(name, data_type)
        for name, data_type in schema.items()
    }
    line = col("line_text")
    dataset_lines = lines.filter(
        regexp_extract("file_path", _RESULT_PATH_PATTERN, 2) == dataset
    )
    record = when(
        _is_json_object(line), from_json(line, to_ddl(raw_schema), _STRICT_JSON_OPTIONS)
    )
    return (
        with_column_no_pushdown(dataset_lines, "record", record)
        .filter(col("record").isNotNull())
        .select(
            "study_id",
            regexp_extract("file_path", _RESULT_PATH_PATTERN, 1).alias("scenario"),
            *[
                col("record")[name].try_cast(data_type).alias(name)
                for name, data_type in schema.items()
            ],
        )
    )


def find_malformed_records(lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid records, each with a ``reason``."""
    reason = when(
        ~col("file_path").rlike(_RESULT_PATH_PATTERN), "not_a_result_file"
    ).when(~_is_json_object(col("line_text")), "not_a_json_object")
    return lines.withColumn("reason", reason).dropna(subset="reason")
