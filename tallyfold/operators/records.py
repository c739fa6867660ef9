"""Validate raw CSV records against a declared schema, or infer a schema from them.

Input has one row per text line: ``file_name``, ``record_no`` (0 for the header) and ``raw_line``.
Records are validated independently, so a large file can be processed in parallel.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    regexp_replace,
    substring_index,
    when,
)

from tallyfold.functions.encodings import decoded
from tallyfold.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    split_csv_fields,
    matches_pattern,
    unquote,
)

OK = "ok"
BAD_ENCODING = "bad_encoding"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"
ACCEPTED, QUARANTINED = "accepted", "quarantined"

# From narrowest to widest: a column takes the widest type that any of its fields needs.
INFERRED_TYPES = ("bigint", "double", "string")
BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class RecordLayout:
    """A record schema: ordered fields, their types and the patterns numeric fields must match."""

    columns: Mapping[str, str]
    number_forms: Mapping[str, str]
    empty_is_null: bool = True
    allow_more_fields: bool = False


def validate_records(
    records_df: DataFrame, layout: RecordLayout, encoding: str = "UTF-8"
) -> DataFrame:
    """Drop the header rows, and add a ``status`` and the typed fields to each remaining record.

    The status is ``bad_encoding`` for undecodable bytes, ``malformed`` for invalid quoting or a
    wrong field count, ``bad_number`` for a number that does not match its pattern, and otherwise
    ``ok``. Typed fields are null unless the record is ``ok``. ``raw_line`` is decoded, or null if
    decoding fails, and ``raw_bytes`` keeps the original.
    """
    line = col("raw_line")
    records_df = records_df.withColumns(
        {"raw_bytes": line.cast("binary"), "raw_line": decoded(line, encoding)}
    )
    fields = split_csv_fields(
        line, len(layout.columns), allow_more=layout.allow_more_fields
    )
    string_cols = {
        name: unquote(col("_fields")[index])
        for index, name in enumerate(layout.columns)
    }
    parsed_df = (
        records_df.filter(col("record_no") > 0)
        .withColumn("_fields", fields)
        .withColumns(string_cols)
    )
    if layout.empty_is_null:
        parsed_df = parsed_df.withColumns(
            {name: when(col(name) != "", col(name)) for name in string_cols}
        )

    status = when(line.isNull(), BAD_ENCODING).when(col("_fields").isNull(), MALFORMED)
    for name, pattern in layout.number_forms.items():
        status = status.when(~matches_pattern(col(name), pattern), BAD_NUMBER)
    typed_cols = [
        when(col("status") == OK, _cast_text(col(name), data_type)).alias(name)
        for name, data_type in layout.columns.items()
    ]
    validated_df = parsed_df.withColumn("status", status.otherwise(OK))
    return validated_df.select(*records_df.columns, "status", *typed_cols)


def with_outcome(validated_df: DataFrame) -> DataFrame:
    """Prepare validated records for a single write partitioned by ``outcome``.

    ``outcome=accepted`` becomes the typed table, and ``outcome=quarantined`` keeps the rejected
    records with their file, position, raw text, original bytes and rejection reason.
    """
    is_accepted = col("status") == OK
    return validated_df.withColumns(
        {
            "raw_line": when(~is_accepted, col("raw_line")),
            "raw_bytes": when(~is_accepted, col("raw_bytes")),
            "outcome": when(is_accepted, ACCEPTED).otherwise(QUARANTINED),
        }
    )


def type_rank(field: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of a field's narrowest type, or null if it is empty."""
    return (
        when(matches_pattern(field, INTEGER_PATTERN), 0)
        .when(matches_pattern(field, DECIMAL_PATTERN), 1)
        .when(field != "", 2)
    )


def infer_columns(records_df: DataFrame, num_columns: int) -> DataFrame:
    """Infer each file's column names and types from all its well-formed records.

    The result has ``file_name``, a 1-based ``column_no``, ``column_name``, ``inferred_type`` and
    the ``filled`` and ``missing`` field counts. A column with no values is inferred as string.
    """
    null_fields = array_repeat(lit(None).cast("string"), num_columns)
    fields_df = records_df.select(
        "file_name",
        (col("record_no") == 0).alias("is_header"),
        posexplode(
            coalesce(split_csv_fields(col("raw_line"), num_columns), null_fields)
        ),
    ).withColumn("text", unquote(col("col")))

    header = when(col("is_header"), regexp_replace("text", rf"\A{BYTE_ORDER_MARK}", ""))
    value = when(~col("is_header"), col("text"))
    # Group by the header text first, since aggregating strings would make Spark sort every field.
    column_stats_df = fields_df.groupBy("file_name", "pos", header.alias("header")).agg(
        F.max(type_rank(value)).alias("type_no"),
        count_if(value != "").alias("filled"),
        count_if(value == "").alias("missing"),
    )
    max_type_rank = coalesce(F.max("type_no"), lit(INFERRED_TYPES.index("string")))
    return column_stats_df.groupBy(
        "file_name", (col("pos") + 1).alias("column_no")
    ).agg(
        F.max(when(col("header") != "", col("header"))).alias("column_name"),
        get(lit(list(INFERRED_TYPES)), max_type_rank).alias("inferred_type"),
        F.sum("filled").alias("filled"),
        F.sum("missing").alias("missing"),
    )


def _cast_text(text: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return substring_index(text, ".", 1).cast(data_type)
    return text.cast(data_type)
