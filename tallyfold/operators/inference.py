"""Infer the schemas of CSV files from all their records, for any number of columns.

Input has one row per text line: the columns that identify its file, ``record_no`` (0 for the
header) and ``raw_line``. A column's type is the maximum of its per-field type ranks, so a large
file can be processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tallyfold.functions.encodings import decoded
from tallyfold.functions.text import split_csv_fields, unquote
from tallyfold.operators.records import (
    BAD_ENCODING,
    BYTE_ORDER_MARK,
    INFERRED_TYPES,
    MALFORMED,
    OK,
    type_rank,
)

BAD_HEADER = "bad_header"
WRONG_FIELD_COUNT = "wrong_field_count"


def parse_records(
    records_df: DataFrame, file_cols: Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Add ``fields``, ``raw_bytes`` and ``status`` to each line, keeping the header rows.

    A line is ``ok`` if it decodes, is validly quoted and has as many fields as its file's header.
    If the header is invalid or missing, every line of the file is marked ``bad_header``.
    """
    is_header = col("record_no") == 0
    line = col("raw_line")
    text = when(is_header, regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")).otherwise(
        line
    )
    parsed_df = records_df.withColumns(
        {"raw_bytes": line.cast("binary"), "raw_line": decoded(line, encoding)}
    ).withColumn(
        "fields", transform(split_csv_fields(text, 1, allow_more=True), unquote)
    )
    header_widths_df = parsed_df.filter(is_header).select(
        *file_cols, array_size("fields").alias("_width")
    )
    status = (
        when(col("_width").isNull(), BAD_HEADER)
        .when(line.isNull(), BAD_ENCODING)
        .when(col("fields").isNull(), MALFORMED)
        .when(array_size("fields") != col("_width"), WRONG_FIELD_COUNT)
        .otherwise(OK)
    )
    return (
        parsed_df.join(header_widths_df, list(file_cols), "left")
        .withColumn("status", status)
        .drop("_width")
    )


def infer_file_layouts(accepted_df: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """Return each file's schema as ``columns``, with a ``layout`` fingerprint of that schema.

    A column with no values is inferred as string, and an empty column name becomes null.
    """
    is_header = col("record_no") == 0
    field = col("field")
    fields_df = accepted_df.select(
        *file_cols, "record_no", posexplode("fields").alias("position", "field")
    )
    # Group by the name first, since aggregating strings would make Spark sort every field.
    type_ranks_df = fields_df.groupBy(
        *file_cols, "position", when(is_header, field).alias("name")
    ).agg(F.max(when(~is_header, type_rank(field))).alias("rank"))
    widest_type = coalesce(get(lit(list(INFERRED_TYPES)), F.max("rank")), lit("string"))
    column_types_df = type_ranks_df.groupBy(*file_cols, "position").agg(
        nullif(F.max("name"), lit("")).alias("column_name"),
        widest_type.alias("inferred_type"),
    )
    columns = sort_array(
        collect_list(struct("position", "column_name", "inferred_type"))
    )
    layout_id = concat(lit("layout_"), sha2(to_json("columns"), 256).substr(1, 24))
    return (
        column_types_df.groupBy(*file_cols)
        .agg(columns.alias("columns"))
        .withColumn("layout", layout_id)
    )


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, treating an empty string as null."""
    return nullif(field, lit("")).cast(data_type)


def sanitise_column_names(
    names: Sequence[str | None], reserved_names: Sequence[str] = ()
) -> list[str]:
    """Fill in missing names and resolve case-insensitive collisions using the column number."""
    used_names = {name.lower() for name in reserved_names}
    unique_names = []
    for column_no, name in enumerate(names, start=1):
        name = name or f"column_{column_no}"
        while name.lower() in used_names:
            name = f"{name}_{column_no}"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
