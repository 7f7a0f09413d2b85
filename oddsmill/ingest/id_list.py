"""Parse the CSV list of event ids to fetch and batch it into API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
)

from oddsmill.operators.ranking import split_into_batches, add_row_numbers

# Maximum number of ids per API request.
REQUEST_BATCH_SIZE = 50

_BYTE_ORDER_MARK = r"^\ufeff"
_WHITESPACE = r"[\s\p{Z}\x1c-\x1f\x85]"
# Matches a line's first CSV field: an optional leading quoted part, then the rest up to a comma.
_FIRST_FIELD = r'^(?:"((?:[^"]++|"")*+)"?)?([^,]*)'


def parse_id_lines(lines_df: DataFrame) -> DataFrame:
    """Return `line_no` and `event_id` for each CSV line, skipping empty lines and headers.

    Only the first field is read, so a line may have any number of other fields. Headers can repeat
    where lists were concatenated.
    """
    line = regexp_replace("line_text", _BYTE_ORDER_MARK, "")
    quoted, unquoted = (regexp_extract(line, _FIRST_FIELD, group) for group in (1, 2))
    first_field = concat(replace(quoted, lit('""'), lit('"')), unquoted)
    event_id = regexp_replace(
        first_field, rf"^{_WHITESPACE}+|{_WHITESPACE}+\z", ""
    ).alias("event_id")
    return (
        lines_df.filter(line != "")
        .select("line_no", event_id)
        .filter("event_id != 'event_id'")
    )


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """Read event ids from UTF-8 CSV files with a header, numbered across files in name order."""
    lines_df = spark.read.schema("line_text string").text(path)
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    ids_df = parse_id_lines(lines_df.select(sort_key.alias("line_no"), "line_text"))
    return add_row_numbers(ids_df, ["line_no"]).selectExpr(
        "row_no + 1 AS line_no", "event_id"
    )


def requests(ids_df: DataFrame, batch_size: int = REQUEST_BATCH_SIZE) -> DataFrame:
    """Split the ids into requests of up to `batch_size`, preserving list order and duplicates."""
    batch_ids = col("members")
    return split_into_batches(ids_df, "event_id", ["line_no"], batch_size).select(
        col("batch_no").alias("chunk_no"),
        batch_ids.alias("event_ids"),
        size(batch_ids).alias("request_limit"),
        concat_ws("..", batch_ids[0], element_at(batch_ids, -1)).alias("label"),
    )
