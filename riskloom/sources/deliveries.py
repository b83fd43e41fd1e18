"""CSV ingestion: line-level parsing and validation, idempotent loading, and type inference.

Invalid lines are quarantined with a rejection reason. They never fail the job or affect other lines.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskloom.functions import csv_text
from riskloom.functions.numbers import zero_if_null
from riskloom.operators.columns import create_empty_df
from riskloom.sources.schemas import APPLICANT_ID, FEED_SCHEMAS
from riskloom.sources.stored import AppendOnlyTables
from riskloom.workspace import checkpoint

ACCEPTED, WRONG_FIELD_COUNT, BAD_NUMBER = OUTCOMES = (
    "accepted",
    "wrong_field_count",
    "bad_number",
)
BAD_HEADER, EMPTY_ID = "bad_header", "empty_id"

_LINES_PER_CHUNK = 1000
_LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"
# Ordered from narrowest to widest; a column gets the widest type required by any of its values.
_INFERRED_TYPES = ["empty", "bigint", "double", "string"]
_LOAD_STATS_SCHEMA = "file_id long, feed string, data_lines long, accepted long, wrong_field_count long, bad_number long"
_REJECTED_SCHEMA = (
    "file_id long, feed string, line_no int, raw_line string, reason string"
)


def _parse_lines(deliveries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the header (``line_no`` 1) and each non-empty data line into a row with a ``fields`` array.

    Lines are repartitioned in chunks before field splitting, so a single large file is spread across executors.
    """
    numbered_lines = F.posexplode(csv_text.split_lines(F.col("csv_text"))).alias(
        "line_no", "raw_line"
    )
    return (
        deliveries.select("file_id", *passthrough_cols, numbered_lines)
        .withColumn("line_no", F.col("line_no") + 1)
        .filter((F.col("line_no") == 1) | (F.col("raw_line") != ""))
        .repartition("file_id", F.floor(F.col("line_no") / _LINES_PER_CHUNK))
        .withColumn("fields", csv_text.split_fields(F.col("raw_line")))
    )


def _extract_header() -> Column:
    return F.regexp_replace(
        csv_text.first_line(F.col("csv_text")), _LEADING_BYTE_ORDER_MARK, ""
    )


def _case_by_feed(
    feeds: Sequence[str], build_expr: Callable[[StructType], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("feed") == feed, build_expr(FEED_SCHEMAS[feed]))
            for feed in feeds
        )
    )


def _validate_line(layout: StructType) -> Column:
    numeric_checks = [
        csv_text.is_number_or_missing(F.get("fields", position), field.dataType)
        for position, field in enumerate(layout)
        if not isinstance(field.dataType, StringType)
    ]
    field_count_check = F.when(F.size("fields") != len(layout), WRONG_FIELD_COUNT)
    return field_count_check.when(
        reduce(operator.and_, numeric_checks), ACCEPTED
    ).otherwise(BAD_NUMBER)


def _with_validation_outcome(lines_df: DataFrame, outcome: Column) -> DataFrame:
    """Add ``outcome``, keeping ``fields`` only for accepted lines and ``raw_line`` only for rejected lines."""
    is_accepted = F.col("outcome") == ACCEPTED
    fields = F.when(is_accepted, F.col("fields"))
    raw_line = F.when(~is_accepted, F.col("raw_line"))
    validated_df = lines_df.withColumn("outcome", outcome)
    return validated_df.select(
        "file_id",
        "feed",
        "line_no",
        raw_line.alias("raw_line"),
        fields.alias("fields"),
        "outcome",
    )


def check_lines(deliveries: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Validate the given feeds' lines, matching fields by position. ``outcome`` is null for header lines."""
    lines_df = _parse_lines(deliveries.filter(F.col("feed").isin(*feeds)), "feed")
    return _with_validation_outcome(
        lines_df, F.when(F.col("line_no") > 1, _case_by_feed(feeds, _validate_line))
    )


def check_lines_by_name(deliveries: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Validate lines like :func:`check_lines`, but match fields by exact header name and ignore extra columns.

    If a required column is missing or duplicated, every line of the file is rejected.
    Lines with an empty ID are also rejected.
    """

    def get_column_positions(layout: StructType) -> Column:
        def get_position_if_unique(name: Column) -> Column:
            is_unique = F.size(F.array_remove("names", name)) == F.size("names") - 1
            return F.when(is_unique, F.array_position("names", name).cast("int") - 1)

        return F.transform(F.lit(layout.names), get_position_if_unique)

    def has_empty_id(layout: StructType) -> Column:
        ids = (
            F.get("fields", position)
            for position, name in enumerate(layout.names)
            if name in (APPLICANT_ID, "credit_id")
        )
        return F.array_contains(F.array(*ids), "")

    with_header_df = deliveries.filter(F.col("feed").isin(*feeds)).withColumn(
        "names", csv_text.split_fields(_extract_header())
    )
    mapped_df = with_header_df.withColumns(
        {"places": _case_by_feed(feeds, get_column_positions), "width": F.size("names")}
    )
    reordered_fields = F.transform("places", lambda position: F.get("fields", position))
    lines_df = _parse_lines(mapped_df, "feed", "places", "width")
    lines_df = lines_df.withColumns(
        {"fields": reordered_fields, "fits": F.size("fields") == F.col("width")}
    )
    outcome = (
        F.when(F.exists("places", F.isnull), BAD_HEADER)
        .when(F.col("line_no") == 1, None)
        .when(~F.col("fits"), WRONG_FIELD_COUNT)
        .when(_case_by_feed(feeds, has_empty_id), EMPTY_ID)
        .otherwise(_case_by_feed(feeds, _validate_line))
    )
    return _with_validation_outcome(lines_df, outcome)


def _cast_accepted_rows(
    validated_df: DataFrame, feed: str, lineage_cols: Sequence[str]
) -> DataFrame:
    typed_cols = (
        csv_text.parse_field(F.get("fields", position), field.dataType).alias(
            field.name
        )
        for position, field in enumerate(FEED_SCHEMAS[feed])
    )
    return validated_df.filter(
        (F.col("feed") == feed) & (F.col("outcome") == ACCEPTED)
    ).select(*lineage_cols, *typed_cols)


def _select_rejected_lines(validated_df: DataFrame) -> DataFrame:
    rejected_df = validated_df.filter(F.col("outcome") != ACCEPTED)
    return rejected_df.select(
        "file_id", "feed", "line_no", "raw_line", F.col("outcome").alias("reason")
    )


def _aggregate_load_stats(validated_df: DataFrame) -> DataFrame:
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    return validated_df.groupBy("file_id", "feed").agg(
        F.count("outcome").alias("data_lines"), *counts
    )


class DeliveryStore:
    """Store one typed table per feed, a quarantine table of rejected lines, and per-file load statistics.

    ``prepare`` is applied to the accepted rows before they are stored. With ``by_name``, fields are
    matched by header name instead of position, and the rows also keep their ``line_no``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        feeds: Sequence[str] = tuple(FEED_SCHEMAS),
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        by_name: bool = False,
    ):
        self._spark = spark
        self._feeds = feeds
        self._prepare = prepare
        self._check = check_lines_by_name if by_name else check_lines
        self._place = StructType.fromDDL(
            "file_id long, line_no int" if by_name else "file_id long"
        )
        self._tables = AppendOnlyTables(spark, base_path)

    def load(self, deliveries: DataFrame) -> None:
        """Load files idempotently, skipping any that already have load statistics."""
        new_files_df = deliveries.join(self.accounts(), "file_id", "left_anti")
        validated_df = checkpoint(self._check(new_files_df, self._feeds))
        feed_dfs = {
            feed: self._prepare(
                _cast_accepted_rows(validated_df, feed, self._place.names)
            )
            for feed in self._feeds
        }
        self._tables.append(
            {
                **feed_dfs,
                "rejected": _select_rejected_lines(validated_df),
                "files": _aggregate_load_stats(validated_df),
            }
        )

    def rows(self, feed: str) -> DataFrame:
        """Return the accepted rows of a feed, each with its ``file_id``."""
        empty_df = create_empty_df(
            self._spark, StructType([*self._place, *FEED_SCHEMAS[feed]])
        )
        return self._tables.read(feed, self._prepare(empty_df).schema)

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their source location, raw text and rejection reason."""
        return self._tables.read("rejected", StructType.fromDDL(_REJECTED_SCHEMA))

    def accounts(self) -> DataFrame:
        """Return per-file load statistics: the number of data lines and counts by validation outcome."""
        return self._tables.read("files", StructType.fromDDL(_LOAD_STATS_SCHEMA))


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and count its non-missing values.

    Lines whose field count differs from the header's are ignored, since their fields cannot be mapped to columns.
    """
    with_header_df = deliveries.withColumn("header", _extract_header()).filter(
        F.col("header") != ""
    )
    column_names = csv_text.split_fields(F.col("header"))
    columns_df = with_header_df.select(
        "file_id", F.posexplode(column_names).alias("position", "column_name")
    )

    is_valid_data_line = (F.col("line_no") > 1) & (F.size("fields") == F.col("width"))
    cells_df = _parse_lines(
        with_header_df.withColumn("width", F.size(column_names)), "width"
    ).select(
        "file_id",
        F.posexplode(F.when(is_valid_data_line, F.col("fields"))).alias(
            "position", "field"
        ),
    )
    field = F.col("field")
    type_index = (
        F.when(field.rlike(r"\A-?\d+\z"), 1)
        .when(field.rlike(r"\A-?\d+\.\d+\z"), 2)
        .otherwise(3)
    )
    column_stats_df = (
        cells_df.filter(~field.isin("", csv_text.NOT_A_NUMBER))
        .groupBy("file_id", "position")
        .agg(F.max(type_index).alias("widest"), F.count("*").alias("present"))
    )
    return columns_df.join(column_stats_df, ["file_id", "position"], "left").select(
        "file_id",
        (F.col("position") + 1).alias("column_no"),
        "column_name",
        F.lit(_INFERRED_TYPES)[zero_if_null(F.col("widest"))].alias("inferred_type"),
        zero_if_null(F.col("present")).alias("present_count"),
    )
