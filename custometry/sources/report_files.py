"""Reader for a directory of recurring CSV reports with schema drift."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.execution import create_local_df, broadcast_aggregate_if_small
from custometry.functions.text import extract_file_date, null_if_empty
from custometry.sources.schemas import MONEY
from custometry.sources.storage import list_names, url_depth

KEY_HEADER = "customer_id"
_CSV_CELL_PATTERN = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*)'
_HIDDEN_PREFIXES = ("_", ".")


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving literal plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _parse_path_segment(segment: str, key: str) -> str:
    """Return the decoded value of a `key=value` partition directory, or a plain segment unchanged."""
    return (
        unquote(segment.removeprefix(f"{key}="))
        if segment.startswith(f"{key}=")
        else segment
    )


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _raise_file_error(*message_parts: Column | str) -> Column:
    return F.raise_error(
        F.concat(*map(F.lit, message_parts), F.lit(" in "), F.col("path"))
    )


def _cast_or_raise(cell: Column, dtype: str) -> Column:
    return F.when(
        cell.isNotNull(),
        F.coalesce(
            cell.try_cast(dtype), _raise_file_error("'", cell, f"' is no {dtype}")
        ),
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line of any width into an array of cells. Empty cells become null."""

    def unquote_cell(cell: Column) -> Column:
        unescaped = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return null_if_empty(F.when(cell.like('"%"'), unescaped).otherwise(cell))

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL_PATTERN), 1),
        unquote_cell,
    )


def _count_value_cells(cells: Column | str) -> Column:
    """Count the cells after the first, ignoring trailing nulls."""
    return F.array_max(
        F.transform(cells, lambda cell, i: F.when(cell.isNotNull(), i).otherwise(0))
    )


def _read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read all non-blank lines into `path`, `value` and `is_header` columns."""
    if not paths:
        return create_local_df(
            spark, [], "path string, value string, is_header boolean"
        )
    lines_df = spark.read.text(
        list(map(_escape_glob, paths)), recursiveFileLookup=True
    ).filter(F.trim("value") != "")
    is_header = F.col("value").rlike(f'^"?{KEY_HEADER}"?(,|$)').alias("is_header")
    return lines_df.select(
        F.col("_metadata.file_path").alias("path"), "value", is_header
    )


def _read_multiline_records(
    spark: SparkSession, urls: list[str], num_columns: int
) -> DataFrame:
    """Read `path` and `cells` from files with quoted line breaks, which Spark cannot split across tasks."""
    col_names = [f"cell_{i}" for i in range(num_columns)]
    paths = [_escape_glob(unquote(url)) for url in urls]
    records_df = spark.read.csv(
        paths,
        ", ".join(f"{name} string" for name in col_names),
        escape='"',
        multiLine=True,
    )
    return records_df.select(
        F.col("_metadata.file_path").alias("path"), F.array(*col_names).alias("cells")
    )


def _read_headers_and_body(
    spark: SparkSession, paths: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the header rows and the data rows, each with `path` and `cells` columns.

    A single pass finds each file's header. The rare file with a line break in its header falls back
    to Spark's multi-line reader, using an upper bound on the column count derived from its commas.
    """
    lines_df = _read_text_lines(spark, paths)
    line = F.col("value")
    is_header = F.col("is_header")
    comma_count = F.length(line) - F.length(F.replace(line, F.lit(",")))
    header = F.when(is_header, line)
    files_df = broadcast_aggregate_if_small(
        lines_df.groupBy("path").agg(
            F.when(F.min(header) != F.max(header), _raise_file_error("Two headers"))
            .otherwise(F.min(header))
            .alias("value"),
            (
                F.max(comma_count)
                + F.sum(F.when(line.rlike(r"^[-+0-9.,]*$"), 0).otherwise(comma_count))
                + 1
            ).alias("width"),
        )
    )
    has_unclosed_quote = F.regexp_count(line, F.lit('"')) % 2 == 1
    multiline_widths = dict(
        files_df.filter(has_unclosed_quote).select("path", "width").collect()
    )
    headers_df = files_df.filter(~has_unclosed_quote).select(
        "path", _split_csv_line(line).alias("cells")
    )
    body_df = lines_df.filter(
        ~is_header & ~F.col("path").isin(list(multiline_widths))
    ).select("path", _split_csv_line(line).alias("cells"))
    if not multiline_widths:
        return headers_df, body_df
    multiline_df = _read_multiline_records(
        spark, list(multiline_widths), max(multiline_widths.values())
    )
    is_header_record = F.col("cells")[0].eqNullSafe(KEY_HEADER)
    return headers_df.union(
        multiline_df.filter(is_header_record).distinct()
    ), body_df.union(multiline_df.filter(~is_header_record))


class ReportFolder:
    """Reader for reports in `<folder>/<report>/<file name>`, each a CSV file or a directory of CSV files.

    A file's week is parsed from its name. Files without a date are listed in `undated` and never read.
    Header lines start with `customer_id`. Spark's `header` option would apply one file's columns to
    all files by position, so each row is joined to the headers of its own file instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        reports = list_names(spark, folder, folders_only=True)
        entries = [
            (
                f"{report}/{name}",
                _parse_path_segment(report, "report"),
                _parse_path_segment(name, "file_name"),
            )
            for report in reports
            for name in list_names(spark, f"{folder}/{report}")
        ]
        listing_df = create_local_df(
            spark, entries, "place string, report string, file_name string"
        )
        listing_df = listing_df.withColumn("week_start", extract_file_date("file_name"))
        files = listing_df.collect()
        skipped_paths = sorted(set(list_names(spark, folder)) - set(reports)) + [
            f.place for f in files if not f.week_start
        ]
        self.undated: list[str] = [
            path for path in skipped_paths if not path.endswith(("_SUCCESS", ".crc"))
        ]
        dated_paths = [file.place for file in files if file.week_start]
        if hidden_paths := [
            path
            for path in dated_paths
            if path.split("/")[1].startswith(_HIDDEN_PREFIXES)
        ]:
            raise ValueError(
                f"Spark does not read files whose names start with _ or a dot. Rename {hidden_paths}."
            )

        headers_df, self._body = _read_headers_and_body(
            spark, [f"{folder}/{path}" for path in dated_paths]
        )
        relative_path = _percent_decode(
            F.array_join(
                F.slice(F.split("path", "/+"), url_depth(spark, folder) + 1, 2), "/"
            )
        )
        file_headers_df = headers_df.select(
            "path",
            relative_path.alias("place"),
            F.slice("cells", 2, _count_value_cells("cells")).alias("headers"),
        )
        self._files = broadcast_aggregate_if_small(
            file_headers_df.join(listing_df, "place").drop("place")
        )

    def lines(self) -> DataFrame:
        """Return each row's `customer_id` and `metric_values`, with its `report`, `file_name`, `week_start` and `headers`.

        IDs are cast to bigint and metrics to `MONEY`. A cell that cannot be cast, or that has no
        header, fails the job instead of becoming null.
        """
        cells = F.col("cells")
        header_count = F.size("headers")
        is_valid = (
            F.when(
                F.col("headers").isNull(),
                _raise_file_error(f"No header line starting with {KEY_HEADER}"),
            )
            .when(
                _count_value_cells(cells) > header_count,
                _raise_file_error("More cells than headers"),
            )
            .otherwise(True)
        )
        return self._body.join(self._files, "path", "left").select(
            *(
                F.when(is_valid, F.col(name)).alias(name)
                for name in self._files.columns
                if name != "path"
            ),
            _cast_or_raise(cells[0], "bigint").alias(KEY_HEADER),
            F.transform(
                F.slice(cells, 2, header_count),
                lambda cell: _cast_or_raise(cell, MONEY),
            ).alias("metric_values"),
        )
