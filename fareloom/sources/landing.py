"""The landing zone for incoming CSV files. A delivery is the set of files for one service and month."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    substring,
    substring_index,
    translate,
)

from fareloom.folders import glob_names, create_scratch_dir
from fareloom.services import Service
from fareloom.sources.tables import create_dataframe, read_table

log = logging.getLogger(__name__)

LINES_PER_PART = 500_000

# Make the CSV reader skip headers and blank lines but return all remaining lines unsplit.
# A line that does contain the separator ends up intact in the corrupt record column.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": True,
    "sep": "\x1f",
    "quote": "",
    "columnNameOfCorruptRecord": "_unsplit",
}


def format_month_label(year: int, month: int) -> str:
    """Format a delivery's year and month as ``yyyy-MM``."""
    if not 1 <= month <= 12:
        raise ValueError(f"there is no month {month}")
    return f"{year:04d}-{month:02d}"


@dataclass(frozen=True)
class Landing:
    """A directory of plain or gzipped CSV files with headers. Raises ``FileNotFoundError`` if it does not exist.

    Files such as ``yellow_tripdata_2021-01.csv`` or ``yellow_tripdata_2021_01.csv.gz`` may be directly in ``root``, in
    ``2021/01`` or in ``yellow/2021/01``. ``root`` may contain wildcards. For other directory layouts, override the
    glob templates, which are relative to ``root``: ``by_delivery`` matches files by service and month, with
    ``after_year`` as the year-month separator, and ``by_name`` matches files by name.
    """

    spark: SparkSession
    root: str
    by_delivery: str = "{{,????/??/,*/????/??/}}{service}_tripdata_{month}*.csv*"
    by_name: str = "{{,????/??/,*/????/??/}}{name}"
    after_year: str = "[-_]"

    def __post_init__(self):
        if not glob_names(self.spark, self.root):
            raise FileNotFoundError(f"there is no landing folder at {self.root}")

    @classmethod
    def in_month_folders(cls, spark: SparkSession, root: str) -> "Landing":
        """Open a ``SERVICE/YYYY/MM`` layout, taking service and month from the directories, not the file names."""
        return cls(spark, root, "{service}/{month}/*.csv*", after_year="/")

    def months(self, service: Service) -> list[str]:
        """List the months that have files for the service, oldest first, without opening any file."""
        files_df = self._load(
            self.spark.read.format("binaryFile"),
            self._delivery_pattern(service, "????-??"),
        )
        if files_df is None:
            return []
        return sorted(
            row[0]
            for row in files_df.select(self._month_of("path", service))
            .distinct()
            .collect()
        )

    def delivery_lines(
        self, service: Service, months: Sequence[str] = ("????-??",)
    ) -> DataFrame:
        """Read the data lines for ``months`` (default: all) as file_path, file_offset, line_text and file_month."""
        lines_df = self._lines(
            service,
            (
                self._delivery_pattern(service, _build_glob_alternation(months))
                if months
                else None
            ),
        )
        return lines_df.withColumn("file_month", self._month_of("file_path", service))

    def file_lines(self, service: Service, name_patterns: Sequence[str]) -> DataFrame:
        """Read the data lines of the files whose names match any of the given glob patterns."""
        return self._lines(
            service,
            (
                self.by_name.format(name=_build_glob_alternation(name_patterns))
                if name_patterns
                else None
            ),
        )

    def _delivery_pattern(self, service: Service, month: str) -> str:
        return self.by_delivery.format(
            service=service.name, month=month.replace("-", self.after_year)
        )

    def _month_of(self, path_col: str, service: Service) -> Column:
        prefix_template = (
            self.by_delivery.split("{month}")[0].split("*")[-1].split("}}")[-1]
        )
        path_suffix = substring_index(
            path_col, prefix_template.format(service=service.name), -1
        )
        return translate(substring(path_suffix, 1, len("yyyy-MM")), "_/", "--")

    def _load(self, reader, pattern: str) -> DataFrame | None:
        try:
            return reader.option("recursiveFileLookup", True).load(
                f"{self.root}/{pattern}"
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("no file matches %s/%s", self.root, pattern)
            return None

    def _lines(self, service: Service, pattern: str | None) -> DataFrame:
        """Read the lines of matching files. ``file_offset`` is the start of the file split containing the line."""
        reader = self.spark.read.format("csv").options(**_WHOLE_LINE_CSV_OPTIONS)
        raw_df = pattern and self._load(
            reader.schema(f"`{service.header}` string, _unsplit string"), pattern
        )
        if raw_df is None:
            return create_dataframe(
                self.spark, [], "file_path string, file_offset bigint, line_text string"
            )
        return raw_df.selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS file_offset",
            f"coalesce(_unsplit, `{service.header}`) AS line_text",
        )


def _build_glob_alternation(patterns: Sequence[str]) -> str:
    return "{" + ",".join(patterns) + "}"


def unpack_archive(
    archive_df: DataFrame,
    services: Sequence[Service],
    root: str,
    compression: str = "none",
) -> Landing:
    """Restore CSV files from an archive of lines (file_name, service, file_month, line_no, line_text).

    Large files are split into parts, each with the service's header, so no single task writes or reads a whole one.
    """
    partition_cols = ["service", "file_month", "file_name", "piece"]
    header_by_service = create_map(
        *[lit(item) for service in services for item in (service.name, service.header)]
    )
    lines_df = archive_df.where(
        col("service").isin(*[service.name for service in services])
    ).withColumn("piece", expr(f"line_no DIV {LINES_PER_PART}"))
    headers_df = (
        lines_df.select(*partition_cols)
        .distinct()
        .select(*partition_cols, lit(None), header_by_service[col("service")])
    )
    # CSV readers skip whitespace-only lines as blank. Quoting preserves such a line as the same single field.
    line_text_expr = r"""IF(line_text RLIKE r'\A[\x00-\x20]+\z', concat('"', line_text, '"'), line_text) AS line_text"""
    (
        lines_df.where("line_no != 1")
        .selectExpr(*partition_cols, "line_no", line_text_expr)
        .union(headers_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .text(root, compression=compression)
    )
    return Landing(
        archive_df.sparkSession,
        root,
        "service={service}/file_month={month}",
        "*/*/file_name={name}",
    )


def create_scratch_landing(
    spark: SparkSession,
    data_dir: str,
    *services: Service,
    file_filter: str = "true",
    compression: str = "none",
) -> Landing:
    """Unpack the line archive in ``data_dir`` to scratch space, limited by the SQL predicate ``file_filter``."""
    archive_df = read_table(spark, data_dir, "trip_csv_lines").where(file_filter)
    return unpack_archive(
        archive_df, services, f"{create_scratch_dir(spark, 'landing')}/csv", compression
    )
