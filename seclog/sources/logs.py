"""Raw log lines: from a table of shipped lines or straight from text files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seclog.functions.text import drop_replacement_chars, trim_ws


def scan_log_lines(web_lines: DataFrame, auth_lines: DataFrame) -> DataFrame:
    """Both logs as one table of trimmed lines, tagged ``web`` or ``auth``."""
    cols = ["host", "source_file", "line_no"]

    def tagged(df: DataFrame, log: str) -> DataFrame:
        return df.select(F.lit(log).alias("log"), *cols, trim_ws("line").alias("line"))

    return tagged(web_lines, "web").unionByName(tagged(auth_lines, "auth"))


def scan_lenient(lines: DataFrame) -> DataFrame:
    """Lines with every U+FFFD removed and nothing else changed."""
    return lines.select("host", "source_file", "line_no", drop_replacement_chars("line").alias("line"))


def _valid_text() -> Column:
    """Each undecodable byte sequence becomes U+FFFD."""
    return F.make_valid_utf8("value")


def read_text_lines(spark: SparkSession, paths: str | list[str], lenient: bool = False) -> DataFrame:
    """Read log files as (source_file, line) rows, one per line.

    Undecodable bytes are replaced by U+FFFD; ``lenient`` removes them.  Files
    are split across tasks like any text input.
    """
    line = drop_replacement_chars(_valid_text()) if lenient else _valid_text()
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("source_file"), line.alias("line"))


def _numbered(files: DataFrame, host: Column, source_file: Column) -> DataFrame:
    """host, source_file, line_no (from 1 in each file) and line.

    A large file is read in several blocks; each block's rows are counted
    first, which tells where its line numbers start.
    """
    rows = files.select(
        host.alias("host"),
        source_file.alias("source_file"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        _valid_text().alias("line"),
    )
    blocks = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "_file", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift")
    )
    return rows.join(starts, ["_file", "_block"]).select(
        "host", "source_file", (F.col("_at") + F.col("_shift")).alias("line_no"), "line"
    )


def read_log_files(spark: SparkSession, paths: str | list[str], host: str) -> DataFrame:
    """Plain log files of one host, as lines ready for loading.

    LF, CR LF or a lone CR ends a line; undecodable bytes become U+FFFD.
    """
    return _numbered(spark.read.text(paths), F.lit(host), F.col("_metadata.file_path"))


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Log files collected from many hosts, as lines ready for loading.

    Files lie in ``host=<name>/source_file=<path on that host>`` folders, the
    path escaped as Spark does for partition values.
    """
    files = spark.read.schema("value string, host string, source_file string").text(folder)
    return _numbered(files, F.col("host"), F.col("source_file"))
