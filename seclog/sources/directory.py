"""Reading the employee allow-list from the CSV file it is kept in."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.operators.ids import with_consecutive_ids
from seclog.schemas import DIRECTORY, DIRECTORY_FIELDS
from seclog.sources.tables import read_or_none

log = logging.getLogger(__name__)


def read_directory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Directory entries from CSV files with a header, bound by column name.

    Values are read as written (``scan_directory`` trims them); a short row
    reads with NULLs and is skipped there.  ``entry_no`` follows the file
    order: file path, then position in the file.  A missing file is an
    empty directory, with a warning.
    """
    try:
        raw = (
            spark.read.options(header="true", quote='"', escape='"', mode="PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    except Exception as err:  # a missing path means an empty directory
        if read_or_none(spark, path) is None and "PATH_NOT_FOUND" in str(err):
            log.warning("no employee directory at %s; treating it as empty", path)
            return spark.createDataFrame([], DIRECTORY)
        raise
    missing = [c for c in DIRECTORY_FIELDS if c not in raw.columns]
    if missing:
        raise ValueError(f"directory file lacks columns {missing}")
    positioned = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line_pos"),
        *DIRECTORY_FIELDS,
    )
    numbered = with_consecutive_ids(positioned, 0, order_by=["_file", "_block", "_line_pos"], id_col="entry_no")
    return numbered.select("entry_no", *DIRECTORY_FIELDS)
