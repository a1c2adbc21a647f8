"""Dashboard datasets: three ordered CSV extracts of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.operators.detect import web_attacks
from seclog.operators.ids import with_group_numbers
from seclog.operators.reports import auth_stats, traffic_timeline
from seclog.session import shared_dir
from seclog.sources.csvfiles import read_csv, write_csv

TRAFFIC_TIMELINE = "tableau_traffic_timeline"
SSH_ATTACKS = "tableau_ssh_attacks"
WEB_ATTACKS = "tableau_web_attacks"


def dashboard_frames(web: DataFrame, auth: DataFrame) -> dict[str, DataFrame]:
    """The three datasets, each already in its written order."""
    return {
        TRAFFIC_TIMELINE: traffic_timeline(web),
        SSH_ATTACKS: auth_stats(auth),
        WEB_ATTACKS: web_attacks(web),
    }


def export_dashboards(web: DataFrame, auth: DataFrame, out_dir: str) -> DataFrame:
    """Write the datasets under ``out_dir``, replacing older ones.

    A sorted DataFrame is written range-partitioned, so part files in name
    order hold the rows in order.  Returns (dataset, row_count).
    """
    frames = dashboard_frames(web, auth)
    for name, df in frames.items():
        write_csv(df, f"{out_dir.rstrip('/')}/{name}")
    return dataset_row_counts(web.sparkSession, out_dir, {n: df.schema for n, df in frames.items()})


def read_back_lines(spark: SparkSession, out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Data lines of written datasets as (dataset, line_no, text), in written order.

    Files are read line by line, so a large file is split over tasks.  Lines are
    numbered by file name and place; each file's first line, its header, is
    dropped before.
    """
    names = names or [TRAFFIC_TIMELINE, SSH_ATTACKS, WEB_ATTACKS]
    shared_dir(spark)
    lines = None
    for name in names:
        one = spark.read.text(f"{out_dir.rstrip('/')}/{name}", lineSep="\n").select(
            F.lit(name).alias("dataset"),
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("text"),
        )
        lines = one if lines is None else lines.unionByName(one)
    lines = lines.checkpoint()
    headers = lines.where("block = 0").groupBy("dataset", "file", "block").agg(F.min("place").alias("place"))
    data = lines.join(headers, ["dataset", "file", "block", "place"], "left_anti")
    numbered = with_group_numbers(data, "dataset", ["file", "block", "place"], "line_no")
    return numbered.select("dataset", "line_no", "text").orderBy("dataset", "line_no")


def dataset_row_counts(spark: SparkSession, out_dir: str, schemas: dict) -> DataFrame:
    """(dataset, row_count) of written datasets, counting CSV records (a quoted
    field may span lines)."""
    counts = None
    for name, schema in schemas.items():
        one = read_csv(spark, f"{out_dir.rstrip('/')}/{name}", schema).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("dataset"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
