"""Stored event tables that batches are appended to.

Each table is a Parquet dataset under the warehouse root, partitioned by
``event_date`` so date filters prune whole folders, and within a date by the
load that brought the rows.  A table may also have a read-only base, such as an
export of earlier loads: reads return the base followed by everything appended
here, so the base is never copied.

A load that is run again under its own name replaces what it wrote before and
nothing else.  Streams name their loads, so a batch that stopped halfway is
stored once; other loads get a new name each.  One job at a time may add to a
table, as ids continue after the largest stored one.

Many small loads leave many small files.  ``merge_closed_dates`` rewrites the
days before the latest into few files, sorted by address, in a dataset of their
own.  A list of the loads it replaces is written last, in one file, and readers
go by that list: until it is there the old files count, and from then on the new
ones do.  Replaced files stay where they are; nothing reads them any more.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seclog.operators.ids import with_consecutive_ids, with_group_numbers
from seclog.sources.tables import read_or_none

PARTITION_COLUMN = "event_date"
LOAD = "load_id"
MARKS_FOLDER = "_id_marks"
MERGED_FOLDER = "_merged"
REPLACED_FOLDER = "_replaced"
# In merged files, the load that brought a row, and the run that merged it.
SOURCE_LOAD = "source_load"
MERGE = "merge_id"
FILE_BYTES = 128 << 20


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._base_max: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def appended(self, name: str, without: str | None = None) -> DataFrame | None:
        """Rows appended here, except those of the load named ``without``."""
        rows = self._stored(name)
        return self._without_load(rows if without is None or rows is None else rows.where(F.col(LOAD) != without))

    def appended_by(self, name: str, prefix: str) -> DataFrame | None:
        """Rows of all loads whose name starts with ``prefix``."""
        rows = self._stored(name)
        return self._without_load(rows if rows is None else rows.where(F.col(LOAD).startswith(prefix)))

    @staticmethod
    def _without_load(rows: DataFrame | None) -> DataFrame | None:
        return None if rows is None else rows.drop(LOAD)

    def _stored(self, name: str, *extra: Column) -> DataFrame | None:
        """Appended rows with the name of their load, merged or not.

        ``extra`` are columns taken from the files, such as their path.
        """
        loads = read_or_none(self.spark, self.path(name))
        if loads is None:
            return None
        columns = [c for c in loads.columns if c != LOAD]
        replaced = read_or_none(self.spark, f"{self.root}/{REPLACED_FOLDER}/{name}")
        if replaced is None:
            return loads.select(*columns, LOAD, *extra)
        # One entry for each folder replaced; folders are listed on the driver anyway.
        entries = replaced.select(F.concat_ws("/", PARTITION_COLUMN, LOAD), MERGE).collect()
        merges = sorted({merge for _, merge in entries})
        live = loads.where(~F.concat_ws("/", PARTITION_COLUMN, LOAD).isin([folder for folder, _ in entries]))
        merged = self.spark.read.parquet(f"{self.root}/{MERGED_FOLDER}/{name}")
        # A date merged again is read from its latest merge only.
        current = replaced.groupBy(PARTITION_COLUMN).agg(F.max(MERGE).alias(MERGE))
        folders = [r[0] for r in current.select(F.concat_ws("/", PARTITION_COLUMN, MERGE)).collect()]
        merged = merged.where(F.col(MERGE).isin(merges) & F.concat_ws("/", PARTITION_COLUMN, MERGE).isin(folders))
        return live.select(*columns, LOAD, *extra).union(merged.select(*columns, F.col(SOURCE_LOAD).alias(LOAD), *extra))

    def write_load(self, df: DataFrame, path: str, load: str | None, partition_by: Sequence[str] = ()) -> None:
        """Write a load's rows, replacing those it wrote before."""
        (
            df.withColumn(LOAD, F.lit(load or f"load-{uuid.uuid4().hex}"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by, LOAD)
            .parquet(path)
        )

    def read(self, name: str) -> DataFrame | None:
        """The whole table (base plus appended rows), or None if it does not exist."""
        parts = [df for df in (self.base.get(name), self.appended(name)) if df is not None]
        if not parts:
            return None
        cols = parts[0].columns
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p.select(*cols))
        return out

    def exists(self, name: str) -> bool:
        return self.read(name) is not None

    def append(self, df: DataFrame, name: str, load: str | None = None) -> None:
        """Append rows, creating the table if it is absent.

        Rows are first dealt by date, so the number of files follows the dates
        and their size, not the number of tasks; a very large date is split.
        """
        dealt = df.hint("rebalance", F.col(PARTITION_COLUMN))
        self.write_load(dealt, self.path(name), load, [PARTITION_COLUMN])

    def files_by_date(self, name: str) -> DataFrame:
        """event_date, row_count, files and bytes of the appended rows."""
        path, size = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
        per_file = self._stored(name, path, size).groupBy(PARTITION_COLUMN, "file").agg(
            F.count(F.lit(1)).alias("rows"), F.first("size").alias("size")
        )
        return per_file.groupBy(PARTITION_COLUMN).agg(
            F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
        )

    def merge_closed_dates(self, name: str, address: str, file_bytes: int = FILE_BYTES) -> None:
        """Rewrite every date before the latest into as few files as its size
        asks for, rows of one address side by side.

        Dates already held in that many files are left alone.  Rows keep their
        ids, and later loads may still add to a merged date.
        """
        dates = self.files_by_date(name).checkpoint()
        wanted = F.ceil(F.col("bytes") / file_bytes).alias("wanted")
        latest = dates.agg(F.max(PARTITION_COLUMN)).first()[0]
        closed = dates.where(F.col(PARTITION_COLUMN) < F.lit(latest)).select(PARTITION_COLUMN, "files", wanted)
        closed = closed.where("files > wanted").checkpoint()
        if closed.isEmpty():
            return
        # One row a date.
        stored = self._stored(name).join(F.broadcast(closed.drop("files")), PARTITION_COLUMN)
        merge = f"{len(self._merges(name)):08d}-{uuid.uuid4().hex}"
        numbered = with_group_numbers(stored, PARTITION_COLUMN, [address, "id"])
        file_no = F.floor((F.col("number") - 1) * F.col("wanted") / F.col("group_size"))
        (
            numbered.withColumn("file_no", file_no)
            .withColumnRenamed(LOAD, SOURCE_LOAD)
            .withColumn(MERGE, F.lit(merge))
            .repartition(PARTITION_COLUMN, "file_no")
            .sortWithinPartitions(PARTITION_COLUMN, "file_no", address, "id")
            .drop("wanted", "number", "group_size")
            .write.mode("append")
            # Small row groups, so that a look-up reads little beside its address.
            .option("parquet.block.size", 8 << 20)
            .partitionBy(PARTITION_COLUMN, MERGE, "file_no")
            .parquet(f"{self.root}/{MERGED_FOLDER}/{name}")
        )
        # The files of loads without a mark may be removed after this.
        self._write_mark(stored, name, merge)
        replaced = numbered.select(PARTITION_COLUMN, LOAD).distinct().withColumn(MERGE, F.lit(merge))
        replaced.coalesce(1).write.mode("append").parquet(f"{self.root}/{REPLACED_FOLDER}/{name}")

    def _merges(self, name: str) -> list[str]:
        replaced = read_or_none(self.spark, f"{self.root}/{REPLACED_FOLDER}/{name}")
        return [] if replaced is None else [r[0] for r in replaced.select(MERGE).distinct().collect()]

    def overwrite(self, df: DataFrame, name: str, partitioned: bool = False) -> None:
        writer = df.write.mode("overwrite")
        if partitioned:
            writer = writer.partitionBy(PARTITION_COLUMN)
        writer.parquet(self.path(name))

    def row_count(self, name: str) -> int:
        df = self.read(name)
        return 0 if df is None else df.count()

    def counts(self, names: list[str]) -> DataFrame:
        """(table_name, row_count) for each table; a missing table counts 0.

        Lazy: the tables are counted only if the result is used, as they
        stood when this was called (their files are listed now).
        """
        frames = []
        for n in names:
            df = self.read(n)
            if df is None:
                frames.append(self.spark.createDataFrame([(n, 0)], "table_name string, row_count bigint"))
            else:
                frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count"))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def _marks_path(self, name: str) -> str:
        return f"{self.root}/{MARKS_FOLDER}/{name}"

    def append_numbered(self, df: DataFrame, name: str, pinned: bool = False, load: str | None = None) -> DataFrame:
        """Number rows after the table's largest id, append them, return them.

        Each such append also records its largest id in a one-row mark, so the
        next load opens no stored file of an earlier one.
        """
        load = load or f"load-{uuid.uuid4().hex}"
        rows = with_consecutive_ids(df, self.max_id(name, without=load), pinned=pinned)
        marks = self._marks(name)
        if load in marks:
            # The old mark would be believed if this run stopped before the new
            # one, so it is raised first; until then the old rows count too.
            self._write_mark(rows, name, load, marks[load])
            self.append(rows, name, load)
        else:
            self.append(rows, name, load)
            self._write_mark(rows, name, load)
        return rows

    def _write_mark(self, rows: DataFrame, name: str, load: str, at_least: int | None = None) -> None:
        largest = F.greatest(F.max("id"), F.lit(at_least).cast("bigint")).alias("max_id")
        self.write_load(rows.agg(largest), self._marks_path(name), load)

    def _marks(self, name: str) -> dict[str, int | None]:
        """The largest id of each load (or merge) that left a mark."""
        marks = read_or_none(self.spark, self._marks_path(name))
        return {} if marks is None else dict(marks.select(F.col(LOAD).cast("string"), "max_id").collect())

    def max_id(self, name: str, without: str | None = None) -> int:
        """Largest id in a table (0 for an empty or missing table), apart from
        the load named ``without``.

        Returned as a value, not a lazy column, so rows numbered from it keep
        their ids after they have been appended to the same table.  The
        read-only base is scanned once per warehouse object.  Of the appended
        rows, only those of loads without a mark are read.
        """
        if name not in self._base_max:
            base = self.base.get(name)
            self._base_max[name] = 0 if base is None else (base.agg(F.max("id")).first()[0] or 0)
        marks = self._marks(name)
        found = [self._base_max[name], *(largest for load, largest in marks.items() if load != without)]
        known = [*marks, without] if without else [*marks]
        loads = read_or_none(self.spark, self.path(name), f"id bigint, {LOAD} string")
        if loads is not None:
            found.append(loads.where(~F.col(LOAD).isin(known)).agg(F.max("id")).first()[0])
        return max(largest or 0 for largest in found)
