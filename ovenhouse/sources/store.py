"""A folder-based table store with atomic appends and replacements.

Each write goes to a fresh ``load_id=N`` folder under the table's folder and
becomes visible only once Spark's commit protocol has written its
``_SUCCESS`` marker.  Readers of an append table take every committed load;
readers of a replaced table take the newest committed load; readers of a keyed
table take the newest row of each key, so an update appends changed rows alone.
A write that dies half-way therefore leaves nothing that a reader or a restarted
load counts.  Compaction writes one load that stands for earlier ones: the list of
those is stored first and counts only once the new load is committed.  Folders that
no reader needs any more stay for the store's retention rules to delete.
Marks and counts that every run asks for are measured once for each load and kept,
so a run reads only the loads that are new since the last one.
This assumes a single writer per table, which is how the loader is scheduled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenhouse.operators.relational import latest_per_key

LOAD_COLUMN = "load_id"
SUPERSEDED = "_supersedes"
#: Data files of compacted tables have about this size at most.
FILE_BYTES = 128 << 20
#: Partitions that one task writes side by side; it sorts the rows of any further ones.
OPEN_FILES = 120


class TableStore:
    """Tables stored as Parquet under one root folder (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        # INT96 timestamps (Spark's default) carry no statistics; microsecond
        # timestamps let high-water-mark filters skip row groups.
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # With a file open for each month, a task need not sort (and spill) its rows by month.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))

    # -- file-system helpers -------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def _write_text(self, path: str, text: str) -> None:
        p, fs = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _names(self, folder: str) -> list[str]:
        p, fs = self._fs(folder)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def committed_loads(self, table: str) -> list[int]:
        """Load ids whose write finished and that no later load stands for, in increasing order."""
        base = self.table_path(table)
        p, fs = self._fs(base)
        if not fs.exists(p):
            return []
        loads = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{LOAD_COLUMN}="):
                if fs.exists(self._Path(f"{base}/{name}/_SUCCESS")):
                    loads.append(int(name.split("=", 1)[1]))
        gone: set[int] = set()
        for name in self._names(f"{base}/{SUPERSEDED}"):
            if int(name) in loads:
                gone.update(json.loads(self._read_text(f"{base}/{SUPERSEDED}/{name}")))
        return sorted(set(loads) - gone)

    def _next_load(self, table: str) -> int:
        """An id above all that were ever taken, be it by an unfinished write."""
        base = self.table_path(table)
        written = [name.split("=", 1)[1] for name in self._names(base) if name.startswith(f"{LOAD_COLUMN}=")]
        return max(map(int, [*written, *self._names(f"{base}/{SUPERSEDED}"), *self._stream_loads(table).values()]), default=0) + 1

    def _stream_loads(self, table: str) -> dict[str, int]:
        """The load id of each micro-batch that streams have written, by ``stream-epoch``."""
        names = self._names(f"{self.table_path(table)}/_streams")
        return {name.rsplit("=", 1)[0]: int(name.rsplit("=", 1)[1]) for name in names}

    def schema(self, table: str) -> T.StructType | None:
        path = f"{self.table_path(table)}/_schema.json"
        if not self._exists(path):
            return None
        return T.StructType.fromJson(json.loads(self._read_text(path)))

    def exists(self, table: str) -> bool:
        return bool(self.committed_loads(table))

    # -- reads -----------------------------------------------------------------
    def read(self, table: str, latest_only: bool = False, keys: Sequence[str] = (), after: int = 0) -> DataFrame | None:
        """The committed rows of a table, or None when it is missing.

        With ``keys``, the newest row of each key; with ``after``, only the loads after that one.
        """
        loads = [load for load in self.committed_loads(table) if load > after]
        if not loads or self.schema(table) is None:
            return None
        wanted = [loads[-1]] if latest_only else loads
        df = self._rows(table, wanted)
        return (latest_per_key(df, keys, LOAD_COLUMN) if keys and len(wanted) > 1 else df).drop(LOAD_COLUMN)

    def _rows(self, table: str, loads: Sequence[int]) -> DataFrame:
        """The rows of some loads, with the load of each."""
        full = T.StructType([*self.schema(table).fields, T.StructField(LOAD_COLUMN, T.IntegerType())])
        base = self.table_path(table)
        return self.spark.read.schema(full).option("basePath", base).parquet(*(f"{base}/{LOAD_COLUMN}={load}" for load in loads))

    def measure(self, table: str, name: str, **aggregates: Column) -> list[dict]:
        """Aggregates over each committed load of an append table that has rows.

        Loads never change, so each is read once; later calls take its values from the
        state called ``name``.  Another set of aggregates needs another name.  The
        values must fit JSON and be few.
        """
        state = f"{table}-{name}"
        known, loads = self.read_state(state), [str(load) for load in self.committed_loads(table)]
        new = [load for load in loads if load not in known]
        if new:
            known = {load: known.get(load) for load in loads}
            for row in self._rows(table, new).groupBy(LOAD_COLUMN).agg(*(c.alias(a) for a, c in aggregates.items())).collect():
                known[str(row[LOAD_COLUMN])] = {a: row[a] for a in aggregates}
            self.write_state(state, known)
        return [known[load] for load in loads if known[load]]

    # -- writes ----------------------------------------------------------------
    def _write(self, table: str, df: DataFrame, partition_by: Sequence[str] | None, instead_of: Sequence[int] = ()) -> int:
        if self.schema(table) is None:
            self._write_text(f"{self.table_path(table)}/_schema.json", df.schema.json())
        load = self._next_load(table)
        if instead_of:
            self._write_text(f"{self.table_path(table)}/{SUPERSEDED}/{load}", json.dumps(list(instead_of)))
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_path(table)}/{LOAD_COLUMN}={load}")
        return load

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Append ``df`` as one new committed load; returns its id."""
        stored = self.schema(table)
        if stored is not None:
            df = df.select(*stored.fieldNames())
        return self._write(table, df, partition_by)

    def write_micro_batch(self, table: str, df: DataFrame, epoch: int, partition_by: list[str] | None = None) -> None:
        """Write ``df`` as the load of a stream's micro-batch, replacing an earlier attempt of the same one.

        Called inside ``foreachBatch``.  The stream's id, which its checkpoint keeps,
        and the epoch decide which load that is, so a micro-batch that runs again
        rewrites its own folder, and loads of other streams and of batch jobs stay.
        """
        stream = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        load = self._stream_loads(table).get(f"{stream}-{epoch}")
        if load is None:
            load = self._next_load(table)
            self._write_text(f"{self.table_path(table)}/_streams/{stream}-{epoch}={load}", "")
        if self.schema(table) is None:
            self._write_text(f"{self.table_path(table)}/_schema.json", df.schema.json())
        stored = self.schema(table)
        writer = df.select(*stored.fieldNames()).write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_path(table)}/{LOAD_COLUMN}={load}")

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Replace the table: readers switch to the new load only once it is complete."""
        return self._write(table, df, partition_by, self.committed_loads(table))

    # -- state -------------------------------------------------------------------
    def read_state(self, name: str) -> dict:
        """Facts about finished work that a job keeps beside the tables; none if their last write was cut short."""
        path = f"{self.root}/_state/{name}.json"
        try:
            return json.loads(self._read_text(path)) if self._exists(path) else {}
        except json.JSONDecodeError:
            return {}

    def write_state(self, name: str, state: dict) -> None:
        self._write_text(f"{self.root}/_state/{name}.json", json.dumps(state))

    # -- maintenance -----------------------------------------------------------
    def data_files(self, table: str, latest_only: bool = False) -> int:
        """How many data files a reader of the table opens."""
        df = self.read(table, latest_only)
        return 0 if df is None else len(df.inputFiles())

    def compact(self, table: str, partition_by: Sequence[str] = (), latest_only: bool = False, keys: Sequence[str] = (), file_bytes: int = FILE_BYTES) -> bool:
        """Merge a table's small files; returns whether anything was rewritten.

        Every partition, or the whole table without ``partition_by``, ends in as few
        files of ``file_bytes`` as hold it.  Rows stay as readers see them, repeated
        ones included.  Readers switch to the new files once all are complete.
        """
        rows = self.read(table, latest_only, keys)
        if rows is None:
            return False
        loads = self.committed_loads(table)[-1 if latest_only else 0 :]
        files = self.read(table, latest_only).select(*partition_by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()
        # One row per partition: a number bounded by the calendar.
        sizes = files.groupBy(*partition_by).agg(F.sum("bytes").alias("bytes")).collect()
        parts = [(*(r[c] for c in partition_by), max(1, math.ceil((r.bytes or 0) / file_bytes))) for r in sizes]
        if len(loads) == 1 and self.data_files(table, latest_only) <= sum(p[-1] for p in parts):
            return False
        if partition_by:
            schema = T.StructType([*(rows.schema[c] for c in partition_by), T.StructField("_files", T.IntegerType())])
            match = [rows[c].eqNullSafe(F.col(f"p.{c}")) for c in partition_by]
            files_of = F.broadcast(self.spark.createDataFrame(parts, schema)).alias("p")
            dealt = rows.join(files_of, match).select(*(rows[c] for c in rows.columns), F.pmod(F.xxhash64(*(rows[c] for c in rows.columns)), "_files").alias("_file"))
            merged = dealt.repartition(*partition_by, "_file").drop("_file")
        else:
            merged = rows.repartition(parts[0][-1]) if parts[0][-1] > 1 else rows.coalesce(1)
        self._write(table, merged, partition_by, loads)
        return True
