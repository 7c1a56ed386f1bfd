"""The monitor's state: snapshots, change log, removals and finished cycles.

A store keeps four Parquet tables in a folder for the current generation; three are
partitioned by ``cycle_id`` and by the ``attempt`` that wrote the rows::

    changes/cycle_id=N/attempt=A/    change-log rows appended by cycle N
    removals/cycle_id=N/attempt=A/   keys that left the open view at cycle N
    snapshots/cycle_id=N/attempt=A/  the keyed snapshot stored by cycle N
    commits/                         one row once attempt A finished cycle N

Every run of a cycle is a new attempt: it writes the tables in that order and
then its commit row. Readers see only committed attempts (the last committed
one per cycle), so a run that dies half-way leaves nothing visible, and a
retry writes a fresh attempt next to it instead of rewriting anything. Purged log
rows are hidden by reading the removals, and an emptied snapshot is a new, empty
cycle.

Compaction writes what still matters, the latest snapshot and the visible log, to a
new generation. One row in ``generations`` publishes it, so a stop before that
leaves the old state valid. A compacted log lies in ``log``, in files sized by
their content and not by cycle.

The folder should live on storage every executor and the driver can reach; by
default it is placed under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewatch.schemas import CHANGE_LOG, COMMITS, GENERATIONS, REMOVALS, STORED_SNAPSHOT
from tidewatch.functions.text import timestamp_literal
from tidewatch.sources.tables import check_schema, is_missing, read_files, read_table

ATTEMPT = "attempt"
FIRST_GENERATION = "generation-0"

TABLES: dict[str, StructType] = {
    "changes": CHANGE_LOG,
    "removals": REMOVALS,
    "snapshots": STORED_SNAPSHOT,
    "commits": COMMITS,
}


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or ``None`` (e.g. Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    When neither is set, a local-mode session gets a fresh scratch folder (all
    of its tasks share the machine); on a cluster this raises, because state
    must not land on a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if root:
        return root
    master = sc.master if sc is not None else (spark.conf.get("spark.master", None) or "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidewatch-")
    spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None:
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at ``spark.checkpoint.dir`` so ``checkpoint()`` works."""
    root = checkpoint_root(spark)
    sc = _context(spark)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)


def _with_attempt(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(ATTEMPT, StringType(), True)])


class ChangeStore:
    """Cycle-partitioned state of a change monitor under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._attempt: str | None = None
        self._generation: str | None = None
        self._own_generations: set[str] = set()

    # -- paths and raw access -------------------------------------------------
    @property
    def generation(self) -> str:
        """The folder below ``root`` that holds the current state."""
        if self._generation is None:
            try:
                published = self.spark.read.schema(GENERATIONS).parquet(os.path.join(self.root, "generations"))
                last = published.agg(F.max(F.struct("published_at", "generation"))["generation"]).first()[0]
            except AnalysisException as err:
                if not is_missing(err):
                    raise
                last = None
            self._generation = last or FIRST_GENERATION
        return self._generation

    def path(self, table: str) -> str:
        return os.path.join(self.root, self.generation, table)

    def _files(self, path: str):
        """The file system that holds ``path``, and the path as it knows it."""
        sc = self.spark.sparkContext
        where = sc._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(sc._jsc.hadoopConfiguration()), where

    def _exists(self, path: str) -> bool:
        files, where = self._files(path)
        return files.exists(where)

    def begin(self) -> str:
        """Start a new attempt: the writes until the next :meth:`commit` belong
        to it. Every run of a cycle begins one, so a retry never mixes its rows
        with those of a run that failed."""
        if self.generation not in self._own_generations and not self._exists(self.path("")):
            self._own_generations.add(self.generation)
        self._attempt = uuid.uuid4().hex
        return self._attempt

    def read_all(self, table: str, cycle_id: int | None = None) -> DataFrame:
        """Every row of ``table``, committed or not, with its ``attempt``;
        with ``cycle_id``, only that cycle's folder is listed and read."""
        schema = _with_attempt(TABLES[table])
        reader = self.spark.read.schema(schema)
        path = self.path(table)
        if cycle_id is not None and table != "commits":
            reader = reader.option("basePath", path)
            path = os.path.join(path, f"cycle_id={cycle_id}")
        try:
            df = reader.parquet(path)
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return self.spark.createDataFrame([], schema)
        return check_schema(df, schema, f"store table {table}")

    def read(self, table: str) -> DataFrame:
        """The committed rows of ``table`` under its declared schema."""
        if table == "commits":
            rows = self.read_all("commits")
            return rows.join(self._last_attempts(rows), ["cycle_id", ATTEMPT], "left_semi").drop(ATTEMPT)
        self._check_stored(table)
        rows = self.read_all(table).join(self.committed_attempts(), ["cycle_id", ATTEMPT], "left_semi")
        rows = rows.select(*TABLES[table].fieldNames())
        if table == "changes" and self.generation != FIRST_GENERATION:
            rows = rows.union(read_table(self.spark, self.path("log"), CHANGE_LOG, "compacted log"))
        return rows

    def _check_stored(self, table: str) -> None:
        """Fail if any stored file lacks a declared column, has another one or
        holds a column under another type."""
        try:
            stored = read_files(self.spark, self.path(table), f"store table {table}", recursiveFileLookup="true")
        except AnalysisException as err:
            if any(x in str(err) for x in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
                return
            raise
        check_schema(stored, StructType([f for f in TABLES[table].fields if f.name != "cycle_id"]), f"store table {table}")

    def keep_empty_cycles(self, cycles: list[int]) -> None:
        """Give each of these cycles its own partition of changes and removals for the
        current attempt where it had no rows to write. The empty file is written once
        and copied."""
        sc = self.spark.sparkContext
        for table in ("changes", "removals"):
            folders = [os.path.join(self.path(table), f"cycle_id={c}", f"{ATTEMPT}={self._attempt}") for c in cycles]
            empty = [f for f in folders if not self._exists(f)]
            template = os.path.join(self.path("_empty"), table)
            if empty and not self._exists(template):
                columns = StructType([f for f in TABLES[table].fields if f.name != "cycle_id"])
                self.spark.createDataFrame([], columns).coalesce(1).write.mode("overwrite").parquet(template)
            for folder in empty:
                files, source = self._files(template)
                (part,) = (f.getPath() for f in files.listStatus(source) if f.getPath().getName().startswith("part-"))
                target = sc._jvm.org.apache.hadoop.fs.Path(folder, part.getName())
                sc._jvm.org.apache.hadoop.fs.FileUtil.copy(files, part, files, target, False, sc._jsc.hadoopConfiguration())

    def write(self, table: str, df: DataFrame, rebalance: bool = True) -> None:
        """Append ``df`` (which carries ``cycle_id``) to ``table`` as rows of
        the current attempt. Nothing already stored is touched.

        The rebalance hint lets adaptive execution group rows by cycle into
        evenly sized tasks, so a cycle gets a few well-sized files instead of
        one small file per upstream task, and a large cycle is still split.
        Tables of one row per cycle skip it.
        """
        if self._attempt is None:
            self.begin()
        schema = TABLES[table]
        out = check_schema(df, schema, f"store table {table}").withColumn(ATTEMPT, F.lit(self._attempt))
        if table == "commits":
            # A handful of rows per cycle: plain files in one folder, so finding
            # the finished cycles is a single listing, not one per cycle.
            out.coalesce(1).write.mode("append").parquet(self.path(table))
            return
        if rebalance:
            out = out.hint("rebalance", "cycle_id")
        out.write.mode("append").partitionBy("cycle_id", ATTEMPT).parquet(self.path(table))

    def write_cycle(self, table: str, df: DataFrame, cycle: int) -> None:
        """Write one cycle's rows as its own partition, also when there are none."""
        rows = check_schema(df, TABLES[table], f"store table {table}").drop("cycle_id")
        rows.write.parquet(os.path.join(self.path(table), f"cycle_id={cycle}", f"{ATTEMPT}={self._attempt}"))

    # -- cycles ---------------------------------------------------------------
    @staticmethod
    def _last_attempts(commits: DataFrame) -> DataFrame:
        last = F.max(F.struct("committed_at", ATTEMPT))
        return commits.groupBy("cycle_id").agg(last[ATTEMPT].alias(ATTEMPT))

    def committed_attempts(self) -> DataFrame:
        """The attempt that counts for each finished cycle (one row per cycle)."""
        return self._last_attempts(self.read_all("commits"))

    def committed(self) -> DataFrame:
        """Finished cycles (one row each)."""
        return self.committed_attempts().select("cycle_id")

    def latest_cycle(self, before: int | None = None) -> int | None:
        """The greatest finished cycle (below ``before``), or ``None`` if there is none."""
        commits = self.read_all("commits")
        if before is not None:
            commits = commits.where(F.col("cycle_id") < before)
        return commits.agg(F.max("cycle_id")).first()[0]

    def commit(self, cycles: DataFrame, as_of=None) -> None:
        """Mark the cycles in ``cycles`` (a ``cycle_id`` column) as finished by
        the current attempt, which ends it."""
        stamp = timestamp_literal(as_of) if as_of is not None else F.localtimestamp()
        rows = cycles.select("cycle_id").distinct().select("cycle_id", stamp.alias("committed_at"))
        self.write("commits", rows, rebalance=False)
        self._attempt = None

    # -- snapshots ------------------------------------------------------------
    def snapshot(self, cycle_id: int) -> DataFrame:
        """The stored snapshot of a cycle (16 columns plus ``cycle_id``); only
        that cycle's folder is read."""
        rows = self.read_all("snapshots", cycle_id)
        attempts = self.committed_attempts().where(F.col("cycle_id") == cycle_id)
        return rows.join(attempts, ["cycle_id", ATTEMPT], "left_semi").select(*STORED_SNAPSHOT.fieldNames())

    def latest_snapshot(self) -> DataFrame | None:
        """The snapshot of the latest finished cycle; ``None`` if the store is
        empty or that snapshot was cleared (has no rows)."""
        latest = self.latest_cycle()
        if latest is None:
            return None
        snap = self.snapshot(latest)
        if snap.isEmpty():
            return None
        return snap

    def store_snapshot(self, snapshot: DataFrame) -> None:
        """Write snapshot cycles (rows with ``cycle_id``) and commit them.

        Used to seed a store with an existing snapshot or a bootstrap.
        """
        self.begin()
        self.write("snapshots", snapshot)
        self.commit(snapshot)

    def clear_snapshot(self, after: int | None = None) -> DataFrame:
        """Write an empty snapshot as the newest finished cycle, so the next
        cycle bootstraps from the current view. Earlier cycles stay as they are.
        ``after`` names a later cycle kept outside the store, if any. Returns
        the (empty) new snapshot."""
        latest = self.latest_cycle()
        if after is not None and (latest is None or after > latest):
            latest = after
        nxt = 0 if latest is None else latest + 1
        self.begin()
        cycles = self.spark.range(1).select(F.lit(nxt).cast("bigint").alias("cycle_id"))
        self.commit(cycles)
        return self.snapshot(nxt)

    # -- change log -----------------------------------------------------------
    def appended(self) -> DataFrame:
        """Every change-log row of finished cycles, before purges."""
        return self.read("changes").select(*CHANGE_LOG.fieldNames())

    def removals(self) -> DataFrame:
        """Keys found gone, per finished cycle."""
        return self.read("removals").select(*REMOVALS.fieldNames())

    def visible_log(self) -> DataFrame:
        """The visible change log: appended rows of finished cycles whose key was
        not removed at a later finished cycle; no time filter.

        Removals are reduced to the latest cycle per key (combined map-side)
        before the join, so a key removed many times adds one row.
        """
        last = self.removals().groupBy("shipment_ref").agg(F.max("cycle_id").alias("__last_removal"))
        log = self.appended().join(last, "shipment_ref", "left")
        keep = F.col("__last_removal").isNull() | (F.col("__last_removal") < F.col("cycle_id"))
        return log.where(keep).select(*CHANGE_LOG.fieldNames())

    def purged(self) -> DataFrame:
        """Appended rows hidden by a later removal of their key, with the first
        such removal as ``removed_cycle_id``.

        Log rows and removals of a key are merged and scanned backwards over
        cycles with a running minimum, so no row is paired with every removal.
        """
        cols = CHANGE_LOG.fieldNames()
        rows = self.appended().select(*cols, F.lit(None).cast("bigint").alias("__removed"))
        rem = self.removals().select(
            "shipment_ref",
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in CHANGE_LOG.fields if f.name not in ("shipment_ref", "cycle_id")],
            "cycle_id",
            F.col("cycle_id").alias("__removed"),
        )
        merged = rows.unionByName(rem.select(*cols, "__removed"))
        back = (
            Window.partitionBy("shipment_ref")
            .orderBy(F.col("cycle_id").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        marked = merged.withColumn("removed_cycle_id", F.min("__removed").over(back))
        return marked.where(F.col("__removed").isNull() & F.col("removed_cycle_id").isNotNull()).select(
            *cols, "removed_cycle_id"
        )

    # -- compaction -----------------------------------------------------------
    def compact(self) -> str | None:
        """Shrink the state to the latest snapshot and the visible log.

        Readers and the next poll see the same rows before and after; older snapshots
        and purged log rows are gone for good. No poll may run meanwhile. The replaced
        generation's files are deleted if this store object has written all of them.
        Otherwise they stay, and their folder is returned for the storage's own clean-up.
        """
        latest = self.latest_cycle()
        if latest is None:
            return None
        old = self.generation
        new = ChangeStore(self.spark, self.root)
        new._generation = f"generation-{uuid.uuid4().hex}"
        self.visible_log().hint("rebalance").write.parquet(new.path("log"))
        new.begin()
        new.write("snapshots", self.snapshot(latest))
        new.write("commits", self.read("commits").where(F.col("cycle_id") == latest))
        row = self.spark.range(1).select(F.lit(new.generation).alias("generation"), F.localtimestamp().alias("published_at"))
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "generations"))
        replaced = os.path.join(self.root, old)
        self._generation, self._attempt = new.generation, None
        self._own_generations.add(new.generation)
        if old not in self._own_generations:
            return replaced
        files, where = self._files(replaced)
        files.delete(where, True)
        return None
