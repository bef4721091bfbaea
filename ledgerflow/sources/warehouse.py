"""A Parquet warehouse with staged, all-or-nothing table refreshes.

An overwrite of a Parquet folder is not atomic and cannot read its own
target. Instead every refresh writes each table to a new version folder,
validates what was written, and then publishes all new versions together by
writing one small manifest. Readers always follow the newest complete
manifest, so a failed run leaves every table as it was. One writer at a
time is assumed.

Layout under ``root``::

    tables/<table>/<version id>/part-*.parquet   data of one version
    _manifests/version=<n>/part-*.json           (table, part) -> folder
    etl_log/part-*.parquet                       append-only audit table

A table is the union of its parts. Full refreshes publish one part; streams
append a part per batch and replace them all by one part now and then.

Merges into a standing table append a part per run, which holds a new version of
each row that the run touched. These parts are bucketed by the table's key,
so versions of a row meet without a shuffle, and readers see the newest ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.operators.conform import CONTRACTS

_MANIFEST_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("part", StringType()), StructField("path", StringType())]
)
# Refreshes and merges write whole tables anew, so their versions are packed tightly.
COMPRESSION = "zstd"
# Part name of a table stored as one version folder.
WHOLE = "all"
# Start of the names of parts that hold row versions, as in run-000003-of-16 for 16 buckets.
RUN = "run-"
QUARANTINE = "quarantine_"
# What a row version holds besides the table's columns: the line it came from, why it is set aside, the run that
# wrote it, whether it replaces an earlier version, whether that was set aside and this isn't or the other way
# round, and by how much it changes the number of accepted rows.
VERSION_COLUMNS = {
    "file_name": "string", "line_no": "bigint", "reasons": "array<string>",
    "run": "int", "again": "boolean", "turned": "boolean", "added": "int",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def newest(versions: DataFrame, key: str) -> DataFrame:
    """The versions that no later run has replaced."""
    later = versions.where("again").select(F.col(key).alias("_key"), F.col("run").alias("_run")).hint("shuffle_hash")
    return versions.join(later, (F.col(key) == F.col("_key")) & (F.col("_run") > F.col("run")), "left_anti")


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Table -> part -> folder, as last read or written by this (single) writer.
        self._cache: dict[str, dict[str, str]] | None = None
        # Data folders that this object wrote, and the folders each of its manifests named.
        self._written: set[str] = set()
        self._named: list[set[str]] = []

    @property
    def manifest_root(self) -> str:
        return f"{self.root}/_manifests"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/etl_log"

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def _subfolders(self, path: str, prefix: str) -> list[str]:
        """What follows ``prefix`` in the names of the folders under ``path``."""
        if not self._exists(path):
            return []
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
        return [n.removeprefix(prefix) for n in names if n.startswith(prefix)]

    def _versions(self) -> list[int]:
        """Numbers of all manifests, newest first, those cut short by a crash too."""
        return sorted((int(v) for v in self._subfolders(self.manifest_root, "version=")), reverse=True)

    def version(self) -> int:
        """Number of the newest complete manifest (0 before the first)."""
        complete = (v for v in self._versions() if self._exists(f"{self.manifest_root}/version={v}/_SUCCESS"))
        return next(complete, 0)

    def _published(self) -> dict[str, dict[str, str]]:
        """Table -> part -> folder of the newest complete manifest."""
        if self._cache is None:
            self._cache = {}
            newest = self.version()
            if newest:
                manifest = self.spark.read.schema(_MANIFEST_SCHEMA).json(f"{self.manifest_root}/version={newest}")
                for table, part, path in manifest.collect():
                    self._cache.setdefault(table, {})[part] = path
        return self._cache

    def refresh(self) -> None:
        """Forget the cached manifest, e.g. after another writer published."""
        self._cache = None

    def parts(self, table: str) -> dict[str, str]:
        """Part name -> folder of each published part of ``table``."""
        return dict(self._published().get(table, {}))

    def exists(self, table: str) -> bool:
        return bool(self.parts(table))

    def read(self, table: str) -> DataFrame:
        """The published rows of ``table`` (empty, typed, if never loaded)."""
        paths = [path for _, path in sorted(self.parts(table).items())]
        if not paths:
            if table in CONTRACTS:
                # The limit tells the optimizer that there are no rows, so merges into a new table join nothing.
                return self.spark.createDataFrame([], CONTRACTS[table].schema).limit(0)
            raise KeyError(f"{table} has no published rows")
        owner = table.removeprefix(QUARANTINE)
        if owner in CONTRACTS and all(name.startswith(RUN) for name in self.parts(table)):
            rows = newest(self.read_versions(owner, paths), CONTRACTS[owner].key)
            if table == owner:
                return rows.where(F.size("reasons") == 0).select(CONTRACTS[table].columns)
            named = [F.lit(owner).alias("table_name"), F.col(CONTRACTS[owner].key).alias("key_value")]
            return rows.where(F.size("reasons") > 0).select(*named, *CONTRACTS[owner].columns, "file_name", "line_no", "reasons")
        return self.spark.read.parquet(*paths)

    def read_versions(self, table: str, paths: list[str]) -> DataFrame:
        """All row versions in parts of ``table``, known to Spark as bucketed by its key.

        Only tables of the catalog can be bucketed, so one is named there for a moment.
        """
        folder = paths[0].rsplit("/", 1)[0]
        runs = sorted(path.rsplit("/", 1)[1] for path in paths)
        buckets = runs[0].split("-of-")[1]
        columns = {f.name: f.dataType.simpleString() for f in CONTRACTS[table].schema.fields} | VERSION_COLUMNS
        name = f"ledgerflow_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {name} ({', '.join(f'`{c}` {kind}' for c, kind in columns.items())}) USING parquet"
            f" CLUSTERED BY (`{CONTRACTS[table].key}`) INTO {buckets} BUCKETS LOCATION '{folder}/{{{','.join(runs)}}}'"
        )
        try:
            return self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def stage_versions(self, table: str, df: DataFrame, buckets: int) -> str:
        """Write row versions of ``table`` as a new, unpublished part in buckets of its key.

        Rows should be dealt to ``buckets`` tasks by the key, so that each writes one file.
        """
        name = f"ledgerflow_{uuid.uuid4().hex}"
        path = f"{self.root}/tables/{table}/{uuid.uuid4().hex}-of-{buckets}"
        columns = [*CONTRACTS[table].columns, *VERSION_COLUMNS]
        writer = df.select(columns).write.format("parquet").options(path=path, compression=COMPRESSION)
        writer.bucketBy(buckets, CONTRACTS[table].key).saveAsTable(name)
        # The files stay, as the table was given their place.
        self.spark.sql(f"DROP TABLE {name}")
        self._written.add(path)
        return path

    def stage(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new, unpublished version of ``table``."""
        path = f"{self.root}/tables/{table}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._written.add(path)
        return path

    def stage_counted(self, table: str, df: DataFrame) -> tuple[str, int]:
        """Stage ``df`` and return its folder and number of rows, counted by the tasks that write."""
        seen = Observation()
        path = self.stage(table, df.observe(seen, F.count(F.lit(1)).alias("rows")))
        return path, seen.get["rows"]

    def stage_parts(self, table: str, df: DataFrame, *by: str) -> dict[tuple[str, ...], str]:
        """Write ``df`` split by the values of columns; the folder of each combination that has rows."""
        path = f"{self.root}/tables/{table}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*by).parquet(path, compression=COMPRESSION)
        folders = {(): path}
        for column in by:
            folders = {
                (*values, value): f"{folder}/{column}={value}" for values, folder in folders.items() for value in self._subfolders(folder, f"{column}=")
            }
        self._written.update(folders.values())
        return folders

    def read_staged(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def publish(
        self,
        staged: dict[str, str | None] | None = None,
        parts: dict[str, dict[str, str | None]] | None = None,
    ) -> int:
        """Make staged versions current, all together, in one manifest.

        ``staged`` replaces whole tables (None empties one). ``parts``
        replaces only the named parts of appended tables (None
        removes a part). Returns the new manifest number, which is above that
        of any manifest a crash cut short.
        """
        tables = {t: dict(ps) for t, ps in self._published().items()}
        for table, path in (staged or {}).items():
            if path is None:
                path = self.stage(table, self.read(table).limit(0))
            tables[table] = {WHOLE: path}
        for table, changes in (parts or {}).items():
            current = tables.setdefault(table, {})
            current.pop(WHOLE, None)
            for part, path in changes.items():
                if path is None:
                    current.pop(part, None)
                else:
                    current[part] = path
        version = max(self._versions(), default=0) + 1
        rows = [(t, part, p) for t, ps in sorted(tables.items()) for part, p in sorted(ps.items())]
        manifest = self.spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1)
        manifest.write.mode("errorifexists").json(f"{self.manifest_root}/version={version}")
        self._cache = tables
        self._named.append({p for _, _, p in rows})
        return version

    def sweep(self, keep: int = 2) -> int:
        """Delete data that this object wrote and its last ``keep`` manifests don't name.

        Readers of the tables before the last publication can finish. Call it
        between runs: staged data that isn't published yet goes too. Returns the number
        of folders. What earlier processes left is listed by ``unnamed``.
        """
        self._named = self._named[-keep:]
        doomed = self._written.difference(*self._named) if self._named else set()
        for path in doomed:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._written -= doomed
        return len(doomed)

    def unnamed(self) -> list[str]:
        """Versions under the root that the present manifest doesn't name, for a retention job of their owner."""
        named = [p for parts in self._published().values() for p in parts.values()]
        versions = [f"{self.root}/tables/{t}/{v}" for t in self._subfolders(f"{self.root}/tables", "") for v in self._subfolders(f"{self.root}/tables/{t}", "")]
        return [v for v in versions if not any(p == v or p.startswith(f"{v}/") for p in named)]

    def append_audit(self, events: DataFrame) -> None:
        """Append audit rows to the ``etl_log`` table."""
        events.write.mode("append").parquet(self.audit_path)

    def read_audit(self) -> DataFrame:
        if not self._exists(self.audit_path):
            return self.spark.createDataFrame([], CONTRACTS["etl_log"].schema)
        return self.spark.read.parquet(self.audit_path)
