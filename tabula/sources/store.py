"""Namespaced table and model store on shared storage.

A namespace is a Spark database whose folder holds the jobs' result tables
(Parquet) and models.  Nothing is overwritten: each write goes to a folder of
its own and then adds a commit, a small file that lists the folders which make
up the table from then on.  Readers take the newest complete commit, so any
number of jobs can replace and read one table or model at the same time.
"""

from __future__ import annotations

import hashlib
import json
import re
import threading
import uuid
from collections.abc import Callable
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabula.session import store_root

VERSION = "version"
_committing = threading.Lock()


def dataset_namespace(base: str, prefix: str = "tabula") -> str:
    """A namespace name tied to one input folder, so models fitted on one
    dataset are never scored against another."""
    tail = re.sub(r"[^0-9a-zA-Z]+", "_", base.rstrip("/").split("/")[-1]).strip("_").lower()
    digest = hashlib.md5(base.rstrip("/").encode()).hexdigest()[:8]
    return f"{prefix}_{tail}_{digest}"


class Store:
    """Tables and models of one namespace under the store root."""

    def __init__(self, spark: SparkSession, namespace: str, root: str | None = None):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"invalid namespace name: {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        self.root = (root or store_root(spark)).rstrip("/")
        self.written: set[tuple[str, str]] = set()  # (table, version folder) written through this object

    @classmethod
    def for_dataset(cls, spark: SparkSession, base: str) -> "Store":
        return cls(spark, dataset_namespace(base))

    @property
    def location(self) -> str:
        return f"{self.root}/{self.namespace}.db"

    def create_namespace(self, if_not_exists: bool = True) -> "Store":
        """Create the namespace; without ``if_not_exists`` an existing one is an error."""
        guard = "IF NOT EXISTS " if if_not_exists else ""
        self.spark.sql(
            f"CREATE DATABASE {guard}`{self.namespace}` LOCATION '{self.location}'"
        )
        return self

    # files --------------------------------------------------------------
    def _path(self, path: str):
        """A path on the store's file system, and that file system."""
        jvm = self.spark._jvm
        found = jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        """File and folder names in ``folder``; none if it does not exist."""
        path, files = self._path(folder)
        return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []

    # commits ------------------------------------------------------------
    def _read_commit(self, table: str, name: str) -> dict | None:
        """What commit ``name`` says; None while it is still being written."""
        path, files = self._path(f"{self.location}/_commits/{table}/{name}")
        stream = files.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def commit_of(self, table: str) -> dict | None:
        """The newest complete commit of ``table``: its ``folders`` and ``inputs``; None if there is none."""
        for name in reversed([n for n in self._names(f"{self.location}/_commits/{table}") if n.isdigit()]):
            if found := self._read_commit(table, name):
                return found
        return None

    def _commit(self, table: str, version: str, inputs: dict, replaced: set[str] | None) -> None:
        """Make ``version`` the newest state of ``table``, beside all partition folders of the state before except ``replaced``, if given.

        A commit's number is taken by creating its file, so of two writers one
        comes second and builds on the first.
        """
        while True:
            with _committing:
                names = [n for n in self._names(f"{self.location}/_commits/{table}") if n.isdigit()]
                folders = [version]
                if replaced is not None:
                    before = (self.commit_of(table) or {"folders": []})["folders"]
                    folders = [f for b in before for f in self._partitions(table, b) if f.split("/")[1] not in replaced]
                    folders += self._partitions(table, version)
                path, files = self._path(f"{self.location}/_commits/{table}/{int(names[-1]) + 1 if names else 0:012d}")
                try:
                    stream = files.create(path, False)
                except Py4JJavaError:
                    if files.exists(path):  # another process took the number
                        continue
                    raise
                stream.write(bytearray(json.dumps({"folders": folders, "inputs": inputs}).encode()))
                stream.close()
                return

    def _partitions(self, table: str, folder: str) -> list[str]:
        """The partition folders of a version folder, or the partition folder itself."""
        if "/" in folder:
            return [folder]
        return [f"{folder}/{n}" for n in self._names(f"{self.location}/{table}/{folder}") if "=" in n]

    def _write(self, df: DataFrame, table: str, partition_by=None, inputs=None, drop: list[str] | None = None) -> None:
        version = f"{VERSION}={uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{self.location}/{table}/{version}")
        self.written.add((table, version))
        replaced = None
        if drop is not None:
            replaced = {f.split("/")[1] for f in self._partitions(table, version)} | {f"{partition_by[0]}={value}" for value in drop}
        self._commit(table, version, inputs or {}, replaced)

    def _read(self, table: str, commit: dict, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        folders = [f"{self.location}/{table}/{f}" for f in commit["folders"]]
        if len(folders) == 1 and "/" not in commit["folders"][0]:
            return reader.parquet(folders[0])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return reader.option("basePath", f"{self.location}/{table}").parquet(*folders).drop(VERSION)

    # tables -------------------------------------------------------------
    def table_path(self, name: str) -> str:
        """Folder of a table that was last written whole."""
        folders = (self.commit_of(name) or {"folders": []})["folders"]
        if len(folders) != 1:
            raise ValueError(f"table {name!r} is not in one folder")
        return f"{self.location}/{name}/{folders[0]}"

    def write_table(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        replace_partitions: bool = False,
        inputs: dict[str, str] | None = None,
        drop: list[str] | None = None,
    ) -> None:
        """Store ``df`` as table ``name``, replacing any earlier one.

        Results already read from an earlier version stay readable.  SQL finds
        the table as ``namespace.name``.  With ``replace_partitions`` only the
        partitions present in ``df``, and those whose value is in ``drop``, are replaced, which makes a
        per-shard reload idempotent.  ``inputs`` describes what the table was made from.
        """
        self._write(df, name, partition_by, inputs, (drop or []) if replace_partitions else None)
        self._publish(name, df.schema)

    def _publish(self, name: str, schema: T.StructType) -> None:
        """Let SQL find the newest state of table ``name``, with the types of ``schema``."""
        while True:
            commit = self.commit_of(name)
            versions: dict[str, list[str]] = {}
            for folder in commit["folders"]:
                version, _, partition = folder.partition("/")
                versions.setdefault(version, []).append(partition)
            # folder names lose the type of a text column; other types are read as they were written
            columns = ", ".join(f"CAST(`{f.name}` AS string) AS `{f.name}`" if isinstance(f.dataType, T.StringType) else f"`{f.name}`" for f in schema)
            parts = []
            for version, partitions in versions.items():
                path = f"{self.location}/{name}/{version}"
                if not any(n.startswith("part-") or "=" in n for n in self._names(path)):
                    continue  # a partitioned table without a row has no file
                rows = f"SELECT {columns} FROM parquet.`{path}`"
                if partitions != [""]:
                    column = partitions[0].split("=")[0]
                    rows += f" WHERE `{column}` IN ({', '.join(repr(unquote(p.split('=', 1)[1])) for p in partitions)})"
                parts.append(rows)
            empty = f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`' for f in schema)} WHERE false"
            view, query = f"`{self.namespace}`.`{name}`", " UNION ALL ".join(parts) or empty
            try:
                if self.spark.catalog.tableExists(view):
                    self.spark.sql(f"ALTER VIEW {view} AS {query}")  # unlike CREATE OR REPLACE, this leaves no moment without a view
                else:
                    self.spark.sql(f"CREATE VIEW {view} AS {query}")
            except AnalysisException as error:
                if "ALREADY_EXISTS" not in (error.getCondition() or ""):
                    raise
                continue  # another job created the view just now
            if self.commit_of(name) == commit:
                return

    def read_table(self, name: str, schema=None) -> DataFrame:
        """Read table ``name``; pass ``schema`` for a partitioned table so its
        partition column keeps its declared type instead of an inferred one."""
        commit = self.commit_of(name)
        if commit is None:
            raise ValueError(f"no table named {name!r} in {self.namespace}")
        return self._read(name, commit, schema)

    def has_table(self, name: str) -> bool:
        return self.commit_of(name) is not None

    def remove_replaced(self) -> int:
        """Delete the versions written through this object that no newest state uses any more; returns their number.

        Only for a writer that knows that nobody still reads them.
        """
        gone = 0
        for table, version in sorted(self.written):
            current = (self.commit_of(table) or {"folders": []})["folders"]
            if not any(f.split("/")[0] == version for f in current):
                path, files = self._path(f"{self.location}/{table}/{version}")
                files.delete(path, True)
                self.written.discard((table, version))
                gone += 1
        return gone

    # models -------------------------------------------------------------
    def write_model_rows(self, name: str, rows: DataFrame) -> None:
        """Store the rows of model ``name``, replacing an earlier one."""
        self._write(rows, f"_models/{quote(name, safe='')}")

    def write_model_files(self, name: str, save: Callable[[str], None]) -> None:
        """Store a model that writes its own files: ``save`` gets an empty folder's path."""
        table, version = f"_models/{quote(name, safe='')}", f"{VERSION}={uuid.uuid4().hex}"
        save(f"{self.location}/{table}/{version}")
        self.written.add((table, version))
        self._commit(table, version, {}, None)

    def model_folder(self, name: str) -> str:
        """Folder of the newest files of model ``name``."""
        return self.table_path(f"_models/{quote(name, safe='')}")

    def model_version(self, name: str) -> str | None:
        """Names the stored state of model ``name``; None if there is none."""
        commit = self.commit_of(f"_models/{quote(name, safe='')}")
        return commit and commit["folders"][0]

    def model_rows(self, name: str) -> DataFrame:
        table = f"_models/{quote(name, safe='')}"
        return self._read(table, self.commit_of(table))

    def has_model(self, name: str) -> bool:
        return self.model_version(name) is not None
