"""A parquet table kept current by replacing rows by key.

Each streaming batch writes only the keys it changes, into a folder of its
own that carries the batch's number; stored files are never rewritten.
Reading takes, for every key, the rows of the newest batch that changed it.

A batch stopped partway leaves a folder without Spark's success file, which
readers pass over. Its replay writes a new folder; if the stop came after the
write, readers take only the replay's. So a stop at any point loses no key and
counts none twice. Once many folders have gathered, the current rows are merged into
a single one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from practice_atlas.session import child_names, path_exists, remove_staged, shared_dir

_BATCH, _REMOVED = "_batch", "_removed"
_CHANGES, _WHOLE = "changes", "whole"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType, merge_after: int = 32):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema
        self.merge_after = merge_after
        self._written: set[str] = set()
        self._merged: list[str] = []
        shared_dir(spark)

    def _folders(self) -> list[tuple[str, int, str]]:
        """Kind, batch number and path of each batch's last complete folder."""
        last: dict[tuple[str, int], int] = {}
        for name in child_names(self.spark, self.path):
            if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                kind, batch, attempt = name.split("-")
                last[kind, int(batch)] = max(int(attempt), last.get((kind, int(batch)), 0))
        return [(kind, batch, f"{self.path}/{kind}-{batch}-{attempt}") for (kind, batch), attempt in last.items()]

    def _current_paths(self, before: int | None) -> list[str]:
        """Folders that the rows as of ``before`` come from: the last merged
        one and all changes after it."""
        folders = [f for f in self._folders() if before is None or f[1] < before]
        merged = max((batch for kind, batch, _ in folders if kind == _WHOLE), default=-1)
        return [path for kind, batch, path in folders if batch > merged or (kind == _WHOLE and batch == merged)]

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        name = f"{kind}-{batch_id}-"
        attempts = [int(n.removeprefix(name)) for n in child_names(self.spark, self.path) if n.startswith(name)]
        path = f"{self.path}/{name}{max(attempts, default=0) + 1}"
        rows.withColumn(_BATCH, F.lit(batch_id).cast("long")).write.parquet(path)
        self._written.add(path)

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or those before batch ``before``."""
        paths = self._current_paths(before)
        stored = T.StructType(
            [*self.schema.fields, T.StructField(_REMOVED, T.BooleanType()), T.StructField(_BATCH, T.LongType())]
        )
        rows = self.spark.read.schema(stored).parquet(*paths) if paths else self.spark.createDataFrame([], stored)
        newest = F.max(_BATCH).over(Window.partitionBy(*self.keys))
        return (
            rows.withColumn("_newest", newest)
            .where((F.col(_BATCH) == F.col("_newest")) & ~F.col(_REMOVED))
            .select(*self.schema.fieldNames())
        )

    def upsert(self, rows: DataFrame, batch_id: int, keys_to_replace: DataFrame | None = None) -> None:
        """Replace every stored row of the keys in ``rows`` (and in
        ``keys_to_replace``, which may name keys that now have no rows)."""
        self._merge(batch_id)
        changes = rows.select(*self.schema.fieldNames(), F.lit(False).alias(_REMOVED))
        if keys_to_replace is not None:
            emptied = keys_to_replace.select(*self.keys).distinct().withColumn(_REMOVED, F.lit(True))
            changes = changes.unionByName(emptied, allowMissingColumns=True)
        self._write(changes, _CHANGES, batch_id)

    def _merge(self, batch_id: int) -> None:
        """Put the rows before this batch into one folder if they are spread
        over many. Folders merged the time before are removed only now, as
        readers may still have been using them, and only if written here."""
        paths = self._current_paths(batch_id)
        if len(paths) <= self.merge_after:
            return
        self._write(self.read(batch_id).withColumn(_REMOVED, F.lit(False)), _WHOLE, batch_id - 1)
        for path in self._merged:
            remove_staged(self.spark, path)
        self._merged = [path for path in paths if path in self._written]
