"""Stored tables that are updated by key without writing the rest of them again.

Rows are dealt into buckets by a hash of their key. An update writes only the
buckets that hold its keys, into a folder of its own, and then a small list that
names the folder of every bucket. Readers follow the newest complete list, so they never see half an
update, and one that is cut off leaves the table as it was. Doing the same version again
starts from the version before it and gives the same table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"


class KeyedTable:
    """A table under ``root`` whose rows are found and replaced by ``keys``.

    The number of buckets is ``buckets``, or else the session's setting ``paddock.buckets``, and has to stay
    the same for a table. An update writes at most one bucket for every key it touches, so
    large tables want many: a bucket should be a small part of what a task handles.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int | None = None):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        self.buckets = buckets or int(spark.conf.get("paddock.buckets", "16"))
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/lists")
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        if not self._files.exists(self._folder):
            return []
        return sorted(int(f.getPath().getName()) for f in self._files.listStatus(self._folder))

    def _list(self, version: int | None) -> dict | None:
        """The newest complete list up to ``version``."""
        for found in reversed(self.versions()):
            if version is None or found <= version:
                stream = self._files.open(self.spark._jvm.org.apache.hadoop.fs.Path(self._folder, str(found)))
                try:
                    return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                except ValueError:
                    continue  # cut off while it was written
                finally:
                    stream.close()
        return None

    def _bucket(self) -> Column:
        # As text, so that the same number has one bucket whatever its type.
        return F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _touched(self, keys: DataFrame) -> list[int]:
        return [r[0] for r in keys.select(self._bucket()).distinct().collect()]

    def _load(self, listed: dict, buckets: Sequence[int] | None = None) -> DataFrame:
        wanted = [(b, v) for b, v in listed["buckets"].items() if buckets is None or int(b) in buckets]
        schema = StructType.fromJson(listed["schema"])
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/rows/{v}/{BUCKET}={b}" for b, v in wanted])

    def read(self, version: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        """The table as of ``version`` (the newest by default), or None before its first version.

        With ``keys``, a frame with the key columns, only their rows, from their buckets.
        """
        listed = self._list(version)
        if listed is None:
            return None
        if keys is None:
            return self._load(listed)
        return self._load(listed, self._touched(keys)).join(keys.select(*self.keys).distinct(), self.keys, "left_semi")

    def replace(self, version: int, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Version ``version``: the one before it, with ``rows`` in place of all rows of ``keys``. Returns the table.

        ``rows`` may only hold keys of ``keys``; a key without rows is removed. Null keys aren't stored.
        """
        before = self._list(version - 1)
        touched = self._touched(keys)
        listed = before or {"schema": rows.schema.jsonValue(), "buckets": {}}
        if touched:
            others = self._load(listed, touched).join(keys.select(*self.keys).distinct(), self.keys, "left_anti")
            content = others.unionByName(rows.dropna(subset=self.keys)).withColumn(BUCKET, self._bucket())
            path = f"{self.root}/rows/{version}"
            content.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
            written = self._files.listStatus(self.spark._jvm.org.apache.hadoop.fs.Path(path))
            names = [f.getPath().getName() for f in written]
            kept = {b: v for b, v in listed["buckets"].items() if int(b) not in touched}
            listed = listed | {"buckets": kept | {n.split("=")[1]: version for n in names if n.startswith(BUCKET)}}
        stream = self._files.create(self.spark._jvm.org.apache.hadoop.fs.Path(self._folder, str(version)), True)
        stream.write(json.dumps(listed).encode())
        stream.close()
        return self._load(listed)

    def changes(self, before: int, after: int, identity: Sequence[str]) -> DataFrame:
        """Rows inserted, updated, deleted and unchanged between two versions, told apart by the ``identity`` columns.

        Only buckets written in between are compared; the rows of all others are counted.
        """
        new, identity = self._list(after), list(identity)
        old = self._list(before) or new | {"buckets": {}}
        same = {b for b, v in new["buckets"].items() if old["buckets"].get(b) == v}
        differ = [int(b) for b in (new["buckets"].keys() | old["buckets"].keys()) - same]

        def packed(listed: dict, name: str) -> DataFrame:
            return self._load(listed, differ).select(*identity, F.struct(*[c for c in sorted(StructType.fromJson(new["schema"]).names) if c not in identity]).alias(name))

        both = packed(old, "old").join(packed(new, "new"), identity, "full_outer")
        kept = self._load(new, [int(b) for b in same]).select(F.count("*")).scalar() if same else F.lit(0)
        return both.agg(
            F.count_if(F.col("old").isNull()).alias("inserted"),
            F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"),
            F.count_if(F.col("new").isNull()).alias("deleted"),
            F.count_if(F.col("old").eqNullSafe(F.col("new"))).alias("unchanged"),
        ).withColumn("unchanged", F.col("unchanged") + kept)
