"""What jobs save for later runs, tied to the input and settings it came from.

A job writes each result to a folder of its own and then publishes it: a small
manifest, put in place by one rename, names the folder and what is to be known
about it. So a reader never meets half a result, and a stopped run leaves no
trace that matters. State of another input, or of the same tables after they
changed, lies elsewhere.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.session import checkpoint_root


def input_version(table: DataFrame) -> str:
    """A digest of the paths, sizes and times of the files behind ``table``."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("*")), F.sum("file_size")).first()
    return ":".join(map(str, row))


class JobState:
    """Published results of ``job`` over one version of its ``inputs`` with one group of ``settings``."""

    def __init__(self, spark: SparkSession, job: str, inputs: dict[str, DataFrame], **settings):
        self.spark = spark
        self.identity = {"job": job, "settings": settings, "inputs": {name: input_version(df) for name, df in inputs.items()}}
        digest = hashlib.sha256(json.dumps(self.identity, sort_keys=True).encode()).hexdigest()[:20]
        self.folder = f"{checkpoint_root(spark)}/textlens/{job}/{digest}"

    def new_path(self, name: str) -> str:
        """A folder that no other run uses."""
        return f"{self.folder}/{name}-{uuid.uuid4().hex}"

    def publish(self, name: str, **facts) -> dict:
        """Make ``facts`` (a path among them, say) what :meth:`find` returns for ``name``."""
        fs, options = self._file_system()
        draft = self._path(f"{name}-{uuid.uuid4().hex}.draft")
        out = fs.create(draft)
        out.write(bytearray(json.dumps({**self.identity, "facts": facts}, indent=1).encode()))
        out.close()
        context = self.spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), fs.getConf())
        context.rename(draft, self._path(f"{name}.json"), options)
        return facts

    def find(self, name: str) -> dict | None:
        """The facts last published under ``name``, or None."""
        fs, _ = self._file_system()
        path = self._path(f"{name}.json")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)["facts"]

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def _file_system(self):
        sc = self.spark.sparkContext
        rename = sc._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename")
        options = sc._gateway.new_array(getattr(sc._jvm.org.apache.hadoop.fs.Options, "Rename"), 1)
        options[0] = rename.getEnumConstants()[1]  # OVERWRITE
        return self._path("x").getFileSystem(sc._jsc.hadoopConfiguration()), options
