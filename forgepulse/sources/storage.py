"""Files and folders on the storage behind a Spark session (Hadoop API)."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Storage:
    """Directory operations on the storage behind ``spark``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._path(path)
        fs.mkdirs(p)

    def move(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``; the parent of ``dst`` is created."""
        fs, s = self._path(src)
        _, d = self._path(dst)
        fs.mkdirs(d.getParent())
        if not fs.rename(s, d):
            raise OSError(f"could not move {src} to {dst}")

    def write_text(self, path: str, text: str, overwrite: bool = True) -> bool:
        """Write a small file beside ``path`` and rename it over, so that readers
        and restarts see the old text or the new one, never a part.

        Without ``overwrite`` a file that exists stays, and the result is False.
        """
        part = f"{path}.{uuid.uuid4().hex[:8]}.part"
        fs, p = self._path(part)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        target = self._jvm.org.apache.hadoop.fs.Path(path)
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        option = self.spark.sparkContext._gateway.new_array(rename, 1)
        option[0] = rename.OVERWRITE if overwrite else rename.NONE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), self._conf)
        try:
            context.rename(fs.makeQualified(p), fs.makeQualified(target), option)
        except Py4JJavaError as error:
            if overwrite or "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                raise
            fs.delete(p, False)
            return False
        return True

    def read_text(self, path: str) -> str | None:
        fs, p = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_files(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile())

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())
