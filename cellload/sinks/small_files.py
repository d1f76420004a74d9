"""Small text files on whatever filesystem the session's paths lie on."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SmallFiles:
    """Markers and notes of a few bytes, written by the driver without a Spark job."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        place = self._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self._conf), place

    def names(self, folder: str) -> list[str]:
        """Names in a folder, sorted; none if it doesn't exist."""
        system, place = self._at(folder)
        if not system.exists(place):
            return []
        names = (status.getPath().getName() for status in system.listStatus(place))
        return sorted(n for n in names if not n.startswith("."))

    def create(self, path: str, text: str = "") -> bool:
        """Write a new file; False, and nothing written, if there is one already."""
        system, place = self._at(path)
        try:
            out = system.create(place, False)
        except Py4JJavaError as e:
            if "AlreadyExists" in e.java_exception.getClass().getName() or system.exists(place):
                return False
            raise
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        return True

    def read(self, path: str) -> str:
        system, place = self._at(path)
        source = system.open(place)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()
