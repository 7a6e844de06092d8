"""Distribute this package's code to the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from tillscope.sources.folders import new_shared_path

_shipped_contexts = WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package as a zip, once per application, so executors need not install it."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        archive_uri = f"{new_shared_path(spark, 'code')}/{package_dir.name}.zip"
        path = spark._jvm.org.apache.hadoop.fs.Path(archive_uri)
        stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
            path, False
        )
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(archive_uri)
        _shipped_contexts.add(spark.sparkContext)
