"""Makes this package importable by Python functions that run on executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import loghaven

_NAME = "loghaven-modules.zip"


def ship_package(spark: SparkSession) -> None:
    """Send the package's modules to the executors, once per application, so that jobs
    with Python functions run on clusters where it is not installed."""
    context = spark.sparkContext
    if _NAME in context._python_includes:
        return
    root = os.path.dirname(os.path.abspath(loghaven.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="loghaven-"), _NAME)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.join("loghaven", os.path.relpath(path, root)))
    context.addPyFile(archive)
