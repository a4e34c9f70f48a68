"""Every module imports without a running Spark session."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import reelscope

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(reelscope.__path__, "reelscope.")]
    assert "reelscope.operators.audio" in names
    code = ("import importlib, sys\n"
            f"for n in {names!r}: importlib.import_module(n)\n"
            "from pyspark import SparkContext\n"
            "assert SparkContext._active_spark_context is None\n")
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True,
                          timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
