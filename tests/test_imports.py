"""Every module imports without a running Spark session."""

import os
import subprocess
import sys

SCRIPT = """
import importlib, pkgutil, chronofold
for m in pkgutil.walk_packages(chronofold.__path__, "chronofold."):
    importlib.import_module(m.name)
print("imported")
"""


def test_modules_import_without_session():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=root, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "imported" in out.stdout
