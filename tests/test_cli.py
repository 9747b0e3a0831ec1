"""The command-line runner lists every job and runs one."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_run_writes_the_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="isotherm-cli-"), "result")
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run([sys.executable, "-m", "isotherm", "run", "yearly_max_temperature", sf0001,
                           "--out", out, "--master", "local[2]"], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() == 5
