"""The command-line entry runs a job by name over a folder of tables."""

import os
import subprocess
import sys

from tests.compare import data_dir


def test_cli_runs_a_job(scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    cmd = [sys.executable, "-m", "kassaflow.jobs", "order_summary", data_dir("sf0.001")]
    cmd_params = [sys.executable, "-m", "kassaflow.jobs", "customer_info", data_dir("sf0.001"), "ids=[1, 2]"]
    conf = ["--conf", "spark.ui.enabled=false", "--conf", f"spark.checkpoint.dir={scratch}"]
    env["PYSPARK_SUBMIT_ARGS"] = " ".join(["--master", "local[2]", *conf, "pyspark-shell"])
    out = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600, cwd=scratch)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "product_list" in out.stdout
    with_params = subprocess.run(cmd_params, env=env, capture_output=True, text=True, timeout=600, cwd=scratch)
    assert with_params.returncode == 0, with_params.stderr[-2000:]
    assert "|1          |" in with_params.stdout and "|2          |" in with_params.stdout
    # Spark adds a per-application folder under the checkpoint folder.
    assert any(os.path.isdir(os.path.join(scratch, d, "tables")) for d in os.listdir(scratch))
