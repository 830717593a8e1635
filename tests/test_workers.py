"""Python helpers reach workers that cannot import this package."""

import os
import subprocess
import sys
import tempfile

from tests.compare import data_dir

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from panelkit.plans import burden, cases_reports
print(cases_reports.doubling_time(spark, {src!r}).count(), cases_reports.reporting_anomalies(spark, {src!r}).count(),
      burden.epidemic_waves(spark, {src!r}).count())
spark.stop()
"""


def test_udf_jobs_run_from_a_foreign_working_folder():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    workdir = tempfile.mkdtemp(prefix="panelkit-foreign-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = SCRIPT.format(root=root, src=data_dir("sf0.001"))
    done = subprocess.run([sys.executable, "-c", script], cwd=workdir, env=env, capture_output=True, text=True,
                          timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    counts = [int(x) for x in done.stdout.split()[-3:]]
    assert counts[0] > 0 and counts[2] > 0
