"""The corpus operators run where workers cannot import this package."""

import os
import subprocess
import sys
import tempfile

from tests.compare import data_dir

SCRIPT = """
import sys, tempfile
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
folder = tempfile.mkdtemp(prefix="panelkit-corpus-")
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", folder).getOrCreate())
from panelkit.llm import queries
for job in (queries.quality_scores, queries.toxicity_scores, queries.contaminated_documents, queries.nearest_vectors,
            queries.main_page_text, queries.near_duplicates, queries.repeated_passages, queries.packed_sequences,
            queries.licence_notices, queries.source_audit, queries.vector_codes, queries.piece_tokens):
    print(job.__name__, len(job(spark, {src!r}).collect()))
spark.stop()
"""


def test_operators_run_from_a_foreign_working_folder():
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root, src=data_dir("sf0.001"))], env=env,
                          cwd=tempfile.mkdtemp(prefix="panelkit-foreign-"), capture_output=True, text=True, timeout=900)
    assert done.returncode == 0, done.stderr[-3000:]
    counts = dict(line.split() for line in done.stdout.splitlines())
    assert len(counts) == 12 and all(int(n) > 0 for n in counts.values())
