"""The settings that jobs need, on a Spark installation without any of its own."""

import os
import subprocess
import sys

PLAIN = """
from inmuebla.session import build_session, checkpoint_root
from inmuebla.plans import maps

spark = build_session("local[2]")
assert maps.house_price_m2_grid(spark, {data!r}).count() > 0
assert checkpoint_root(spark) == checkpoint_root(spark)
"""


def test_a_job_runs_on_a_plain_installation(small, scratch):
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", PLAIN.format(data=small)], cwd=here, env=os.environ | {"SPARK_CONF_DIR": scratch},
                         capture_output=True, text=True, timeout=600)
    assert run.returncode == 0, run.stderr[-2000:]
