"""The command line runs a report job end to end in its own local session."""

import glob
import os
import subprocess
import sys


def test_sales_report_from_the_command_line(data_root, tmp_path):
    out = str(tmp_path / "reports")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-m", "branchmart.cli", "sales-report",
                           "--tables", os.path.join(data_root, "sf0.001"), "--out", out, "--master", "local[2]"],
                          capture_output=True, text=True, timeout=600, env=env)
    assert done.returncode == 0, done.stderr[-2000:]
    assert glob.glob(f"{out}/fecha/*.txt") and glob.glob(f"{out}/pivot-2025-05-30/*.csv")
    assert glob.glob(f"{out}/detail/*.xlsx")
