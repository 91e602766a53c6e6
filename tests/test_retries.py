"""Task retries must not duplicate sink rows or observed counts."""

from __future__ import annotations

import json
import os
import subprocess
import sys


def test_sinks_and_metrics_survive_failed_attempts() -> None:
    script = os.path.join(os.path.dirname(os.path.abspath(__file__)), "retry_run.py")
    done = subprocess.run([sys.executable, script], capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    result = json.loads(done.stdout.strip().splitlines()[-1])
    assert result["row_sink"] == result["row_sink_distinct"] == 400
    assert result["partition_sink"] == result["partition_sink_distinct"] == 400
    assert result["lengths"] == [[2, 10], [3, 90], [4, 300]]
    assert result["observed_n"] == 400 and result["copy"] == 400
    assert result["observed_total"] == 20 + sum(range(400))
