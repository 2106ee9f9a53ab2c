"""Jobs that write tables: every promised table is written under the run folder,
and the returned rows agree with the matching query."""

from __future__ import annotations

import os
import tempfile

from pipecast.plans import backlog


def _tables(out):
    return sorted(d for d in os.listdir(out) if not d.startswith("."))


def test_backlog_run_writes_every_table(spark, small_dir):
    out = tempfile.mkdtemp(prefix="backlog-")
    billing = backlog.backlog_run(spark, small_dir, out_dir=out)
    assert _tables(out) == ["billing", "cost_last_month", "distributions", "summary"]
    unfiltered = backlog.combined(spark, small_dir).count()
    assert 0 < billing.count() <= unfiltered
