"""The command line runs an analysis into a folder."""

from __future__ import annotations

import os
import tempfile

from tillroll.__main__ import find_analysis, main


def test_query_command_writes_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-cli-")
    main(["query", "order_status_breakdown", sf001, out])
    back = spark.read.parquet(os.path.join(out, "order_status_breakdown"))
    assert back.count() == find_analysis("order_status_breakdown")(spark, sf001).count()
