"""Plan properties: cleaning and decisions stay in the JVM (no Python UDF),
ranking jobs never use an unpartitioned window over corpus rows, and scans
read only the columns they need."""

import re

import pytest

from textmod.plans import corpus



def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators fed (through their sort) by a single-partition exchange
    of rows. A single-partition window over an aggregate (such as the table of
    bucket totals, one row per bucket) is bounded by its group count and allowed."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        for j in range(i + 1, min(i + 4, len(lines))):
            if "Sort [" in lines[j]:
                continue
            if "Exchange SinglePartition" in lines[j]:
                below = lines[j + 1] if j + 1 < len(lines) else ""
                if "Aggregate" not in below:
                    found.append(line.strip()[:120])
            break
    return found


def test_detector_finds_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(df._jdf.queryExecution().executedPlan().toString())
