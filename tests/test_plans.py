"""Plan properties: Python only through Arrow batches, and no window without
a partition except over the small bucket tables built for exact ranks."""

import re

import pytest

from polarity.operators.corpus import hash_order_rank
from polarity.plans import corpus


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()

PARTITIONED_TAIL = re.compile(r"\], \[([^\[\]]*)\], \[([^\[\]]*)\]$")
ORDER_TAIL = re.compile(r"\], \[([^\[\]]*)\]$")


def unpartitioned_window_orders(plan: str) -> list[str]:
    """Order specs of Window operators without partition columns.  Empty
    lists are not printed, so ``Window [exprs], [x]`` is either a partition
    (no order) or an order (no partition); orders carry ASC or DESC."""
    out = []
    for line in plan.splitlines():
        line = line.strip()
        if "Window [" not in line or "WindowGroupLimit" in line:
            continue
        tail = PARTITIONED_TAIL.search(line)
        if tail and " ASC" not in tail.group(1) and " DESC" not in tail.group(1):
            continue
        last = ORDER_TAIL.search(line)
        if last and " ASC" not in last.group(1) and " DESC" not in last.group(1):
            continue
        out.append(last.group(1) if last else line)
    return out


def test_detects_unpartitioned_offsets(spark, small_tables):
    orders = unpartitioned_window_orders(executed_plan(hash_order_rank(corpus.clean_corpus(spark, small_tables))))
    assert orders and all("_bucket" in o for o in orders)
