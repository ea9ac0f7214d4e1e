"""Iterative fits read their rows in many passes, so their inputs must not be spread over more partitions than those rows need."""

import pytest
from voltide.session import few_partitions


def test_partitions_follow_rows_then_cores_then_size():
    assert [few_partitions(n, 12) for n in (0, 60_000, 3_000_000, 60_000_000)] == [1, 2, 12, 120]
