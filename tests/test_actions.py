from threading import Barrier
from time import sleep

import pytest

from pricelens.actions import run_concurrently


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    def action(n_rows):
        start_barrier.wait(timeout=60)
        return sc.getLocalProperty("pricelens.caller"), spark.range(n_rows).count()

    sc, start_barrier = spark.sparkContext, Barrier(2)
    sc.setLocalProperty("pricelens.caller", "test")
    try:
        assert run_concurrently(spark, lambda: action(1), lambda: action(2)) == [
            ("test", 1),
            ("test", 2),
        ]
    finally:
        sc.setLocalProperty("pricelens.caller", None)


def test_exception_propagates_only_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: completed.append(sleep(0.3)))
    assert completed
