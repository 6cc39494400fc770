"""Tests for quality thresholds and sample sizes on datasets large enough for them to apply."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricelens.jobs import JOBS
from tests.brute_force import promises
from tests.brute_force.tables import load

# Job name -> (dataset, predicate checking that there is enough data for the job's threshold to apply).
CASES = {
    "category_suggestion": (
        "sf0.1",
        lambda rows: sum(row.held_out for row in rows) >= 1300,
    ),
    "match_scoring": (
        "sf0.01",
        lambda rows: sum(row.verdict is not None and not row.held_out for row in rows)
        >= 500,
    ),
    "competitor_price_estimate": (
        "sf0.01",
        lambda rows: sum(
            row.seen_price is not None and not row.held_out for row in rows
        )
        >= 500,
    ),
    "price_place_learning": (
        "sf0.01",
        lambda rows: [row.site for row in rows] == ["ginkgo"] * 131,
    ),
    "product_number_sample": ("sf0.1", lambda rows: len(rows) == 500),
}


@pytest.fixture(scope="module")
def computed(spark, supplied_tables):
    def run_job(name, dataset):
        return JOBS[name](spark, str(supplied_tables / dataset)).collect()

    with ThreadPoolExecutor(len(CASES)) as pool:
        yield {
            name: pool.submit(run_job, name, dataset)
            for name, (dataset, _) in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_job_meets_threshold_with_sufficient_data(name, supplied_tables, computed):
    (dataset, has_enough_data), rows = CASES[name], computed[name].result()
    assert has_enough_data(rows)
    vars(promises)[name](load(str(supplied_tables / dataset)), rows)


def test_lookup_returns_full_sample_of_new_product_numbers(spark, supplied_tables):
    data = load(str(supplied_tables / "sf0.1"))
    new_numbers = {row.product_number for row in data.product_rows} - {
        row.product_number for row in data.lookup_rows
    }
    sampled = [
        row.product_number
        for row in JOBS["competitor_number_lookup"](spark, data.folder).collect()
    ]
    assert len(sampled) == len(set(sampled) & new_numbers) == 2000 < len(new_numbers)
