"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pricelens.jobs import JOBS
from pricelens.operators.sampling import sample_per_group
from pricelens.schemas import TABLE_SCHEMAS
from pricelens.sources.tables import Tables


@pytest.fixture
def plan_of(spark, built_tables, capsys, monkeypatch):
    """Return a function that collects the plan nodes for a job's result and every table it writes.

    Inputs are passed as DataFrames so that the job treats them as large.
    """
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def get_plan_nodes(job):
        tables = Tables(spark, built_tables)
        JOBS[job](spark, {name: tables.read(name) for name in TABLE_SCHEMAS}).explain(
            "formatted"
        )
        return re.findall(r"(?m)^\(\d+\) .*(?:\n.+)*", capsys.readouterr().out)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_plan_nodes


def find_page_shuffles(nodes):
    return [
        node
        for node in nodes
        if re.match(r"\(\d+\) \w*Exchange", node) and re.search(r"\b(html|page)#", node)
    ]


@pytest.mark.parametrize(
    ("job", "n_passes"),
    [
        ("price_position", 1),
        ("search_result_completeness", 1),
        ("scrape_progress_by_category", 1),
        ("product_detail_scrape", 1),
        ("competitor_sku_match", 2),
        ("price_place_learning", 3),
    ],
)
def test_pages_are_parsed_in_the_jvm_and_never_shuffled(plan_of, job, n_passes):
    nodes = plan_of(job)
    assert not [
        node
        for node in nodes
        if re.match(r"\(\d+\) \w*(Python|Pandas|Cartesian|NestedLoop)", node)
    ]
    assert not find_page_shuffles(nodes)
    assert 1 <= sum("script|style" in node for node in nodes) <= n_passes


def test_archive_load_shuffles_pages_once(plan_of):
    assert len(find_page_shuffles(plan_of("page_archive_load"))) == 1


def test_archive_retention_adds_one_page_shuffle(plan_of):
    assert len(find_page_shuffles(plan_of("page_archive_retention"))) == 2


@pytest.mark.parametrize("job", ["page_url_dedup", "frequent_urls"])
def test_url_jobs_prune_html_column(plan_of, job):
    assert not any("html" in node for node in plan_of(job))


@pytest.mark.parametrize(
    "job", ["price_position", "brand_sample_price_comparison", "match_funnel_by_brand"]
)
def test_url_filters_are_pushed_down_to_every_page_scan(plan_of, job):
    scans = [node for node in plan_of(job) if re.search("ReadSchema: .*html", node)]
    assert scans and all(
        re.search(r"PushedFilters: .*(?<!Not\()StringStartsWith\(url", scan)
        for scan in scans
    )


def test_samples_are_limited_before_the_shuffle(spark, plan_of, capsys):
    assert any(
        "TakeOrderedAndProject" in node for node in plan_of("product_number_sample")
    )
    sample_per_group(
        spark.range(9).selectExpr("id", "id % 2 as brand"), "brand", "id", 5, seed=1
    ).explain()
    assert re.search(r"WindowGroupLimit .* Partial", capsys.readouterr().out)


def test_recurring_scrape_parses_pages_once_for_all_runs(plan_of):
    nodes = plan_of("recurring_shop_scrape")
    assert sum("script|style" in node for node in nodes) == 1
    # Allow the shuffle that groups listing gaps by page number, a column also named "page".
    assert not [
        node
        for node in find_page_shuffles(nodes)
        if "html#" in node or not re.search(r"\bpage#\d+L", node)
    ]
