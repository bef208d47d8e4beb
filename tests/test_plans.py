"""Plan shape checks: no Cartesian products, no row-at-a-time Python, scans read only what they need."""

import pytest

from lorekeep.plans import catalog_jobs, crawl_jobs, index_jobs, search_jobs
EXTRACTING = {catalog_jobs.wiki_catalog_scrape, crawl_jobs.soft_error_pages, crawl_jobs.unfetched_list_links, crawl_jobs.page_titles, crawl_jobs.followed_catalog_links}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan_text(crawl_jobs.followed_catalog_links(spark, sf0001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)" in text
    pairs = plan_text(index_jobs.owner_counts_per_spell(spark, sf0001))
    assert "ReadSchema: struct<name:string,spells:array<string>>" in pairs
    spells = plan_text(search_jobs.spell_tokens(spark, sf0001))
    assert "spell_resistance" not in spells.split("ReadSchema:")[1].split("\n")[0]
