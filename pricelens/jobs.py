"""Registry of jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricelens.plans import full_run, result_files
from pricelens.plans.catalogue import (
    batches,
    details,
    discovery,
    exports,
    history,
    insights,
    runs,
    store,
    storefronts,
    suggestions,
)
from pricelens.plans.competitors import (
    consolidation,
    estimates,
    extraction,
    lookup,
    market,
    offers,
    redesigns,
    trends,
)
from pricelens.plans.crawl import archive, failures, fields, links, summaries
from pricelens.plans.matching import fuzzy, hits, master, scoring
from pricelens.plans.price_list import (
    checks,
    discontinued,
    distinct_names,
    names,
    publication,
    updates,
)
from pricelens.streaming import competitors, shop

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        details.product_detail_scrape,
        batches.detail_scrape_saved_batches,
        runs.shop_scrape_run,
        runs.recurring_shop_scrape,
        details.pending_product_urls,
        details.approx_pending_urls,
        details.scrape_progress_by_category,
        discovery.catalogue_discovery,
        discovery.category_tree,
        discovery.listing_page_frontier,
        discovery.listing_page_gaps,
        discovery.catalogue_changes,
        exports.catalogue_file_load,
        history.product_price_history,
        history.stock_out_spells,
        insights.catalogue_insights_report,
        insights.cross_listed_products,
        insights.category_margin_summary,
        store.product_store_refresh,
        store.product_store_compaction,
        store.product_record_validation,
        store.product_number_audit,
        store.product_number_sample,
        storefronts.unlisted_products,
        storefronts.storefront_price_conflicts,
        suggestions.category_suggestion,
        estimates.competitor_price_estimate,
        extraction.site_profile_extraction,
        extraction.misread_prices,
        extraction.price_extraction_drift,
        lookup.competitor_number_lookup,
        lookup.lookup_price_upsert,
        consolidation.competitor_price_consolidation,
        market.price_position,
        market.offer_outliers,
        market.repricing_to_99,
        market.brand_price_index,
        market.site_pair_comparison,
        offers.competitor_offers,
        offers.full_price_comparison,
        offers.brand_sample_price_comparison,
        offers.competitor_search_frontier,
        redesigns.price_place_learning,
        trends.competitor_price_changes,
        trends.price_gap_as_of,
        trends.daily_lowest_price,
        archive.page_archive_load,
        archive.page_archive_retention,
        archive.page_url_dedup,
        fields.page_field_store,
        failures.refetch_queue,
        failures.login_failure_episodes,
        failures.search_result_completeness,
        failures.reject_counts_by_stage,
        links.broken_link_report,
        links.crawl_depth,
        links.page_priority,
        links.redirect_resolution,
        summaries.approx_distinct_urls,
        summaries.approx_price_quantiles,
        summaries.frequent_urls,
        full_run.catalogue_to_competitor_run,
        result_files.result_csv_export,
        fuzzy.sku_typo_candidates,
        fuzzy.title_match,
        fuzzy.part_number_clusters,
        fuzzy.competitor_range_gaps,
        hits.competitor_sku_match,
        hits.unmatched_recovery,
        hits.match_funnel_by_brand,
        master.product_master_resolution,
        scoring.match_scoring,
        checks.sku_term_collisions,
        checks.price_list_reconciliation,
        names.unique_product_names,
        names.price_file_naming,
        names.duplicate_name_audit,
        names.duplicate_name_rows,
        names.near_duplicate_descriptions,
        distinct_names.distinct_product_names,
        distinct_names.price_file_distinct_names,
        discontinued.price_list_without_discontinued,
        updates.price_file_load,
        updates.price_list_upsert,
        publication.price_list_publication_run,
        competitors.stream_latest_competitor_price,
        competitors.stream_undercut_alerts,
        competitors.stream_sku_match,
        competitors.stream_fetch_health,
        competitors.stream_crawl_runs,
        shop.stream_listing_products,
        shop.stream_product_resume,
        shop.stream_catalogue_details,
        shop.stream_insights_report,
        shop.stream_link_frontier,
    )
}
