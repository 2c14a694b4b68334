"""Registry of jobs by name. Each job takes (spark, data_dir) and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lobbycard.plans import (
    audiences,
    audits,
    batches,
    catalogue,
    crawl,
    enrich,
    entries,
    feed,
    fetch_log,
    guards,
    loads,
    merges,
    models,
    recommend,
    repairs,
    sales,
    summaries,
)
from lobbycard.streaming import monitors
from lobbycard.streaming import sales as sales_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        loads.load_enriched_sales,
        loads.load_film_dimension,
        loads.first_warehouse_load,
        loads.refuse_broken_crawl,
        merges.merge_warehouse,
        merges.upsert_film_dimension,
        merges.insert_absent_rows,
        merges.propagate_release_dates,
        merges.update_on_version,
        merges.preview_merge,
        merges.refresh_film_summary,
        merges.merge_changed_rows,
        batches.restart_stopped_load,
        batches.replay_batches_all_or_nothing,
        batches.backfill_staged_batches,
        repairs.compact_warehouse,
        repairs.retitle_warehouse_films,
        repairs.repair_swapped_dates,
        repairs.scrub_leaked_emails,
        sales.extract_sales,
        entries.admit_sale_entries,
        entries.check_sale_entries,
        crawl.crawl_live_catalogue,
        crawl.follow_page_chains,
        crawl.fetch_listed_films,
        catalogue.scan_ship_pages,
        catalogue.join_links_to_films,
        catalogue.film_franchises,
        enrich.sold_ship_film_links,
        enrich.stage_enriched_sales,
        enrich.split_unmatched_sales,
        enrich.sale_version_history,
        enrich.catalogue_sales_coverage,
        enrich.near_match_posters,
        enrich.ship_release_spans,
        guards.check_load_guards,
        feed.check_stage_constraints,
        feed.conflicting_release_dates,
        fetch_log.check_responses,
        fetch_log.crawl_resume_worklist,
        fetch_log.catalogue_link_changes,
        fetch_log.film_change_history,
        audits.check_warehouse_keys,
        audits.email_leak_audit,
        audits.reconcile_warehouse_to_source,
        summaries.summary_by_film,
        summaries.summary_by_poster,
        summaries.summary_cube,
        summaries.monthly_starship_share,
        summaries.film_price_allocation,
        summaries.approx_price_quantiles,
        summaries.frequent_posters,
        audiences.release_era_by_segment,
        audiences.birth_release_correlation,
        audiences.era_cohort_association,
        audiences.buyer_era_profile,
        audiences.top_films_by_segment,
        audiences.film_audience_overlap,
        audiences.approx_audience_by_era,
        models.fit_release_year_model,
        models.predict_era_preference,
        models.cluster_buyers_by_era,
        recommend.recommend_posters,
        sales_streams.stream_starship_sales,
        sales_streams.stream_load_warehouse,
        sales_streams.stream_merge_staged,
        sales_streams.stream_film_monthly_sales,
        monitors.stream_film_catalogue,
        monitors.stream_response_health,
        monitors.stream_entry_intake,
    )
}
