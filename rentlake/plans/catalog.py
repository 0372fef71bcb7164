"""Every job by name, for the command line."""

from __future__ import annotations

from rentlake.plans import backfill, chat, exports, lake, market_run, model, reconcile, requests, versions
from rentlake.streaming import intents, listing_state
from rentlake.streaming import requests as request_stream

JOBS = {
    # Building the fact table
    "extract_listings": lake.extract_listings,
    "derive_features": lake.derive_features,
    "derive_price": lake.derive_price,
    "clean_listings": lake.clean_listings,
    "dedup_listings": lake.dedup_listings,
    "prepare_listings": lake.prepare_listings,
    "quality_audit": lake.quality_audit,
    "duplicate_report": lake.duplicate_report,
    "build_fact_from_html_lake": lake.build_fact_from_html_lake,
    "build_fact_from_csv_lake": lake.build_fact_from_csv_lake,
    "load_listings": lake.load_listings,
    # From files: the argument is the lake's folder, or the CSV's path
    "build_fact_from_files": lake.build_fact_from_files,
    "prepare_fact_csv": lake.prepare_fact_csv,
    "refresh_fact_from_export": exports.refresh_fact_from_export,
    "extraction_quarantine": lake.extraction_quarantine,
    # Lake and history
    "source_reconciliation": reconcile.source_reconciliation,
    "latest_partition": lake.latest_partition,
    "latest_page": lake.latest_page,
    "lake_freshness": lake.lake_freshness,
    "land_page_snapshot": lake.land_page_snapshot,
    "snapshot_fact_backfill": backfill.snapshot_fact_backfill,
    "merge_listing_history": lake.merge_listing_history,
    "listing_versions": versions.listing_versions,
    "keyword_index": lake.keyword_index,
    "stale_listings": lake.stale_listings,
    "snapshot_price_trend": lake.snapshot_price_trend,
    "listing_price_changes": lake.listing_price_changes,
    "neighbourhood_supply_trend": lake.neighbourhood_supply_trend,
    "rent_index": lake.rent_index,
    "listing_time_on_market": lake.listing_time_on_market,
    "export_raw_csv": lake.export_raw_csv,
    "export_fact_csv": exports.export_fact_csv,
    # Market tables
    "price_extremes": exports.price_extremes,
    "offer_distribution": exports.offer_distribution,
    "neighbourhood_count": exports.neighbourhood_count,
    "price_tendency": exports.price_tendency,
    "price_segments": exports.price_segments,
    "m2_ranking": exports.m2_ranking,
    "correlation_matrix": exports.correlation_matrix,
    "price_by_bathrooms": exports.price_by_bathrooms,
    "price_by_bedrooms": exports.price_by_bedrooms,
    "comparable_units": exports.comparable_units,
    "comparable_valuation": exports.comparable_valuation,
    "market_overview": exports.market_overview,
    "impact_bathrooms": exports.impact_bathrooms,
    "impact_bedrooms": exports.impact_bedrooms,
    "impact_parking": exports.impact_parking,
    "impact_area": exports.impact_area,
    "price_per_m2": exports.price_per_m2,
    "relative_value": exports.relative_value,
    "market_tables_job": market_run.market_tables_job,
    "approx_m2_ranking": exports.approx_m2_ranking,
    "approx_market_medians": exports.approx_market_medians,
    "approx_neighbourhood_count": exports.approx_neighbourhood_count,
    "rent_price_model": model.rent_price_model,
    "fair_rent_estimates": model.fair_rent_estimates,
    "rent_by_type_and_bedrooms": exports.rent_by_type_and_bedrooms,
    "neighbourhood_type_mix": exports.neighbourhood_type_mix,
    # Dashboard and search
    "dashboard_fact_load": exports.dashboard_fact_load,
    "market_cube": exports.market_cube,
    "market_kpis": exports.market_kpis,
    "market_kpis_by_neighbourhood": exports.market_kpis_by_neighbourhood,
    "offer_share": exports.offer_share,
    "premium_index": exports.premium_index,
    "facet_domains": exports.facet_domains,
    "search_listings": exports.search_listings,
    "enrich_listings": exports.enrich_listings,
    "top_by_offers": exports.top_by_offers,
    "top_price_segments": exports.top_price_segments,
    "top_by_m2": exports.top_by_m2,
    # Valuation and recommendation
    "market_summary": exports.market_summary,
    "listing_context_json": exports.listing_context_json,
    "market_reference_m2": exports.market_reference_m2,
    "listing_verdicts": exports.listing_verdicts,
    "cheapest_per_m2": exports.cheapest_per_m2,
    "evaluate_cheapest": exports.evaluate_cheapest,
    "market_highlights": exports.market_highlights,
    "price_drivers": exports.price_drivers,
    "recommend_by_budget": exports.recommend_by_budget,
    "explain_recommendation": exports.explain_recommendation,
    "recommend_batch": requests.recommend_batch,
    "recommend_as_of_request": requests.recommend_as_of_request,
    "neighbourhood_demand": requests.neighbourhood_demand,
    # Chat
    "question_intents": chat.question_intents,
    "question_facts": chat.question_facts,
    "question_neighbourhood_facts": chat.question_neighbourhood_facts,
    # Streams
    "stream_question_intents": intents.stream_question_intents,
    "stream_listing_state": listing_state.stream_listing_state,
    "stream_recommend_requests": request_stream.stream_recommend_requests,
}
