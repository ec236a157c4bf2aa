"""Jobs under test, by name (batch jobs and streaming loads over a folder)."""

from salescope.plans import loads, reports, searches

BATCH_JOBS = {
    "read_sales": reports.read_sales_messages,
    "customer_profiles": reports.customer_profiles,
    "masked_transactions": reports.masked_transactions,
    "mask_card": reports.mask_card,
    "locations": reports.locations,
    "geo_point": reports.geo_point,
    "line_amount": reports.line_amount,
    "has_recipient": reports.has_recipient,
    "country_counts": reports.country_counts,
    "customer_spend": reports.customer_spend,
    "latest_email": reports.latest_email,
    "reward_eligible": reports.reward_eligible,
    "country_count_updates": reports.country_count_updates,
    "customer_spend_updates": reports.customer_spend_updates,
    "reward_outbox": reports.reward_outbox,
    "customer_upsert": reports.customer_upsert,
    "transaction_upsert": reports.transaction_upsert,
    "country_count_upsert": reports.country_count_upsert,
    "split_rejects": reports.split_rejects,
    "drop_null_records": reports.drop_null_records,
    "email_disagreement": reports.email_disagreement,
    "distinct_customers_by_country_approx": reports.distinct_customers_by_country_approx,
    "top_customers_by_spend": reports.top_customers_by_spend,
    "spend_state_update": reports.spend_state_update,
    "legacy_upgrade": loads.legacy_upgrade,
    "evolve_table": loads.evolve_table,
    "document_count": searches.document_count,
    "match_all": searches.match_all,
    "match_text": searches.match_text,
    "term_match": searches.term_match,
    "numeric_range": searches.numeric_range,
    "time_range": searches.time_range,
    "phrase_prefix": searches.phrase_prefix,
    "tokens": searches.tokens,
    "distance_km": searches.distance_km,
    "geo_distance": searches.geo_distance,
    "relevance_rank": searches.relevance_rank,
    "top_hits": searches.top_hits,
    "bool_query": searches.bool_query,
    "terms_count": searches.terms_count,
    "terms_sum": searches.terms_sum,
    "revenue_per_product_with_quantity": searches.revenue_per_product_with_quantity,
    "top_buckets": searches.top_buckets,
    "days_ago": searches.days_ago,
    "sales_per_country_last_7_days": searches.sales_per_country_last_7_days,
    "geo_radius_sales_by_country": searches.geo_radius_sales_by_country,
    "autocomplete_suggestions": searches.autocomplete_suggestions,
    "saved_request_hit_counts": searches.saved_request_hit_counts,
    "customer_spend_load": loads.customer_spend_load,
    "reward_spend_state": loads.reward_spend_state,
    "location_index_load": loads.location_index_load,
    "country_count_load": loads.country_count_load,
    "customer_table_load": loads.customer_table_load,
    "transaction_table_load": loads.transaction_table_load,
    "sales_ingest": loads.sales_ingest,
    "transaction_index_load": loads.transaction_index_load,
    "batch_metrics": loads.batch_metrics,
    "location_rejects": loads.location_rejects,
    "transaction_rejects": loads.transaction_rejects,
    "avro_round_trip": loads.avro_round_trip,
    "reward_outbox_job": loads.reward_outbox_job,
    "reward_topic": loads.reward_topic,
    "repeat_purchases": reports.repeat_purchases,
    "revenue_by_customer_country": loads.revenue_by_customer_country,
    "sales_activity": loads.sales_activity,
    "sales_map_tiles": reports.sales_map_tiles,
    "bought_together": reports.bought_together,
    "autocomplete_table": loads.autocomplete_table,
}
