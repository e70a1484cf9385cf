"""Each query against its expected-result SQL in DuckDB, on two table folders."""

import pytest

from linetally.plans import associations, extensions, orders, pseudonyms, traffic, words
from tests.rowcompare import diff, duck_connection, duck_rows, spark_rows

PAIRS = [
    (words.word_count_job, words.WORD_COUNTS_SQL),
    (words.small_files_word_count_job, words.WORD_COUNTS_SQL),
    (words.merge_word_counts, words.WORD_COUNTS_SQL),
    (words.hash_shard_words, words.WORD_SHARDS_SQL),
    (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    (words.word_file_frequency, words.WORD_FILE_FREQUENCY_SQL),
    (words.word_weights_by_file, words.WORD_WEIGHTS_SQL),
    (words.text_file_stats, words.TEXT_FILE_STATS_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.rank_words_by_count, words.RANK_WORDS_BY_COUNT_SQL),
    (words.line_byte_offsets, words.LINE_BYTE_OFFSETS_SQL),
    (traffic.traffic_totals_job, traffic.PHONE_TOTALS_SQL),
    (traffic.traffic_ranking_job, traffic.TOTALS_RANKING_SQL),
    (traffic.traffic_totals_and_ranking_job, traffic.PHONE_TOTALS_RANKING_SQL),
    (traffic.traffic_by_province_job, traffic.PROVINCE_PHONE_TOTALS_SQL),
    (traffic.traffic_log_ingest, traffic.FLOW_RECORDS_SQL),
    (traffic.traffic_quarantine_report, traffic.QUARANTINE_REPORT_SQL),
    (traffic.province_traffic_summary, traffic.PROVINCE_SUMMARY_SQL),
    (traffic.top_phones_per_province, traffic.TOP_PHONES_PER_PROVINCE_SQL),
    (traffic.top_phones_by_total, traffic.TOP_PHONES_SQL),
    (traffic.hourly_traffic_totals, traffic.HOURLY_TOTALS_SQL),
    (traffic.daily_phone_traffic, traffic.DAILY_PHONE_TRAFFIC_SQL),
    (traffic.phone_activity_span, traffic.PHONE_ACTIVITY_SPAN_SQL),
    (traffic.ordered_flow_records, traffic.ORDERED_FLOWS_SQL),
    (traffic.late_traffic_lines, traffic.LATE_LINES_SQL),
    (traffic.heavy_phones, traffic.HEAVY_PHONES_SQL),
    (traffic.duplicate_log_lines, traffic.DUPLICATE_LINES_SQL),
    (traffic.deduplicated_traffic_totals, traffic.DEDUPLICATED_TOTALS_SQL),
    (traffic.totals_file_mismatches, traffic.TOTALS_MISMATCH_SQL),
    (orders.lookup_join_job, orders.LOOKUP_JOIN_SQL),
    (orders.orders_ingest, orders.ORDER_ROWS_SQL),
    (orders.product_catalog_upsert_job, orders.CURRENT_PRODUCTS_SQL),
    (orders.traffic_totals_upsert_job, orders.UPSERTED_TOTALS_SQL),
    (orders.tagged_union, orders.TAGGED_UNION_SQL),
    (orders.split_by_tag, orders.SPLIT_BY_TAG_SQL),
    (orders.unmatched_order_products, orders.UNMATCHED_ORDER_PRODUCTS_SQL),
    (orders.unmatched_lookup_orders, orders.UNMATCHED_LOOKUP_ORDERS_SQL),
    (orders.duplicate_product_ids, orders.DUPLICATE_PRODUCT_IDS_SQL),
    (orders.orders_per_product, orders.ORDERS_PER_PRODUCT_SQL),
    (orders.category_order_amounts, orders.CATEGORY_ORDER_AMOUNTS_SQL),
    (orders.orders_by_category_and_date, orders.CATEGORY_DATE_AMOUNTS_SQL),
    (orders.products_bought_together, orders.PRODUCT_PAIRS_SQL),
    (orders.daily_order_amounts, orders.DAILY_ORDER_AMOUNTS_SQL),
    (orders.order_totals, orders.ORDER_TOTALS_SQL),
    (orders.skewed_join_keys, orders.SKEWED_JOIN_KEYS_SQL),
    (orders.shuffle_join_job, orders.SHUFFLE_JOIN_SQL),
    (orders.stored_join_job, orders.STORED_JOIN_SQL),
    (associations.product_association_rules_job, associations.ASSOCIATION_RULES_SQL),
    (pseudonyms.traffic_log_pseudonyms_job, pseudonyms.PSEUDONYMS_SQL),
    (extensions.user_sql_word_pairs, extensions.WORD_PAIR_COUNTS_SQL),
    (extensions.user_tokenize_lines, words.TOKENS_WITH_POSITION_SQL),
    (extensions.user_group_reduce_traffic, traffic.PHONE_TOTALS_SQL),
    (extensions.phone_sessions_job, extensions.PHONE_SESSIONS_SQL),
    (extensions.phone_data_bundles_job, extensions.PHONE_BUNDLES_SQL),
    (extensions.user_combine_word_count, words.WORD_COUNTS_SQL),
    (extensions.route_by_rule, extensions.ROUTED_TOTALS_SQL),
    (extensions.struct_keyed_totals, extensions.STRUCT_KEYED_TOTALS_SQL),
    (extensions.secondary_sort_by_phone, extensions.SORTED_FLOWS_BY_PHONE_SQL),
]

_connections = {}


def _con(folder):
    if folder not in _connections:
        _connections[folder] = duck_connection(folder)
    return _connections[folder]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_expected_sql(spark, data_dir, folder_name, query, sql):
    folder = f"{data_dir}/{folder_name}"
    assert diff(spark_rows(query(spark, folder)), duck_rows(_con(folder), sql)) == ""
