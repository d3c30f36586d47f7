"""The jobs that the command line offers, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirhouse.plans import full_run, incremental_run
from weirhouse.plans.feeds import (
    accounts,
    descriptions,
    installs,
    monitoring,
    packed,
    reading,
    sequences,
    shops,
)
from weirhouse.plans.purchases import categories, cohorts, history, items, sales, stock
from weirhouse.plans.repurchase import models, samples
from weirhouse.plans.warehouse import (
    derived,
    dimensions,
    facts,
    inspection,
    model,
    raw,
    relational,
)
from weirhouse.streaming import accounts as account_streams
from weirhouse.streaming import closing_days
from weirhouse.streaming import logs as log_streams
from weirhouse.streaming import monitoring as monitoring_streams
from weirhouse.streaming import orders as order_streams
from weirhouse.streaming import shops as shop_streams
from weirhouse.streaming import words as word_streams
from weirhouse.streaming.job import StreamJob

# These run from a session and a folder of source tables alone.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for job in (
        derived.derived_order_columns,
        derived.derived_inventory_columns,
        derived.derived_arithmetic,
        derived.derived_line_totals,
        derived.derived_trigonometry,
        derived.derived_integer_logic,
        derived.derived_random_columns,
        dimensions.ods_show_merge,
        dimensions.ods_product_merge,
        dimensions.keyword_dictionary_merge,
        dimensions.product_last_seen_merge,
        facts.ods_order_load,
        facts.ods_dau_load,
        facts.ods_event_load,
        facts.ods_inventory_load,
        facts.order_incremental_load,
        facts.partition_range_scan,
        inspection.catalog_sql_counts,
        inspection.staged_field_audit,
        inspection.staged_reject_reasons,
        inspection.wide_column_cells,
        model.model_product_build,
        model.model_order_build,
        model.model_layer_publish,
        model.order_star_join,
        model.snowflake_inferred_join,
        raw.raw_order_partition,
        raw.raw_multilevel_partition,
        raw.schemaless_export_partition,
        relational.ods_product_database_merge,
        history.user_order_collect,
        history.user_history_tree,
        history.history_range_select,
        history.history_incremental_merge,
        items.history_items,
        items.order_load_reconciliation,
        categories.item_category_as_of,
        sales.user_revenue_summary,
        sales.user_category_sets,
        sales.show_role_revenue,
        sales.promotion_revenue,
        sales.daily_buyer_conversion,
        cohorts.buyer_cohort_retention,
        stock.stock_cover,
        stock.stockout_spells,
        stock.stock_frontier_merge,
        models.repurchase_forest,
        models.repurchase_lift_report,
        models.repurchase_logistic,
        models.repurchase_cross_validation,
        models.repurchase_batch_scoring,
        models.repurchase_feature_importance,
        samples.shift_window_plan,
        samples.sample_labels,
        samples.sample_order_features,
        samples.sample_product_features,
        samples.sample_category_features,
        samples.sample_feature_vectors,
        samples.user_samples_build,
        samples.window_buyers_approx,
        full_run.warehouse_full_run,
        incremental_run.warehouse_incremental_run,
        accounts.account_row_changes,
        accounts.account_version_history,
        accounts.replica_drift,
        descriptions.xml_field_attributes,
        installs.install_report_feed,
        installs.report_chunk_plan,
        installs.install_monthly_totals,
        monitoring.interface_calls,
        monitoring.kpi_daily_totals,
        monitoring.interface_success_rates,
        monitoring.hourly_visit_series,
        monitoring.interface_latency_approx,
        packed.packed_log_entries,
        packed.packed_log_file_decode,
        packed.service_error_rates,
        reading.read_log_parameters,
        reading.log_file_coverage,
        reading.daily_readers_approx,
        reading.reading_sessions,
        sequences.running_word_counts,
        sequences.runs_per_key,
        shops.fetch_retry_rounds,
        shops.shop_dish_paths,
        account_streams.account_replica_stream,
        account_streams.declared_tables_replica_stream,
        account_streams.account_upsert_stream,
        log_streams.log_shipper_stream,
        log_streams.read_time_stream,
        log_streams.packed_log_decode_stream,
        monitoring_streams.message_counter_stream,
        monitoring_streams.kpi_counter_stream,
        closing_days.kpi_closed_days_stream,
        closing_days.kpi_peak_rate_stream,
        monitoring_streams.frontier_merge_stream,
        order_streams.run_totals_stream,
        order_streams.category_revenue_stream,
        order_streams.sales_stock_join_stream,
        shop_streams.shop_enrichment_stream,
        word_streams.word_count_stream,
        word_streams.word_state_query,
        word_streams.frequent_words_approx,
    )
}

# These follow live inputs and keep their state and output in a folder.
STREAM_JOBS: dict[str, type[StreamJob]] = {
    "account-replica": account_streams.WholeRowReplicas,
    "account-upsert": account_streams.KeyedReplica,
    "log-shipper": log_streams.LogShipper,
    "read-time": log_streams.ReadTimeTotals,
    "packed-log-decoder": log_streams.PackedLogDecoder,
    "message-counter": monitoring_streams.MessageCounter,
    "kpi-counters": monitoring_streams.KpiCounters,
    "kpi-closed-days": closing_days.ClosedDays,
    "kpi-peak-rates": closing_days.PeakRates,
    "hourly-frontier": monitoring_streams.HourlyFrontier,
    "run-totals": order_streams.RunTotals,
    "category-revenue": order_streams.CategoryRevenue,
    "sales-and-stock": order_streams.SalesAndStock,
    "shop-enrichment": shop_streams.ShopEnrichment,
    "word-count": word_streams.WordCounter,
    "frequent-words": word_streams.FrequentWords,
}
