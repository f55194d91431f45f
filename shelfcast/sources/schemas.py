"""Declared schemas of the input tables."""

FEATURE_SPECS = (
    "array<struct<feature_name:string,value_type:string,allow_null:boolean,"
    "min_value:double,max_value:double,choices:array<string>>>"
)
TREE_NODES = (
    "array<struct<tree_no:int,node_no:int,feature_name:string,threshold:double,"
    "left_node:int,right_node:int,leaf_value:double>>"
)

# Columns that may be missing from a stored table. Bundles that are plain additive tree ensembles need no stages.
OPTIONAL_COLUMNS = ("stages_json",)

TABLES = {
    "invoice_lines": """
        invoice_id string, sku_id string, description string, quantity double, invoice_datetime timestamp_ntz,
        unit_price double, customer_id string, country string, source_sheet string""",
    "workbook_archives": "archive_id bigint, file_name string, zip_bytes binary",
    "sku_history": "sku_id string, sale_date date, daily_sold_units double",
    "history_targets": """
        sku_id string, forecast_origin_date date, daily_sold_units double, demand_next_7d_units double""",
    "backtest_trials": """
        trial_no bigint, experiment int, trial_id string, model_family string, params_json string,
        baseline_no bigint, incumbent_no bigint, rerun_of bigint, high_cutoff int,
        feature_order array<string>, test_set_used boolean""",
    "backtest_scores": """
        trial_no bigint, fold string, sku_id string, forecast_origin_date date, actual double, prediction double""",
    "model_bundles": f"""
        model_version string, model_name string, data_kind string, stage string, champion_version string,
        trial_no bigint, max_batch_size int, base_score double,
        feature_specs {FEATURE_SPECS}, tree_nodes {TREE_NODES}, stages_json string""",
    "predict_requests": """
        arrival_no bigint, request_id string, received_at timestamp, model_version string, body_json string""",
    "prediction_log": """
        line_no bigint, log_name string, logged_at string, request_id string, row_index int, model_name string,
        model_version string, data_kind string, features string, prediction double""",
    "delayed_labels": "line_no bigint, request_id string, row_index int, actual double, observed_at string",
    "client_receipts": """
        request_id string, model_name string, model_version string, sent_records array<string>,
        predictions array<double>, row_keys array<struct<sku_id:string,forecast_origin_date:date>>""",
    "service_log": """
        line_no bigint, logged_at timestamp, instance_id string, event_name string, request_id string,
        http_method string, route string, status_code int, latency_ms double, model_version string,
        record_count int, load_test_id bigint, test_kind string, concurrency int, is_warmup boolean,
        error_text string""",
}
