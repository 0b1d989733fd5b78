"""Schemas and limits shared by all pipeline stages."""

POLL_SECONDS = 300
MAX_SYMBOL_LENGTH = 20
MAX_PARTITION_PATH_LENGTH = 500

TICK_KEY = ("symbol", "timestamp")
TICK_COLUMNS = ("symbol", "price", "timestamp")
DATE_COLUMNS = ("year", "month", "day")

TICK = "symbol STRING, price DOUBLE, timestamp TIMESTAMP"
DATE_PARTS = "year INT, month INT, day INT"
DATED_TICK = f"{TICK}, {DATE_PARTS}"
CURATED_TICK = f"{TICK}, file_name STRING, written_at TIMESTAMP"
RAW_LINE = "object_key STRING, landed_at TIMESTAMP, line STRING"
LEDGER_ENTRY = "partition_path STRING, loaded_at TIMESTAMP"

QUOTE_RESPONSE = "request_id BIGINT, source_id BIGINT, url STRING, status INT, body STRING, fetched_at TIMESTAMP, latency_ms INT"
REJECTED_RESPONSE = f"{QUOTE_RESPONSE}, reason STRING"
QUOTE_SOURCE = "source_id BIGINT, source_name STRING, base_url STRING, symbol_field STRING, price_field STRING"

JOB_RUN = (
    "run_id BIGINT, execution_id BIGINT, job_name STRING, stage STRING, retry_of BIGINT, run_state STRING, "
    "started_at TIMESTAMP, ended_at TIMESTAMP, input_files BIGINT, input_bytes BIGINT, error_message STRING"
)
JOB_METRIC = "job_name STRING, run_id BIGINT, metric_name STRING, timestamp TIMESTAMP, value DOUBLE"
METRIC_ARRIVAL = "job_name STRING, metric_name STRING, timestamp TIMESTAMP, value DOUBLE, arrived_at TIMESTAMP"
ALARM_RULE = (
    "rule_name STRING, metric_name STRING, statistic STRING, period_seconds INT, threshold DOUBLE, "
    "comparison STRING, evaluation_periods INT"
)
