"""Schemas, column orders and defaults of the two control tables.

The registry holds one row per (job, target); the ledger holds one row per
registration of a work item.  Timestamps are stored without a time zone and
are read as UTC wall-clock values, which is how the tables are written.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Table labels that the one-row summaries report as their table_name.
REGISTRY_LABEL = "ETL_AUDT_REF"
LEDGER_LABEL = "ETL_AUDT_FACT"

# Values of processed_flag, run_status and target_kind that the rules compare exactly.
FLAG_PENDING = "N"
FLAG_DONE = "Y"
STATUS_RUNNING = "RUNNING"
STATUS_FAILED = "FAILED"
STATUS_SUCCESS = "SUCCESS"
STATUS_WITH_ERRORS = "COMPLETED_WITH_ERRORS"
KIND_CHG = "CHG"
KIND_FINAL = "FINAL"
ACTIVE_YES = "Y"

TS = T.TimestampNTZType()

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("target_kind", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("create_ts", TS),
        T.StructField("update_ts", TS),
        T.StructField("active_flag", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("processed_flag", T.StringType()),
        T.StructField("run_status", T.StringType()),
        T.StructField("job_start_time", TS),
        T.StructField("job_end_time", TS),
        T.StructField("source_count", T.LongType()),
        T.StructField("target_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("step_name", T.StringType()),
        T.StructField("create_ts", TS),
        T.StructField("update_ts", TS),
    ]
)

BATCH_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("item_count", T.LongType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("result", T.StringType()),
        T.StructField("finished_at", TS),
    ]
)

REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Columns of a load target: the item, the source row it came from and its batch.
TARGET_COLUMNS = ["target_table", "item_id", "record_key", "change_op", "quantity", "amount", "batch_no"]

# Declared string lengths of the ledger, checked by the constraint report.
LEDGER_LENGTHS = {"item_id": 255, "run_status": 50, "step_name": 255, "error_message": 4000}

# SQL defaults of the control tables; an explicit NULL stays NULL.
REGISTRY_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  job_name STRING NOT NULL COMMENT 'job name, part of the key',
  source_table STRING COMMENT 'source table the job reads',
  target_table STRING NOT NULL COMMENT 'target table, part of the key',
  target_kind STRING COMMENT 'CHG (staging, replaced each run) or FINAL (appended)',
  description STRING,
  create_ts TIMESTAMP_NTZ DEFAULT CAST(current_timestamp() AS TIMESTAMP_NTZ),
  update_ts TIMESTAMP_NTZ DEFAULT CAST(current_timestamp() AS TIMESTAMP_NTZ),
  active_flag STRING DEFAULT 'Y' COMMENT 'Y when the job is active'
) USING parquet
"""

LEDGER_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
  audit_id BIGINT NOT NULL COMMENT 'row key, above every earlier id',
  job_name STRING COMMENT 'job that registered the item',
  item_id STRING NOT NULL COMMENT 'work item id',
  processed_flag STRING DEFAULT 'N' COMMENT 'Y once the item is closed',
  run_status STRING,
  job_start_time TIMESTAMP_NTZ,
  job_end_time TIMESTAMP_NTZ,
  source_count BIGINT,
  target_count BIGINT,
  error_count BIGINT DEFAULT 0,
  error_message STRING,
  batch_no INT,
  step_name STRING,
  create_ts TIMESTAMP_NTZ DEFAULT CAST(current_timestamp() AS TIMESTAMP_NTZ),
  update_ts TIMESTAMP_NTZ DEFAULT CAST(current_timestamp() AS TIMESTAMP_NTZ)
) USING parquet
"""
