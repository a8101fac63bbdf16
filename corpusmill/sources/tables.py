"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps jobs independent of file-footer
inference and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_RESULT = T.ArrayType(T.StructType([
    T.StructField("from_name", T.StringType()),
    T.StructField("to_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.StructType([T.StructField("choices", T.ArrayType(T.StringType()))])),
]))
REVIEW_RESULT = _RESULT

SCHEMAS: dict[str, T.StructType] = {
    "corpus": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
    ]),
    "dataset_classes": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("class_name", T.StringType()),
    ]),
    "landed_records": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("file_bytes", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "web_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "scrape_specs": T.StructType([
        T.StructField("spec_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("selector", T.StringType()),
        T.StructField("label", T.StringType()),
    ]),
    "api_bodies": T.StructType([
        T.StructField("body_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "feed_docs": T.StructType([
        T.StructField("feed_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("xml", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    "label_requests": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "label_responses": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("raw", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "annotator_replay": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("refusals", T.IntegerType()),
    ]),
    "review_exports": T.StructType([
        T.StructField("export_seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("data", T.StructType([T.StructField("text", T.StringType())])),
        T.StructField("annotations", T.ArrayType(T.StructType([T.StructField("result", _RESULT)]))),
        T.StructField("completions", T.ArrayType(T.StructType([T.StructField("result", _RESULT)]))),
        T.StructField("exported_at", T.TimestampType()),
    ]),
    "model_scores": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("prediction", T.StringType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("scored_at", T.TimestampType()),
    ]),
    "learning_runs": T.StructType([
        T.StructField("experiment_id", T.LongType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("iteration", T.IntegerType()),
        T.StructField("n_labeled", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
