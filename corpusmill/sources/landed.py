"""Landed dataset records: field-role detection, class-id decoding and
conforming into corpus rows, plus validation of the landed lines.

``payload`` holds one record as a JSON object. It is parsed once into an
ordered ``map<string, variant>``, which keeps key order and each value's
JSON type. Field roles (which key holds the text, which the label) are
chosen per dataset from the keys seen in any of its records: a small
(dataset, key) aggregate, never the records themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.functions.json_source import json_object, source_text
from corpusmill.operators.joins import broadcast_if_small
from corpusmill.session import ship_package

# Candidate keys, in order of preference.
TEXT_KEYS = ["text", "sentence", "content", "review", "article", "body"]
LABEL_KEYS = ["label", "category", "class", "target", "sentiment"]
# CSV exports are read without the last candidate of each list.
CSV_TEXT_KEYS = TEXT_KEYS[:-1]
CSV_LABEL_KEYS = LABEL_KEYS[:-1]
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def parse_payload(records: DataFrame) -> DataFrame:
    """Add ``fields`` (ordered map<string, variant>, null when the payload is
    anything but one JSON object)."""
    return records.withColumn("fields", json_object(F.col("payload")))


def distinct_records(records: DataFrame) -> DataFrame:
    """One line per record_id (redelivered lines are identical copies)."""
    return records.dropDuplicates(["record_id"])


def _first_present(keys_col: Column, candidates: list[str]) -> Column:
    expr = F.lit(None).cast("string")
    for cand in reversed(candidates):
        expr = F.when(F.array_contains(keys_col, F.lit(cand)), F.lit(cand)).otherwise(expr)
    return expr


def field_roles(parsed: DataFrame, group: list[str], text_keys: list[str], label_keys: list[str]) -> DataFrame:
    """Per group: ``text_field`` and ``label_field``, the first candidate
    occurring as a key in any parsed record of the group (null if none)."""
    keys = (parsed.filter(F.col("fields").isNotNull())
                  .select(*group, F.explode(F.map_keys("fields")).alias("key"))
                  .filter(F.col("key").isin(text_keys + label_keys))
                  .groupBy(*group).agg(F.collect_set("key").alias("keys")))
    return keys.select(*group, _first_present(F.col("keys"), text_keys).alias("text_field"),
                       _first_present(F.col("keys"), label_keys).alias("label_field"))


def first_string_value(fields: Column) -> Column:
    """Value of the record's first key that holds a JSON string."""
    strings = F.filter(F.map_entries(fields), lambda e: F.schema_of_variant(e["value"]) == "STRING")
    return F.variant_get(F.try_element_at(strings, F.lit(1))["value"], "$", "string")


def conform(parsed: DataFrame, roles: DataFrame, group: list[str], classes: DataFrame | None) -> DataFrame:
    """Text and label of every parsed record under its group's roles.

    With ``classes`` (dataset, class_id, class_name), an integer label of a
    listed dataset becomes that class's name (null when the id is not
    listed). Adds ``text`` (stripped; may be null or empty) and ``label``.
    """
    ship_package(parsed.sparkSession)
    j = parsed.filter(F.col("fields").isNotNull()).join(roles, group, "left")
    text_v = F.try_element_at(F.col("fields"), F.col("text_field"))
    label_v = F.try_element_at(F.col("fields"), F.col("label_field"))
    text = F.when(F.col("text_field").isNotNull(), source_text(F.col("payload"), F.col("text_field"), text_v)).otherwise(first_string_value(F.col("fields")))
    out = j.withColumn("text", tx.strip_ws(text)).withColumn("__lv", label_v)
    label = source_text(F.col("payload"), F.col("label_field"), F.col("__lv"))
    if classes is not None:
        listed = classes.select("dataset").distinct().withColumn("__listed", F.lit(True))
        cls = classes.select("dataset", F.col("class_id").cast("long").alias("__cid"), "class_name")
        is_int = F.col("__lv").isNotNull() & F.schema_of_variant(F.col("__lv")).isin(INTEGER_TYPES)
        out = (out.withColumn("__cid", F.when(is_int, F.variant_get(F.col("__lv"), "$", "long")))
                  .join(broadcast_if_small(listed), "dataset", "left")
                  .join(broadcast_if_small(cls), ["dataset", "__cid"], "left"))
        label = F.when(F.col("__listed") & is_int, F.col("class_name")).otherwise(label)
        out = out.withColumn("is_unknown_class", F.coalesce(F.col("__listed") & is_int & F.col("class_name").isNull(),
                                                            F.lit(False)))
    return out.withColumn("label", label).drop("__lv", "__cid", "__listed", "class_name")


def dataset_records(records: DataFrame) -> DataFrame:
    """Distinct records of parquet and jsonl dataset splits."""
    return distinct_records(records.filter(F.col("file_format").isin("parquet", "jsonl")))


def unparseable_records(records: DataFrame) -> DataFrame:
    """Distinct dataset-split records whose payload is not a JSON object."""
    return parse_payload(dataset_records(records)).filter(F.col("fields").isNull()).drop("fields")


def scan_dataset_records(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Corpus rows of parquet and jsonl dataset splits: record_id, dataset,
    split, text, label, source ('hf:' + dataset)."""
    recs = parse_payload(dataset_records(records))
    roles = field_roles(recs, ["dataset"], TEXT_KEYS, LABEL_KEYS)
    rows = conform(recs, roles, ["dataset"], classes)
    return (rows.filter(F.col("text").isNotNull() & (F.length("text") > 0))
                .select("record_id", "dataset", "split", "text", "label",
                        F.concat(F.lit("hf:"), F.col("dataset")).alias("source")))


def largest_csv_files(records: DataFrame) -> DataFrame:
    """Per dataset, the CSV file with the most bytes (ties: smallest path)."""
    files = records.filter(F.col("file_format") == "csv").groupBy("dataset", "file_path").agg(
        F.max("file_bytes").alias("file_bytes"))
    return files.groupBy("dataset").agg(
        F.min_by("file_path", F.struct(-F.col("file_bytes"), F.col("file_path"))).alias("file_path"))


def largest_csv_records(records: DataFrame) -> DataFrame:
    """Distinct records of each dataset's largest CSV file."""
    csv = distinct_records(records.filter(F.col("file_format") == "csv"))
    return csv.join(largest_csv_files(records), ["dataset", "file_path"], "left_semi")


def scan_largest_csv(records: DataFrame) -> DataFrame:
    """Corpus rows of each dataset's largest CSV file: record_id, dataset,
    file_path, text, label, source ('kaggle:' + dataset). Class ids stay as
    their JSON text."""
    recs = parse_payload(largest_csv_records(records))
    roles = field_roles(recs, ["dataset", "file_path"], CSV_TEXT_KEYS, CSV_LABEL_KEYS)
    rows = conform(recs, roles, ["dataset", "file_path"], None)
    return (rows.filter(F.col("text").isNotNull() & (F.length("text") > 0))
                .select("record_id", "dataset", "file_path", "text", "label",
                        F.concat(F.lit("kaggle:"), F.col("dataset")).alias("source")))


def record_checks(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Every distinct record with its problems: ``reason`` is
    'unparseable', 'no_text' or null (usable); ``is_unknown_class`` flags an
    integer label that is not a listed class id. Roles are chosen per dataset
    and format family (CSV rules for csv files, dataset rules otherwise)."""
    recs = parse_payload(distinct_records(records)).withColumn(
        "family", F.when(F.col("file_format") == "csv", "csv").otherwise("dataset"))
    ds = recs.filter(F.col("family") == "dataset")
    cs = recs.filter(F.col("family") == "csv")
    rows = conform(ds, field_roles(ds, ["dataset"], TEXT_KEYS, LABEL_KEYS), ["dataset"], classes).unionByName(
        conform(cs, field_roles(cs, ["dataset"], CSV_TEXT_KEYS, CSV_LABEL_KEYS), ["dataset"], classes))
    bad = recs.filter(F.col("fields").isNull()).select(
        "record_id", "dataset", "file_path", "row_no", "payload", F.lit("unparseable").alias("reason"),
        F.lit(False).alias("is_unknown_class"))
    good = rows.select("record_id", "dataset", "file_path", "row_no", "payload",
                       F.when(F.col("text").isNull() | (F.length("text") == 0), "no_text").alias("reason"),
                       "is_unknown_class")
    return bad.unionByName(good)


def landed_record_issues(records: DataFrame, classes: DataFrame) -> DataFrame:
    """Per dataset: lines, records, redeliveries, unparseable, textless,
    unknown class ids and usable records."""
    lines = records.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_lines"),
                                           F.count_distinct("record_id").alias("n_records"))
    checks = record_checks(records, classes).groupBy("dataset").agg(
        F.count_if(F.col("reason") == "unparseable").alias("n_unparseable"),
        F.count_if(F.col("reason") == "no_text").alias("n_no_text"),
        F.count_if("is_unknown_class").alias("n_unknown_class"))
    j = lines.join(checks, "dataset", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")
    return j.select("dataset", z("n_lines").alias("n_lines"), z("n_records").alias("n_records"),
                    (z("n_lines") - z("n_records")).alias("n_redelivered"),
                    z("n_unparseable").alias("n_unparseable"), z("n_no_text").alias("n_no_text"),
                    z("n_unknown_class").alias("n_unknown_class"),
                    (z("n_records") - z("n_unparseable") - z("n_no_text")).alias("n_usable"))
