"""Parse and ingest archived collector responses in the metrics text exposition format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncgauge import catalog
from syncgauge.functions import exposition
from syncgauge.functions.labels import encode_labels
from syncgauge.functions.numbers import finite_or_null
from syncgauge.functions.times import epoch_seconds
from syncgauge.sources.tables import read_table
from syncgauge.storage.scratch import materialize, new_scratch_path
from syncgauge.storage.tables import StoredTable, partition_by_day

_SCRAPE_KEYS = ["scrape_id", "instance", "scraped_at"]
_SCRAPE_SCHEMA = "scrape_id bigint, instance string, scraped_at timestamp_ntz"


def scraped_samples_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table under `path` that holds the samples written by `ingest_scrapes`."""
    schema = f"{_SCRAPE_SCHEMA}, metric string, label_key string, value double"
    return StoredTable(spark, f"{path}/samples", schema, partition_by_day("scraped_at"))


def scrape_quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table under `path` for rejected lines and failed scrapes (null `line_no`)."""
    schema = f"{_SCRAPE_SCHEMA}, line_no int, reason string, text string"
    return StoredTable(
        spark, f"{path}/quarantine", schema, partition_by_day("scraped_at")
    )


def parse_scrapes(scrapes: DataFrame) -> DataFrame:
    """Return one row per valid sample line, rejected line and failed scrape.

    `reason` is null only for valid samples. Comments and empty lines are skipped. Text after the
    last newline is rejected even if it looks complete, because a truncated number still parses.
    """
    is_successful = _is_successful_response()
    body_lines = F.when(is_successful, F.split("body", "\n")).otherwise(F.array("body"))
    line = F.col("text")
    is_truncated = F.col("index") == F.col("last_index")
    lines = (
        scrapes.dropDuplicates(["scrape_id"])
        .withColumns({"answered": is_successful, "pieces": body_lines})
        .withColumn("last_index", F.size("pieces") - 1)
        .select(
            *_SCRAPE_KEYS,
            "http_status",
            "answered",
            "last_index",
            F.posexplode_outer("pieces").alias("index", "text"),
        )
        .filter(
            ~F.col("answered") | ((line != "") & (is_truncated | ~line.startswith("#")))
        )
        .withColumn(
            "labels",
            F.when(
                exposition.is_sample_line(line), exposition.parse_sample_labels(line)
            ),
        )
    )
    rejection_reason = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(F.col("http_status") != 200, F.concat(F.lit("http_"), "http_status"))
        .when(~F.col("answered"), "no_body")
        .when(is_truncated, "cut_off")
        .when(F.isnull("labels"), "not_a_sample")
        .when(
            F.size(F.array_distinct("labels.key")) < F.size("labels"), "repeated_label"
        )
    )
    is_valid = F.isnull("reason")
    return lines.withColumn("reason", rejection_reason).select(
        *_SCRAPE_KEYS,
        F.when(F.col("answered"), F.col("index") + 1).alias("line_no"),
        "reason",
        F.when(~is_valid, line).alias("text"),
        F.when(is_valid, exposition.parse_metric_name(line)).alias("metric"),
        F.when(is_valid, encode_labels(F.map_from_entries("labels"))).alias(
            "label_key"
        ),
        F.when(is_valid, finite_or_null(exposition.parse_sample_value(line))).alias(
            "value"
        ),
    )


def ingest_scrapes(
    scrapes: DataFrame, samples_table: StoredTable, quarantine_table: StoredTable
) -> None:
    """Append valid samples to `samples_table` and rejected records to `quarantine_table`.

    Duplicate series within a scrape are deduplicated by keeping the last line. Each table skips
    scrapes it already contains, so the load is idempotent, even after a failure between the writes.
    """
    parsed = materialize(parse_scrapes(scrapes))
    deduplicated_samples = (
        parsed.filter(F.isnull("reason"))
        .groupBy(*_SCRAPE_KEYS, "metric", "label_key")
        .agg(F.max_by("value", "line_no").alias("value"))
    )
    quarantine_table.append_new(parsed.filter(F.isnotnull("reason")), ["scrape_id"])
    samples_table.append_new(deduplicated_samples, ["scrape_id"])


def compute_scrape_staleness(scrapes: DataFrame) -> DataFrame:
    """Classify each scrape by freshness and compute the age of its data.

    A collector still returns HTTP 200 with stale data after a failed collection, so the state is
    derived from the health gauges in the response body, regardless of their metric prefix.
    """
    up, last_success = F.col("up"), F.col("success")
    state = (
        F.when(~_is_successful_response(), "unreachable")
        .when(up.isNull() | last_success.isNull(), "unreadable")
        .when(last_success == 0, "never_collected")
        .when(up < 1, "stale")
        .otherwise("fresh")
    )
    age_seconds = F.try_subtract(
        F.floor(epoch_seconds("scraped_at")), F.floor(last_success)
    )
    return (
        scrapes.withColumn("up", _extract_last_unlabelled_value(catalog.UP))
        .withColumn("success", _extract_last_unlabelled_value(catalog.LAST_SUCCESS))
        .withColumns(
            {"up": finite_or_null(up), "success": finite_or_null(last_success)}
        )
        .withColumn("state", state)
        .withColumn(
            "data_age_seconds",
            F.when(F.col("state").isin("stale", "fresh"), age_seconds),
        )
        .select("scrape_id", "instance", "state", "data_age_seconds")
        .distinct()
    )


def _is_successful_response() -> Column:
    return F.col("http_status").eqNullSafe(200) & F.isnotnull("body")


def _extract_last_unlabelled_value(suffix: str) -> Column:
    """Extract the value from a metric family's last complete, unlabelled line in the body."""
    # (?md) makes ^ match after every newline, but not after other line terminators.
    line_pattern = (
        rf"(?md)^(?:{catalog.NAME_PATTERN})?_{suffix} ({exposition.VALUE_PATTERN})\n"
    )
    values = F.regexp_extract_all("body", F.lit(line_pattern), 1)
    return F.try_element_at(values, F.lit(-1)).try_cast("double")


def run_ingest_scrapes(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Load archived metrics text into a samples table and quarantine invalid records."""
    output_path = output_path or new_scratch_path(spark, "scrapes")
    samples_table = scraped_samples_table(spark, output_path)
    quarantine_table = scrape_quarantine_table(spark, output_path)
    ingest_scrapes(
        read_table(spark, folder, "scrapes"), samples_table, quarantine_table
    )
    return samples_table.read()


def run_scrape_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each scrape returned fresh data, and the age of that data."""
    return compute_scrape_staleness(read_table(spark, folder, "scrapes"))
