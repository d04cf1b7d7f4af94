"""Test pipeline stages under mid-task failures and overlapping writes."""

import pytest
from pyspark import TaskContext

from syncgauge.llm.archives import read_archives, read_manifest, write_archives
from syncgauge.llm.captures import build_capture_index
from syncgauge.llm.corpus import stage_settings
from syncgauge.llm.near_copies import near_copies
from syncgauge.llm.packing import packing_manifest
from syncgauge.llm.perplexity import score_documents
from syncgauge.llm.pitman_yor import SamplerConfig, train_language_model
from syncgauge.llm.repeats import remove_repeats
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.tables import make_df

TEXTS = [
    f"{prose(150, number % 8)} end{number % 16}" for number in range(24)
] + EDGE_CASE_TEXTS


def inject_first_attempt_failures(spark, monkeypatch):
    """Fail task 0 of each later mapInArrow stage once, after one batch. Return a retry accumulator."""
    dataframe_cls = type(spark.range(0))
    retry_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(rows, func, schema):
        def fail_on_first_attempt(batches):
            task_context = TaskContext.get()
            retry_count.add(task_context.attemptNumber())
            for batch in func(batches):
                yield batch
                if task_context.partitionId() == task_context.attemptNumber() == 0:
                    raise OSError("the task is lost")

        return original_map_in_arrow(rows, fail_on_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    return retry_count


def sampled_scores(rows):
    return score_documents(
        train_language_model(rows, SamplerConfig(burn_in=1, samples=1)), rows
    )


@pytest.mark.parametrize(
    "job", [remove_repeats, sampled_scores, near_copies, packing_manifest]
)
def test_task_retries_produce_identical_results(spark, monkeypatch, job):
    expected = job(documents(spark, TEXTS)).collect()
    retry_count = inject_first_attempt_failures(spark, monkeypatch)
    assert_same_rows(job(documents(spark, TEXTS)), expected)
    assert retry_count.value > 0


def test_ignores_archive_from_failed_task_attempt(spark, monkeypatch, tmp_path):
    pages = [
        (page_id, f"http://example.com/{page_id:02}", prose(20, page_id))
        for page_id in range(20)
    ]
    inject_first_attempt_failures(spark, monkeypatch)
    archive_dir = str(tmp_path)
    write_archives(
        make_df(spark, "page_id bigint, url string, html string", pages), archive_dir
    )

    assert (
        len(list(tmp_path.glob("*.warc.gz")))
        == read_manifest(spark, archive_dir).count() + 1
    )
    payloads_df = read_archives(spark, archive_dir).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert_same_rows(payloads_df, pages)
    positions_df = build_capture_index(spark, archive_dir).select("position", "page_id")
    assert_same_rows(positions_df, enumerate(range(20)))


def test_overlapping_writes_restore_session_config_only_after_last_exit(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    first_context = stage_settings(spark)
    second_context = stage_settings(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) != original_value
    assert spark.conf.get(config_key) == original_value
