"""Test that rerunning a batch job in the same directory is idempotent and leaves its input unchanged."""

from __future__ import annotations

from contextlib import nullcontext
from pathlib import Path

import pytest
from tests.support import (
    NOON,
    append_source_file,
    list_files_recursive,
    run_selected,
    tick,
    values,
)
from tickstar import catalog
from tickstar.plans import ingest, topic


@pytest.fixture(scope="module")
def two_runs(request, spark, awkward_dir, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("reruns")
    queries = catalog.queries()
    input_files = list_files_recursive(Path(awkward_dir))
    results = run_selected(
        request,
        lambda name: [
            queries[name](spark, awkward_dir, str(work_dir / name)).toArrow()
            for _ in range(2)
        ],
    )
    assert list_files_recursive(Path(awkward_dir)) == input_files
    return results


def test_resumed_job_rejects_changed_input(spark, tmp_path):
    for tick_seq, expectation in enumerate(
        [nullcontext(), pytest.raises(ValueError, match="other input")]
    ):
        append_source_file(
            tmp_path / "data",
            "tick_batches",
            [tick(tick_seq=tick_seq, batch_id=0, loaded_at=NOON)],
        )
        with expectation:
            topic.keyed_order(spark, str(tmp_path / "data"), str(tmp_path / "work"))


def test_caught_up_consumer_reads_no_messages(spark, awkward_dir, tmp_path):
    assert topic.topic_replay(spark, awkward_dir, str(tmp_path)).count() > 0
    assert topic.topic_replay(spark, awkward_dir, str(tmp_path)).count() == 0


def test_every_message_is_accepted_or_rejected(spark, awkward_dir, tmp_path):
    topic.quarantine_rows(spark, awkward_dir, str(tmp_path))
    written_offsets = values(
        spark.read.parquet(str(tmp_path / "screened")), "partition_no", "msg_offset"
    )
    assert written_offsets == values(
        topic.message_audit(spark, awkward_dir), "partition_no", "msg_offset"
    )


def test_fetch_ticks_persists_unusable_responses(spark, awkward_dir, tmp_path):
    ingest.fetch_ticks(spark, awkward_dir, str(tmp_path))
    reason_counts_df = (
        ingest.read_unusable(spark, str(tmp_path)).groupBy("unusable_reason").count()
    )
    assert values(reason_counts_df) == [
        ("bad_body", 9),
        ("http_error", 2),
        ("no_answer", 1),
    ]
