"""Tests that publishing is atomic and published snapshots are immutable."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import create_df, collect_sorted_rows
from voyagemart.jobs.cube import apply_summary_increment
from voyagemart.jobs.load import LoadFailed, loading
from voyagemart.runtime.scratch import Scratch, get_checkpoint_dir
from voyagemart.schema import DATE, SHIP, VOYAGE_TYPE


def append_voyage_types(store, *rows):
    with loading(store, "test") as load:
        load.draft.append(VOYAGE_TYPE, create_df(store.spark, VOYAGE_TYPE, rows))


def test_new_mart_has_empty_tables_with_declared_schema(mart):
    assert mart.current().version == 0
    assert mart.current()[SHIP.name].dtypes == list(SHIP.columns.items())
    assert mart.current()[SHIP.name].isEmpty()


def test_snapshot_is_isolated_from_later_loads(mart):
    append_voyage_types(mart, (5, ""))
    first_snapshot = mart.current()
    append_voyage_types(mart, (2, None))
    append_voyage_types(mart)
    assert collect_sorted_rows(first_snapshot[VOYAGE_TYPE.name]) == [(5, "")]
    assert collect_sorted_rows(mart.current()[VOYAGE_TYPE.name]) == [(2, None), (5, "")]
    metadata = mart.current().stored(VOYAGE_TYPE)
    assert (metadata.rows, metadata.last_id, len(metadata.folders)) == (2, 5, 2)


def test_failed_load_publishes_nothing_and_writes_failure_record(spark, mart):
    append_voyage_types(mart, (1, "carga"))
    with pytest.raises(LoadFailed) as exc_info, loading(mart, "test") as load:
        load.draft.replace(
            VOYAGE_TYPE,
            load.staging.keep(create_df(spark, VOYAGE_TYPE, [(2, "mista")])),
        )
        raise OSError("disk full")
    assert collect_sorted_rows(mart.current()[VOYAGE_TYPE.name]) == [(1, "carga")]
    assert not load.staging.exists(load.staging.path)
    record = json.loads(
        Path(mart.root, "failures", f"{exc_info.value.run_id}.json").read_text()
    )
    assert record["notes"] == {"job": "test", "error": "disk full"}


def test_concurrent_write_conflict_fails_later_commit(spark, mart):
    with pytest.raises(LoadFailed), loading(mart, "slow") as load:
        load.draft.append(VOYAGE_TYPE, create_df(spark, VOYAGE_TYPE, [(1, "slow")]))
        append_voyage_types(mart, (1, "fast"))
    assert collect_sorted_rows(mart.current()[VOYAGE_TYPE.name]) == [(1, "fast")]


def test_pre_gregorian_dates_are_stored_unchanged(spark, mart):
    rows = [(1, "0001-01-01", 1, 1, 1, 1), (2, "1582-10-10", 2, 1582, 10, 10)]
    with loading(mart, "test") as load:
        load.draft.replace(DATE, create_df(spark, DATE, rows))
    mart.current().create_views("stored_")
    assert collect_sorted_rows(spark.sql("SELECT * FROM stored_tempo")) == rows


def test_summary_increment_is_idempotent(spark, mart):
    increment_df = create_df(spark, "pais string, voyages bigint", [("a", 2)])
    for increment_id in (1, 2, 2, 1):
        summary_df = apply_summary_increment(
            mart, "per_country", increment_df, ["pais"], increment_id
        )
    assert collect_sorted_rows(summary_df) == [("a", 4, "updated")]


def make_session_without_shared_storage(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_shared_storage(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = make_session_without_shared_storage("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_scratch_tables_use_checkpoint_dir_and_are_overwritten_on_reuse(spark):
    with Scratch(spark) as scratch:
        scratch.keep(spark.range(5), "numbers")
        assert scratch.keep(spark.range(2), "numbers").count() == 2
        assert scratch.path.startswith(get_checkpoint_dir(spark))
    assert not scratch.exists(scratch.path)
    assert scratch.exists(get_checkpoint_dir(spark))
