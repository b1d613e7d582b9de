"""Tests for exactly-once stream processing across restarts and replayed batches."""

import os
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.small_port import make_feed_row
from tests.support import (
    create_arrow_table,
    to_multiset,
    create_df,
    collect_sorted_rows,
    shuffled_rows,
    spy_on_writes,
)
from voyagemart.jobs.dimensions import upsert_dimensions
from voyagemart.plans.erp import Erp
from voyagemart.queries.mart_sql import HISTORY
from voyagemart.queries.streams import stream_history_ingest
from voyagemart.schema import SHIP
from voyagemart.sources.inputs import CONTAINERS, FEED, FEES, SHIP_EXTRACTS
from voyagemart.streaming.erp import (
    BOOKINGS,
    TRACKED_SHIPS,
    compute_booked_measures,
    track_bookings,
    track_ships,
)
from voyagemart.streaming.files import read_file_stream
from voyagemart.streaming.history import (
    DEDUPLICATED_FEED,
    MONTHLY_REVENUE,
    deduplicate_stream,
    ingest_stream,
    get_records_with_duplicate_counts,
    track_monthly_revenue,
)
from voyagemart.streaming.sink import publish_batch


class FileStreamSource:
    def __init__(self, spark, base_dir, table):
        self.table = table
        self.folder = base_dir / table.name
        self.folder.mkdir()
        self.stream = read_file_stream(spark, table, str(self.folder))

    def deliver(self, *rows):
        path = self.folder / f"{uuid4().hex}.parquet"
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(create_arrow_table(self.table.columns, rows), temp_path)
        return temp_path.rename(path)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: FileStreamSource(spark, tmp_path, table)


def remove_checkpoint_commit(store, batch_id):
    """Leave the saved progress as a crash just after publishing the batch would."""
    commit_files = list(Path(store.root).glob(f"streams/*/commits/*{batch_id}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def test_history_batch_replay_is_idempotent(mart, inbox):
    feed = inbox(FEED)
    feed.deliver(make_feed_row(5), make_feed_row(6, idadecondutor=None))
    ingest_stream(feed.stream, mart).awaitTermination()
    remove_checkpoint_commit(mart, 0)
    feed.deliver(make_feed_row(1, nomebarco="Late"), make_feed_row(2))
    for _ in range(2):
        ingest_stream(feed.stream, mart).awaitTermination()
    snapshot = mart.current()
    assert collect_sorted_rows(
        snapshot["viagens"], "idviagens", "source_id", "barco_idbarco"
    ) == [(1, 5, 1), (2, 1, 2), (3, 2, 1)]
    assert collect_sorted_rows(snapshot["quarantine"], "source_id", "reason") == [
        (6, "bad_age")
    ]


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, mart):
    publish_batch(mart, "feed", lambda load, batch: None, spark.range(1), 4)
    with pytest.raises(RuntimeError, match="saved progress"):
        publish_batch(mart, "feed", lambda load, batch: None, spark.range(1), 0)


def test_deduplication_emits_each_record_once_and_counts_duplicates(mart, inbox):
    feed = inbox(FEED)
    feed.deliver(
        make_feed_row(5, peso=None), make_feed_row(6, taxa="1", numerocontentares="23")
    )
    deduplicate_stream(feed.stream, mart).awaitTermination()
    remove_checkpoint_commit(mart, 0)
    deduplicate_stream(feed.stream, mart).awaitTermination()
    feed.deliver(make_feed_row(1, "resent.csv", peso=""), make_feed_row(9, peso=""))
    for _ in range(2):
        feed.deliver(make_feed_row(7, taxa="12", numerocontentares="3"))
    deduplicate_stream(feed.stream, mart).awaitTermination()
    assert collect_sorted_rows(mart.current().read(DEDUPLICATED_FEED), "linha") == [
        (5,),
        (6,),
        (7,),
    ]
    counts = collect_sorted_rows(
        get_records_with_duplicate_counts(mart.current()),
        "first_linha",
        "last_linha",
        "copies",
    )
    assert counts == [(1, 9, 3), (6, 6, 1), (7, 7, 2)]


def test_late_file_with_old_mtime_updates_monthly_revenue(mart, inbox):
    feed = inbox(FEED)
    feed.deliver(make_feed_row(1, taxa="100"))
    track_monthly_revenue(feed.stream, mart).awaitTermination()
    os.utime(feed.deliver(make_feed_row(2, taxa="50")), (1e9, 1e9))
    track_monthly_revenue(feed.stream, mart).awaitTermination()
    assert collect_sorted_rows(mart.current().read(MONTHLY_REVENUE)) == [
        (2024, 6, "Espanha", "129.00", 2)
    ]


def test_query_with_trigger_interval_keeps_running_and_preserves_session_conf(
    spark, mart, inbox
):
    feed = inbox(FEED)
    original_conf = spark.conf.getAll
    query = deduplicate_stream(
        feed.stream, mart, every="200 milliseconds", state_partitions=2
    )
    try:
        for line_no in (1, 2):
            feed.deliver(make_feed_row(line_no))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        get_records_with_duplicate_counts(mart.current()), "copies"
    ) == [(2,)]
    assert query.recentProgress[-1].stateOperators[0].numShufflePartitions == 2
    assert spark.conf.getAll == original_conf


def test_stale_extract_in_later_batch_is_ignored(mart, inbox):
    extracts = inbox(SHIP_EXTRACTS)
    for sequence, extract_date, name in [
        (1, "2024-03-01", "New name"),
        (2, "2024-01-01", "Old name"),
    ]:
        extracts.deliver(
            {
                "sequencia": sequence,
                "dataextracao": extract_date,
                "idbarco": 1,
                "nomebarco": name,
            }
        )
        track_ships(extracts.stream, mart).awaitTermination()
    assert collect_sorted_rows(
        mart.current().read(TRACKED_SHIPS), "nomebarco", "sequencia"
    ) == [("New name", 1)]


def test_stale_extract_is_ignored_after_batch_upsert(spark, mart, inbox):
    extracts = inbox(SHIP_EXTRACTS)
    for sequence, extract_date, name in [
        (1, "2025-03-01", "New name"),
        (2, "2020-01-01", "Old name"),
    ]:
        extracts.deliver(
            {
                "sequencia": sequence,
                "dataextracao": extract_date,
                "idbarco": 1,
                "nomebarco": name,
            }
        )
        track_ships(extracts.stream, mart).awaitTermination()
        upsert_dimensions(
            mart,
            {SHIP.name: create_df(spark, SHIP, [{"idbarco": 2, "nomebarco": "Other"}])},
        )
    assert collect_sorted_rows(
        mart.current().read(TRACKED_SHIPS), "nomebarco", "sequencia"
    ) == [("New name", 1), ("Other", None)]


def test_small_batches_do_not_shuffle_entire_dimension(spark, mart, inbox, monkeypatch):
    ships_df = spark.range(1, 5001).selectExpr(
        *(f"id AS {column}" for column in SHIP.columns)
    )
    upsert_dimensions(mart, {SHIP.name: ships_df})
    extracts, feed = inbox(SHIP_EXTRACTS), inbox(FEED)
    extracts.deliver({"sequencia": 1, "dataextracao": "2024-01-01", "idbarco": 1})
    feed.deliver(
        make_feed_row(1, nomebarco="7", tipobarco="7", capacidadeteu="7"),
        make_feed_row(2),
    )
    writes = spy_on_writes(monkeypatch, shuffled_rows)
    track_ships(extracts.stream, mart).awaitTermination()
    ingest_stream(feed.stream, mart).awaitTermination()
    assert 0 < max(row_count for shuffles in writes for row_count in shuffles) < 50
    assert collect_sorted_rows(mart.current()["viagens"], "barco_idbarco") == [
        (7,),
        (5001,),
    ]


def test_bookings_round_once_and_count_distinct_containers_across_batches(
    mart, inbox, port
):
    fees, containers = inbox(FEES), inbox(CONTAINERS)
    for _ in range(3):
        fees.deliver((1, "0.25"), (None, "9.00"), (4, "9.00"))
        containers.deliver((7, 1, "1.50"), (8, 1, None))
        track_bookings(
            fees.stream, containers.stream, mart, merge_after=2
        ).awaitTermination()
    assert collect_sorted_rows(compute_booked_measures(Erp(port), mart.current())) == [
        (1, "0.65", 2, "4.50"),
        (2, "0.00", 0, "0.00"),
    ]
    assert len(mart.current().stored(BOOKINGS).folders) == 1


def test_streaming_ingest_matches_batch_load_except_for_new_id_order(
    spark, data_dir, sql
):
    stream_rows = sorted(stream_history_ingest(spark, data_dir).collect())
    batch_rows = sql.sql(f"""WITH {HISTORY}
        SELECT linha, receitataxas, numcontentores, teutotal, numdias, datacompleta, nomeporto, nomebarco, nomecondutor,
               idbarco NOT IN (SELECT idbarco FROM barco), idcondutor NOT IN (SELECT idcondutor FROM condutor),
               idbarco, idcondutor
        FROM history_fact ORDER BY linha""").fetchall()
    assert to_multiset(row[:-2] for row in stream_rows) == to_multiset(
        row[:-2] for row in batch_rows
    )
    for idx in (-2, -1):
        id_pairs = {
            (actual[idx], expected[idx], expected[idx - 2])
            for actual, expected in zip(stream_rows, batch_rows)
        }
        assert (
            len(id_pairs)
            == len({actual for actual, _, _ in id_pairs})
            == len({expected for _, expected, _ in id_pairs})
        )
        assert all(
            is_new or actual == expected for actual, expected, is_new in id_pairs
        )
