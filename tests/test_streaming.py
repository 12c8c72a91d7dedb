"""Tests for the streaming jobs over multiple increments, stopping and restarting the query after each."""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.queries import streams_sql
from starloom.sources.inputs import read_input, stream_input
from starloom.sources.table import StoredTable
from starloom.streaming import run_until_caught_up, live, loads
from starloom.streaming.matching import payment_matches, stream_matches
from starloom.streaming.validation import LineValidation
from tests import shop
from tests.awkward_tables import BATCHES
from tests.support import assert_matches_sql, to_multiset


class Feed:
    """Feeds an input table to a file stream in parts: whole batches in date order, or rows in random order."""

    def __init__(
        self,
        spark,
        source_dir: str,
        stream_dir: Path,
        name: str,
        in_order: bool,
        parts: int = 2,
    ) -> None:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if in_order:
            batch_groups = batched(BATCHES, math.ceil(len(BATCHES) / parts))
            self.parts = [
                table.filter(pc.field("batch_date").isin(group))
                for group in batch_groups
            ]
        else:
            row_indices = random.Random(0).sample(range(len(table)), len(table))
            self.parts = [table.take(row_indices[i::parts]) for i in range(parts)]
        self._folder = stream_dir / f"{name}.parquet"
        self._folder.mkdir()
        self.stream = stream_input(spark, str(stream_dir), name)

    def deliver(self) -> None:
        pq.write_table(
            self.parts.pop(0), self._folder / f"part-{len(self.parts)}.parquet"
        )


@pytest.fixture
def feed(spark, awkward_dir, tmp_path) -> Callable[..., Feed]:
    return lambda name, **options: Feed(spark, awkward_dir, tmp_path, name, **options)


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def run_with_a_crash(monkeypatch) -> Callable:
    """Return a runner for two increments that fails the second right after its first write, then replays it."""

    def run(deliver: Callable[[], None], create_writer: Callable) -> None:
        original_change = StoredTable._change

        def change_and_crash(*args):
            original_change(*args)
            raise OSError("power cut")

        deliver()
        run_until_caught_up(create_writer())
        deliver()
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(StoredTable, "_change", change_and_crash)
            run_until_caught_up(create_writer())
        run_until_caught_up(create_writer())

    return run


def test_sales_are_loaded_exactly_once(
    spark, awkward_dir, lake, warehouse, checkpoint, run_with_a_crash
):
    for source in ("rental_drop", "inventory", "staff"):
        lake.land(source, read_input(spark, awkward_dir, source))
    warehouse.fact_sale.append(read_input(spark, awkward_dir, "stored_sale"))
    payments_df = read_input(spark, awkward_dir, "payment_drop")
    deliveries = [payments_df.where("batch_date < '2007-12-26'"), payments_df]
    run_with_a_crash(
        lambda: lake.land("payment_drop", deliveries.pop(0)),
        lambda: loads.stream_sales(lake, warehouse, checkpoint),
    )
    expected_sql = f"FROM stored_sale UNION ALL {streams_sql.STREAM_FACT_LOAD}"
    assert_matches_sql(warehouse.fact_sale.read(), expected_sql, awkward_dir)


def test_stream_skips_expired_batches_and_requires_complete_landings(
    spark, lake, warehouse, checkpoint
):
    batches_by_id = dict(enumerate([shop.MONDAY, shop.TUESDAY]))
    payments = [
        shop.payment(record_id, record_id, batch)
        for record_id, batch in batches_by_id.items()
    ]
    sources = shop.sources(
        spark,
        payments,
        [shop.rental(*id_and_batch) for id_and_batch in batches_by_id.items()],
    )
    with lake.delivery("two days"):
        lake.land("payment_drop", sources.payments)
        with pytest.raises(StreamingQueryException, match="Not completely landed"):
            run_until_caught_up(loads.stream_sales(lake, warehouse, checkpoint))
        for source, df in zip(("rental_drop", "inventory", "staff"), sources[1:]):
            lake.land(source, df)
    lake.expire(shop.WEDNESDAY, keep_days=1)
    run_until_caught_up(loads.stream_sales(lake, warehouse, checkpoint))
    assert to_multiset(
        warehouse.fact_sale.read().select("payment_id", "insert_date")
    ) == to_multiset([(1, shop.TUESDAY)])


def test_payments_are_deduplicated_across_restarts(
    awkward_dir, feed, warehouse, checkpoint, run_with_a_crash
):
    payments = feed("payment_drop", in_order=True)
    target = loads.unique_payments(warehouse)
    run_with_a_crash(
        payments.deliver,
        lambda: loads.stream_deduplicated_payments(payments.stream, target, checkpoint),
    )
    assert_matches_sql(target.read(), streams_sql.STREAM_UNIQUE_PAYMENTS, awkward_dir)


def test_scd2_versions_are_inserted_exactly_once(
    awkward_dir, feed, warehouse, checkpoint, run_with_a_crash
):
    snapshots = feed("customer_snapshot", in_order=True)
    history = loads.account_history(warehouse)
    run_with_a_crash(
        snapshots.deliver,
        lambda: loads.stream_scd2_history(
            snapshots.stream, "customer_id", history, checkpoint
        ),
    )
    expected_sql = f"SELECT {', '.join(history.schema.names)} FROM ({streams_sql.STREAM_CUSTOMER_HISTORY})"
    assert_matches_sql(history.read(), expected_sql, awkward_dir)


def test_late_arriving_sales_are_counted_exactly_once(
    awkward_dir, feed, warehouse, checkpoint, run_with_a_crash
):
    sales = feed("stored_sale", in_order=False)
    totals = live.hourly_sales(warehouse)
    run_with_a_crash(
        sales.deliver,
        lambda: live.stream_hourly_sales(sales.stream, totals, checkpoint),
    )
    assert_matches_sql(
        totals.read(), streams_sql.STREAM_STORE_HOURLY_SALES, awkward_dir
    )


def test_returned_rentals_are_never_reopened(
    awkward_dir, feed, warehouse, checkpoint, run_with_a_crash
):
    rentals = feed("rental_drop", in_order=False)
    run_with_a_crash(
        rentals.deliver,
        lambda: live.stream_rentals_out(rentals.stream, warehouse, checkpoint),
    )
    assert_matches_sql(
        live.open_rentals(warehouse).read(),
        streams_sql.STREAM_OPEN_RENTALS,
        awkward_dir,
    )


def test_validation_handles_out_of_order_lines(spark, awkward_dir, feed, tmp_path):
    lines = feed("csv_drop", in_order=False)
    validation = LineValidation(spark, str(tmp_path / "validated"))
    while lines.parts:
        lines.deliver()
        run_until_caught_up(*validation.writers(lines.stream))
    assert_matches_sql(
        validation.line_counts(), streams_sql.STREAM_VALIDATE_DROPS, awkward_dir
    )


@pytest.mark.parametrize("parts_per_increment", [[(1, 2), (2, 1)], [(3, 0), (0, 3)]])
def test_join_handles_lag_on_either_stream(
    awkward_dir, feed, warehouse, checkpoint, run_with_a_crash, parts_per_increment
):
    payments, rentals = (
        feed(name, in_order=True, parts=3) for name in ("payment_drop", "rental_drop")
    )
    increments = iter(parts_per_increment)

    def deliver():
        for input_feed, num_parts in zip((payments, rentals), next(increments)):
            for _ in range(num_parts):
                input_feed.deliver()

    run_with_a_crash(
        deliver,
        lambda: stream_matches(payments.stream, rentals.stream, warehouse, checkpoint),
    )
    assert_matches_sql(
        payment_matches(warehouse).read(),
        streams_sql.STREAM_PAYMENT_RENTAL_JOIN,
        awkward_dir,
    )
