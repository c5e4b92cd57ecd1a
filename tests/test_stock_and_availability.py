"""Item master, stock card and asset availability."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from stockflow.operators.maintenance import asset_availability
from stockflow.operators.ordering import with_group_running_total
from stockflow.plans import maintenance, stock
from tests.helpers import assert_same_rows, reference_sql

CASES = [("item_master", stock.item_master), ("stock_card", stock.stock_card),
         ("asset_availability", maintenance.asset_availability)]
FIELDS = "id long, codigo string, item string, unidad string, grupo string, subgrupo string, " \
         "partida string, cantidad string, "


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, reference_sql(name))


@pytest.fixture()
def ledgers(spark):
    # Invented movements of two items.
    receipts = [(1, " A ", "old", "kg", None, "s", "p", "10", "1/2/2024"),
                (2, "A", "nan", "l", " ", None, "p", "2.00005", "2024-02-03 10:00:00"),
                (3, "nan", "x", "x", "x", "x", "x", "1", "1/1/2024")]
    issues = [(1, "A", "new", "kg", None, None, "q", "4", "3/2/2024"),
              (2, "A", "undated", "t", "g", None, None, "1", "31/2/2024"),
              (3, "B", None, None, None, None, None, "many", "1/1/2024 9:30")]
    return (spark.createDataFrame(receipts, FIELDS + "fecha_ingreso string"),
            spark.createDataFrame(issues, FIELDS + "fecha_salida string"))


def test_running_total_of_a_group_across_buckets(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, "hot").otherwise("z").alias("g"))
    got = with_group_running_total(rows, "g", [F.col("g"), F.col("id")], "id", "total", buckets=7)
    for r in got.collect():
        first = 0 if r.g == "hot" else 900
        assert r.total == sum(range(first, r.id + 1))


def test_availability_of_overlapping_stops(spark):
    at = datetime
    stops = [(1, at(2023, 12, 31, 12), at(2024, 1, 1, 12)), (1, at(2024, 1, 1, 6), at(2024, 1, 1, 8)),
             (1, at(2024, 1, 1, 6), at(2024, 1, 1, 8)), (1, at(2024, 5, 1), at(2024, 5, 2, 7, 55, 12)),
             (1, at(2024, 6, 1), None), (1, at(2025, 1, 2), at(2025, 1, 1)),
             (9, at(2024, 1, 1), at(2024, 2, 1)), (None, at(2024, 1, 1), at(2024, 2, 1)),
             (2, at(2022, 12, 31), at(2023, 1, 1))]
    unplanned = spark.createDataFrame(stops, "fk_asset long, reported_at timestamp, closed_at timestamp")
    assets = spark.createDataFrame([(1, "P-1"), (2, "P-2"), (3, "P-3")], "id long, code string")
    got = {(r.asset_id, r.anio): r for r in asset_availability(unplanned, assets).collect()}
    assert set(got) == {(1, 2023), (1, 2024), (2, 2022)}
    # 43.92 hours are exactly half a percent of a leap year.
    assert got[1, 2024].paradas == 4 and got[1, 2024].horas_parada == pytest.approx(43.92)
    assert got[1, 2024].cumple and got[1, 2023].horas_parada == 12
    assert got[2, 2022].disponibilidad == pytest.approx(100 * 364 / 365)


def test_stops_last_equally_long_in_every_time_zone(spark):
    # The clocks of New York change during this stop.
    rows = [(1, datetime(2024, 3, 10, 0), datetime(2024, 3, 10, 6, 0, 0, 500_000))]
    unplanned = spark.createDataFrame(rows, "fk_asset long, reported_at timestamp_ntz, closed_at timestamp_ntz")
    assets = spark.createDataFrame([(1, "P-1")], "id long, code string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = asset_availability(unplanned, assets).first().horas_parada
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == pytest.approx(6 + 0.5 / 3600, abs=1e-9)
