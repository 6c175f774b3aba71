"""Locality reports on small panels whose results are worked out by hand; all figures are made up."""

import datetime as dt

import pytest
from panelkit.plans import layers
from panelkit.sources import tables
from panelkit.sources.tables import SchemaMismatchError


def day(n):
    return dt.date(2020, 12, 26) + dt.timedelta(days=n)  # a Saturday


def test_merged_delivery_replaces_restated_days(spark, scratch):
    schema = "estado string, municipio string, data date, casos_novos int"
    stored = [("S", "a", day(0), 1), ("S", "a", day(0), 2), ("S", "a", day(1), 3), (None, None, day(0), 4), ("S", "a", None, 5), ("S", "b", day(1), 6)]
    delivery = spark.createDataFrame(
        [("S", "a", day(0), 9), (None, None, day(0), 8), ("S", "a", None, 5), ("S", "a", None, 7), ("S", "b", day(1), 6)], schema
    )
    path = f"{scratch}/bronze"
    tables.write_table(spark.createDataFrame(stored, schema), path, "overwrite")
    for _ in range(2):
        layers.merge_delivery(spark, delivery, path)
        assert sorted(r.casos_novos for r in tables.read_table(spark, path).collect()) == [3, 5, 6, 7, 8, 9]
    with pytest.raises(SchemaMismatchError):
        layers.merge_delivery(spark, delivery.drop("municipio"), path)
    assert tables.read_table(spark, path).count() == 6
