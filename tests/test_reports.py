import datetime as dt

from panelkit.operators import reports


def test_row_counts(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), ("a",)], "municipio string")
    assert tuple(reports.row_counts(df).first()) == (4, 3)


def test_chart_series_means_per_date_in_order(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    df = spark.createDataFrame([(d2, 4), (d1, 1), (d1, 2), (d2, None), (d1, None)], "data date, casos_novos int")
    assert [tuple(r) for r in reports.chart_series(df).collect()] == [(d1, 1.5), (d2, 4.0)]


def test_region_totals_truncate_each_row(spark):
    df = spark.createDataFrame([("R", 2.7), ("R", -3.5), ("S", 0.9)], "regiao string, casos_novos_suavizado double")
    assert [tuple(r) for r in reports.region_totals(df).collect()] == [("R", -1), ("S", 0)]
