import datetime as dt

from panelkit.operators.quality import series_profile

D1, D2, D3 = dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)


def test_profile_counts_repeats_restatements_and_outliers(spark):
    rows = [
        ("SP", "A", D1, 10), ("SP", "A", D1, 10),  # a day sent twice
        ("SP", "A", D2, 11), ("SP", "A", D2, 14),  # a restated day
        ("SP", "A", D3, None),
        ("SP", "A", None, 12),
        ("SP", None, D1, 5), ("SP", None, D2, 5),  # constant state series: all removed
        ("RJ", "A", D1, 7),  # one-row series: removed
    ]
    df = spark.createDataFrame(rows, "estado string, municipio string, data date, casos_novos int")
    got = {(r.estado, r.municipio): r.asDict() for r in series_profile(df).collect()}
    a = got[("SP", "A")]
    assert (a["rows"], a["days"], a["first_day"], a["last_day"]) == (6, 3, D1, D3)
    assert (a["null_values"], a["repeated_rows"], a["restated_days"]) == (1, 1, 1)
    # values 10, 10, 11, 14, 12: mean 11.4, sample deviation 1.673; only 14 (z = 1.55)
    # falls outside one deviation, and the NULL value has no score, so both go
    assert (a["outlier_rows"], a["kept_rows"]) == (2, 4)
    state = got[("SP", None)]
    assert (state["rows"], state["outlier_rows"], state["kept_rows"], state["restated_days"]) == (2, 2, 0, 0)
    assert got[("RJ", "A")]["outlier_rows"] == 1
