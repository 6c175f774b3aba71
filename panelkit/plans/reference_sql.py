"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is an independent statement of a query's result over views named
after the tables (``case_reports``, ``report_revisions``, ``landing_lines``).
The test suite runs them in DuckDB and compares with the Spark queries.

Dialect notes: DuckDB sorts NULLs last (so ``NULLS FIRST`` is spelled out),
its ``dayofweek`` already counts Sunday as 0, dividing by zero must be avoided
with ``nullif``, and truncation toward zero is ``trunc``. Rows tied on a
series' date are ordered by the value and then by every other column, as the
Spark operators do, so the trailing frames pick the same rows.
"""

from __future__ import annotations

from panelkit import presets

KEPT = [n for n in presets.PANEL_NAMES if n not in ("recuperados_novos", "em_acompanhamento_novos")]
_KEPT_SQL = ", ".join(KEPT)
_TIE_REST = [c for c in KEPT if c not in ("estado", "municipio", "data", "casos_novos")]


def _nulls_first(cols: list[str]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


SERIES_ORDER = _nulls_first(["data", "casos_novos", *_TIE_REST])
GLOBAL_ORDER = _nulls_first(["data", "estado", "municipio", "casos_novos", *_TIE_REST])
ALL_COLUMNS = ", ".join(presets.PANEL_NAMES)

_MONTHS = ", ".join(f"'{m}'" for m in presets.MONTHS_PT)
_WEEKDAYS = ", ".join(f"'{d}'" for d in presets.WEEKDAYS_PT)

CALENDAR_SELECT = f"""
    CAST(year(data) AS INTEGER) AS ano,
    monthname(data) AS mes,
    CAST(month(data) AS INTEGER) AS mes_numerico,
    [{_MONTHS}][month(data)] AS mes_traduzido,
    dayname(data) AS dia_semana,
    [{_WEEKDAYS}][dayofweek(data) + 1] AS dia_semana_traduzido,
    CAST(dayofweek(data) AS INTEGER) AS dia_semana_numerico,
    CASE
        WHEN month(data) * 100 + day(data) >= 1221 OR month(data) * 100 + day(data) < 321 THEN 'Verão'
        WHEN month(data) * 100 + day(data) < 621 THEN 'Outono'
        WHEN month(data) * 100 + day(data) < 921 THEN 'Inverno'
        ELSE 'Primavera'
    END AS estacao"""

FOCUS_NAME = """(SELECT municipio FROM case_reports WHERE municipio IS NOT NULL
    GROUP BY municipio ORDER BY count(*) DESC, municipio LIMIT 1)"""
CUTOFF = "DATE '2021-01-01'"


def _smoothed(source: str) -> str:
    """smooth_series over the rows of ``source`` (a parenthesised query or a view)."""
    return f"""
    WITH base AS (SELECT {_KEPT_SQL} FROM {source} AS src),
    scored AS (
        SELECT *, (casos_novos - avg(casos_novos) OVER s) / nullif(stddev_samp(casos_novos) OVER s, 0) AS z_score
        FROM base WINDOW s AS (PARTITION BY estado, municipio)
    ),
    kept AS (SELECT * FROM scored WHERE abs(z_score) < 1),
    smoothed AS (
        SELECT *, coalesce(avg(casos_novos) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), casos_novos)
            AS casos_novos_suavizado, row_number() OVER w AS rn
        FROM kept WINDOW w AS (PARTITION BY estado, municipio ORDER BY {SERIES_ORDER})
    )
    SELECT {_KEPT_SQL}, z_score, casos_novos_suavizado,
        sum(casos_novos_suavizado) OVER (PARTITION BY estado, municipio ORDER BY rn
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS casos_acumulados_suavizado
    FROM smoothed"""


SMOOTHED_SERIES = _smoothed("case_reports")

SMOOTHED_REGION_TOTALS = f"""
SELECT regiao, CAST(sum(trunc(casos_novos_suavizado)) AS BIGINT) AS total_casos
FROM ({SMOOTHED_SERIES}) GROUP BY regiao ORDER BY regiao NULLS FIRST"""

SMOOTHED_STATE_TOTALS = f"""
SELECT coduf, estado, sum(casos_novos_suavizado) AS total_casos
FROM ({SMOOTHED_SERIES}) GROUP BY coduf, estado ORDER BY coduf NULLS FIRST, estado NULLS FIRST"""

_MUNICIPAL_SMOOTHED = _smoothed("(SELECT * FROM case_reports WHERE municipio IS NOT NULL)")

MUNICIPAL_REGION_TOTALS = f"""
SELECT regiao, CAST(sum(trunc(casos_novos_suavizado)) AS BIGINT) AS total_casos
FROM ({_MUNICIPAL_SMOOTHED}) GROUP BY regiao ORDER BY regiao NULLS FIRST"""

MUNICIPAL_STATE_TOTALS = f"""
SELECT coduf, estado, sum(casos_novos_suavizado) AS total_casos
FROM ({_MUNICIPAL_SMOOTHED}) GROUP BY coduf, estado ORDER BY coduf NULLS FIRST, estado NULLS FIRST"""

SERIES_ZSCORE_FILTER = f"""
SELECT * FROM (
    SELECT {_KEPT_SQL},
        (casos_novos - avg(casos_novos) OVER s) / nullif(stddev_samp(casos_novos) OVER s, 0) AS z_score
    FROM case_reports WINDOW s AS (PARTITION BY estado, municipio)
) WHERE abs(z_score) < 1"""

GLOBAL_ZSCORE_FILTER = f"""
WITH present AS (SELECT {_KEPT_SQL} FROM case_reports WHERE casos_novos IS NOT NULL),
st AS (SELECT avg(casos_novos) AS m, stddev_samp(casos_novos) AS s FROM present),
scored AS (
    SELECT present.*, CASE WHEN st.s IS NULL OR st.s = 0 THEN 0.0 ELSE (casos_novos - st.m) / st.s END AS z_score
    FROM present, st
)
SELECT {_KEPT_SQL}, [z_score] AS z_score_arr, z_score FROM scored WHERE abs(z_score) < 1"""

SERIES_TRAILING_MEAN = f"""
SELECT {_KEPT_SQL},
    coalesce(avg(casos_novos) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), casos_novos) AS casos_novos_suavizado
FROM case_reports WINDOW w AS (PARTITION BY estado, municipio ORDER BY {SERIES_ORDER})"""

GLOBAL_TRAILING_MEAN = f"""
SELECT {_KEPT_SQL},
    coalesce(avg(casos_novos) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), casos_novos) AS casos_novos_suavizado
FROM case_reports WINDOW w AS (ORDER BY {GLOBAL_ORDER})"""

# The running total follows the row numbers of the smoothing window itself:
# identical rows tied on the date must be taken in the same order by both.
SERIES_RUNNING_TOTAL = f"""
WITH smoothed AS (
    SELECT {_KEPT_SQL},
        coalesce(avg(casos_novos) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), casos_novos) AS casos_novos_suavizado,
        row_number() OVER w AS rn
    FROM case_reports WINDOW w AS (PARTITION BY estado, municipio ORDER BY {SERIES_ORDER})
)
SELECT {_KEPT_SQL}, casos_novos_suavizado,
    sum(casos_novos_suavizado) OVER (PARTITION BY estado, municipio ORDER BY rn
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS casos_acumulados_suavizado
FROM smoothed"""

ROW_COUNTS = "SELECT count(*) AS total_rows, count(municipio) AS municipal_rows FROM case_reports"

MUNICIPAL_ROWS = f"SELECT {ALL_COLUMNS} FROM case_reports WHERE municipio IS NOT NULL"

UNUSED_DROPPED = f"SELECT {_KEPT_SQL} FROM case_reports"

SORTED_BY_STATE_AND_DATE = f"SELECT {ALL_COLUMNS} FROM case_reports ORDER BY estado NULLS FIRST, data NULLS FIRST"

FIRST_TWENTY_ROWS = f"""
SELECT {ALL_COLUMNS} FROM case_reports
ORDER BY {_nulls_first(["estado", "municipio", "data", "casos_novos"] + [c for c in presets.PANEL_NAMES if c not in ("estado", "municipio", "data", "casos_novos")])}
LIMIT 20"""

FOCUS_SLICE = f"SELECT {ALL_COLUMNS} FROM case_reports WHERE municipio = {FOCUS_NAME} AND data < {CUTOFF}"

FOCUS_CHART_POINTS = f"""
SELECT data, avg(casos_novos) AS casos_novos FROM ({FOCUS_SLICE}) GROUP BY data ORDER BY data"""

CALENDAR_FEATURES = f"SELECT data, {CALENDAR_SELECT} FROM case_reports"

ENRICHED_REPORTS = f"SELECT {_KEPT_SQL}, {CALENDAR_SELECT} FROM case_reports"


def _one_calendar(name: str) -> str:
    return f"SELECT data, {name} FROM ({CALENDAR_FEATURES})"


CALENDAR_YEAR = _one_calendar("ano")
MONTH_NAME = _one_calendar("mes")
MONTH_NUMBER = _one_calendar("mes_numerico")
MONTH_NAME_PT = _one_calendar("mes_traduzido")
WEEKDAY_NAME = _one_calendar("dia_semana")
WEEKDAY_NAME_PT = _one_calendar("dia_semana_traduzido")
WEEKDAY_NUMBER = _one_calendar("dia_semana_numerico")
SEASON = _one_calendar("estacao")

SILVER_ROWS = f"""
WITH s AS ({SMOOTHED_SERIES})
SELECT {_KEPT_SQL}, {CALENDAR_SELECT}, z_score, casos_novos_suavizado, casos_acumulados_suavizado FROM s"""

FOCUS_SCORED_THEN_SLICED = f"""
SELECT estado, municipio, data, casos_novos, z_score FROM ({SERIES_ZSCORE_FILTER})
WHERE municipio = {FOCUS_NAME} AND data < {CUTOFF}"""

FOCUS_SMOOTHED_THEN_SLICED = f"""
SELECT estado, municipio, data, casos_novos, z_score, casos_novos_suavizado, casos_acumulados_suavizado
FROM ({SMOOTHED_SERIES}) WHERE municipio = {FOCUS_NAME} AND data < {CUTOFF}"""

FOCUS_SMOOTHED_CHART_POINTS = f"""
SELECT data, avg(casos_novos_suavizado) AS casos_novos_suavizado FROM ({FOCUS_SMOOTHED_THEN_SLICED})
GROUP BY data ORDER BY data"""

_FOCUS_GLOBAL_SCORED = f"""
WITH part AS (SELECT estado, municipio, data, casos_novos FROM ({FOCUS_SLICE}) WHERE casos_novos IS NOT NULL),
st AS (SELECT avg(casos_novos) AS m, stddev_samp(casos_novos) AS s FROM part)
SELECT part.*, CASE WHEN st.s IS NULL OR st.s = 0 THEN 0.0 ELSE (casos_novos - st.m) / st.s END AS z_score
FROM part, st"""

FOCUS_FILTERED_CHART_POINTS = f"""
SELECT data, avg(casos_novos) AS casos_novos FROM ({_FOCUS_GLOBAL_SCORED}) WHERE abs(z_score) < 1
GROUP BY data ORDER BY data"""

FOCUS_SERIES_STUDY = f"""
WITH kept AS (SELECT * FROM ({_FOCUS_GLOBAL_SCORED}) WHERE abs(z_score) < 1)
SELECT estado, municipio, data, casos_novos, [z_score] AS z_score_arr, z_score,
    coalesce(avg(casos_novos) OVER (ORDER BY data NULLS FIRST, casos_novos NULLS FIRST, estado NULLS FIRST,
        municipio NULLS FIRST ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), casos_novos) AS casos_novos_suavizado
FROM kept"""

LANDING_AND_REVISIONS = f"SELECT {ALL_COLUMNS} FROM case_reports UNION ALL SELECT {ALL_COLUMNS} FROM report_revisions"

REVISIONS_ONLY = f"SELECT {ALL_COLUMNS} FROM report_revisions"

ALL_REPORTS = f"SELECT {ALL_COLUMNS} FROM case_reports"

REBUILT_REGION_TOTALS = f"""
SELECT regiao, CAST(sum(trunc(casos_novos_suavizado)) AS BIGINT) AS total_casos
FROM ({_smoothed("(" + LANDING_AND_REVISIONS + ")")}) GROUP BY regiao ORDER BY regiao NULLS FIRST"""

SERIES_PROFILE = f"""
WITH base AS (SELECT {_KEPT_SQL} FROM case_reports),
st AS (
    SELECT estado, municipio, avg(casos_novos) AS m, stddev_samp(casos_novos) AS s
    FROM base GROUP BY estado, municipio
),
scored AS (
    SELECT base.*, coalesce(abs((casos_novos - st.m) / nullif(st.s, 0)) < 1, false) AS kept
    FROM base JOIN st ON base.estado IS NOT DISTINCT FROM st.estado AND base.municipio IS NOT DISTINCT FROM st.municipio
),
copies AS (SELECT {_KEPT_SQL}, kept, count(*) AS c FROM scored GROUP BY ALL),
days AS (
    SELECT estado, municipio, data, sum(c) AS n, sum(c - 1) AS rep,
        sum(CASE WHEN casos_novos IS NULL THEN c ELSE 0 END) AS nulls,
        sum(CASE WHEN kept THEN c ELSE 0 END) AS kept_rows,
        count(DISTINCT casos_novos) + max(CASE WHEN casos_novos IS NULL THEN 1 ELSE 0 END) AS variants
    FROM copies GROUP BY estado, municipio, data
)
SELECT estado, municipio, CAST(sum(n) AS BIGINT) AS rows, count(data) AS days, min(data) AS first_day,
    max(data) AS last_day, CAST(sum(nulls) AS BIGINT) AS null_values, CAST(sum(rep) AS BIGINT) AS repeated_rows,
    count(CASE WHEN variants > 1 AND data IS NOT NULL THEN 1 END) AS restated_days,
    CAST(sum(n) - sum(kept_rows) AS BIGINT) AS outlier_rows, CAST(sum(kept_rows) AS BIGINT) AS kept_rows
FROM days GROUP BY estado, municipio"""

_STORED_REGION_TOTALS = SMOOTHED_REGION_TOTALS

DELIVERY_CHANGES = f"""
WITH b AS ({_STORED_REGION_TOTALS}), a AS ({REBUILT_REGION_TOTALS})
SELECT coalesce(b.regiao, a.regiao) AS regiao, b.total_casos AS total_before, a.total_casos AS total_after,
    coalesce(a.total_casos, 0) - coalesce(b.total_casos, 0) AS change
FROM b FULL OUTER JOIN a ON b.regiao IS NOT DISTINCT FROM a.regiao
ORDER BY regiao NULLS FIRST"""

MONTHLY_REGION_TOTALS = f"""
SELECT regiao, ano, mes_numerico, mes_traduzido, CAST(sum(trunc(casos_novos_suavizado)) AS BIGINT) AS total_casos
FROM ({SILVER_ROWS}) GROUP BY regiao, ano, mes_numerico, mes_traduzido
ORDER BY regiao NULLS FIRST, ano NULLS FIRST, mes_numerico NULLS FIRST"""

UNIFIED_NAMES = f"""
    WITH spellings AS (
        SELECT codmun, municipio, count(*) AS n FROM case_reports
        WHERE codmun IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL
    ),
    chosen AS (
        SELECT codmun, municipio AS name FROM spellings
        QUALIFY row_number() OVER (PARTITION BY codmun ORDER BY n DESC, municipio) = 1
    )
    SELECT {ALL_COLUMNS.replace("municipio,", "coalesce(name, municipio) AS municipio,")}
    FROM case_reports LEFT JOIN chosen USING (codmun)"""

PANEL_INDICATORS = f"""
    WITH named AS ({UNIFIED_NAMES}),
    latest AS (
        SELECT estado, municipio, max(data) AS data,
            (list(casos_acumulados ORDER BY data DESC, casos_acumulados DESC) FILTER (casos_acumulados IS NOT NULL))[1] AS casos,
            (list(obitos_acumulados ORDER BY data DESC, obitos_acumulados DESC) FILTER (obitos_acumulados IS NOT NULL))[1] AS obitos,
            max(populacao_tcu_2019) AS populacao
        FROM named WHERE data IS NOT NULL GROUP BY estado, municipio
    )
    SELECT *, casos / nullif(populacao, 0) * 100000 AS incidencia, obitos / nullif(populacao, 0) * 100000 AS mortalidade,
        obitos / nullif(casos, 0) * 100 AS letalidade
    FROM latest"""

MISSING_DAYS = f"""
    WITH reported AS (SELECT DISTINCT estado, municipio, CAST(data AS DATE) AS data FROM ({UNIFIED_NAMES})
        WHERE municipio IS NOT NULL AND data IS NOT NULL),
    firsts AS (SELECT estado, municipio, min(data) AS since FROM reported GROUP BY ALL),
    calendar AS (
        SELECT estado, municipio, CAST(unnest(generate_series(since, (SELECT max(data) FROM reported), INTERVAL 1 DAY)) AS DATE) AS data
        FROM firsts
    ),
    absent AS (SELECT * FROM calendar EXCEPT SELECT * FROM reported),
    runs AS (
        SELECT *, data - CAST(row_number() OVER (PARTITION BY estado, municipio ORDER BY data) AS INTEGER) AS run FROM absent
    )
    SELECT estado, municipio, min(data) AS primeiro_dia, max(data) AS ultimo_dia, count(*) AS dias
    FROM runs GROUP BY estado, municipio, run"""

SUBTOTAL_RECONCILIATION = f"""
    WITH daily AS (SELECT estado, municipio, data, avg(casos_novos) AS casos FROM ({UNIFIED_NAMES})
        WHERE data IS NOT NULL GROUP BY ALL),
    compared AS (
        SELECT s.estado, s.data, any_value(s.casos) AS informados, sum(m.casos) AS somados, count(m.casos) AS municipios
        FROM daily s LEFT JOIN daily m
            ON m.data = s.data AND m.municipio IS NOT NULL AND (s.estado IS NULL OR m.estado = s.estado)
        WHERE s.municipio IS NULL GROUP BY s.estado, s.data
    )
    SELECT estado, data, informados, somados, municipios, informados - somados AS diferenca FROM compared"""

WEEKLY_INCIDENCE = f"""
    WITH towns AS (SELECT regiao, codmun, max(populacao_tcu_2019) AS people FROM case_reports
        WHERE municipio IS NOT NULL AND codmun IS NOT NULL GROUP BY ALL),
    people AS (SELECT regiao, sum(people) AS populacao FROM towns GROUP BY regiao),
    weeks AS (
        SELECT regiao, CAST(data AS DATE) - CAST(dayofweek(data) AS INTEGER) AS sunday, sum(casos_novos_suavizado) AS casos
        FROM ({_MUNICIPAL_SMOOTHED}) WHERE data IS NOT NULL GROUP BY ALL
    )
    SELECT regiao, sunday, CAST((dayofyear(sunday + 3) + 6) // 7 AS INTEGER) AS week, casos,
        CAST(coalesce(populacao, 0) AS BIGINT) AS populacao, casos / nullif(populacao, 0) * 100000 AS incidencia
    FROM weeks LEFT JOIN people USING (regiao)"""

MERGED_DELIVERY = f"""
    SELECT {ALL_COLUMNS} FROM report_revisions
    UNION
    SELECT {ALL_COLUMNS} FROM case_reports c WHERE NOT EXISTS (
        SELECT 1 FROM report_revisions r WHERE r.data = c.data
            AND r.estado IS NOT DISTINCT FROM c.estado AND r.municipio IS NOT DISTINCT FROM c.municipio)"""

REPRODUCTION_NUMBER = f"""
    WITH towns AS (SELECT estado, municipio, CAST(data AS DATE) AS data, avg(casos_novos) AS casos FROM ({UNIFIED_NAMES})
        WHERE municipio IS NOT NULL AND data IS NOT NULL AND casos_novos IS NOT NULL GROUP BY ALL),
    reported AS (SELECT estado, data, sum(casos) AS casos FROM towns GROUP BY ALL),
    calendar AS (
        SELECT estado, CAST(unnest(generate_series(min(data), max(data), INTERVAL 1 DAY)) AS DATE) AS data FROM reported GROUP BY estado
    ),
    days AS (
        SELECT c.estado, c.data, coalesce(r.casos, 0) AS casos
        FROM calendar c LEFT JOIN reported r ON r.data = c.data AND r.estado IS NOT DISTINCT FROM c.estado
    ),
    weights AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS lag, unnest([1, 2, 3, 4, 3, 2, 1]) / 16 AS weight),
    expected AS (
        SELECT d.estado, d.data, any_value(d.casos) AS casos, coalesce(sum(weight * e.casos), 0) AS expected
        FROM days d CROSS JOIN weights LEFT JOIN days e ON e.data = d.data - lag AND e.estado IS NOT DISTINCT FROM d.estado
        GROUP BY d.estado, d.data
    )
    SELECT estado, data, casos, CASE WHEN sum(expected) OVER week >= 1e-9 THEN sum(casos) OVER week / sum(expected) OVER week END
    FROM expected WINDOW week AS (PARTITION BY estado ORDER BY data ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""
