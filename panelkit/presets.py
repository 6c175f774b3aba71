"""Fixed names and labels of the daily case-count panel.

Everything that ties the generic operators to the case-count data lives here:
the 17 landing columns and their types, the columns the analysis drops, the
map from export spellings to snake-case names, the series key and the
Portuguese calendar labels.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

# The 17 columns of a landing file / bronze row, in table order, with their types.
PANEL_COLUMNS: tuple[tuple[str, object], ...] = (
    ("regiao", StringType()),
    ("estado", StringType()),
    ("municipio", StringType()),
    ("coduf", IntegerType()),
    ("codmun", IntegerType()),
    ("cod_regiao_saude", IntegerType()),
    ("nome_regiao_saude", StringType()),
    ("data", DateType()),
    ("semana_epi", IntegerType()),
    ("populacao_tcu_2019", IntegerType()),
    ("casos_acumulados", IntegerType()),
    ("casos_novos", IntegerType()),
    ("obitos_acumulados", IntegerType()),
    ("obitos_novos", IntegerType()),
    ("recuperados_novos", IntegerType()),
    ("em_acompanhamento_novos", IntegerType()),
    ("interior_metropolitana", StringType()),
)

PANEL_SCHEMA = StructType([StructField(name, dtype, True) for name, dtype in PANEL_COLUMNS])
PANEL_NAMES: tuple[str, ...] = tuple(name for name, _ in PANEL_COLUMNS)

# Columns the analysis never uses, in both the export spelling and the snake-case
# spelling; matching ignores case.
UNUSED_COLUMNS: tuple[str, ...] = (
    "Recuperadosnovos",
    "emAcompanhamentoNovos",
    "recuperados_novos",
    "em_acompanhamento_novos",
)

# Export spelling -> analysis name. regiao, estado, municipio, coduf, codmun and
# data keep their names. Note that the two cumulative columns gain a final "s".
RENAME_MAP: dict[str, str] = {
    "codRegiaoSaude": "cod_regiao_saude",
    "nomeRegiaoSaude": "nome_regiao_saude",
    "semanaEpi": "semana_epi",
    "populacaoTCU2019": "populacao_tcu_2019",
    "casosNovos": "casos_novos",
    "casosAcumulado": "casos_acumulados",
    "obitosAcumulado": "obitos_acumulados",
    "obitosNovos": "obitos_novos",
    "interior/metropolitana": "interior_metropolitana",
}

# The panel's columns as the public export spells them.
_EXPORT_NAMES = {new: old for old, new in RENAME_MAP.items()} | {
    "recuperados_novos": "Recuperadosnovos",
    "em_acompanhamento_novos": "emAcompanhamentoNovos",
}
EXPORT_SCHEMA = StructType([StructField(_EXPORT_NAMES.get(n, n), dtype, True) for n, dtype in PANEL_COLUMNS])

# A series is the rows sharing these two columns, compared as exact text, NULL
# equal to NULL (state rows have no municipio, country rows neither).
SERIES_KEYS: tuple[str, ...] = ("estado", "municipio")
DATE_COLUMN = "data"
CASES_COLUMN = "casos_novos"
SMOOTHED_COLUMN = "casos_novos_suavizado"
SMOOTHED_TOTAL_COLUMN = "casos_acumulados_suavizado"
REGION_COLUMN = "regiao"

# What changes from one report of a series to the next; the other columns describe the place.
DAILY_COLUMNS: tuple[str, ...] = (
    "obitos_novos", "obitos_acumulados", "casos_acumulados", "casos_novos", "data", "semana_epi",
)
STATE_COLUMNS: tuple[str, ...] = ("coduf", "estado")

# Defaults of the silver layer: outlier limit in sample deviations, and the
# number of preceding rows in the trailing mean.
OUTLIER_LIMIT = 1.0
TRAILING_ROWS = 7

# English month names, and weekday names from Sunday.
MONTHS: tuple[str, ...] = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
WEEKDAYS: tuple[str, ...] = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Portuguese month names, January to December.
MONTHS_PT: tuple[str, ...] = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# Portuguese weekday names, Sunday to Saturday.
WEEKDAYS_PT: tuple[str, ...] = (
    "Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira",
    "Quinta-feira", "Sexta-feira", "Sábado",
)

# Southern-hemisphere seasons with their first day (month, day); each runs to
# the day before the next one starts, both ends inclusive.
SEASON_STARTS: tuple[tuple[str, int, int], ...] = (
    ("Verão", 12, 21),
    ("Outono", 3, 21),
    ("Inverno", 6, 21),
    ("Primavera", 9, 21),
)

# Calendar columns appended by the enrichment step, in order.
CALENDAR_COLUMNS: tuple[str, ...] = (
    "ano", "mes", "mes_numerico", "mes_traduzido",
    "dia_semana", "dia_semana_traduzido", "dia_semana_numerico", "estacao",
)
