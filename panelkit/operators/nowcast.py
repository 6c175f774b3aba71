"""Final counts of recent days whose reports are still arriving.

A day's cases come in over several deliveries. How earlier days grew from one
delivery to the next tells how complete a recent day is: the development factor
of a delay is the ratio of all counts known one day later to those known then,
over the days old enough to show both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Delays in days beyond which no more cases are expected.
LONGEST_DELAY = 30
#: Days before ``today`` whose growth is used, so that the factors follow changes in reporting.
MEMORY = 180
#: Weight, in cases, of the usual daily level against the cases known for a day.
PRIOR_CASES = 5.0


def nowcast(deliveries: DataFrame, today: _dt.date, days: int = 14) -> DataFrame:
    """Known and estimated final cases of every state code for each of the latest ``days`` days.

    ``deliveries`` has one row for each ``coduf``, ``data`` and day of delivery
    ``entrega``, with the ``casos`` that it added. Deliveries after ``today`` are
    not used. A day of which little or nothing is known yet leans on the state's
    usual level, so it is not taken for a day without cases.
    """
    known = deliveries.where(F.col("entrega") <= F.lit(today)).withColumn(
        "delay", F.least(F.greatest(F.datediff("entrega", "data"), F.lit(0)), F.lit(LONGEST_DELAY))
    )
    codes = known.select("coduf").distinct()
    recent = known.where(F.col("data") > F.lit(today - _dt.timedelta(days=MEMORY)))
    added = recent.groupBy("coduf", "data", "delay").agg(F.sum("casos").alias("casos"))

    # The triangle: what was known of each day at every delay that has passed since.
    age = F.least(F.datediff(F.lit(today), F.col("data")), F.lit(LONGEST_DELAY))
    cells = added.groupBy("coduf", "data").agg(F.map_from_entries(F.collect_list(F.struct("delay", "casos"))).alias("by_delay"))
    triangle = cells.select("coduf", "data", "by_delay", F.explode(F.sequence(F.lit(0), age)).alias("delay")).select(
        "coduf", "data", "delay", F.coalesce(F.try_element_at("by_delay", F.col("delay")), F.lit(0)).alias("casos")
    )
    by_delay = Window.partitionBy("coduf", "data").orderBy("delay")
    grown = triangle.withColumn("then", F.sum("casos").over(by_delay)).withColumn("later", F.lead("then").over(by_delay))
    factors = grown.where("later IS NOT NULL").groupBy("coduf", "delay").agg(F.try_divide(F.sum("then"), F.sum("later")).alias("kept"))
    # Share of the final count that is known after each delay: the product over the delays from there on.
    onwards = Window.partitionBy("coduf").orderBy(F.desc("delay"))
    complete = factors.select(
        "coduf", "delay", F.exp(F.sum(F.log(F.greatest(F.coalesce("kept", F.lit(1.0)), F.lit(1e-9)))).over(onwards)).alias("share")
    )

    first = today - _dt.timedelta(days=days - 1)
    wanted = codes.select("coduf", F.explode(F.sequence(F.lit(first), F.lit(today))).alias("data"))
    so_far = recent.groupBy("coduf", "data").agg(F.sum("casos").alias("casos"))
    # The usual level is the mean of the complete days just before the estimated ones, missing days counted as 0.
    before = F.col("data").between(F.lit(first - _dt.timedelta(days=days)), F.lit(first - _dt.timedelta(days=1)))
    level = so_far.where(before).groupBy("coduf").agg((F.sum("casos") / days).alias("level"))
    rows = (
        wanted.join(so_far, ["coduf", "data"], "left")
        .withColumn("delay", F.datediff(F.lit(today), F.col("data")))
        .join(complete, ["coduf", "delay"], "left")
        .join(level, "coduf", "left")
        .withColumn("casos", F.coalesce("casos", F.lit(0)).cast("long"))
        .withColumn("share", F.coalesce("share", F.lit(1.0)))
        .withColumn("level", F.coalesce("level", F.lit(0.0)))
    )
    # The mean of a gamma distribution around the level, once the known share of a Poisson count has been seen.
    rate = (F.col("casos") + PRIOR_CASES) / (F.col("share") + PRIOR_CASES / F.col("level"))
    estimate = F.col("casos") + F.when(F.col("level") > 0, (1 - F.col("share")) * rate).otherwise(
        F.col("casos") * (1 / F.greatest("share", F.lit(0.01)) - 1)
    )
    return rows.select(
        "coduf", "data", F.col("casos").alias("casos_conhecidos"), F.greatest(estimate, F.col("casos").cast("double")).alias("casos_estimados")
    )
