import os

from panelkit import presets
from panelkit.plans import layers
from panelkit.streaming import landing_stream

NAMES = list(presets.PANEL_NAMES)


def _file(folder, name, header, rows):
    tmp = os.path.join(folder, "..", "staging-" + name)
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write("\n".join([";".join(header)] + rows))
    os.replace(tmp, os.path.join(folder, name))


def _row(i, names=NAMES):
    # made-up report line for the tests
    values = {n: "" for n in NAMES}
    values.update({"regiao": "Sul", "estado": "PR", "municipio": f"Cidade {i}", "coduf": "41", "data": "2021-03-01",
                   "casos_novos": str(i)})
    return ";".join(values[n] for n in names)


def test_files_are_loaded_once_across_restarts(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    bronze, ckpt, rejects = (os.path.join(scratch, d) for d in ("bronze", "ckpt", "rejects"))
    _file(inbox, "a.csv", NAMES, [_row(1), _row(2)])
    landing_stream.ingest_available(spark, inbox, bronze, ckpt, rejects)
    landing_stream.ingest_available(spark, inbox, bronze, ckpt, rejects)  # restart with nothing new
    reordered = list(reversed(NAMES))
    _file(inbox, "b.csv", reordered, [_row(3, reordered), _row(3, reordered)])
    _file(inbox, "c.csv", NAMES[:-1] + ["wrong"], [_row(9)])
    landing_stream.ingest_available(spark, inbox, bronze, ckpt, rejects)
    out = landing_stream.read_bronze(spark, bronze)
    assert out.columns == NAMES
    assert sorted(r.casos_novos for r in out.collect()) == [1, 2, 3, 3]
    rejected = [r.file_path for r in landing_stream.read_rejects(spark, rejects).collect()]
    assert len(rejected) == 1 and rejected[0].endswith("c.csv")


def test_late_files_and_unreadable_lines(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    paths = [os.path.join(scratch, d) for d in ("bronze", "ckpt", "rejects")]
    _file(inbox, "new.csv", NAMES, [_row(1)])
    landing_stream.ingest_available(spark, inbox, *paths)
    _file(inbox, "late.csv", NAMES, [_row(2), "cut;short"])
    month_ago = os.path.getmtime(os.path.join(inbox, "new.csv")) - 30 * 86400
    os.utime(os.path.join(inbox, "late.csv"), (month_ago, month_ago))
    _file(inbox, "wide.csv", [*NAMES, "extra"], [_row(3) + ";x"])
    landing_stream.ingest_available(spark, inbox, *paths)
    landing_stream.ingest_available(spark, inbox, *paths)
    assert sorted(r.casos_novos for r in landing_stream.read_bronze(spark, paths[0]).collect()) == [1, 2]
    rejects = {(os.path.basename(r.file_path), r.reason) for r in landing_stream.read_rejects(spark, paths[2]).collect()}
    assert rejects == {("late.csv", "fields"), ("wide.csv", "header")}


def test_silver_over_a_streamed_bronze_has_the_usual_columns(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    bronze, ckpt, rejects = (os.path.join(scratch, d) for d in ("bronze", "ckpt", "rejects"))
    _file(inbox, "a.csv", NAMES, [_row(i) for i in range(5)])
    landing_stream.ingest_available(spark, inbox, bronze, ckpt, rejects)
    silver = layers.silver_job(spark, bronze, os.path.join(scratch, "silver"))
    assert len(spark.read.parquet(silver).columns) == 26


def test_stream_rows_do_not_depend_on_how_files_are_cut(spark, scratch, monkeypatch):
    """Files are cut differently between the header step and the row step of a batch."""
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for f in range(6):
        _file(inbox, f"{f}.csv", NAMES, [_row(100 * f + i) for i in range(40 + f)])
    sizes = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    saved = [spark.conf.get(n) for n in sizes]
    bind = landing_stream.bind_by_header

    def cut_then_bind(lines, *rest):
        again = landing_stream.text_lines(spark.read, inbox)  # the same lines, read anew
        for name, value in zip(sizes, ("900", "1"), strict=True):
            spark.conf.set(name, value)
        return bind(again, *rest)

    monkeypatch.setattr(landing_stream, "bind_by_header", cut_then_bind)
    bronze, rejects = os.path.join(scratch, "bronze"), os.path.join(scratch, "rejects")
    write = landing_stream._batch_writer(bronze, rejects, presets.PANEL_SCHEMA, "parquet")
    try:
        write(landing_stream.text_lines(spark.read, inbox), 0)
    finally:
        for name, value in zip(sizes, saved, strict=True):
            spark.conf.set(name, value)
    got = sorted(r.casos_novos for r in landing_stream.read_bronze(spark, bronze).collect())
    assert got == [100 * f + i for f in range(6) for i in range(40 + f)]
    assert landing_stream.read_rejects(spark, rejects).count() == 0


def test_lines_are_parsed_once_if_all_can_be_read(spark, scratch, monkeypatch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _file(inbox, "a.csv", NAMES, [_row(1), _row(2)])
    asked = []
    listed = landing_stream.rejected
    monkeypatch.setattr(landing_stream, "rejected", lambda parsed: asked.append(1) or listed(parsed))
    bronze, rejects = os.path.join(scratch, "bronze"), os.path.join(scratch, "rejects")
    write = landing_stream._batch_writer(bronze, rejects, presets.PANEL_SCHEMA, "parquet")
    write(landing_stream.text_lines(spark.read, inbox), 0)
    assert not asked and landing_stream.read_bronze(spark, bronze).count() == 2
    _file(inbox, "b.csv", NAMES, [_row(3), "cut;short"])  # made-up damaged line
    write(landing_stream.text_lines(spark.read, inbox), 1)
    assert asked and [r.line for r in landing_stream.read_rejects(spark, rejects).collect()] == ["cut;short"]
