"""The manifest of a calls export finds each kind of damage, and names the file."""

from __future__ import annotations

from pathlib import Path

from lendflow.plans import calls as jobs
from lendflow.schemas import CALLS_TEXT


def test_damaged_files_are_named(spark, workdir):
    # Made-up calls; a client with a comma, a quote and a line break in its name.
    rows = [
        (f"c{i}", "2026-05-07T09:03:11Z", 'a "b",\nc', None, "", "answered", "interested", str(i), "true") for i in range(60)
    ]
    jobs.load_calls(spark, spark.createDataFrame(rows, CALLS_TEXT).repartition(6), f"{workdir}/calls")
    out = f"{workdir}/export"
    manifest = jobs.export_calls_with_manifest(spark, f"{workdir}/calls", out, f"{workdir}/manifest")
    assert manifest.agg({"rows": "sum"}).first()[0] == 60
    assert jobs.check_export(spark, out, manifest).count() == 0
    received = spark.read.csv(f"{workdir}/manifest", header=True)
    assert jobs.check_export(spark, out, received).count() == 0

    # The same export received with one value changed, with a file's rows doubled, and with a file too many.
    files = {path.name: path.read_text() for path in Path(out).glob("part-*.csv")}
    names = sorted(files)
    header, _, body = files[names[0]].partition("\n")
    for damaged, problem in {
        header + "\n" + body.replace("interested", "callback", 1): "changed_rows",
        header + "\n" + body + body: "extra_rows",
        header + "\n": "missing_file",
    }.items():
        copy = Path(workdir) / problem
        copy.mkdir()
        for name, text in files.items():
            (copy / name).write_text(damaged if name == names[0] else text)
        (copy / "other.csv").write_text(f"{header}\n{body}")
        found = {row.file_name: row.problem for row in jobs.check_export(spark, str(copy), received).collect()}
        assert found == {names[0]: problem, "other.csv": "unknown_file"}
