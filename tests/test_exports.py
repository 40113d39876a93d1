"""CSV export parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tabreg.plans.exports import exports_price_model
from tabreg.sources.exports import (
    EXPORT_FILE_SCHEMA,
    explode_export_files,
    inferred_schema,
    parse_exports,
    parse_line_rows,
    read_export_files,
    reject_counts,
)
from tabreg.streaming.exports import load_exports_stream, read_loaded, read_rejected

COLUMNS = ("id", "material", "shape", "weight", "brand", "shop", "price")
INTEGER = re.compile(r"-?[0-9]+")


def split_csv(text: str) -> list[str]:
    fields, cur, quotes = [], [], 0
    for ch in text:
        if ch == "," and quotes % 2 == 0:
            fields.append("".join(cur))
            cur = []
        else:
            quotes += ch == '"'
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def fits(v: str, bits: int) -> bool:
    return bool(INTEGER.fullmatch(v)) and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)


def clean(s: str, first: bool) -> str:
    return (s[1:] if first and s.startswith("\ufeff") else s).removesuffix("\r")


def brute_force(lines):
    by_export = {}
    for e, n, line in lines:
        by_export.setdefault(e, {})[n] = line
    loaded, rejected = {}, {}
    for e, rows in by_export.items():
        header = clean(rows[1], True)
        names = split_csv(header)
        for n, line in rows.items():
            text = clean(line, n == 1)
            if n == 1 or text == "" or text == header:
                continue
            f = split_csv(text)
            if len(f) != 7:
                rejected[(e, n)] = "field_count"
                continue
            d = {c: (f[names.index(c)] if c in names else None) for c in COLUMNS}
            if d["id"] is None or not fits(d["id"], 64):
                rejected[(e, n)] = "id"
            elif not (d["weight"] == "" or fits(d["weight"], 32)):
                rejected[(e, n)] = "weight"
            elif not (d["price"] == "" or fits(d["price"], 32)):
                rejected[(e, n)] = "price"
            else:
                loaded[(e, n)] = (
                    int(d["id"]), d["material"], d["shape"], int(d["weight"]) if d["weight"] else None,
                    d["brand"], d["shop"], int(d["price"]) if d["price"] else None,
                )
    return loaded, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_plain_python(spark, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "gem_csv_lines.parquet")
    lines = spark.read.parquet(path).select("export_id", "line_no", "line")
    want_loaded, want_rejected = brute_force([tuple(r) for r in lines.collect()])
    loaded, rejected = parse_exports(parse_line_rows(lines))
    got_loaded = {(r[0], r[1]): tuple(r[2:]) for r in loaded.collect()}
    got_rejected = {(r.export_id, r.line_no): r.reason for r in rejected.collect()}
    assert got_loaded == want_loaded
    assert got_rejected == want_rejected


def test_quoted_fields_and_header_order(spark):
    # Made-up export lines covering quoting, a CRLF header and a reordered header.
    rows = [
        (1, 1, "\ufeffprice,id,material,shape,weight,brand,shop\r"),
        (1, 2, '12,5,Gold,Ring,3,"Orin, Ltd",Shop\r'),
        (1, 3, '7,6,Gold,Ring,,"Say ""Yes"" Co",Shop\r'),
        (1, 4, "\r"),
        (1, 5, "price,id,material,shape,weight,brand,shop\r"),
        (1, 6, "NULL,7,Gold,Ring,2,B,Shop\r"),
        (1, 7, "1,x8,Gold,Ring,2,B,Shop\r"),
        (1, 8, "1,9,Gold,Ring,12g,B,Shop,extra\r"),
        (1, 9, "1,10,Gold,Ring,12g,B,Shop\r"),
        (1, 10, " 3,11, Gold ,Ring,-4,B,Shop\r"),
    ]
    lines = spark.createDataFrame(rows, "export_id BIGINT, line_no INT, line STRING")
    loaded, rejected = parse_exports(parse_line_rows(lines))
    got = {r.line_no: (r.id, r.material, r.weight, r.brand, r.price) for r in loaded.collect()}
    assert got == {2: (5, "Gold", 3, "Orin, Ltd", 12), 3: (6, "Gold", None, 'Say "Yes" Co', 7)}
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons == {6: "price", 7: "id", 8: "field_count", 9: "weight", 10: "price"}
    counts = {r.reason: (r.lines, r.exports) for r in reject_counts(rejected).collect()}
    assert counts["price"] == (2, 1)


def test_inferred_schema(spark):
    # Made-up export lines: one column of each inferred type.
    rows = [
        (1, 1, "id,material,shape,weight,brand,shop,price"),
        (1, 2, "7000000001,Gold,Ring,12,B,S,1.5"),
        (1, 3, "2,Gold,,n/a,B,S,3"),
        (2, 1, "price,id,material,shape,weight,brand,shop"),
        (2, 2, ",5,Gold,Ring,4,B,S"),
    ]
    lines = spark.createDataFrame(rows, "export_id BIGINT, line_no INT, line STRING")
    got = {r.column_name: (r.position, r.type, r.nullable) for r in inferred_schema(parse_line_rows(lines)).collect()}
    assert got == {
        "id": (1, "BIGINT", False), "material": (2, "STRING", False), "shape": (3, "STRING", True),
        "weight": (4, "STRING", False), "brand": (5, "STRING", False), "shop": (6, "STRING", False),
        "price": (7, "DOUBLE", True),
    }


def _write_export(folder, export_id: int, text: str) -> None:
    d = folder / f"export_id={export_id}"
    d.mkdir(parents=True)
    (d / "part-0.csv").write_bytes(text.encode("utf-8"))


@pytest.mark.parametrize("split_bytes", [64, 128 * 1024 * 1024])
def test_line_reader_numbers_lines_across_splits(spark, tmp_path, split_bytes):
    # Made-up exports: a byte-order mark, CRLF endings, blank and repeated
    # header lines, quoted commas, a bad weight and a file without a final
    # newline, long enough to span several splits when splits are small.
    first = (
        "\ufeffid,material,shape,weight,brand,shop,price\r\n"
        '1,Gold,Ring,3,"Orin, Ltd",Shop,10\r\n'
        "\r\n"
        "id,material,shape,weight,brand,shop,price\r\n"
        "2,Gold,Ring,NULL,B,Shop,11\r\n"
        + "".join(f"{i},Silver,Band,{i % 7},B{i % 3},Net,{i * 2}\r\n" for i in range(3, 60))
    )
    second = "price,id,material,shape,weight,brand,shop\n" + "\n".join(
        f'{i},{i + 100},Gold,"Say ""Yes""",,B,Shop' for i in range(40)
    )
    _write_export(tmp_path, 1, first)
    _write_export(tmp_path, 2, second)
    whole = explode_export_files(spark.read.schema(EXPORT_FILE_SCHEMA).text(str(tmp_path), wholetext=True))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        cols = ["export_id", "line_no", "line", "text", "fields", "header_text", "names"]
        by_line = sorted(tuple(r) for r in read_export_files(spark, str(tmp_path)).select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted(tuple(r) for r in whole.select(*cols).collect())
    # The line reader drops a file's byte-order mark before the raw header
    # line is seen; the cleaned header text is the same.
    strip = lambda rows: [r[:2] + (r[2].removeprefix("\ufeff"),) + r[3:] if r[1] == 1 else r for r in rows]
    assert strip(by_line) == strip(want)
    assert [r[1] for r in by_line if r[0] == 1] == list(range(1, 63))
    assert [r[1] for r in by_line if r[0] == 2] == list(range(1, 42))


def test_lines_are_kept_once_when_exports_land_again(spark, tmp_path):
    """Made-up exports: one lands twice, under another name the second time."""
    header = "id,material,shape,weight,brand,shop,price\n"
    landing, table, checkpoint = (str(tmp_path / p) for p in ("landing", "table", "checkpoint"))
    _write_export(tmp_path / "landing", 1, header + "1,Gold,Ring,3,B,Shop,10\nx,Gold,Ring,3,B,Shop,10\n")
    load_exports_stream(spark, landing, table, checkpoint)
    _write_export(tmp_path / "landing", 2000, header + "2,Gold,Ring,,B,Shop,11\n")
    (tmp_path / "landing" / "export_id=1" / "again.csv").write_bytes((tmp_path / "landing" / "export_id=1" / "part-0.csv").read_bytes())
    load_exports_stream(spark, landing, table, checkpoint)
    load_exports_stream(spark, landing, table, f"{checkpoint}-lost")  # everything is read anew
    assert spark.read.parquet(table).count() == 3
    assert sorted((r.export_id, r.line_no, r.id, r.weight) for r in read_loaded(spark, table).collect()) == [(1, 2, 1, 3), (2000, 2, 2, None)]
    assert [(r.line_no, r.reason) for r in read_rejected(spark, table).collect()] == [(3, "id")]


def test_many_export_folders_are_listed_by_few_tasks(spark, tmp_path):
    """Made-up exports, more than any other step here has tasks."""
    folders = 4 * spark.sparkContext.defaultParallelism + 40
    for e in range(folders):
        _write_export(tmp_path / "landing", e, f"id,material,shape,weight,brand,shop,price\n{e},Gold,Ring,3,B,Shop,10\n")
    tracker, group = spark.sparkContext.statusTracker(), "before the exports are listed"
    spark.sparkContext.setJobGroup(group, group)
    spark.sparkContext.parallelize([0], 1).count()
    job = max(tracker.getJobIdsForGroup(group))
    load_exports_stream(spark, *(str(tmp_path / p) for p in ("landing", "table", "checkpoint")))
    assert read_export_files(spark, str(tmp_path / "landing")).count() == 2 * folders
    assert read_loaded(spark, str(tmp_path / "table")).count() == folders
    tasks = []
    while (info := tracker.getJobInfo(job := job + 1)) is not None:
        tasks += [stage.numTasks for s in info.stageIds if (stage := tracker.getStageInfo(s))]
    assert tasks and max(tasks) < folders


def test_price_model_from_export_files(spark, tmp_path):
    """Made-up exports whose price follows from material and weight."""
    header = "id,material,shape,weight,brand,shop,price\n"
    for e in range(3):
        rows = [(i, ("Gold", "Tin")[i % 2], i % 9) for i in range(e * 100, e * 100 + 100)]
        _write_export(tmp_path / "exports", e, header + "".join(f"{i},{m},Ring,{w},B,S,{w * 10 + 100 * (m == 'Gold')}\n" for i, m, w in rows) + "5,,Ring,1,B,S,1\nbad\n")
    out = str(tmp_path / "out")
    priced = exports_price_model(spark, str(tmp_path / "exports"), out).collect()
    assert 60 < len(priced) < 120 and all(abs(r.prediction - r.price) < 20 for r in priced)
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert metrics.n == len(priced) and metrics.mae <= metrics.rmse < 10
    assert spark.read.parquet(f"{out}/lines").where("reason = 'field_count'").count() == 3
