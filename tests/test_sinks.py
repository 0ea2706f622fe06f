"""Sinks: the keyed score table upsert is idempotent and order-free; exports
round-trip text exactly; metric reports read in both stored shapes."""

import datetime as dt
import json

from pyspark.sql import functions as F

from textmod.functions import lexicons as lx
from textmod.functions.text import single_line
from textmod.sources.writers import (balanced_by_key, read_current_scores, upsert_current_scores, write_json_lines,
                                     write_text_lines)

T0 = dt.datetime(2024, 5, 1)


def score_batch(spark, rows):
    cols = ", ".join(f"{l} double" for l in lx.LABELS)
    return spark.createDataFrame(rows, f"comment_id string, model string, scored_at timestamp, {cols}, "
                                       "irony_score double, error string")


def test_upsert_idempotent_and_order_free(spark, tmp_path):
    a = score_batch(spark, [("c1", "v1", T0, *[0.1] * 6, None, None), ("c2", "v1", T0, *[0.2] * 6, None, None)])
    b = score_batch(spark, [("c1", "v1", T0 + dt.timedelta(days=1), *[0.9] * 6, None, None),
                            ("c3", "v2", T0, *[None] * 6, None, "timeout")])
    p1, p2 = str(tmp_path / "one"), str(tmp_path / "two")
    upsert_current_scores(spark, a, p1)
    upsert_current_scores(spark, b, p1)
    first = sorted(tuple(r) for r in upsert_current_scores(spark, b, p1).collect())
    upsert_current_scores(spark, b, p2)
    second = sorted(tuple(r) for r in upsert_current_scores(spark, a, p2).collect())
    assert first == second
    rows = {r["comment_id"]: r for r in read_current_scores(spark, p1).collect()}
    assert rows["c1"]["toxic"] == 0.9 and rows["c3"]["failed"] is True and len(rows) == 3


def test_upsert_adds_files_and_compacts(spark, tmp_path):
    path = tmp_path / "scores"
    batch = lambda day: score_batch(spark, [(c, "v1", T0 + dt.timedelta(days=day), *[day / 10] * 6, None, None) for c in ("a", f"b{day}")])
    seen = set()
    for day in range(5):
        rows = {r["comment_id"]: r["toxic"] for r in upsert_current_scores(spark, batch(day), str(path), max_deltas=3).collect()}
        assert rows == {"a": day / 10, **{f"b{d}": d / 10 for d in range(day + 1)}}
        files = {f for f in path.rglob("*.parquet")}
        assert seen < files  # earlier files are never rewritten
        seen = files
    assert (path / "generation=1" / "delta=compacted").exists()


def test_exports_round_trip(spark, tmp_path):
    # Made-up texts with line breaks, quotes and Turkish letters.
    texts = ["satır\nbir", 'he said "hi"\r\nthen left', "  spaced  ", "İstanbul ş ğ"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "comment_id string, comment_text string")
    write_json_lines(df, str(tmp_path / "json"))
    back = {r["comment_id"]: r["comment_text"] for r in spark.read.json(str(tmp_path / "json")).collect()}
    assert back == {str(i): t for i, t in enumerate(texts)}
    raw = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "json").glob("*.json"))
    assert "İstanbul" in raw
    lines = df.select("comment_id", single_line(F.col("comment_text")).alias("line"))
    write_text_lines(lines, "line", str(tmp_path / "text"))
    got = sorted(r["value"] for r in spark.read.text(str(tmp_path / "text")).collect())
    assert got == sorted(t.replace("\r", " ").replace("\n", " ") for t in texts)


def test_rows_counted_beforehand_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    counted = rows.groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
    found = balanced_by_key(rows.mapInArrow(passed, "k long, id long"), "k", rows_per_file=5, counted=counted).collect()
    assert sorted(found) == sorted(rows.collect()) and read.value == 100
