"""Vector search against brute force and archives by round trip."""

import pathlib

import numpy as np
import pytest

from tillroll.llm import search, warc


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_ROWS", 150)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.3, (500, 6)).round(1)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    bad = [(900, None, "x"), (901, [1.0, None] + [0.0] * 4, "x"),
           (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"),
           (None, [0.0] * 6, "x")]
    table = search.integer_vectors(spark.createDataFrame(
        rows + bad, "vec_id long, embedding array<float>, score string"))
    got = {}
    for r in search.top_k(table, table.where("vec_id % 20 = 0"), 7).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = np.floor(vectors.astype(np.float32).astype(float) * 64)
    for q in range(0, 500, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:7]
        assert [got[q][k + 1] for k in range(7)] == [
            (i, scores[i]) for i in order]
    assert search.top_k(table.limit(0), table, 3).count() == 0


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a/ b", "<p>é</p>" * 50), (2, None, None), (3, "u", ""),
            (4, "u", "<p>é</p>" * 50), (5, "u\r\nX: y", "a\r\n\r\nb" * 9000),
            (None, "u", "lone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{scratch}/warc"
    assert warc.write_archives(pages, folder, "2024-01-01T00:00:00Z") == 6
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert all(r.error is None for r in got.values())
    for page_id, _, html in rows:
        r, data = got[page_id], (html or "").encode()
        assert r.payload_bytes == len(data)
        if r.record_type == "response":
            assert bytes(r.payload) == data
    assert {i: r.refers_to for i, r in got.items() if r.refers_to} == {
        3: 2, 4: 1}


def test_a_partition_may_need_several_archives(spark, scratch):
    pages = spark.range(40).selectExpr(
        "id AS page_id", "'u' AS url", "repeat(cast(id AS string), 500) AS html")
    folder = f"{scratch}/volumes"
    assert warc.write_archives(pages.coalesce(1), f"file://{folder}",
                               "2024-01-01T00:00:00Z", 0, 5000) == 40
    assert len(list(pathlib.Path(folder).glob("*.warc.zst"))) >= 7
    got = warc.read_archives(spark, f"file://{folder}").collect()
    assert sorted(r.page_id for r in got) == list(range(40))
    assert all(r.error is None for r in got)


def test_damage_is_reported():
    date = "2024-01-01T00:00:00Z"
    raw = warc.record(7, "u", b"payload", None, date)
    whole = b"".join(warc.archive(iter([raw] * 3)))
    assert list(warc.frames(whole)) == [raw] * 3
    assert warc.parse(raw)["error"] is None
    assert "digest" in warc.parse(raw.replace(b"\npayload", b"\npayloaD"))[
        "error"]
    assert "long" in warc.parse(raw[:-5])["error"]
    assert "WARC-Date" in warc.parse(raw.replace(b"WARC-Date", b"X-Date"))[
        "error"]
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.frames(whole[:-3]))
