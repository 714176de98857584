"""The paged JSON source: paging, caps, retries and failures, with no network.

Pages are files served through ``file://`` URLs; failures use a stub opener.
All records are made up for the test.
"""

import io
import json
import urllib.error

import pytest

from layerkit.plans import layers
from layerkit.sources import paged_api
from layerkit.sources.paged_api import PageFetchError, fetch_page, plan_ranges, read_pages
from layerkit.sources.tables import APPEND, read_layer, workspace


def write_pages(folder, available, pages=6, page_size=200, missing=()):
    for p in range(1, pages + 1):
        if p in missing:
            continue
        first = (p - 1) * page_size
        recs = [{"id": f"r{i}", "name": f"Brewery {i}", "longitude": 12.50} for i in range(first, min(first + page_size, available))]
        (folder / f"page-{p}.json").write_text(json.dumps(recs))
    return f"file://{folder}/page-{{page}}.json"


@pytest.mark.parametrize(
    "available,max_records,expected",
    [(0, 100, 0), (150, 1000, 150), (450, 0, 0), (450, 100, 100), (450, 250, 250), (450, 1000, 450), (200, 1000, 200)],
)
def test_paging_and_caps(spark, tmp_path, available, max_records, expected):
    url = write_pages(tmp_path, available)
    df = read_pages(spark, url, max_records=max_records, parallelism=3, retries=0)
    rows = df.orderBy("page", "position").collect()
    assert len(rows) == expected
    assert [r.id for r in rows] == [f"r{i}" for i in range(expected)]
    assert df.columns[:3] == ["page", "position", "id"]
    if rows:
        assert rows[0].longitude == "12.5"


def test_short_page_and_restart_give_the_same_records_however_dealt(spark, tmp_path):
    url = write_pages(tmp_path, 900)
    (tmp_path / "page-2.json").write_text('[{"id": "short"}]')
    want = [f"r{i}" for i in range(200)] + ["short"] + [f"r{i}" for i in range(400, 900)]
    for parallelism in (1, 4):
        rows = read_pages(spark, url, parallelism=parallelism, retries=0).orderBy("page", "position").collect()
        assert [r.id for r in rows] == want
    raw = layers.bronze(workspace(spark, "restarted"))
    layers.live_ingest(spark, url, raw, max_records=400, retries=0)
    layers.live_ingest(spark, url, raw, first_page=3, scope=APPEND, retries=0)
    assert sorted(r.id for r in read_layer(spark, raw).collect()) == sorted(want)


def test_missing_page_fails_after_retries(spark, tmp_path):
    url = write_pages(tmp_path, 450, missing=(2,))
    with pytest.raises(Exception, match="gave up"):
        read_pages(spark, url, max_records=400, parallelism=1, retries=2, backoff=0.001).collect()


class Stub:
    """A made-up HTTP transport answering from a script of (status, body) pairs."""

    def __init__(self, answers):
        self.answers = list(answers)
        self.calls = 0

    def __call__(self, url, timeout):
        self.calls += 1
        status, body = self.answers.pop(0)
        if status != 200:
            raise urllib.error.HTTPError(url, status, "error", {}, io.BytesIO(body.encode()))
        resp = io.BytesIO(body.encode())
        resp.status = 200
        return resp


def test_retry_then_success_keeps_literal_numbers():
    stub = Stub([(500, "oops"), (200, '[{"id": "a", "latitude": 921.0, "longitude": 0.0005}]')])
    sleeps = []
    recs = fetch_page("http://api.example/x", retries=3, backoff=0.5, opener=stub, sleep=sleeps.append)
    assert stub.calls == 2 and sleeps == [0.5]
    assert recs[0]["latitude"] == "921.0" and recs[0]["longitude"] == "0.0005"


def test_truncated_body_is_retried_then_fails():
    stub = Stub([(200, '[{"id": "a"'), (503, "busy"), (200, "[{")])
    sleeps = []
    with pytest.raises(PageFetchError):
        fetch_page("http://api.example/x", retries=2, backoff=1.0, opener=stub, sleep=sleeps.append)
    assert stub.calls == 3 and sleeps == [1.0, 2.0]


def test_client_error_is_not_retried():
    stub = Stub([(404, "missing")])
    with pytest.raises(PageFetchError):
        fetch_page("http://api.example/x", retries=5, opener=stub, sleep=lambda s: None)
    assert stub.calls == 1


def test_plan_ranges():
    assert plan_ranges(0, 200, 4) == []
    assert plan_ranges(1000, 200, 2) == [(1, 3), (4, 5)]
    assert plan_ranges(100, 200, 8) == [(1, 1)]
    assert paged_api.page_url("http://h/b", 3, 200) == "http://h/b?page=3&per_page=200"
