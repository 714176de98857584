"""The captured-page walk against a brute-force walk on generated responses.

The captured responses are made up for the test: runs of pages with failed
attempts, timeouts, truncated bodies, short and empty pages, gaps, repeated
usable attempts and record caps.
"""

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from layerkit.operators import paging
from layerkit.plans import api_reports
from layerkit.schemas import SOURCE_FIELDS

PAGE = 200


def make_case(seed):
    rng = random.Random(seed)
    responses, runs = [], []
    rid = 1
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    for run in range(1, 7):
        cap = rng.choice([None, 0, 150, 200, 450, 1000])
        runs.append((run, base + dt.timedelta(days=run), cap))
        total = rng.choice([0, 150, 200, 400, 450, 700])
        pages = total // PAGE + 2
        for page in range(1, pages + 1):
            if rng.random() < 0.1:
                continue  # no attempt at all for this page
            n = max(0, min(PAGE, total - (page - 1) * PAGE))
            body = "[" + ", ".join(f'{{"id": "r{run}-{page}-{i}", "longitude": 1.50}}' for i in range(n)) + "]"
            for attempt in range(1, rng.randint(1, 3) + 1):
                kind = rng.choice(["ok", "ok", "ok", "500", "timeout", "truncated"])
                status, text = {
                    "ok": (200, body),
                    "500": (500, '{"error": "x"}'),
                    "timeout": (None, None),
                    "truncated": (200, body[: max(1, len(body) // 2)] if n else "[{"),
                }[kind]
                responses.append((rid, run, page, attempt, status, text))
                rid += 1
    return responses, runs


def brute_force(responses, runs):
    usable = {}
    for rid, run, page, attempt, status, body in responses:
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        key = (run, page)
        if key not in usable or (attempt, rid) > usable[key][0]:
            usable[key] = ((attempt, rid), doc)
    out, progress = [], {}
    for run, started, cap in runs:
        cap = 1000 if cap is None else cap
        kept, available, page, last_page, complete = [], 0, 1, None, False
        while (run, page) in usable:
            doc = usable[(run, page)][1]
            for i, rec in enumerate(doc):
                if available + i < cap:
                    kept.append(rec["id"])
                    last_page = page
            available += len(doc)
            if len(doc) < PAGE:
                complete = True
                page += 1
                break
            page += 1
        complete = complete or available >= cap
        out += kept
        progress[run] = (cap, available, min(cap, available), last_page, complete)
    return out, progress


@pytest.mark.parametrize("seed", range(4))
def test_walk_matches_brute_force(spark, seed):
    responses, runs = make_case(seed)
    resp = spark.createDataFrame(
        responses, "response_id long, run_id long, page int, attempt int, status_code int, body string"
    )
    run_df = spark.createDataFrame(runs, "run_id long, started_at timestamp, max_records int")
    want_ids, want_progress = brute_force(responses, runs)
    got = paging.raw_records(resp, run_df).collect()
    assert sorted(r.id for r in got) == sorted(want_ids)
    assert all(r.longitude == "1.50" for r in got)
    progress = {
        r.run_id: (r.cap, r.available, r.kept, r.last_page, r.complete)
        for r in paging.run_progress(resp, run_df).collect()
    }
    assert progress == want_progress


def test_pages_are_decoded_in_small_batches(spark, capsys):
    """Spark hands Arrow-batched functions up to 64 MB of bodies at once, and others 100 rows."""
    resp = spark.createDataFrame([(1, 200, "[{}]")], "response_id long, status_code int, body string")
    paging.elements(resp).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_the_walk_keeps_lengths_and_no_records(spark):
    responses, _ = make_case(1)
    resp = spark.createDataFrame(responses, "response_id long, run_id long, page int, attempt int, status_code int, body string")
    stored = paging.usable_attempts(resp)
    assert "body" not in stored.columns and stored.schema["doc"].dataType.names == ["kind", "n"]
    lengths = {r.response_id: r.doc.n for r in stored.collect()}
    assert lengths and lengths == {rid: len(json.loads(body)) for rid, *_, status, body in responses if status == 200 and body.endswith("]")}


def test_served_rows_are_compared_with_landed_ones_by_digest(spark, capsys):
    """Landed rows are wide and many: rows are moved once, and landed ones without their values."""
    names = ["id", "name", "city"]
    day, other = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    wide = lambda df: df.select("*", *[F.lit(None).cast("string").alias(f) for f in SOURCE_FIELDS if f not in names])
    served = [
        (1, day, "same", "A", None), (1, day, "same", "A", None), (1, day, "same", "B", None),
        (1, day, "altered", "A", ""), (1, day, "shifted", "ab", "c"), (1, day, "lost", "A", None), (2, other, "same", "A", None), (2, day, "same", "A", None),
    ]
    landed = [(day, "same", "A", None), (day, "same", "A", None), (day, "altered", "A", None), (day, "shifted", "a", "bc"), (other, "lost", "A", None)]
    served = wide(spark.createDataFrame(served, "run_id long, ingestion_date date, id string, name string, city string"))
    landed = wide(spark.createDataFrame(landed, "ingestion_date date, id string, name string, city string"))
    found = api_reports.compare_with_landed(served, landed)
    found.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(moved) == 1 and "digest" in moved[0] and "name#" not in moved[0]
    assert sorted((r.run_id, r.ingestion_date.day, r.id, r.known, r.same, r.row and r.row.name) for r in found.collect()) == [
        (1, 1, "altered", True, False, None),
        (1, 1, "lost", False, False, "A"),
        (1, 1, "same", True, False, None),
        (1, 1, "same", True, True, None),
        (1, 1, "shifted", True, False, None),
        (2, 1, "same", True, True, None),
        (2, 2, "same", False, False, "A"),
    ]
