"""Batch serving answers every stored request exactly once, in the shape of its type."""

from __future__ import annotations

import json

from prepflow.plans import serving
from prepflow.session import read_table


def test_every_request_gets_one_answer_row(spark, tables):
    folder = tables.get("odd") or tables["sf0.001"]
    out = serving.answer_requests(spark, folder).collect()
    requests = read_table(spark, folder, "requests").collect()
    assert sorted(r.request_id for r in out) == sorted(r.request_id for r in requests)
    width = serving.VECTOR_WIDTHS
    inputs = {r.request_id: r.inputs for r in requests}
    for r in out:
        assert r.status in ("ok", "invalid", "no_answer", "unknown_type")
        if r.status == "ok":
            answer = json.loads(r.answer)
            if r.model_type in width:
                assert len(answer) == len(inputs[r.request_id])
                assert all(len(v) == width[r.model_type] for v in inputs[r.request_id])
            if r.model_type in ("nlp", "text-classification"):
                assert answer["label"] in {"billing", "shipping", "product", "support"}
            if r.model_type == "sentiment-analysis":
                assert answer["label"] in {"positive", "negative", "neutral"}
                assert 1 / 3 - 1e-9 <= answer["probability"] <= 1
        if r.status == "no_answer":
            assert r.answer is None
