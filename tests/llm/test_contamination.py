"""Items found in documents against comparing every document with every item."""

from __future__ import annotations

import random

from prepflow.llm import contamination


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)}


def test_found_items_equal_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: rng.choices(words, k=n)
    openings = [text(9) for _ in range(3)]  # shared by many items
    items = [(i, " ".join(openings[i % 3] + text(rng.choice([0, 3, 12, 60])))) for i in range(90)]
    items += [(3, "other text under an id that is taken"), (200, "too short"), (201, None), (None, " ".join(text(12)))]
    documents = []
    for i in range(160):
        body = text(rng.choice([0, 20, 400]))
        for _, item in rng.sample(items[:90], 2):
            part = item.split()
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "edited"
            body += part[: rng.choice([len(part), len(part) - 2])] + text(5)
        documents.append((i, " ".join(body)))
    documents += [(500, documents[0][1]), (501, documents[0][1].upper()), (502, None), (503, ""), (504, " ".join(openings[0]))]
    want = set()
    for doc, content in documents:
        held = _shingles(content)
        for item, wanted in items:
            need = _shingles(wanted)
            if need and len(held & need) / len(need) >= 0.8 - 1e-9:
                want.add((doc, item, round(len(held & need) / len(need), 9)))
    found = contamination.contaminated_documents(spark.createDataFrame(documents, "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in found.collect()} == want and len(want) > 100


def test_a_common_opening_is_in_no_sketch(spark):
    items = [(i, "the same opening of all items then " + " ".join(f"{c}{i}" for c in "abcdefghij")) for i in range(50)]
    sketches = contamination.item_sketches(spark.createDataFrame(items, "item_id long, text string"), "item_id", "text")
    assert sketches.where("sketched").groupBy("shingle").count().where("count > 1").count() == 0
