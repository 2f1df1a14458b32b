"""The whole pipeline over a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_removes_its_own_documents_only(spark, tmp_path):
    rng = random.Random(9)

    def prose(words: int) -> list[str]:
        return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]

    # "vexwort" stands for an insult.
    clean = {i: " ".join(prose(80)) for i in range(200)}
    toxic = {1000 + i: " ".join(prose(40) + ["vexwort"] * 3 + prose(40)) for i in range(60)}
    copies = {2000 + i: clean[i] + " again" * (i % 2) for i in range(30)}
    item = " ".join(prose(20))
    leaked = {3000 + i: " ".join(prose(50) + [item] + prose(50)) for i in range(5)}
    texts = clean | toxic | copies | leaked | {4000: None, 4001: ""}
    rows = [(i, t, None, "web", len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i in toxic), 1) for i in texts], "doc_id long, toxic int, quality int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in out}
    # One source may be taken up to twice, so nothing that is clean goes missing.
    assert kept - {4000, 4001} == set(clean) and all(r.text == texts[r.doc_id] for r in out)
    slots = {s: sorted(r.slot for r in out if r.shard == s) for s in range(corpus_pipeline.SHARDS)}
    assert all(v == list(range(len(v))) for v in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
