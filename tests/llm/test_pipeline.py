"""All stages of the corpus pipeline over a few documents. Texts and the key are made up."""

import random

import corpus_pipeline
from cartwheel.session import scratch_path


def test_stages_take_effect(spark, model):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, question = text(120), "A train with twelve green wagons leaves the old harbour at noon and slowly climbs the long hill"
    texts = {1: base, 2: base + " more", 3: base, 4: text(90) + " " + question, 5: text(80) + " password = Xk29fjQ81mZpw0", 6: text(100), 7: "too short", 8: None, 9: ""}
    rows = [(i, t, "en", "a", len(t or ""), i * 10, "x", i) for i, t in texts.items()] + [(6, texts[6], "en", "a", len(texts[6]), 60, "x", 6)]
    folder = scratch_path(spark, "pipeline-test")
    names = "doc_id long, text string, lang string, source string, n_chars long, kept long, secrets string, limits long"
    spark.createDataFrame(rows, names).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(out) == [1, 5, 6] and all(r.round_trip for r in out.values())
    assert [(r.kept, r.secrets, r.limits) for r in out.values() if r.doc_id == 5] == [(50, "x", 5)]
    assert corpus_pipeline.run.__doc__ and out[5].n_tokens == len(out[5].ids)
