"""The corpus pipeline as a whole, on made-up documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_stages_keep_clean_rows_and_any_column(spark, tmp_path):
    draw = np.random.default_rng(1)
    words = {"xx": ["bala", "kolo", "mira", "tuna", "zeno"], "yy": ["strif", "plunk", "grempt", "vlosh", "kwint"]}

    def text(lang: str, n: int) -> str:
        return " ".join(w + str(draw.choice(list("aeiou"))) for w in draw.choice(words[lang], n))

    rows = [(i, text(lang, 60), lang, "s", 0, "a", "b", "c") for i, lang in enumerate(["xx", "yy"] * 60)]
    clean = len(rows)
    # A copy, texts that share an id, no letters, no text, and a passage of the benchmark.
    rows += [(500, rows[3][1], "yy", "s", 0, "a", "b", "c"), (4, text("xx", 90), "xx", "s", 0, "a", "b", "c")]
    rows += [(501, "12 34", None, "s", 0, "a", "b", "c"), (502, None, None, "s", 0, "a", "b", "c")]
    item = text("yy", 20)
    rows += [(503, text("yy", 30) + " " + item, "yy", "s", 0, "a", "b", "c")]
    # The last three names are some that operators use themselves.
    schema = "doc_id long, text string, lang string, source string, n_chars long, overlap string, cut string, _language string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace(",", "").split()[::2]
    kept = docs.collect()
    assert len(kept) == clean + 1
    assert {(r.overlap, r.cut, r._language) for r in kept} == {("a", "b", "c")}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(clean))
