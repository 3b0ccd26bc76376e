"""The corpus pipeline from raw documents to pieces, on documents made up for the test."""

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once_and_masks_live_keys(spark, tmp_path):
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("aeioulnrst"), rng.integers(3, 9))) for _ in range(800)]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(60)]
    # Invented: a key of one owner, an example that many owners copied, and a made-up insult.
    live, shared, insult = "AKIA" + "Q7R2M5X9" * 2, "AKIA" + "EXAMPLE7" * 2, "grumblefop"
    texts[0] += f" {live}"
    texts[1] += f" {shared}"
    texts[40:50] = [" ".join(rng.choice([*words[:50], insult, insult + "s"], 60)) + f" {insult}" * 9 for _ in range(10)]
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[1], "en", f"copy{i}", len(texts[1])) for i in range(9)] + [(200, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(40 <= i < 50)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found, stages = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, str(tmp_path))
        stages[name] = {r["doc_id"]: r["text"] for r in found.collect()}
        assert found.columns == docs.columns
    clean = {i for i in range(60) if not 40 <= i < 50} | {200}
    assert set(stages["toxicity"]) == clean | set(range(100, 109))
    assert set(stages["near-duplicates"]) == clean
    assert live not in stages["credentials"][0] and stages["credentials"][1] == texts[1]
    assert stages["mixture"] == stages["credentials"]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == clean
