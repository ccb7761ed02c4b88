import numpy as np

from specklepair.llm import quality


def test_clean_documents_with_a_few_chance_ngrams_are_all_kept(spark, monkeypatch):
    grams = np.concatenate([quality.ngrams(word)[0] for word in ("chance", "spam")])
    monkeypatch.setattr(quality, "fit_ratios", lambda docs, good: (grams, np.array([-1.5, -30.0])))
    # texts made up for the test: every fourth is bad, half of the others hold a word that means nothing
    words = {0: "spam", 1: "chance", 2: "plain", 3: "chance"}
    docs = spark.createDataFrame([(i, f"text {i} {words[i % 4]}") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.resample(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(200) if i % 4}
