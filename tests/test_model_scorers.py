"""Pretrained classifiers: every distinct text gets what the network says of it alone."""

from __future__ import annotations

import math

from paysignal.operators.model_scorers import PretrainedScorer, load_classifier
from paysignal.operators.segmentation import segment_descriptions
from paysignal.schema import EMOTIONS, TOXICITY_CLASSES
from paysignal.sources.tables import Tables


def test_scores_match_single_texts(spark, small_dir):
    t = Tables(spark, small_dir)
    # Hostile texts are made up for the test.
    texts = ["you are worthless", "callmenow", "", "thanks 42", "i love you " * 400, "answer\\nme", "\U0001f600"]
    df = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, None, texts[0]])], "id int, note string")
    scored = PretrainedScorer(t.text_models, t.word_freq).expand(df, "note").collect()
    assert len(scored) == len(texts) + 2
    files = {r["path"]: bytes(r["content"]) for r in t.text_models.collect()}
    words = {r["note"]: r["segmented"] for r in segment_descriptions(df.select("note").distinct().na.drop(), t.word_freq, "note").collect()}
    classes, toxicity = load_classifier(files, "toxicity")
    emotions, emotion = load_classifier(files, "emotion")
    for r in scored:
        if r["note"] is None:
            assert r["toxicity"] is None and r["emotion"] is None
            continue
        single = dict(zip(classes, toxicity([words[r["note"]]])[0]))
        assert all(math.isclose(r[c], 1 / (1 + math.exp(-single[c])), abs_tol=1e-5) for c in TOXICITY_CLASSES)
        assert r["emotion"] == emotions[emotion([words[r["note"]]])[0].argmax()]
        assert [e for e in EMOTIONS if r[e]] == [r["emotion"]]
