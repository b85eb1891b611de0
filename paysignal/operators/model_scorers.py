"""Toxicity and emotion of texts from pretrained classifiers.

The files of the classifiers come from a table (path, content). Each of the
folders ``toxicity`` and ``emotion`` holds a network in ONNX format, its
tokenizer and a configuration that names the labels. Descriptions are decoded,
freed of digits and split into words as for the term weights, and each distinct
text goes through the networks once, in batches of similar length.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from paysignal.operators.scorers import TextScorer, distinct_texts, emotion_flags, table_digest
from paysignal.operators.segmentation import segment_descriptions
from paysignal.schema import EMOTIONS, TOXICITY_CLASSES

# Tokens, padding included, that go through a network at a time, unless one text has more.
BATCH_TOKENS = 1 << 14


def load_classifier(files: dict[str, bytes], folder: str) -> tuple[list[str], Callable[[list[str]], np.ndarray]]:
    """The labels of a classifier, and a function from texts to one row of logits each."""
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    session = onnxruntime.InferenceSession(files[f"{folder}/model.onnx"], options, providers=["CPUExecutionProvider"])
    tokenizer = Tokenizer.from_str(files[f"{folder}/tokenizer.json"].decode())
    names = json.loads(files[f"{folder}/config.json"])["id2label"]
    labels = [names[str(i)] for i in range(len(names))]

    def logits(texts: list[str]) -> np.ndarray:
        ids = [np.array(e.ids, np.int64) for e in tokenizer.encode_batch(texts)]
        out = np.zeros((len(texts), len(labels)))
        order = sorted(range(len(ids)), key=lambda i: len(ids[i]))
        while order:
            width = len(ids[order[-1]])
            rows = order[-max(1, BATCH_TOKENS // max(width, 1)) :]
            del order[-len(rows) :]
            padded, mask = np.zeros((len(rows), width), np.int64), np.zeros((len(rows), width), np.int64)
            for k, i in enumerate(rows):
                padded[k, : len(ids[i])], mask[k, : len(ids[i])] = ids[i], 1
            out[rows] = session.run(["logits"], {"input_ids": padded, "attention_mask": mask})[0]
        return out

    return labels, logits


@dataclass
class PretrainedScorer(TextScorer):
    """Seven toxicity probabilities, independent of each other, and the most probable emotion."""

    text_models: DataFrame
    word_freq: DataFrame

    def digest(self) -> str:
        return f"{table_digest(self.text_models)} {table_digest(self.word_freq)}"

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        files = {row["path"]: bytes(row["content"]) for row in self.text_models.collect()}
        shared = df.sparkSession.sparkContext.broadcast(files)

        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            classes, toxicity = load_classifier(shared.value, "toxicity")
            emotions, emotion = load_classifier(shared.value, "emotion")
            for rows in batches:
                texts = rows["segmented"].tolist()
                chance = 1 / (1 + np.exp(-toxicity(texts)))
                best = [emotions[i] for i in emotion(texts).argmax(axis=1)]
                scores = {name: chance[:, classes.index(name)] for name in TOXICITY_CLASSES}
                yield pd.DataFrame({text_col: rows[text_col], **scores, "emotion": best})

        words = segment_descriptions(distinct_texts(df, text_col), self.word_freq, text_col)
        columns = ", ".join(f"{name} double" for name in TOXICITY_CLASSES)
        return words.mapInPandas(predict, f"{text_col} string, {columns}, emotion string").withColumns(emotion_flags(EMOTIONS))
