"""Text features, escape decoding, tokens and scorers against plain-Python versions."""

from __future__ import annotations

import math
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysignal.functions import text as TX
from paysignal.operators.scorers import SentimentScorer, TermWeightScorer
from paysignal.schema import EMOTIONS, SURFACE_FEATURES, TOXICITY_CLASSES

PUNCT = set(string.punctuation)


def py_surface(t: str) -> dict:
    words = t.split()
    n = len(t)
    return {
        "length_transaction": n,
        "mixedcase": int(not t[1:].islower() and not t.isupper()),
        "lowercase": int(t.islower()),
        "upper_case": int(t.isupper()),
        "number_words": len(words),
        "punctuation_found": int(any(c in PUNCT for c in t)),
        "all_punctuation_or_number": int(all(c.isdecimal() or c in PUNCT for c in t)),
        "number_contains": int(any(c.isdecimal() for c in t)),
        "longest_word": max((len(w) for w in words), default=0),
        "words_prop_length": len(words) / n if n else 0.0,
    }


def spark_surface(spark, texts, compat=False):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = df.select("i", *[c.alias(k) for k, c in TX.surface_features(F.col("t"), compat=compat).items()])
    got = {r["i"]: r.asDict() for r in out.collect()}
    return [got[i] for i in range(len(texts))]


# Expected surface features of hand-picked texts (length, mixed, lower, upper,
# words, punct, only punct/digits, digit, longest word, words per character).
SURFACE_CASES = [
    ("rent", (4, 0, 1, 0, 1, 0, 0, 0, 4, 0.25)),
    ("Rent", (4, 0, 0, 0, 1, 0, 0, 0, 4, 0.25)),
    ("RENT", (4, 0, 0, 1, 1, 0, 0, 0, 4, 0.25)),
    ("LOVE you", (8, 1, 0, 0, 2, 0, 0, 0, 4, 0.25)),
    ("a", (1, 1, 1, 0, 1, 0, 0, 0, 1, 1.0)),
    ("123", (3, 1, 0, 0, 1, 0, 1, 1, 3, 1 / 3)),
    ("", (0, 1, 0, 0, 0, 0, 1, 0, 0, 0.0)),
    ("pay 20!", (7, 0, 1, 0, 2, 1, 0, 1, 3, 2 / 7)),
    (":):)", (4, 1, 0, 0, 1, 1, 1, 0, 4, 0.25)),
    ("a b", (3, 0, 1, 0, 2, 0, 0, 0, 1, 2 / 3)),
]


def test_surface_cases(spark):
    texts = [t for t, _ in SURFACE_CASES]
    got = spark_surface(spark, texts)
    for (text, expected), row in zip(SURFACE_CASES, got):
        values = tuple(row[k] for k in SURFACE_FEATURES)
        assert values[:9] == expected[:9], text
        assert math.isclose(values[9], expected[9], rel_tol=1e-12), text


def test_surface_compat_flags(spark):
    got = spark_surface(spark, ["rent", "", "123"], compat=True)
    assert all(r["all_punctuation_or_number"] == 1 and r["number_contains"] == 1 for r in got)
    assert got[0]["lowercase"] == 1


ODD_TEXTS = [
    "  call me  now ",
    "CALL ME NOW",
    "Call Me",
    "ǅemal",  # title-case letter
    "café AU LAIT",
    "straße",
    "\t\n",
    "line1\nline2",
    "😡😡 why",
    "a\x1cb",
    "x y",
    "١٢٣",  # Arabic-Indic digits
    "...!!!",
    "-4.00",
    "ÉCOLE",
    "iPhone",
]


def test_surface_matches_python_on_odd_texts(spark):
    got = spark_surface(spark, ODD_TEXTS)
    for text, row in zip(ODD_TEXTS, got):
        exp = py_surface(text)
        for k in SURFACE_FEATURES:
            if isinstance(exp[k], float):
                assert math.isclose(row[k], exp[k], rel_tol=1e-12), (text, k)
            else:
                assert row[k] == exp[k], (text, k, row[k], exp[k])


ALPHABET = st.sampled_from(list("abcXYZ019 .,!?-' \t") + ["é", "É", "ß", "😀", "\\"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=8))
def test_surface_property(spark, texts):
    got = spark_surface(spark, texts)
    for text, row in zip(texts, got):
        exp = py_surface(text)
        for k in SURFACE_FEATURES:
            if isinstance(exp[k], float):
                assert math.isclose(row[k], exp[k], rel_tol=1e-12), (text, k)
            else:
                assert row[k] == exp[k], (text, k)


ESCAPE = re.compile(r"\\(?:[ntr\\]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})")
SIMPLE = {"\\n": "\n", "\\t": "\t", "\\r": "\r", "\\\\": "\\"}


def py_decode(s: str) -> str:
    return ESCAPE.sub(lambda m: SIMPLE.get(m.group(0)) or chr(int(m.group(0)[2:], 16)), s)


def py_normalise(s: str) -> str:
    return re.sub(r"\d+", "", py_decode(s))


ESCAPE_CASES = [
    ("plain text", "plain text"),
    ("a\\nb", "a\nb"),
    ("tab\\there", "tab\there"),
    ("x\\\\n", "x\\n"),
    ("\\u2764 you", "❤ you"),
    ("\\x41BC", "ABC"),
    ("\\U0001F600", "\U0001f600"),
    ("keep \\q and \\", "keep \\q and \\"),
    ("\\u27", "\\u27"),
    ("café", "café"),
    ("", ""),
]


def test_decode_escapes_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(ESCAPE_CASES)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", TX.decode_escapes(F.col("t")).alias("d")).collect()}
    for i, (_, expected) in enumerate(ESCAPE_CASES):
        assert got[i] == expected


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("\\nxtu0a9F ré") + ["２"]), max_size=14), min_size=1, max_size=8))
def test_normalise_property(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", TX.strip_escapes_and_digits(F.col("t")).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == py_normalise(t), t


def py_clean_tokens(s: str) -> list[str]:
    out = []
    for piece in s.lower().split():
        piece = piece.strip(string.punctuation)
        if piece:
            out.append(piece)
    return out


def test_clean_tokens(spark):
    texts = ["  Hello, WORLD!! ", "...", "don't stop", "a B", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["k"] for r in df.select("i", TX.clean_tokens(F.col("t")).alias("k")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == py_clean_tokens(t)


# A made-up lexicon for the test.
LEXICON = {"love": 3.0, "hate": -3.0, "ok": 0.5, ":)": 2.0, "stop": -1.5, "no": -1.0}


def py_sentiment(text: str) -> tuple[float, float]:
    toks = text.lower().split()
    vals = []
    for tok in toks:
        if tok in LEXICON:
            vals.append(LEXICON[tok])
        else:
            vals.append(LEXICON.get(tok.strip(string.punctuation), 0.0))
    if not vals:
        return 0.0, 0.0
    s = sum(vals)
    p = sum(v + 1 for v in vals if v > 0)
    n = sum(1 - v for v in vals if v < 0)
    z = sum(1 for v in vals if v == 0)
    return n / (p + n + z), s / math.sqrt(s * s + 15)


def test_lexicon_sentiment(spark):
    scorer = SentimentScorer.from_table(spark.createDataFrame(list(LEXICON.items()), "token string, valence double"))
    texts = ["I LOVE you :)", "stop! no no", "", "ok, whatever", "hate... love", "nothing here", ":)!"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["neg"], r["compound"]) for r in scorer.expand(df, "t").collect()}
    for i, t in enumerate(texts):
        exp = py_sentiment(t)
        assert math.isclose(got[i][0], exp[0], abs_tol=1e-12), t
        assert math.isclose(got[i][1], exp[1], abs_tol=1e-12), t


def _made_up_weights():
    labels = TOXICITY_CLASSES + EMOTIONS
    biases = [-2.0 - 0.1 * i for i in range(len(labels))]
    weights = {
        "idiot": {"toxicity": 3.0, "insult": 2.5, "anger": 1.0},
        "love": {"love": 2.0, "joy": 1.0},
        "scared": {"fear": 1.5, "sadness": 1.5},
        "kill": {"threat": 4.0, "toxicity": 2.0},
    }
    return labels, biases, weights


def py_terms(text, labels, biases, weights):
    toks = py_clean_tokens(py_normalise(text))
    z = list(biases)
    any_emotion = False
    for tok in toks:
        for lab, w in weights.get(tok, {}).items():
            z[labels.index(lab)] += w
            if lab in EMOTIONS:
                any_emotion = True
    tox = {lab: 1 / (1 + math.exp(-z[labels.index(lab)])) for lab in TOXICITY_CLASSES}
    emo_scores = [z[labels.index(e)] for e in EMOTIONS]
    best = EMOTIONS[emo_scores.index(max(emo_scores))] if any_emotion else "neutral"
    return tox, best


def test_term_weight_scorer(spark):
    labels, biases, weights = _made_up_weights()
    rows = [(None, lab, b) for lab, b in zip(labels, biases)]
    rows += [(tok, lab, w) for tok, d in weights.items() for lab, w in d.items()]
    table = spark.createDataFrame(rows, "token string, label string, weight double")
    scorer = TermWeightScorer.from_table(table)
    texts = ["you idiot!!", "LOVE love", "i am scared", "kill\\n idiot 42", "", "hello there", "scared love"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = {r["i"]: r.asDict() for r in scorer.expand(df, "t").collect()}
    for i, t in enumerate(texts):
        tox, best = py_terms(t, labels, biases, weights)
        for lab in TOXICITY_CLASSES:
            assert math.isclose(out[i][lab], tox[lab], rel_tol=1e-12), (t, lab)
        assert out[i]["emotion"] == best, t
        assert sum(out[i][e] for e in EMOTIONS) == 1
        assert out[i][best] == 1


def test_scores_do_not_depend_on_the_size_of_the_table(spark):
    rows = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    more = rows.union(spark.range(300_000).selectExpr("concat('unused', id)", "1.0D"))
    texts = spark.createDataFrame([(t,) for t in ["good day", "bad :)", "", "unused7"]], "t string")
    few, many = ({r["t"]: r["compound"] for r in SentimentScorer.from_table(table).score(texts, "t").collect()} for table in (rows, more))
    assert few.pop("unused7") == 0 < many.pop("unused7")
    assert few == many


def test_escapes_that_name_no_character_stay(spark):
    texts = ["a\\UFFFFFFFF b", "\\ud83d\\ude00!", "x\\ud83d y", "\\U0001F600", "\\u00e9t\\xe9"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(TX.decode_escapes(F.col("t"))).collect()]
    assert got == ["a\\UFFFFFFFF b", "\U0001F600!", "x\\ud83d y", "\U0001F600", "\u00e9t\u00e9"]
