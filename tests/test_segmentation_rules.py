"""Word segmentation against exhaustive search; rule-based sentiment against each rule's direction."""

from __future__ import annotations

import functools
import math

from paysignal.operators.rule_sentiment import RuleSentimentScorer
from paysignal.operators.scorers import SentimentScorer
from paysignal.operators.segmentation import cheapest_split, segment_descriptions, word_costs

# A made-up word list with made-up frequencies.
WORDS = [("call", 900), ("me", 800), ("now", 700), ("pocket", 600), ("money", 500), ("no", 400), ("w", 10), ("pock", 5)]


WORST = 20.0


def words_in(piece: str) -> list[tuple[int, int, float]]:
    costs = {w: i + 1.0 for i, (w, _) in enumerate(WORDS)}
    spans = [(i, j) for i in range(len(piece)) for j in range(i + 1, len(piece) + 1)]
    return [(i, j, costs[piece[i:j].lower()]) for i, j in spans if piece[i:j].lower() in costs]


def least_cost(piece: str) -> float:
    """Exhaustive search over every split."""
    known = {(i, j): c for i, j, c in words_in(piece)}

    @functools.lru_cache(maxsize=None)
    def best(end: int) -> float:
        return min((best(i) + known.get((i, end), WORST * (2 + end - i)) for i in range(end)), default=0.0)

    return best(len(piece))


def test_split_matches_exhaustive_search():
    known = {w: i + 1.0 for i, (w, _) in enumerate(WORDS)}
    for s in ["callmenow", "pocketmoney", "nowcall", "xyzcall", "callxyz", "CallMeNow", "pocketmoneyno", "qqq"]:
        got = cheapest_split(s, words_in(s), WORST)
        assert "".join(got) == s
        assert math.isclose(sum(known.get(p.lower(), WORST * (2 + len(p))) for p in got), least_cost(s)), (s, got)


def test_word_costs(spark):
    rows = spark.createDataFrame([*WORDS, ("Call", 3), (None, 5), ("zero", 0)], "word string, count bigint")
    costs, worst, longest = word_costs(rows)
    expected = {w: math.log((i + 1) * math.log(len(WORDS))) for i, (w, _) in enumerate(WORDS)}
    got = {r["word"]: r["cost"] for r in costs.collect()}
    assert got.keys() == expected.keys() and all(math.isclose(got[w], expected[w]) for w in got)
    assert math.isclose(worst, max(got.values())) and longest == 6


def test_segment_descriptions(spark):
    texts = spark.createDataFrame(
        [("callmenow",), ("pocketmoney!!",), ("call me",), ("callme123now",), ("",), ("xyzzyq",)], "tx_description string"
    )
    got = {r["tx_description"]: r["segmented"] for r in segment_descriptions(texts, spark.createDataFrame(WORDS, "word string, count bigint")).collect()}
    assert got["callmenow"] == "call me now"
    assert got["pocketmoney!!"] == "pocket money"
    assert got["call me"] == "call me"
    assert got["callme123now"] == "call me now"
    assert got[""] == ""
    assert got["xyzzyq"] == "xyzzyq"


# A made-up lexicon and made-up rules.
LEX = [("good", 2.0), ("bad", -2.0), ("hate", -3.0), ("dont", -1.0), ("so", 1.0), ("up", 1.0), (":)", 2.0)]
RULES = [
    ("very", "booster", 0.3, 3), ("barely", "booster", -0.3, 3), ("not", "negation", -0.74, 3), ("dont", "negation", -0.74, 2),
    ("never", "negation", -0.74, 3), ("never so", "negation", 1.25, 3), ("shut up now", "idiom", -2.5, 0), ("but", "contrast", 1.5, 0),
]


def lexicon(spark):
    return spark.createDataFrame(LEX, "token string, valence double")


def scores(spark, texts, column="compound"):
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "tx_description string")
    rules = spark.createDataFrame(RULES, "phrase string, rule string, value double, reach int")
    out = RuleSentimentScorer.from_tables(lexicon(spark), rules).score(df, "tx_description").collect()
    assert sorted(r["tx_description"] for r in out) == sorted(set(texts))
    return {r["tx_description"]: r[column] for r in out}


def test_rule_values(spark):
    """Sums of valences worked out by hand."""
    sums = {
        "good": 2.0,
        "very good": 2.3,
        "very x y good": 2 + 0.3 * 0.9,
        "very x y z good": 2.0,
        "very very bad": -2 - 0.3 - 0.3 * 0.95,
        "not very good": 2.3 * -0.74,
        "not not good": 2 * 0.74 * 0.74,
        "never good": 2 * -0.74,
        "Never so, good :)": 2 * 1.25 + 2 * 1.25,
        "never so": 0.0,
        "shut up now": -2.5,
        "not shut up now": -2.5 * -0.74,
        "shut up": 1.0,
        "dont": -1.0,
        "dont good": 2 * -0.74,
        "good but bad but bad": 2 - 2 * 1.5 - 2 * 1.5 * 1.5,
        "such a GOOD one": 2.733,
        "good??": 2.36,
        "bad!!!!!!": -2 - 4 * 0.292,
    }
    for text, compound in scores(spark, list(sums)).items():
        assert math.isclose(compound, sums[text] / math.sqrt(sums[text] ** 2 + 15), abs_tol=1e-12), text


def test_negative_share(spark):
    share = scores(spark, ["", "x", "bad", "bad x good", "good good bad!"], "neg")
    assert share[""] == share["x"] == 0 and share["bad"] == 1
    assert math.isclose(share["bad x good"], 3 / 7) and math.isclose(share["good good bad!"], 3 / 9.292)


def test_rules_move_scores_the_right_way(spark):
    s = scores(
        spark,
        ["good", "not good", "very good", "barely good", "GOOD day", "good day", "good!!!", "bad but good", "good but bad", "", "meh"],
    )
    assert s["not good"] < 0 < s["good"]
    assert s["very good"] > s["good"] > s["barely good"] > 0
    assert s["GOOD day"] > s["good day"]
    assert s["good!!!"] > s["good"]
    assert s["bad but good"] > 0 > s["good but bad"]
    assert s[""] == 0.0 and s["meh"] == 0.0


def test_plain_lexicon_case_matches_lexicon_scorer(spark):
    texts = ["good day", "bad bad", "hate good", "nothing"]
    df = spark.createDataFrame([(t,) for t in texts], "tx_description string")
    plain = {r["tx_description"]: r["compound"] for r in SentimentScorer.from_table(lexicon(spark)).score(df, "tx_description").collect()}
    rules = scores(spark, texts)
    for t in texts:
        assert math.isclose(plain[t], rules[t], abs_tol=1e-12), t


def test_letters_of_every_script_are_kept(spark):
    words = spark.createDataFrame([("call", 5), ("me", 3)], "word string, count bigint")
    texts = ["résumés", "пожалуйста", "callme,naïveté", "(!!!!!!)", "it's fine,then"]
    df = spark.createDataFrame([(t,) for t in texts], "tx_description string")
    got = {r["tx_description"]: r["segmented"] for r in segment_descriptions(df, words).collect()}
    assert [got[t] for t in texts] == ["résumés", "пожалуйста", "call me naïveté", "", "it's fine then"]
