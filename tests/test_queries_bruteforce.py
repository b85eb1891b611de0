"""Jobs without reference SQL, checked against plain pandas/Python versions on whole small tables."""

from __future__ import annotations

import math
import os
import re
import string

import numpy as np
import pandas as pd
import pytest

from paysignal.plans import jobs
from paysignal.schema import EMOTIONS, TOXICITY_CLASSES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def clean_frame(folder) -> pd.DataFrame:
    raw = pd.read_parquet(f"{folder}/payments.parquet")
    cur = raw.sort_values("loaded_at").groupby("txn_id", as_index=False).tail(1)
    cur = cur.dropna(subset=["sender_id", "receiver_id", "tx_date"]).copy()
    cur["tx_description"] = cur["tx_description"].fillna("")

    def parse(a):
        if a is None:
            return None
        s = a.replace(",", "")
        return float(s) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) else None

    cur["amount"] = [parse(a) for a in cur["amount"]]
    cur["year_month"] = cur["tx_date"].dt.year * 100 + cur["tx_date"].dt.month
    return cur


def test_approx_distinct_pairs(spark, folder):
    clean = clean_frame(folder)
    exact = clean.groupby("year_month").apply(
        lambda g: pd.Series({"pairs": len(set(zip(g.sender_id, g.receiver_id))), "senders": g.sender_id.nunique()}),
        include_groups=False,
    )
    got = {r["year_month"]: r for r in jobs.approx_distinct_pairs_per_month(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for ym, row in exact.iterrows():
        for est, true in ((got[ym]["pairs_estimate"], row.pairs), (got[ym]["senders_estimate"], row.senders)):
            if true < 100:
                assert est == true
            assert abs(est - true) <= 0.05 * true


def test_heavy_hitters(spark, folder):
    clean = clean_frame(folder)
    n = len(clean)
    counts = clean["tx_description"].value_counts()
    got = {r["tx_description"]: r["payments_estimate"] for r in jobs.heavy_hitter_descriptions(spark, folder).collect()}
    for text, c in counts.items():
        if c >= 0.01 * n:
            assert text in got
    for text, est in got.items():
        assert counts[text] >= 0.005 * n
        assert abs(est - counts[text]) <= 0.001 * n


def test_amount_quantiles_rank_error(spark, folder):
    clean = clean_frame(folder).dropna(subset=["amount"])
    got = {r["year_month"]: r for r in jobs.approx_amount_quantiles_by_month(spark, folder).collect()}
    for ym, g in clean.groupby("year_month"):
        values = np.sort(g["amount"].to_numpy())
        n = len(values)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            v = got[ym][name]
            ranks = np.nonzero(values == v)[0]
            assert len(ranks) > 0
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def py_tokens(text):
    out = []
    for piece in text.lower().split():
        piece = piece.strip(string.punctuation)
        if piece:
            out.append(piece)
    return out


def test_description_token_counts(spark, folder):
    clean = clean_frame(folder)
    occ, pays = {}, {}
    for text in clean["tx_description"]:
        toks = py_tokens(text)
        for tok in toks:
            occ[tok] = occ.get(tok, 0) + 1
        for tok in set(toks):
            pays[tok] = pays.get(tok, 0) + 1
    got = {r["token"]: (r["occurrences"], r["payments"]) for r in jobs.description_token_counts(spark, folder).collect()}
    assert got == {k: (occ[k], pays[k]) for k in occ}


ESC = re.compile(r"\\(?:[ntr\\]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})")
SIMPLE = {"\\n": "\n", "\\t": "\t", "\\r": "\r", "\\\\": "\\"}


def py_processed(text):
    decoded = ESC.sub(lambda m: SIMPLE.get(m.group(0)) or chr(int(m.group(0)[2:], 16)), text)
    return re.sub(r"\d+", "", decoded)


def test_strip_escapes_and_digits(spark, folder):
    raw = pd.read_parquet(f"{folder}/payments.parquet")
    texts = set(raw["tx_description"].dropna())
    got = {r["tx_description"]: r["processed_description"] for r in jobs.strip_escapes_and_digits(spark, folder).collect()}
    assert set(got) == texts
    for t in texts:
        assert got[t] == py_processed(t), t


def test_toxicity_and_emotion_tables(spark, folder):
    weights = pd.read_parquet(f"{folder}/class_weights.parquet").drop_duplicates()
    bias = {r.label: r.weight for r in weights[weights.token.isna()].itertuples()}
    table = {}
    for r in weights[weights.token.notna()].itertuples():
        table.setdefault(r.token, {})
        table[r.token][r.label] = table[r.token].get(r.label, 0.0) + r.weight
    tox = {r["tx_description"]: r for r in jobs.toxicity_scores(spark, folder).collect()}
    emo = {r["tx_description"]: r for r in jobs.emotion_labels(spark, folder).collect()}
    for text in tox:
        toks = py_tokens(py_processed(text))
        z = {lab: bias.get(lab, 0.0) + sum(table.get(t, {}).get(lab, 0.0) for t in toks) for lab in bias}
        for lab in TOXICITY_CLASSES:
            assert math.isclose(tox[text][lab], 1 / (1 + math.exp(-z[lab])), rel_tol=1e-9, abs_tol=1e-12), (text, lab)
        weighted = any(lab in EMOTIONS for t in toks for lab in table.get(t, {}))
        scores = [z[e] for e in EMOTIONS]
        best = EMOTIONS[int(np.argmax(scores))] if weighted else "neutral"
        assert emo[text]["emotion"] == best, text
        assert [emo[text][e] for e in EMOTIONS] == [int(e == best) for e in EMOTIONS]


def test_lexicon_sentiment_table(spark, folder):
    lex = dict(pd.read_parquet(f"{folder}/sentiment_lexicon.parquet")[["token", "valence"]].itertuples(index=False))
    got = {r["tx_description"]: (r["neg"], r["compound"]) for r in jobs.lexicon_sentiment(spark, folder).collect()}
    for text, (neg, comp) in got.items():
        vals = []
        for tok in text.lower().split():
            vals.append(lex[tok] if tok in lex else lex.get(tok.strip(string.punctuation), 0.0))
        if not vals:
            assert (neg, comp) == (0.0, 0.0)
            continue
        s = sum(vals)
        p = sum(v + 1 for v in vals if v > 0)
        n = sum(1 - v for v in vals if v < 0)
        z = sum(1 for v in vals if v == 0)
        assert math.isclose(neg, n / (p + n + z), abs_tol=1e-12), text
        assert math.isclose(comp, s / math.sqrt(s * s + 15), abs_tol=1e-12), text


def test_toxicity_percentile_approx_neighbours(spark, folder):
    exact = {
        (r["sender_id"], r["receiver_id"], r["year_month"]): r
        for r in jobs.edge_month_toxicity_percentiles(spark, folder).collect()
    }
    approx = {
        (r["sender_id"], r["receiver_id"], r["year_month"]): r
        for r in jobs.edge_month_toxicity_percentiles_approx(spark, folder).collect()
    }
    assert set(exact) == set(approx)
    scores = {r["tx_description"]: r for r in jobs.toxicity_scores(spark, folder).collect()}
    clean = clean_frame(folder)
    for key, g in clean.groupby(["sender_id", "receiver_id", "year_month"]):
        if len(g) > 100:
            continue
        for lab in TOXICITY_CLASSES:
            values = np.sort([scores[t][lab] for t in g["tx_description"]])
            p = 0.75 * (len(values) - 1)
            lo, hi = values[int(math.floor(p))], values[int(math.ceil(p))]
            got = approx[key][f"{lab}_percentile"]
            assert got in (lo, hi), (key, lab)
            assert math.isclose(exact[key][f"{lab}_percentile"], lo + (p - math.floor(p)) * (hi - lo), rel_tol=1e-9)


def test_toxicity_escalation(spark, folder):
    pct = {
        (r["sender_id"], r["receiver_id"], r["year_month"]): r["toxicity_percentile"]
        for r in jobs.edge_month_toxicity_percentiles(spark, folder).collect()
    }
    s = max(ym for _, _, ym in pct)
    m1 = s - 1 if s % 100 != 1 else s - 89
    m2 = m1 - 1 if m1 % 100 != 1 else m1 - 89
    expected = set()
    for (a, b, ym), t0 in pct.items():
        if ym == s and (a, b, m1) in pct and (a, b, m2) in pct:
            t1, t2 = pct[(a, b, m1)], pct[(a, b, m2)]
            if t2 < t1 < t0:
                expected.add((a, b))
    got = {(r["sender_id"], r["receiver_id"]) for r in jobs.toxicity_escalation(spark, folder).collect()}
    assert got == expected


def test_distinct_description_scores_counts(spark, folder):
    raw = pd.read_parquet(f"{folder}/payments.parquet")
    counts = raw["tx_description"].dropna().value_counts().to_dict()
    got = {r["tx_description"]: r["payments"] for r in jobs.distinct_description_scores(spark, folder).collect()}
    assert got == counts


def test_one_sided_hostility(spark, folder):
    pct = {
        (r["sender_id"], r["receiver_id"], r["year_month"]): r["toxicity_percentile"]
        for r in jobs.edge_month_toxicity_percentiles(spark, folder).collect()
    }
    s = max(ym for _, _, ym in pct)
    expected = {}
    for (a, b, ym), t in pct.items():
        if ym == s and a != b and (b, a, s) in pct and t - pct[(b, a, s)] >= 0.2:
            expected[(a, b)] = t - pct[(b, a, s)]
    got = {(r["sender_id"], r["receiver_id"]): r["gap"] for r in jobs.one_sided_hostility(spark, folder).collect()}
    assert set(got) == set(expected)
    for k in got:
        assert math.isclose(got[k], expected[k], rel_tol=1e-9)
