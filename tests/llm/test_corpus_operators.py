"""The corpus operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from paysignal.llm import exact_dedup, fingerprints, jaccard_join, language_model, mixing, packing, privacy, quality, suffix_dedup, toxicity
from paysignal.llm.common import numbered

PROSE = "the quick brown fox jumps over a lazy dog while nine old men watch from the far bank of a slow river".split()


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Stores rows of (doc_id, text), as operators that tell rows apart by position need them."""

    def make(rows):
        path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
        rows = [(i, t, "en", f"s{k % 3}", "theirs") for k, (i, t) in enumerate(rows)]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string").write.parquet(path)
        return spark.read.parquet(path)

    return make


@pytest.fixture(scope="module")
def odd_rows():
    draw = random.Random(3)
    long = " ".join(draw.choice(PROSE) for _ in range(3000))
    rows = [(i, " ".join(draw.choices(PROSE, k=draw.randint(0, 60)))) for i in range(60)]
    return [*rows, (60, None), (61, ""), (62, " \n"), (63, long), (64, long + " end"), (65, long), (66, long.replace(" ", "  "))]


def spans(text):
    """The sorted places of e-mail addresses and phone numbers."""
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = ((k, m) for k, p in kinds.items() for m in re.finditer(p, text))
    return [(k, *m.span()) for k, m in found if k == "email" or 8 <= len(re.sub(r"\D", "", m[0])) <= 15]


def shingle_set(text):
    own = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_exact_copies(table, odd_rows):
    docs = table([*odd_rows, odd_rows[0], (None, odd_rows[1][1])])
    marked = exact_dedup.mark_copies(docs).collect()
    texts = {}
    for i, text in docs.select("doc_id", "text").collect():
        texts.setdefault("".join((text or "").split()), []).append((-len(text or ""), i is None, i))
    best = {i: min(group)[2] for group in texts.values() for _, _, i in group if i is not None}
    assert all(r.keep_id == best[r.doc_id] for r in marked if r.doc_id is not None)
    assert sum(r.kept for r in marked) == len(texts)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(texts)


def test_empty_table(table):
    docs = table([])
    assert exact_dedup.mark_copies(docs).count() == 0
    assert fingerprints.with_next_document(docs).count() == 0
    assert privacy.personal_data(docs).count() == 0
    assert suffix_dedup.remove_repeats(docs).count() == 0
    assert jaccard_join.near_duplicates(docs).count() == 0
    assert language_model.score(docs, F.col("doc_id").isNotNull()).count() == 0
    assert mixing.with_sampling(mixing.with_length_class(docs)).count() == 0


def test_repeated_strings(table):
    draw = random.Random(1)
    parts = ["".join(draw.choices("ab \nc", k=n)) for n in (99, 100, 101, 300)]
    rows = [(i, "".join(draw.choice([draw.choice(parts), "x" * draw.randint(0, 250)]) for _ in range(draw.randint(0, 5)))) for i in range(80)]
    seen, expected = set(), {}
    for i, text in [*rows, (80, "é" * 120), (81, None)]:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        expected[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    found = suffix_dedup.remove_repeats(table([*rows, (80, "é" * 120), (81, None)])).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_near_duplicates(table, odd_rows):
    draw = random.Random(5)
    rows = list(odd_rows)
    for i in range(100, 260):  # copies of short and long texts with a few words changed
        own = PROSE[: draw.choice([3, 5, 7, 9, 11, 14])] if i % 2 else rows[i % 60][1].split()
        own = [draw.choice("xyz") if draw.random() < 0.04 else w for w in own]
        rows.append((i, " ".join(own)))
    sets = {i: shingle_set(t) for i, t in rows}
    least = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(table(rows)).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets}


def components_of(sets):
    """Least id of each group of linked sets, by comparing all pairs."""
    least = {i: i for i in sets}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            least[high] = low
    return {i: root(i) for i in sets}


def test_large_group_and_common_passage(table, monkeypatch):
    """Near copies with ever more changes, some only linked through others, and a passage in half of the rest."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    original, passage = [word() for _ in range(150)], " ".join(word() for _ in range(60))
    rows = []
    for i in range(250):
        own = [word() if draw.random() < i / 250 * 0.05 else w for w in original]
        rows.append((i, " ".join(own)))
    for i in range(250, 450):
        own = " ".join(word() for _ in range(draw.randint(5, 90)))
        rows.append((i, f"{passage} {own}" if i % 2 else own))
    sets = {i: shingle_set(t) for i, t in rows}
    docs = table(rows)
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == components_of(sets)
    assert len(set(found.values())) > 30
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 7)
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 1 << 12)
    assert {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()} == found


def test_rows_keep_their_numbers_however_files_are_split(spark, table):
    docs = table([(i, f"text {i}") for i in range(500)])
    seen = []
    for size in ("128m", "1k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        seen.append({(r.doc_id, r.n) for r in numbered(docs.where("doc_id % 3 > 0"), "n").select("doc_id", "n").collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert seen[0] == seen[1] and len({n for _, n in seen[0]}) == len(seen[0]) == 333


def test_personal_data(table):
    # Addresses and numbers are made up for the test.
    texts = ["a@b.c_d@e.f x@y@z.com", "é😀 a@b.cd +49 30 1234567", "+1 (234) 567-8901 +12", None, "a" * 20_000 + "@", "x@y." * 500]
    found = privacy.personal_data(table(list(enumerate(texts)))).collect()
    for r in found:
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] == spans(texts[r.doc_id] or ""), r.doc_id


def test_disclosing_words_are_generalised(table):
    # The name and the address are made up for the test.
    rows = [(i, f"{w} wrote Zebedee zeb@mail.example today {w}") for i, w in enumerate(PROSE[:6])] + [(9, "they wrote today")] * 40
    cleaned = {r.doc_id: r.text for r in privacy.sanitise(table(rows)).collect()}
    assert cleaned[0] == "the wrote [TERM] [EMAIL] today the"
    assert cleaned[9] == "they wrote today"


def test_disclosing_words_are_generalised_everywhere(table):
    # The name, the address and the numbers are made up for the test.
    far = " ".join(PROSE * 2)
    rows = [(i, f"Zebedee zeb@mail.example {far} 12 {w}é (Zebedee), {far} zebedee") for i, w in enumerate(PROSE[:6])]
    rows += [(10, "Zeb@mail.example Zebedee"), (11, "zeb@mail.example")] + [(i, far) for i in range(20, 200)]
    cleaned = {r.doc_id: r.text for r in privacy.sanitise(table(rows)).collect()}
    assert cleaned[0] == f"[TERM] [EMAIL] {far} 12 theé ([TERM]), {far} [TERM]"
    assert cleaned[10] == "[EMAIL] [TERM]"
    assert cleaned[11] == "[EMAIL]" and cleaned[20] == far


def test_fingerprints_estimate_resemblance(table, odd_rows):
    rows = fingerprints.with_next_document(table(odd_rows)).collect()
    texts = dict(odd_rows)
    for r in rows:
        after = r.doc_id - 1 if r.doc_id else 66
        assert r.next_text == (texts[after] or "")
        assert len(r.sketch) == min(fingerprints.SIZE, len(shingle_set(r.text)))


def sampled_tokens(docs, dimension, **options):
    """Tokens that the mix takes on average of each value, and all that the value holds."""
    size = mixing.token_count(F.col("text"))
    mixed = mixing.with_sampling(docs, **options).groupBy(dimension).agg(F.sum(size * F.col("probability")), F.sum(size))
    return {value: (taken, held) for value, taken, held in mixed.collect()}


def test_one_odd_row_leaves_the_mix_as_it_is(spark):
    draw = random.Random(6)
    kinds = [("web", "en"), ("web", "en"), ("web", "fr"), ("books", "en"), ("books", "fr")]
    rows = [(i, "a " * draw.randint(50, 90), *draw.choice(kinds), draw.choice(["note", "article"])) for i in range(400)]
    for odd in [], [(900, "", "new", "en", "note")], [(900, "", "web", None, "note"), (901, None, None, "xx", "long read")]:
        docs = spark.createDataFrame(rows + odd, "doc_id long, text string, source string, lang string, topic string")
        by_source = sampled_tokens(docs, "source")
        held = sum(h for _, h in by_source.values())
        assert sum(t for t, _ in by_source.values()) == pytest.approx(mixing.BUDGET * held, rel=1e-3)
        even = {s: h**mixing.TEMPERATURE for s, (_, h) in by_source.items()}
        for s in ("web", "books"):
            assert by_source[s][0] == pytest.approx(mixing.BUDGET * held * even[s] / sum(even.values()), rel=0.01)


def test_short_source_is_taken_whole(spark):
    rows = [(i, "a b c", "few" if i < 10 else f"s{i % 2}", "en", "note") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    shares = {"source": [("few", 0.5), ("s0", 0.3), ("s1", 0.2)], "lang": [("en", 1.0)], "topic": [("note", 1.0)]}
    targets = {d: spark.createDataFrame(rows, f"{d} string, share double") for d, rows in shares.items()}
    taken = {s: t for s, (t, _) in sampled_tokens(docs, "source", targets=targets, budget=0.5).items()}
    assert taken == pytest.approx({"few": 30, "s0": 72, "s1": 48})


def test_packing_fits_tightest_window():
    draw = random.Random(2)
    for _ in range(50):
        lengths = [draw.randint(1, 16) for _ in range(30)]
        numbers, _ = packing.best_fit(lengths, 16)
        room = {}
        for i in sorted(range(30), key=lambda i: -lengths[i]):
            fitting = [r for r in room.values() if r >= lengths[i]]
            assert room.get(numbers[i], 16) == min(fitting, default=16)
            room[numbers[i]] = room.get(numbers[i], 16) - lengths[i]


def test_packed_ids_are_the_tokenizers(table, odd_rows):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.vocabulary_file())
    texts = dict([*odd_rows, (70, "a\x01b \x01 c don't"), (71, "<|endoftext|> x\x1cy ΣΑΣ"), (72, "a b é")])
    for r in packing.pack(table(list(texts.items())), packing.vocabulary_file()).collect():
        ids = np.array([*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        assert r.offset + r.length <= packing.WINDOW


def test_language_model_base_score(table, odd_rows):
    docs = table(odd_rows)
    counts = {}
    own = {i: [*(t or "").split(), None] for i, t in odd_rows}
    for i, tokens in own.items():
        for token in tokens if i % 5 else []:
            counts[token] = counts.get(token, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score(docs, F.col("doc_id") % 5 != 0).collect():
        base = sum(np.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (kinds + 1))) for t in own[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == total and r.score < 0


def test_classifiers_on_held_out_texts():
    # Made-up prose; insults and junk marks are added to some texts.
    draw = random.Random(4)
    prose = [" ".join(draw.choices(PROSE, k=40)) for _ in range(240)]
    marked = [int(draw.random() < 0.4) for _ in range(240)]
    rude = [t + " you worthless clown" if m else t for t, m in zip(prose, marked, strict=True)]
    judge = toxicity.Judge(toxicity.fit(rude[:180], marked[:180]))
    assert np.mean((judge(pa.array(rude[180:])) > 0.5) == np.array(marked[180:])) > 0.95
    junk = [re.sub(" ", " | ", t).encode() if m else t.encode() for t, m in zip(prose, marked, strict=True)]
    net = quality.fit(junk[:180], marked[:180])
    assert np.mean([(net.probability(t) > 0.5) == m for t, m in zip(junk[180:], marked[180:], strict=True)]) > 0.95
    assert 0 <= net.probability(b"") <= 1


def test_digest_of_whole_text(table):
    (row,) = suffix_dedup.remove_repeats(table([(1, "abc")])).collect()
    assert row.kept_sha256 == hashlib.sha256(b"abc").hexdigest()


def test_workers_need_no_installed_package(tmp_path):
    """The encoder that packing sends to its workers runs where the package can't be imported."""
    vocabulary = packing.vocabulary_file()
    sent = tmp_path / "sent"
    sent.write_bytes(cloudpickle.dumps(packing.worker_encoder))
    code = f"""
import pickle, importlib.util
assert importlib.util.find_spec("paysignal") is None
data = open({vocabulary!r}, "rb").read()
first, second = (pickle.load(open({str(sent)!r}, "rb"))(data) for _ in range(2))
assert first is second and first(["one two"])[0]
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=120)


def test_toxic_word_beginnings_are_learned():
    """Made-up texts: abuse begins one word in twenty with a stem that others have only now and then."""
    draw = random.Random(11)
    parts = ["ka", "lo", "mi", "ter", "nu", "ves", "or", "ghi", "pal", "dro"]

    def text(rate):
        words = ("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(200))
        return " ".join("zugro" + w if draw.random() < rate else w for w in words)

    marked = [i % 4 == 0 for i in range(400)]
    texts = [text(0.05 if m else 0.0005) for m in marked]
    judge = toxicity.Judge(toxicity.fit(texts[:300], marked[:300]))
    assert np.mean((judge(pa.array(texts[300:])) > 0.5) == np.array(marked[300:])) > 0.97


@pytest.mark.parametrize("targets", [[], [0] * 6, [1] * 6])
def test_toxicity_without_labels_of_both_kinds(targets):
    judge = toxicity.Judge(toxicity.fit(["some plain words"] * len(targets), targets))
    assert list(judge(pa.array(["some plain words", "", None]))) == [0.5] * 3
