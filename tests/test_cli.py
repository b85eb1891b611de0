"""A CSV of payments becomes a ranked CSV, whatever the ids and texts are."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from paysignal.cli import main, parse_args
from paysignal.operators.panel import MissingMonthError
from paysignal.sources.tables import read_payments_csv

# Texts that break careless readers, made up for the test.
TEXTS = ['rent, "thanks"', "line one\nline two\r\nthree\rfour", " leading and trailing ", "back\\slash\\", '"', "", "#x;\t|", "é\U0001f600"]


@pytest.fixture()
def payment_file(scratch_dir):
    path = os.path.join(scratch_dir, "payments.csv")
    rows = [(t, "007", "7", f"2024-01-{i + 1:02d} 10:00:00", "1,000.50") for i, t in enumerate(TEXTS)]
    rows += [("stop", "7", "007", "2023-12-03 09:00:00", "0.01"), ("gift", "a b", "Acc-1", "2023-11-05 08:00:00", "")]
    rows += [("same", "acc-1", "7", "2024-01-05 08:00:00", "abc")] * 2
    with open(path, "w", newline="") as fh:
        csv.writer(fh, quoting=csv.QUOTE_ALL).writerows([("tx_description", "sender_id", "receiver_id", "tx_date", "amount"), *rows])
    return path


def test_any_text_and_id_is_read_as_written(spark, payment_file):
    rows = read_payments_csv(spark, payment_file).collect()
    assert [r["tx_description"] or "" for r in rows[: len(TEXTS)]] == TEXTS
    assert len(rows) == len(TEXTS) + 4
    assert {r["sender_id"] for r in rows} == {"007", "7", "a b", "acc-1"}


@pytest.mark.parametrize("more", [[], ["--term-weights", "-l", "0", "-m", "short"]])
def test_file_to_ranked_file(spark, small_dir, scratch_dir, payment_file, more):
    main(["-i", payment_file, "-o", f"{scratch_dir}/ranked", "--tables", small_dir, *more])
    ranked = []
    for part in sorted(glob.glob(f"{scratch_dir}/ranked/part-*.csv")):
        with open(part, newline="") as fh:
            ranked += csv.DictReader(fh)
    assert {(r["sender_id"], r["receiver_id"]) for r in ranked} == {("007", "7"), ("acc-1", "7")}
    probs = [float(r["probability_abuse"]) for r in ranked]
    assert probs == sorted(probs, reverse=True)


def test_missing_month_fails(spark, small_dir, scratch_dir, payment_file):
    with pytest.raises(MissingMonthError):
        main(["-i", payment_file, "-o", f"{scratch_dir}/ranked", "--tables", small_dir, "-sm", "12", "--term-weights"])


def test_cli_arguments():
    args = parse_args(["-i", "in.csv", "-o", "out", "--tables", "t", "-sm", "1", "-sy", "2024", "-l", "0", "-m", "short"])
    assert (args.score_month, args.score_year, args.lag, args.model) == (1, 2024, 0, "short")
