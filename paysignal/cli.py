"""Command line: payments file in, ranked relationship scores out (one spark-submit job).

    spark-submit paysignal/cli.py -i payments.csv -o ranked_csv_dir \
        --tables /data/reference_tables [-sm 1 -sy 2024] [-l 2] [-m long]

(or ``python -m paysignal.cli`` with a local master).

The input may be CSV (header; tx_description, sender_id, receiver_id, tx_date,
amount), in which every row is a payment, or a Parquet payment feed with
versions. ``--tables`` holds the text models, lexicon, rules, word frequencies
and model coefficients. Every run works in a folder of its own.
"""

from __future__ import annotations

import argparse

from paysignal.operators.model import LogisticModel
from paysignal.operators.scorers import TextScorers
from paysignal.plans.score_file import pretrained_scorers, score_payments
from paysignal.session import build_session
from paysignal.sources.tables import Tables, read_payments, read_payments_csv


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Rank payment relationships by abuse probability.")
    p.add_argument("-i", "--input", required=True, help="payments: CSV file/folder or Parquet feed")
    p.add_argument("-o", "--output", required=True, help="folder for the ranked CSV output")
    p.add_argument("--tables", required=True, help="folder with the scorer and model tables")
    p.add_argument("-sm", "--score-month", type=int, default=None)
    p.add_argument("-sy", "--score-year", type=int, default=None)
    p.add_argument("-l", "--lag", type=int, default=2)
    p.add_argument("-m", "--model", default="long", help="model name in model_coefs (long or short)")
    p.add_argument("--timestamp-format", default=None, help="tx_date format for CSV input, e.g. yyyy-MM-dd HH:mm:ss")
    p.add_argument("--term-weights", action="store_true", help="score texts with the lexicon and term weights only")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session(app_name="paysignal-rank")
    t = Tables(spark, args.tables)
    feed = args.input.endswith(".parquet")
    payments = read_payments(spark, args.input) if feed else read_payments_csv(spark, args.input, args.timestamp_format)
    scorers = TextScorers.from_tables(t.sentiment_lexicon, t.class_weights) if args.term_weights else pretrained_scorers(t)
    model = LogisticModel.from_table(t.model_coefs, args.model)
    score_payments(spark, payments, scorers, model, args.output, args.score_year, args.score_month, args.lag, versioned=feed)


if __name__ == "__main__":
    main()
