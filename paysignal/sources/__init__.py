"""Sources and sinks: the payment feed, scorer tables, and prediction output."""

from paysignal.sources.sinks import overwrite_partitions, write_predictions_csv, write_table
from paysignal.sources.tables import Tables, read_payments, read_payments_csv

__all__ = [
    "Tables",
    "overwrite_partitions",
    "read_payments",
    "read_payments_csv",
    "write_predictions_csv",
    "write_table",
]
