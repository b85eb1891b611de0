"""Small helpers for building test frames and comparing results."""

from __future__ import annotations

import datetime as dt
import math

from paysignal.schema import RAW_PAYMENTS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def raw_payments(spark, rows):
    """Raw feed rows: (txn_id, text, sender, receiver, tx_date, amount, loaded_at); dates as ISO text."""
    conv = [
        (r[0], r[1], r[2], r[3], ts(r[4]) if r[4] else None, r[5], ts(r[6]))
        for r in rows
    ]
    return spark.createDataFrame(conv, RAW_PAYMENTS)


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def rows_of(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(normalise(v, digits) for v in r) for r in df.collect()), key=repr)


def as_dicts(df, key: str | list[str]) -> dict:
    keys = [key] if isinstance(key, str) else key
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d[k] for k in keys) if len(keys) > 1 else d[keys[0]]] = d
    return out
