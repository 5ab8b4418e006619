"""Recurring orders against a full count."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from roadstat.jobs.warehouse import build_dim_weather
from roadstat.jobs.weather_analyses import weather_sequence_patterns
from roadstat.operators.sequences import recurring_patterns
from tests.conftest import table_folder


def full_count(sequences, least):
    """Every pattern of every length: in how many sequences, and how often."""
    holders, times = defaultdict(set), Counter()
    for key, values in sequences.items():
        for length in range(2, len(values) + 1):
            for start in range(len(values) - length + 1):
                pattern = " > ".join(values[start : start + length])
                holders[pattern, length].add(key)
                times[pattern, length] += 1
    return {(*p, len(keys), times[p]) for p, keys in holders.items() if len(keys) >= least}


def test_patterns_of_any_length_equal_a_full_count(spark):
    rng = np.random.default_rng(7)
    sequences = {k: [str(x) for x in rng.integers(0, 3, rng.integers(0, 25))] for k in range(12)}
    sequences[20] = sequences[21] = sequences[22] = [str(k % 7) for k in range(30)]
    rows = [(k, at, v) for k, values in sequences.items() for at, v in enumerate(values)]
    found = recurring_patterns(spark.createDataFrame(rows, "sequence long, position long, value string"), 3)
    assert {tuple(r) for r in found.collect()} == full_count(sequences, 3)


def test_weather_of_a_table(spark):
    folder, sequences = table_folder("sf0.001"), {}
    periods = sorted(build_dim_weather(spark, folder).collect(), key=lambda r: (r["region_auth_id"], r["reported_at"]))
    for authority, own in groupby(periods, key=lambda r: r["region_auth_id"]):
        names = [(r["condition"] if r["condition"] is not None else "no value").strip(" ").lower() for r in own]
        sequences[authority] = [name for name, _ in groupby(names)]
    least = -(-len(sequences) // 10)
    assert {tuple(r) for r in weather_sequence_patterns(spark, folder).collect()} == full_count(sequences, least)
