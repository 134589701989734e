"""Scores are rounded exactly as Python's round() rounds doubles."""

from __future__ import annotations

import random

import pytest

from bastion.functions.text import py_round

EDGES = [0.0, -0.0, 0.05, 0.15, 0.25, 0.35, 2.5, 2.675, 1.005, 0.0005, 0.00005, 0.045, -0.05,
         -2.5, 1e-9, 99.95, 100.0, 12.345, 0.125, 0.375]


@pytest.mark.parametrize("places", [1, 3, 4])
def test_matches_python_round(spark, places):
    rnd = random.Random(7)
    values = EDGES + [rnd.uniform(-200, 200) for _ in range(1500)] + \
        [a / b * 15 for a in range(0, 60) for b in range(1, 40) if a <= b]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = [r.r for r in df.select(py_round("x", places).alias("r")).collect()]
    want = [round(v, places) for v in values] + [None]
    assert got == want
