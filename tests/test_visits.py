"""Prices on the day of a visit, time until patients return, and treatments in a row."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from clinicmart.operators.asof import valid_on
from clinicmart.plans import visits

SCHEMA = "visit_id string, patient_id string, treatment_id string, visit_date date, revenue_usd double"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def made_up(spark, rows):
    """Rows of (patient, treatment, day, revenue); the first comes twice."""
    rows = [(f"V{k:04d}", p, t, day(d), r) for k, (p, t, d, r) in enumerate(rows)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3)


def test_valid_price_equals_brute_force_with_a_hot_treatment(spark):
    draw = random.Random(5)
    rows = [(k, draw.choice(["A"] * 8 + ["B", "C", None]), day(draw.randrange(60))) for k in range(2000)] + [(-1, "A", None)]
    prices = [("A", day(d), float(d)) for d in (5, 6, 20, 59)] + [("B", day(30), 7.0), ("B", day(30), 8.0), (None, day(1), 1.0), ("A", None, 2.0)]
    df = spark.createDataFrame(rows, "id long, treatment string, day date")
    history = spark.createDataFrame(prices, "treatment string, since date, price double")
    found = {r.id: (r.since, r.price) for r in valid_on(df, history, "treatment", "day", "since", ["price"]).collect()}
    for id_, treatment, on in rows:
        past = [(s, p) for t, s, p in prices if on and s and t == treatment is not None and s <= on]
        assert found[id_] == max(past, default=(None, None))


def test_price_on_visit_day(spark):
    rows = [("p", "T1", 0, 90.0), ("p", "T1", 10, 95.5), ("q", "T1", 12, 100.0), ("q", "T1", 12, -5.0), ("q", "T1", 12, None), ("q", "T2", 3, 10.0)]
    prices = spark.createDataFrame([("T1", day(10), "100.10"), ("T1", day(40), "1")], "treatment_id string, valid_from date, price string")
    found = {(r.treatment_id, r.valid_from): tuple(r)[2:] for r in visits.price_on_visit_day(made_up(spark, rows), prices).collect()}
    assert found == {
        ("T1", None): (1, 90.0, None, None), ("T2", None): (1, 10.0, None, None),
        ("T1", day(10)): (2, 195.5, 200.2, pytest.approx(195.5 / 200.2)),
    }


def test_time_to_return_by_hand(spark):
    # a returns after 5 days, b and c after 7; d is followed up for 7 days, e for 2; f has two visits on its first day.
    rows = [("a", "T", 0, 1.0), ("a", "U", 5, 1.0), ("b", "T", 0, 1.0), ("b", "T", 7, 1.0), ("c", "T", 1, 1.0), ("c", "T", 8, 1.0)]
    rows += [("c", "T", 9, 1.0), ("d", "T", 3, 1.0), ("e", "T", 8, 1.0), ("f", "U", 10, 1.0), ("f", "T", 10, 1.0)]
    found = [tuple(r) for r in visits.time_to_return(made_up(spark, rows)).orderBy("days").collect()]
    # Waits: a 5, b 7, c 7, d 7 (until day 10), e 2 (until day 10).
    assert found == [("T", 5, 4, 1, 0.75), ("T", 7, 3, 2, pytest.approx(0.25))]


def test_sequences_equal_brute_force(spark):
    draw = random.Random(1)
    rows = [(f"p{draw.randrange(40)}", draw.choice("ABC"), draw.randrange(7), 1.0) for _ in range(170)]
    by_patient = {}
    for patient, treatment, on, _ in rows:
        by_patient.setdefault(patient, {}).setdefault(on, set()).add(treatment)
    followed = Counter()
    for days in by_patient.values():
        found = set()
        for n in range(2, len(days) + 1):
            for some in combinations(sorted(days), n):
                lists = [()]
                for on in some:
                    lists = [(*before, t) for before in lists for t in days[on]]
                found.update(lists)
        followed.update(found)
    share = 0.2
    expected = {s: n for s, n in followed.items() if n / len(by_patient) >= share}
    got = visits.treatment_sequences(made_up(spark, rows), share).collect()
    assert {tuple(r.treatments): r.patients for r in got} == expected and len(got) == len(expected) > 10
