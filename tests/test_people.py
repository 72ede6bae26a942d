"""Customer identities and value scores against brute force on rows made up for the tests."""

import datetime as dt
import random
import uuid

import pytest

from refinery.operators.ranking import rows_below
from refinery.plans.people import customer_identities, customer_value_scores
from refinery.sources.tables import shared_folder

CONTACT = "customer_id string, email string, phone string"


def _identities(spark, rows):
    folder = f"{shared_folder(spark)}/identities-{uuid.uuid4().hex}"
    return {r[0]: (r[1], r[2]) for r in customer_identities(spark.createDataFrame(rows, CONTACT), folder).collect()}


def test_ids_chain_through_emails_and_phones(spark):
    rows = [
        ("C3", " Ann@Shop.test ", None), ("C2", "ann@shop.test", "+1 (555) 010-2000"), ("C1", None, "5550102000 "),
        ("C4", "", "12345"), ("C5", " \t", "12345"), ("C6", None, None), (None, "ann@shop.test", None), ("C6", "", "unknown"),
    ]
    got = _identities(spark, rows + rows)
    assert got == {"C1": ("C1", 3), "C2": ("C1", 3), "C3": ("C1", 3), "C4": ("C4", 1), "C5": ("C5", 1), "C6": ("C6", 1)}
    assert _identities(spark, []) == {}


def test_long_chains_and_widely_shared_values_equal_brute_force(spark):
    rng = random.Random(4)
    names = [f"C{i:03}" for i in range(160)]
    rng.shuffle(names)
    # A chain of forty ids, fifty ids with one phone, and random pairs.
    rows = [(n, f"chain{i + step}@shop.test", None) for i, n in enumerate(names[:40]) for step in (0, 1)]
    rows += [(n, None, "555 000 1111") for n in names[40:90]]
    rows += [(n, f"some{rng.randint(0, 60)}@shop.test", f"55500000{rng.randint(10, 80)}") for n in names[90:]]
    person = {n: n for n in names}
    changed = True
    while changed:
        changed = False
        for column in (1, 2):
            for value in {r[column] for r in rows if r[column]}:
                ids = {r[0] for r in rows if r[column] == value}
                least = min(person[i] for i in ids)
                changed |= any(person[i] != least for i in ids)
                person.update(dict.fromkeys(ids, least))
    sizes = {p: list(person.values()).count(p) for p in person.values()}
    assert _identities(spark, rows) == {n: (p, sizes[p]) for n, p in person.items()}


@pytest.mark.parametrize("n", [0, 1, 7, 500])
def test_scores_equal_their_definition(spark, n):
    rng = random.Random(n)
    rows = [(
        f"C{i}", rng.choice([None, dt.date(2024, 1, 1) + dt.timedelta(rng.randint(0, 90))]),
        rng.choice([1, 1, 1, rng.randint(1, 9)]), rng.choice([0.0, round(rng.random() * 100, 2)]),
    ) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, last_order_date date, total_orders long, total_spent double")

    def score(row, column):
        key = lambda r: (r[column] is not None, r[column] or 0) if column != 1 else (r[1] or dt.date.min)
        return 1 + 5 * sum(key(r) < key(row) for r in rows) // n

    assert {tuple(r) for r in customer_value_scores(df).collect()} == {(r[0], score(r, 1), score(r, 2), score(r, 3)) for r in rows}


def test_rows_below_counts_across_ranges(spark):
    values = [v for v in range(1000) for _ in range(v % 3 + 1)] + [None] * 5
    got = dict(rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect())
    assert got[None] == 0 and all(got[v] == 5 + sum(x is not None and x < v for x in values) for v in (0, 1, 499, 999))
