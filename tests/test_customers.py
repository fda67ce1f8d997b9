"""Persons behind customer ids, order attribution and audience reach. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from audienceflow import jobs
from audienceflow import result_sql as R
from audienceflow.operators.attribution import campaign_attribution
from audienceflow.operators.components import components
from audienceflow.operators.identities import customer_identities
from tests.compare import duck, duck_rows
from tests.rows import landing


def plain_persons(rows):
    """Union-find over (id, phone, openid, wxid) rows."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for user, *values in rows:
        if not user:
            continue
        find(user)
        for kind, value in enumerate(values):
            if value:
                a, b = find(user), find(first.setdefault((kind, value), user))
                parent[max(a, b, key=str.encode)] = min(a, b, key=str.encode)
    persons = {u: find(u) for u in parent}
    sizes = {}
    for person in persons.values():
        sizes[person] = sizes.get(person, 0) + 1
    return {(u, p, sizes[p]) for u, p in persons.items()}


HEADER = ("shoulv_userid", "user_mobile", "openid", "wxid")


def test_persons_equal_union_find(spark):
    draw = random.Random(7)
    pick = lambda *few: draw.choice([None, "", *few, *map(str, range(400))])
    rows = [(pick(" 12", "é"), pick("5"), pick(), pick()) for _ in range(250)]
    # One phone that a third of all ids share, and a chain of ids.
    rows += [(f"h{i}", "hot", None, None) for i in range(200)]
    rows += [(f"c{i}", f"p{i}", None, f"p{i + 1}") for i in range(60)] + [(f"c{i}", None, None, f"p{i}") for i in range(60)]
    found = customer_identities(landing(spark, HEADER, rows + rows[:50])).collect()
    assert len(found) == len({r.user_id for r in found})
    assert {tuple(r) for r in found} == plain_persons(rows)
    assert customer_identities(landing(spark, HEADER, [])).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_persons_of_the_feed(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = duck(folder).execute(f"select distinct {', '.join(HEADER)} from landing_events").fetchall()
    assert {tuple(r) for r in jobs.customer_identities(spark, folder).collect()} == plain_persons(rows)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(400, 900)]
    found = {r.id: r.root for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 301)}, **{i: 400 for i in [*range(401, 900), 1000]}}


def test_latest_contact_before_an_order(spark):
    draw = random.Random(3)
    header = ("shoulv_userid", "businesstype", "order_id", "active_id", "time", "order_amount")
    rows = []
    for _ in range(600):
        user = draw.choice(["hot", "hot", "a", "b", None])
        time = draw.choice([None, "x", f" {draw.randint(-50, 300)} ", str(draw.randint(-50, 300))])
        rows.append((user, draw.choice(["1", " 2", "0", "1\n"]), draw.choice([None, None, str(draw.randint(1, 90))]),
                     draw.choice([None, "", "c1", "c2", "c10"]), time, draw.choice([None, "1.005", "-3", "junk", "7"])))
    found = {(r.user_id, r.order_id): r for r in campaign_attribution(landing(spark, header, rows), slot_ms=20).collect()}
    kept = [(u, o, c, int(t) if t and t != "x" else None, a) for u, b, o, c, t, a in rows if u and b in ("1", " 2")]
    assert set(found) == {(u, o) for u, o, *_ in kept if o}
    for (user, order), row in found.items():
        times = [t for u, o, _, t, _ in kept if (u, o) == (user, order) and t is not None]
        at = min(times, default=None)
        met = max(((t, c) for u, _, c, t, _ in kept if u == user and c and t is not None and at is not None and t <= at), default=(None, None))
        assert (row.ordered_ms, row.contact_ms, row.campaign_id) == (at, *met)
        amounts = [{"1.005": 1.01, "-3": -3, "7": 7}[a] for u, o, *_, a in kept if (u, o) == (user, order) and a not in (None, "junk")]
        assert (None if row.amount is None else float(row.amount)) == max(amounts, default=None)


def near(found, exact):
    return abs(found - exact) <= (2 if exact < 40 else exact * 0.05)


def test_reach_of_the_feed_is_near_the_exact_count(spark, sf001):
    exact = {r[:5]: r[5] for r in duck_rows(duck(sf001), R.TRAILING_AUDIENCE_REACH)[1]}
    found = {tuple(r)[:5]: r.users for r in jobs.trailing_audience_reach(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(near(found[k], exact[k]) for k in exact)
