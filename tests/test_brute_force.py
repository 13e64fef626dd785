"""Queries without reference SQL, checked against brute-force Python over the
same tables (read by DuckDB), against their error bounds, or by their laws."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from oracle import duckdb_result
from tendero.operators.components import link_components
from tendero.operators.spread import join_spread
from tendero.plans import customers, mining, purchasing, sales
from tendero.plans.documents import DOCUMENT_VIEWS_SQL


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_hot_keys_find_their_values_in_a_spread_join(spark):
    # Made-up rows: key 0 holds a third of them, keys from 90 on are in no lookup.
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 100) as key")
    lookup = rows.where("key < 90").groupBy("key").count().selectExpr(
        "key", "count as weight", "key * 2 as double").checkpoint()
    got = join_spread(rows, lookup, ["key"], "weight", "id", hot_keys=20).collect()
    assert sorted(r["id"] for r in got) == list(range(3000))
    assert all(r["double"] == (r["key"] * 2 if r["key"] < 90 else None) for r in got)


def test_link_components_long_chain_and_odd_rows(spark):
    # Made-up links: a 300-node chain whose smallest id sits at the far end,
    # plus a duplicate edge, null ends and a lone node.
    n = 300
    rows = [(n - i, f"n{i}") for i in range(n)] + [(n - i - 1, f"n{i}") for i in range(n - 1)]
    rows += [(5, "n0"), (None, "n7"), (1000, None), (2000, "lone"), (2000, "lone")]
    links = spark.createDataFrame(rows, "pid bigint, norm string")
    got = {r["pid"]: r["label"] for r in link_components(links, "pid", "norm", 16).collect()}
    assert got[2000] == 2000 and 1000 not in got
    assert {got[i] for i in range(1, n + 1)} == {1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_name_groups_match_union_find(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    raw = duckdb_result(tables, """SELECT * FROM (
        SELECT CAST(id AS BIGINT) AS pid, name AS spelling FROM products
        UNION ALL SELECT CAST(l.id AS BIGINT), l.name FROM (SELECT unnest(items) AS l FROM invoices)
        UNION ALL SELECT CAST(l.id AS BIGINT), l.name
                  FROM (SELECT unnest(purchases.items) AS l FROM bills))
        WHERE pid IS NOT NULL AND spelling IS NOT NULL""")
    links = set()
    for pid, spelling in raw.itertuples(index=False):
        norm = " ".join(unicodedata.normalize("NFC", spelling).split()).upper()
        links.add((int(pid), norm))
    root = _union_find([(("id", p), ("name", m)) for p, m in links])
    members = defaultdict(set)
    for node, r in root.items():
        members[r].add(node)
    want = {}
    for group in members.values():
        ids = sorted(x[1] for x in group if x[0] == "id")
        names = {x[1] for x in group if x[0] == "name"}
        for i in ids:
            want[i] = (ids[0], len(ids), len(names))
    got = {r["product_id"]: (r["group_id"], r["group_ids"], r["group_names"])
           for r in mining.product_name_groups(spark, tables).collect()}
    assert got == want


def _replay(days):
    stock, avg = 0.0, None
    for _, (q, t, sold) in sorted(days.items()):
        if q > 0:
            avg = t / q if avg is None or stock <= 0 else (stock * avg + t) / (stock + q)
            stock += q
        stock -= sold
    return stock, avg


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_perpetual_average_cost_matches_replay(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    bought = duckdb_result(tables, f"""WITH {DOCUMENT_VIEWS_SQL}
        SELECT l.name AS name, date, l.quantity AS q, l.total AS t FROM bought_lines
        WHERE l.name IS NOT NULL AND l.quantity > 0 AND l.total IS NOT NULL""")
    sold = duckdb_result(tables, f"""WITH {DOCUMENT_VIEWS_SQL}
        SELECT l.name AS name, date, l.quantity AS q FROM sold_lines
        WHERE l.name IS NOT NULL AND l.quantity IS NOT NULL""")
    days = defaultdict(lambda: defaultdict(lambda: [0, 0, 0]))
    for name, date, q, t in bought.itertuples(index=False):
        day = days[name][date]
        day[0] += q
        day[1] += t
    for name, date, q in sold.itertuples(index=False):
        days[name][date][2] += q
    want = {}
    for name in bought["name"].unique():
        per_day = {d: tuple(float(x) for x in v) for d, v in days[name].items()}
        stock, avg = _replay(per_day)
        want[name] = (stock, avg, max(per_day))
    got = {r["nombre"]: r for r in purchasing.perpetual_average_cost(spark, tables).collect()}
    assert set(got) == set(want)
    for name, (stock, avg, last) in want.items():
        row = got[name]
        assert row["stock"] == pytest.approx(stock, rel=1e-9, abs=1e-6)
        assert row["avg_cost"] == pytest.approx(avg, rel=1e-9, abs=1e-6)
        assert row["last_date"] == (last.date() if hasattr(last, "date") else last)


def test_approx_distinct_clients_within_bound(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = duckdb_result(tables, f"""WITH {DOCUMENT_VIEWS_SQL}
        SELECT date, count(DISTINCT client.id) AS clients, count(*) AS invoices
        FROM sold GROUP BY date""")
    want = {r.date.date() if hasattr(r.date, "date") else r.date: (r.clients, r.invoices)
            for r in exact.itertuples(index=False)}
    got = sales.approx_daily_distinct_clients(spark, tables).collect()
    assert {r["date"] for r in got} == set(want)
    for r in got:
        clients, invoices = want[r["date"]]
        assert abs(r["clients_est"] - clients) <= 0.05 * clients
        assert r["invoices"] == invoices


def test_approx_top_products_are_the_exact_top(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = duckdb_result(tables, f"""WITH {DOCUMENT_VIEWS_SQL}
        SELECT l.name AS nombre, count(*) AS n FROM sold_lines WHERE l.name IS NOT NULL
        GROUP BY 1 ORDER BY n DESC, nombre LIMIT 20""")
    got = sales.approx_top_products(spark, tables).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(exact) + 1))
    assert [(r["nombre"], r["lines_est"]) for r in got] == [
        (n, float(c)) for n, c in exact.itertuples(index=False)]


def test_approx_unit_cost_quantiles_within_rank_error(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    lines = duckdb_result(tables, f"""WITH {DOCUMENT_VIEWS_SQL}
        SELECT l.name AS nombre, CAST(l.total AS DOUBLE) / CAST(l.quantity AS DOUBLE) AS u
        FROM bought_lines WHERE l.name IS NOT NULL AND l.quantity > 0 AND l.total IS NOT NULL""")
    units = defaultdict(list)
    for name, u in lines.itertuples(index=False):
        units[name].append(u)
    got = purchasing.approx_unit_cost_quantiles(spark, tables).collect()
    assert {r["nombre"] for r in got} == set(units)

    def right(values, q, v):
        n = len(values)
        exact = values[max(0, math.ceil(q * n) - 1)]
        share = bisect.bisect_right(values, v + 1e-9) / n
        near = any(math.isclose(v, x, rel_tol=1e-9) for x in values)
        return math.isclose(v, exact, rel_tol=1e-9) or (near and q - 0.01 <= share <= q + 0.01)

    for r in got:
        values = sorted(units[r["nombre"]])
        assert r["n"] == len(values)
        assert right(values, 0.5, r["p50"]) and right(values, 0.9, r["p90"])


def test_demand_forecast_matches_least_squares(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    lines = duckdb_result(tables, f"""WITH {DOCUMENT_VIEWS_SQL}
        SELECT l.name AS nombre, date, CAST(l.quantity AS DOUBLE) AS q FROM sold_lines
        WHERE l.name IS NOT NULL""")
    dates = [d.date() if hasattr(d, "date") else d for d in lines["date"]]
    last_day = max(dates)
    monday = last_day - dt.timedelta(days=last_day.weekday())
    # Complete weeks only: the week holding the last sale counts when it ends on it.
    end_week = monday if last_day.weekday() == 6 else monday - dt.timedelta(days=7)
    first = min(dates)
    n = (end_week - (first - dt.timedelta(days=first.weekday()))).days // 7 + 1
    weeks = {end_week - dt.timedelta(days=7 * i): n - 1 - i for i in range(n)}
    units = defaultdict(lambda: np.zeros(n))
    for (name, _, q), d in zip(lines.itertuples(index=False), dates):
        wk = d - dt.timedelta(days=d.weekday())
        units[name] += 0
        if wk in weeks and not math.isnan(q):
            units[name][weeks[wk]] += q
    got = defaultdict(dict)
    for r in mining.demand_forecast(spark, tables).collect():
        got[r["nombre"]][r["weeks_ahead"]] = (r["week_start"], r["forecast_units"])
    assert set(got) == set(units)
    for name, (slope, intercept) in ((name, np.polyfit(np.arange(n), u, 1))
                                     for name, u in units.items()):
        for h in range(1, 5):
            start = monday + dt.timedelta(days=7 * h)
            x = n - 1 + (start - end_week).days // 7
            want = max(0.0, slope * x + intercept)
            assert got[name][h][0] == start
            assert got[name][h][1] == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_family_classifier_held_out_accuracy(spark, data_dir):
    rows = mining.product_family_classifier(spark, f"{data_dir}/sf0.01").collect()
    held = [r for r in rows if r["split"] == "holdout"]
    assert held, "no held-out names"
    right = sum(r["familia"] == r["familia_pred"] for r in held)
    assert right / len(held) >= 0.8
    assert all(r["familia_pred"] is not None for r in rows)


def test_customer_segments_cover_every_client_once(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    a = customers.customer_segments(spark, tables)
    features = customers.customer_features(spark, tables, customers.REPORT_DATE)
    rows = a.collect()
    assert len(rows) == features.count() == len({r["client_id"] for r in rows})
    assert {r["segment"] for r in rows} <= set(range(5))
    again = {r["client_id"]: r["segment"] for r in customers.customer_segments(
        spark, tables).collect()}
    assert again == {r["client_id"]: r["segment"] for r in rows}


def test_basket_pairs_with_large_baskets_match_brute_force(spark):
    import itertools

    from pyspark.sql import functions as F

    # Made-up baskets: one 80-name basket repeated, overlapping large baskets,
    # small baskets, a repeated name inside a basket and an empty basket.
    big = [f"N{i:03d}" for i in range(80)]
    baskets = [big] * 6 + [big[10:75] + ["X"]] * 5 + [["A", "B"], ["A", "B", "C"]] * 5
    baskets += [["A", "A", "N001"]] * 3 + [[]]
    df = spark.createDataFrame([(b,) for b in baskets], "b array<string>").select(
        F.array_distinct("b").alias("b"))
    got = {(r["name_a"], r["name_b"]): r["together"]
           for r in mining.basket_pair_stats(df, 5).collect()}
    sets = [set(b) for b in baskets if b]
    count = defaultdict(int)
    for s in sets:
        for pair in itertools.combinations(sorted(s), 2):
            count[pair] += 1
    freq = defaultdict(int)
    for s in sets:
        for x in s:
            freq[x] += 1
    want = {p: c for p, c in count.items() if c >= 5 and freq[p[0]] >= 5 and freq[p[1]] >= 5}
    assert got == want
