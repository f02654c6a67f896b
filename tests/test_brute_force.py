"""Jobs without a SQL statement of their result, checked against brute-force Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from tests.conftest import run_duckdb
from tillroll.functions.text import fold_text
from tillroll.plans import catalog, enriched_analytics, sqltext

ENRICHED_SQL = f"WITH {sqltext.ENRICHED.strip()} SELECT * FROM enriched"
LOOKUPS_SQL = f"WITH {sqltext.CLEAN_LOOKUPS.strip()}"


def test_seller_entity_resolution_matches_union_find(spark, mid_dir):
    sellers = run_duckdb(f"{LOOKUPS_SQL} SELECT seller_id, seller_name FROM clean_sellers", mid_dir)
    products = run_duckdb(f"{LOOKUPS_SQL} SELECT product_id, seller_id FROM clean_products", mid_dir)
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for sid, _ in sellers:
        if sid is not None:
            parent.setdefault(sid, sid)
    for _, sid in products:
        if sid is not None:
            parent.setdefault(sid, sid)
    groups = defaultdict(list)
    for sid, name in sellers:
        if sid is not None and name is not None:
            groups[("name", fold_text(name))].append(sid)
    for pid, sid in products:
        if pid is not None and sid is not None:
            groups[("product", pid)].append(sid)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    clusters = {sid: find(sid) for sid in parent}
    sizes = Counter(clusters.values())
    expected = sorted((sid, c, sizes[c]) for sid, c in clusters.items())
    actual = sorted(tuple(r) for r in catalog.seller_entity_resolution(spark, mid_dir).collect())
    assert actual == expected


def _category_rows(mid_dir):
    rows = run_duckdb(ENRICHED_SQL, mid_dir)
    by_cat = defaultdict(list)
    for r in rows:
        if r[7] is not None:
            by_cat[r[7]].append(r)
    return by_cat


def test_approx_distinct_orders_within_three_percent(spark, mid_dir):
    exact = {
        cat: len({r[0] for r in rows if r[0] is not None})
        for cat, rows in _category_rows(mid_dir).items()
    }
    exact = {c: n for c, n in exact.items() if n > 0}
    got = dict(enriched_analytics.approx_distinct_orders_per_category(spark, mid_dir).collect())
    assert set(got) == set(exact)
    for cat, n in exact.items():
        assert abs(got[cat] - n) <= 0.03 * n, (cat, got[cat], n)


def test_approx_price_quantiles_within_rank_error(spark, mid_dir):
    prices = {
        cat: sorted(r[3] for r in rows if r[3] is not None)
        for cat, rows in _category_rows(mid_dir).items()
    }
    prices = {c: p for c, p in prices.items() if p}
    got = {r[0]: r[1:] for r in enriched_analytics.approx_price_quantiles_per_category(spark, mid_dir).collect()}
    assert set(got) == set(prices)
    for cat, values in prices.items():
        n = len(values)
        for q, estimate in zip((0.5, 0.9, 0.99), got[cat]):
            target = math.ceil(q * n)
            first = values.index(estimate) + 1
            last = n - values[::-1].index(estimate)
            distance = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
            assert distance <= 0.01 * n, (cat, q, estimate)


def test_sample_sales_per_category_counts_and_membership(spark, mid_dir):
    by_cat = _category_rows(mid_dir)
    sample = enriched_analytics.sample_sales_per_category(spark, mid_dir).collect()
    per_cat = Counter(r["category"] for r in sample)
    assert per_cat == {c: min(200, len(rows)) for c, rows in by_cat.items()}
    population = Counter(tuple(r) for rows in by_cat.values() for r in rows)
    drawn = Counter(tuple(r) for r in sample)
    assert all(population[row] >= n for row, n in drawn.items())
