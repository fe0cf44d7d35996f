"""Business questions, quality checks and marts against plain-Python
computations over the model rows (which test_clean_and_model checks against
an independent implementation)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from helpers import normalized, rows
from tillslip.plans import analytics as A
from tillslip.plans import marts as M
from tillslip.plans import quality as Q
from tillslip.plans.model import Warehouse

SETS = ["sf0.001", "odd"]


def month_of(micros):
    if micros is None:
        return None
    t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    return dt.date(t.year, t.month, 1)


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def records(df):
    cols = df.columns
    return [dict(zip(cols, r)) for r in rows(df)]


@pytest.fixture(scope="module", params=SETS)
def model(request, spark, data_dir):
    wh = Warehouse.from_exports(spark, os.path.join(data_dir, request.param))
    data = {name: records(getattr(wh, name))
            for name in ("fct_receipts", "fct_items", "dim_users", "dim_brands")}
    receipts = {r["receipt_id"]: r for r in data["fct_receipts"]}
    brands = {b["barcode"]: b for b in data["dim_brands"]}
    joined = []
    for it in data["fct_items"]:
        b = brands.get(it["barcode"]) if it["barcode"] is not None else None
        if b is not None:
            joined.append({**it, **receipts[it["receipt_id"]], "name": b["name"],
                           "category": b["category"]})
    data["brand_join"] = joined
    return wh, data


def top(items, k, key):
    return sorted(items, key=key)[:k]


def test_top_brands_latest_month(model):
    wh, d = model
    months = [month_of(r["date_scanned"]) for r in d["fct_receipts"] if r["date_scanned"]]
    m = max(months)
    for distinct, fn in ((False, A.top_brands_latest_month),
                         (True, A.top_brands_latest_month_by_receipts)):
        groups = defaultdict(list)
        for r in d["brand_join"]:
            if r["date_scanned"] is not None and month_of(r["date_scanned"]) == m:
                groups[r["name"]].append(r["receipt_id"])
        counts = [(n, len(set(v)) if distinct else len(v)) for n, v in groups.items()]
        want = top(counts, 5, lambda x: (-x[1], x[0]))
        assert rows(fn(wh)) == want


def test_top_brands_by_description(model):
    wh, d = model
    m = max(month_of(r["date_scanned"]) for r in d["fct_receipts"] if r["date_scanned"])
    receipts = {r["receipt_id"]: r for r in d["fct_receipts"]}
    groups = defaultdict(set)
    for it in d["fct_items"]:
        r = receipts[it["receipt_id"]]
        if r["date_scanned"] is None or month_of(r["date_scanned"]) != m:
            continue
        desc = it["description"]
        low = desc.lower() if desc is not None else None
        label = ("Mueller Austria" if low and "mueller austria" in low
                 else "Thindust" if low and "thindust" in low else desc)
        groups[label].add(it["receipt_id"])
    counts = [(n, len(v)) for n, v in groups.items()]
    want = [(m, n, c) for n, c in top(counts, 5, lambda x: (-x[1], x[0] is not None,
                                                            x[0] or ""))]
    assert rows(A.top_brands_by_description(wh)) == want


def test_top_brands_latest_branded_month(model):
    wh, d = model
    rows_ = [r for r in d["brand_join"] if r["date_scanned"] is not None]
    m = max(month_of(r["date_scanned"]) for r in rows_ if r["name"] is not None)
    counts = Counter(r["name"] for r in rows_ if month_of(r["date_scanned"]) == m)
    want = [(m, n, c) for n, c in top(counts.items(), 5, lambda x: (-x[1], x[0]))]
    assert rows(A.top_brands_latest_branded_month(wh)) == want


def dense_ranks(counts: dict) -> dict:
    values = sorted(set(counts.values()), reverse=True)
    return {k: values.index(v) + 1 for k, v in counts.items()}


def test_brand_rank_month_over_month(model):
    wh, d = model
    m = max(month_of(r["date_scanned"]) for r in d["fct_receipts"] if r["date_scanned"])
    months = {month_of(r["date_scanned"]) for r in d["fct_receipts"]
              if r["date_scanned"] is not None and month_of(r["date_scanned"]) >= add_months(m, -1)}
    earliest = min(months)
    ranks = {}
    for month in {m, earliest}:
        groups = defaultdict(set)
        for r in d["brand_join"]:
            if r["date_scanned"] is not None and month_of(r["date_scanned"]) == month:
                groups[r["name"]].add(r["receipt_id"])
        ranks[month] = {n: k for n, k in dense_ranks(
            {n: len(v) for n, v in groups.items()}).items() if k <= 5}
    names = set(ranks[m]) | set(ranks[earliest])
    want = normalized((n, ranks[m].get(n), ranks[earliest].get(n)) for n in names)
    assert normalized(rows(A.brand_rank_month_over_month(wh))) == want


def money(x: Decimal) -> str:
    return "$" + str(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_status_spend_comparison(model):
    wh, d = model
    want = []
    for status in ("ACCEPTED", "REJECTED"):
        rs = [r for r in d["fct_receipts"] if r["rewards_receipt_status"] == status]
        if not rs:
            continue
        counts = [r["purchased_item_count"] for r in rs if r["purchased_item_count"] is not None]
        spends = [r["total_spent"] for r in rs if r["total_spent"] is not None]
        want.append((status, sum(counts) if counts else None,
                     money(sum(spends) / len(spends)) if spends else None))
    assert rows(A.status_spend_comparison(wh)) == want


def _spend_by_brand(d, user_filter):
    users = {u["user_id"] for u in d["dim_users"] if user_filter(u)}
    spend, lines = defaultdict(Decimal), Counter()
    seen_spend = defaultdict(bool)
    for r in d["brand_join"]:
        if r["user_id"] in users:
            lines[r["name"]] += 1
            if r["total_spent"] is not None:
                spend[r["name"]] += r["total_spent"]
                seen_spend[r["name"]] = True
    return {n: (spend[n] if seen_spend[n] else None, lines[n]) for n in lines}


def test_new_user_questions(model):
    wh, d = model
    dated = any(u["created_date"] is not None for u in d["dim_users"])
    totals = _spend_by_brand(d, lambda u: dated)

    def key_spend(kv):
        return (kv[1][0] is None, -(kv[1][0] or 0), kv[0])

    if totals:
        n, (s, t) = sorted(totals.items(), key=lambda kv: (kv[1][0] is None, -(kv[1][0] or 0),
                                                           -kv[1][1], kv[0]))[0]
        assert rows(A.new_user_top_brand(wh)) == [(n, money(s) if s is not None else None, t)]
        n, (s, t) = sorted(totals.items(), key=key_spend)[0]
        assert rows(A.new_user_top_brand_by_spend(wh)) == [
            (n, money(s) if s is not None else None)]
        n, (s, t) = sorted(totals.items(), key=lambda kv: (-kv[1][1], kv[0]))[0]
        assert rows(A.new_user_top_brand_by_transactions(wh)) == [(n, t)]
    as_of = "2025-09-15 12:00:00"
    since = (dt.datetime(2025, 3, 15, 12, 0, 0) - dt.datetime(1970, 1, 1)) // dt.timedelta(
        microseconds=1)
    cohort = _spend_by_brand(d, lambda u: u["created_date"] is not None
                             and u["created_date"] >= since)
    got = rows(A.new_user_top_brand_as_of(wh, as_of))
    if cohort:
        n, (s, t) = sorted(cohort.items(), key=key_spend)[0]
        assert got == [(n, money(s) if s is not None else None, t)]
    else:
        assert got == []


def test_new_user_cohort_top_brand(model):
    wh, d = model
    newest = max(month_of(u["created_date"]) for u in d["dim_users"] if u["created_date"])
    start = add_months(newest, -6)
    since = (dt.datetime(start.year, start.month, 1) - dt.datetime(1970, 1, 1)) // dt.timedelta(
        microseconds=1)
    users = {u["user_id"] for u in d["dim_users"]
             if u["created_date"] is not None and u["created_date"] >= since}
    spend, receipts, has = defaultdict(Decimal), defaultdict(set), defaultdict(bool)
    for r in d["brand_join"]:
        if r["user_id"] in users:
            receipts[r["name"]].add(r["receipt_id"])
            if r["final_price"] is not None:
                spend[r["name"]] += r["final_price"]
                has[r["name"]] = True
    got = rows(A.new_user_cohort_top_brand(wh))
    if not receipts:
        assert got == []
        return
    best = sorted(receipts, key=lambda n: (not has[n], -(spend[n] if has[n] else 0),
                                           -len(receipts[n]), n))[0]
    assert got == [(best, spend[best] if has[best] else None, len(receipts[best]))]


def test_count_checks(model):
    wh, d = model
    users = {u["user_id"] for u in d["dim_users"]}
    receipt_ids = {r["receipt_id"] for r in d["fct_receipts"]}
    barcodes = {b["barcode"] for b in d["dim_brands"]}
    quantities = defaultdict(list)
    for it in d["fct_items"]:
        quantities[it["receipt_id"]].append(it["quantity_purchased"])

    def gt(a, b):
        return a is not None and b is not None and a > b

    def mismatch(r):
        qs = [q for q in quantities.get(r["receipt_id"], []) if q is not None]
        return bool(qs) and r["purchased_item_count"] is not None and \
            r["purchased_item_count"] != sum(qs)

    want = {
        "dim_users duplicates": 0, "fct_receipts duplicates": 0,
        "fct_items duplicates": 0, "dim_brands duplicates": 0,
        "Orphaned Receipts": sum(r["user_id"] not in users for r in d["fct_receipts"]),
        "Orphaned Items": sum(i["receipt_id"] not in receipt_ids for i in d["fct_items"]),
        "Items without Brands": sum(i["barcode"] is None or i["barcode"] not in barcodes
                                    for i in d["fct_items"]),
        "Invalid Date Records": sum(
            gt(r["create_date"], r["date_scanned"]) or gt(r["date_scanned"], r["finished_date"])
            or gt(r["purchase_date"], r["date_scanned"]) for r in d["fct_receipts"]),
        "Invalid Numeric Values": sum(
            (r["total_spent"] is not None and r["total_spent"] < 0)
            or (r["purchased_item_count"] is not None and r["purchased_item_count"] < 0)
            or (r["points_earned"] is not None and r["points_earned"] < 0)
            for r in d["fct_receipts"]),
        "Receipts with Item Count Mismatch": sum(mismatch(r) for r in d["fct_receipts"]),
    }
    got = dict(rows(Q.dq_report(wh)))
    assert got == want


def test_status_distribution(model):
    wh, d = model
    counts = Counter(r["rewards_receipt_status"] for r in d["fct_receipts"])
    total = sum(counts.values())
    want = normalized(
        (s, c, str((Decimal(c) * 100 / Decimal(total)).quantize(
            Decimal("0.00001"), rounding=ROUND_HALF_UP)) + "%") for s, c in counts.items())
    assert normalized(rows(Q.dq_status_distribution(wh))) == want


def test_marts(model):
    wh, d = model
    # user_monthly_spend
    acc = defaultdict(lambda: [0, 0, None])
    for r in d["fct_receipts"]:
        if r["user_id"] is None or r["date_scanned"] is None:
            continue
        a = acc[(r["user_id"], month_of(r["date_scanned"]))]
        a[0] += 1
        a[1] += r["rewards_receipt_status"] == "ACCEPTED"
        if r["total_spent"] is not None:
            a[2] = (a[2] or 0) + r["total_spent"]
    assert normalized(rows(M.user_monthly_spend(wh))) == normalized(
        (k[0], k[1], *v) for k, v in acc.items())
    # bonus_points_by_reason
    acc = defaultdict(lambda: [0, 0, None])
    for r in d["fct_receipts"]:
        a = acc[r["bonus_points_earned_reason"]]
        a[0] += 1
        if r["bonus_points_earned"] is not None:
            a[1] += 1
            a[2] = (a[2] or 0) + r["bonus_points_earned"]
    assert normalized(rows(M.bonus_points_by_reason(wh))) == normalized(
        (k, *v) for k, v in acc.items())
    # spend_by_state
    states = {u["user_id"]: u["state"] for u in d["dim_users"]}
    acc = defaultdict(lambda: [set(), 0, None])
    for r in d["fct_receipts"]:
        if r["user_id"] in states and r["date_scanned"] is not None:
            a = acc[(states[r["user_id"]], month_of(r["date_scanned"]))]
            a[0].add(r["user_id"])
            a[1] += 1
            if r["total_spent"] is not None:
                a[2] = (a[2] or 0) + r["total_spent"]
    assert normalized(rows(M.spend_by_state(wh))) == normalized(
        (k[0], k[1], len(v[0]), v[1], v[2]) for k, v in acc.items())
    # repeat_brand_buyers
    months = defaultdict(lambda: defaultdict(set))
    for r in d["brand_join"]:
        if r["user_id"] is not None and r["date_scanned"] is not None:
            months[r["name"]][r["user_id"]].add(month_of(r["date_scanned"]))
    want = []
    for name, per_user in months.items():
        repeat = sum(len(v) >= 2 for v in per_user.values())
        want.append((name, len(per_user), repeat, repeat / len(per_user)))
    assert normalized(rows(M.repeat_brand_buyers(wh))) == normalized(want)
    # user_activity_summary
    per_user = defaultdict(list)
    for r in d["fct_receipts"]:
        per_user[r["user_id"]].append(r)
    want = []
    for u in d["dim_users"]:
        rs = per_user.get(u["user_id"], [])
        scans = [r["date_scanned"] for r in rs if r["date_scanned"] is not None]
        spends = [r["total_spent"] for r in rs if r["total_spent"] is not None]
        acc_n = sum(r["rewards_receipt_status"] == "ACCEPTED" for r in rs)
        want.append((u["user_id"], len(rs), min(scans) if scans else None,
                     max(scans) if scans else None, sum(spends) if spends else None,
                     acc_n / len(rs) if rs else None))
    assert normalized(rows(M.user_activity_summary(wh))) == normalized(want)


def test_brand_pair_affinity(model):
    wh, d = model
    baskets = defaultdict(set)
    for r in d["brand_join"]:
        baskets[r["receipt_id"]].add(r["name"])
    single = Counter(n for names in baskets.values() for n in names)
    pairs = Counter((a, b) for names in baskets.values() for a in names for b in names if a < b)
    want = normalized((a, b, c, single[a], single[b]) for (a, b), c in pairs.items() if c >= 2)
    assert normalized(rows(M.brand_pair_affinity(wh))) == want


def test_top_users_and_unbranded(model):
    wh, d = model
    counts = Counter(r["user_id"] for r in d["fct_receipts"] if r["user_id"] is not None)
    total = len(d["fct_receipts"])
    users = {u["user_id"] for u in d["dim_users"]}
    want = [(u, c, c / total, u in users)
            for u, c in top(counts.items(), 10, lambda x: (-x[1], x[0]))]
    assert rows(M.top_users_by_receipts(wh)) == want
    barcodes = {b["barcode"] for b in d["dim_brands"]}
    groups = defaultdict(list)
    for it in d["fct_items"]:
        if ((it["barcode"] is None or it["barcode"] not in barcodes)
                and it["description"] is not None):
            groups[it["description"]].append(it["receipt_id"])
    want = [(k, len(v), len(set(v))) for k, v in groups.items()]
    want = top(want, 20, lambda x: (-x[1], x[0]))
    assert rows(M.unbranded_descriptions(wh)) == want


def test_brand_rank_history(model):
    wh, d = model
    groups = defaultdict(lambda: defaultdict(set))
    for r in d["brand_join"]:
        if r["date_scanned"] is not None:
            groups[month_of(r["date_scanned"])][r["name"]].add(r["receipt_id"])
    ranks = {m: dense_ranks({n: len(v) for n, v in g.items()}) for m, g in groups.items()}
    want = []
    for m, g in groups.items():
        prev = ranks.get(add_months(m, -1), {})
        for n, v in g.items():
            if ranks[m][n] <= 5:
                want.append((m, n, len(v), ranks[m][n], prev.get(n)))
    assert normalized(rows(M.brand_rank_history(wh))) == normalized(want)


def test_user_reactivation(model):
    wh, d = model
    months = defaultdict(Counter)
    for r in d["fct_receipts"]:
        if r["user_id"] is not None and r["date_scanned"] is not None:
            months[r["user_id"]][month_of(r["date_scanned"])] += 1
    acc = defaultdict(lambda: [0, 0, 0])
    for user, per_month in months.items():
        ordered = sorted(per_month)
        for prev, cur in zip(ordered, ordered[1:]):
            gap = (cur.year - prev.year) * 12 + cur.month - prev.month - 1
            if gap >= 3:
                a = acc[cur]
                a[0] += 1
                a[1] += per_month[cur]
                a[2] = max(a[2], gap)
    want = normalized((m, *v) for m, v in acc.items())
    assert normalized(rows(M.user_reactivation(wh))) == want


def test_receipt_points_audit(model):
    wh, d = model

    def lt(a, b):
        return a is not None and b is not None and a < b

    acc = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in d["fct_receipts"]:
        a = acc[r["rewards_receipt_status"]]
        a[0] += 1
        a[1] += r["points_awarded_date"] is not None and r["rewards_receipt_status"] != "ACCEPTED"
        a[2] += r["rewards_receipt_status"] == "ACCEPTED" and r["finished_date"] is None
        a[3] += lt(r["points_awarded_date"], r["finished_date"])
        a[4] += (r["bonus_points_earned"] is not None
                 and (r["bonus_points_earned_reason"] or "UNKNOWN") == "UNKNOWN")
    want = normalized((s, *v) for s, v in acc.items())
    assert normalized(rows(M.receipt_points_audit(wh))) == want
