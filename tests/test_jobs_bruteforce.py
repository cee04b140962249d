"""Jobs checked against plain-Python versions on the small data folders."""

import os

from helpers import spark_rows
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from rentgrid.config import PORTALS
from rentgrid.functions.html_cards import read_page
from rentgrid.plans import queries as q
from rentgrid.plans.pipeline import AS_OF, ListingPipeline, current_pipeline
from rentgrid.operators import search as S
from rentgrid import schemas

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _snapshots(folder):
    return duckdb.sql(
        f"SELECT DISTINCT url, html, status, fetched_at FROM read_parquet('{folder}/page_snapshots.parquet')"
    ).fetchall()


def test_card_count_matches_direct_reading(spark, folder):
    import re

    want = Counter()
    for url, html, status, fetched in _snapshots(folder):
        if html is None:
            continue
        for portal in PORTALS.values():
            if re.match(portal.url_pattern.replace("(?s)", ""), url):
                header, cards = read_page(html, portal)
                digits = re.sub("[^0-9]", "", header or "")
                if portal.base == "portal_a" and (not digits or float(digits) <= 0):
                    break
                want[portal.base] += len(cards)
                break
    got = Counter({r.base: r["count"] for r in q.card_ids(spark, folder).groupBy("base").count().collect()})
    assert got == want


def test_layer_keys_are_unique(spark, folder):
    p = ListingPipeline(spark, folder)
    key_a = [F.col("data").substr(1, 10), "id", "tipo_imovel", "endereco"]
    assert p.bronze_a.groupBy(*key_a).count().where("count > 1").count() == 0
    key_s = [F.col("data").substr(1, 10), "id", "cidade", "tipo_imovel", "endereco"]
    for silver in (p.silver_a, p.silver_z):
        assert silver.groupBy(*key_s).count().where("count > 1").count() == 0
        assert silver.where(F.col("id").isNull()).count() == 0
    assert p.unified.count() == p.silver_a.count() + p.silver_z.count()


def test_current_day_restriction_is_exact(spark, folder):
    full = ListingPipeline(spark, folder).unified.where(F.col("data").startswith(AS_OF.isoformat()))
    day = current_pipeline(spark, folder).unified
    assert spark_rows(full) == spark_rows(day)


def _py_mean(values):
    if not values:
        return None
    return round(sum(values) / len(values), 1)


def test_summary_metrics_by_hand(spark, folder):
    rows = current_pipeline(spark, folder).unified.collect()
    want = (
        len({r.id for r in rows}),
        _py_mean([r.aluguel_valor for r in rows if r.aluguel_moeda == "$"]),
        _py_mean([r.expensas_valor for r in rows if r.expensas_moeda == "$"]),
        _py_mean([r.ambientes for r in rows if r.ambientes > 0]),
        _py_mean([r.dormitorios for r in rows if r.dormitorios != 0]),
    )
    got = tuple(q.summary_metrics(spark, folder).first())
    assert got[0] == want[0]
    for g, w in zip(got[1:], want[1:]):
        assert (g is None and w is None) or abs(g - w) <= 0.05 + 1e-9


def _in(v, rng, lo, hi):
    lo_ = lo if rng is None or rng["lo"] is None else rng["lo"]
    hi_ = hi if rng is None or rng["hi"] is None else rng["hi"]
    return lo_ <= v <= hi_


def test_search_listings_by_hand(spark, folder):
    from rentgrid.config import DEFAULT_CURRENCIES, DISTANCE_RANGES, VALUE_RANGES

    rows = current_pipeline(spark, folder).unified.collect()
    requests = spark.read.schema(schemas.SEARCH_REQUESTS).parquet(f"{folder}/search_requests.parquet").collect()
    want = Counter()
    for req in requests:
        for r in rows:
            if r.base not in set(req.portals or []) or r.cidade not in set(req.cities or []) \
                    or r.tipo_imovel not in set(req.types or []):
                continue
            if not all(_in(r[c], req[rc], lo, hi) for c, rc, (lo, hi) in VALUE_RANGES):
                continue
            rc_list = req.rent_currencies or list(DEFAULT_CURRENCIES)
            fc_list = req.fee_currencies or list(DEFAULT_CURRENCIES)
            if r.aluguel_moeda not in rc_list or r.expensas_moeda not in fc_list:
                continue
            if "rosario" in (req.cities or []) and not all(
                    _in(r[c], req[rc], 0.0, 100.0) for c, rc in DISTANCE_RANGES):
                continue
            want[(req.request_id, r.base, r.id, r.cidade, r.tipo_imovel, r.endereco)] += 1
    got = Counter(tuple(x) for x in q.search_listings(spark, folder).select(*S.KEY_COLUMNS).collect())
    assert got == want


def test_percentiles_are_within_rank_tolerance(spark, folder):
    import math

    rows = current_pipeline(spark, folder).unified.where("aluguel_moeda = '$' AND aluguel_valor > 0").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.cidade, r.tipo_imovel), []).append(r.aluguel_valor)
    for r in q.rent_percentiles(spark, folder).collect():
        values = sorted(groups[(r.cidade, r.tipo_imovel)])
        n = len(values)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for qv, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= tol for k in ranks)
        assert r.p25 <= r.p50 <= r.p75


def test_field_queries_cover_every_card(spark, folder):
    n = q.card_ids(spark, folder).count()
    for job in (q.rent_fields, q.address_fields, q.publisher_fields, q.listing_links, q.card_text):
        assert job(spark, folder).count() == n
