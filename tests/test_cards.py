"""Page reading and card field rules on hand-written pages (all content made up for the test)."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentgrid import schemas
from rentgrid.functions.html_cards import read_page
from rentgrid.config import PORTAL_A, PORTAL_Z
from rentgrid.operators import pages as P
from rentgrid.plans import queries as q
from rentgrid.plans.pipeline import ListingPipeline

# Made-up result page of portal A.
PAGE_A = """<html><body><p class="listing-header__results">30 resultados</p>
<div class="listing__items">
  <div><a data-item-card="101" href="/depto--101">
    <div class="counter-box">1/12</div>
    <ul class="card__photos"><li><img data-src="https://img.example/1.jpg"></li></ul>
    <p><span class="card__currency">$</span> 180.000
       <span class="card__expenses">+ $25.000 expensas</span></p>
    <p class="card__address"> San Luis al 1200 </p>
    <p class="card__title--primary show-mobile">República de la Sexta, Rosario</p>
    <ul class="card__main-features">
      <li><i class="icono-superficie_cubierta"></i><span>45 m² cubie.</span></li>
      <li><i class="icono-cantidad_ambientes"></i><span>Monoambiente</span></li>
      <li><i class="icono-antiguedad"></i><span>A Estrenar</span></li>
    </ul>
    <h2 class="card__title">Luminoso &amp; amplio<br></h2>
    <div class="card__agent"><img alt="Casa Norte"></div>
  </a></div>
  <div class="banner">not a listing</div>
  <div><a data-item-card="102" href="/depto--102">
    <p class="card__address">Av. Alberdi al 500</p>
    <p class="card__title--primary show-mobile">, Rosario</p>
    <p><span class="card__currency">USD</span> 500 <span class="card__expenses">+ USD 50 expensas</span></p>
    <ul class="card__photos"><li><img data-src="a.jpg"></li><li>no image</li></ul>
    <div class="card-contact-group"><span data-href="https://wa.me/5491100?text=x">w</span></div>
  </a></div>
</div></body></html>"""

# Made-up result page of portal Z (cards inside wrappers and one directly).
PAGE_Z = """<html><body><h1 class="sc-1oqs0ed-0 cvTPma">40 Casas en alquiler</h1>
<div class="postings-container"><div><div>
  <div data-qa="posting PROPERTY" data-id="202" data-to-posting="/casa-202.html">
    <div data-qa="POSTING_CARD_PRICE">USD 1.200</div>
    <div data-qa="expensas">$ 50.000 Expensas</div>
    <div class="sc-ge2uzh-0 eWOwnE postingAddress">Córdoba al 900</div>
    <h2 data-qa="POSTING_CARD_LOCATION">Centro, Funes</h2>
    <h3 data-qa="POSTING_CARD_FEATURES"><span>300 m² tot.</span><span>5 amb.</span>
      <span>3 dorm.</span><span>2 baños</span><span>1 coch.</span></h3>
    <img data-qa="POSTING_CARD_PUBLISHER" src="https://img.example/logo_casa-sur_17.jpg">
  </div>
</div></div>
<div data-qa="posting PROPERTY" data-id=" 203 " data-to-posting="/casa-203.html">
    <div data-qa="POSTING_CARD_PRICE">Consultar precio</div>
    <div data-qa="expensas">Pesos 5.000 Expensas</div>
    <h3 data-qa="POSTING_CARD_FEATURES"><span>1.200 m² tot.</span><span>2 dorm.</span><span>sin dorm.</span><span>Monoambiente</span></h3>
    <span class="sc-hlm4rl-4 ihiYoF"> Dueño directo </span>
</div>
</div></body></html>"""

URL_A = "https://www.portal-a.example/departamentos/alquiler/rosario?pagina-1"
URL_Z = "https://www.portal-z.example/casas-alquiler-funes-pagina-1.html"
FETCHED = dt.datetime(2024, 2, 21, 15, 0, tzinfo=dt.timezone.utc)


def test_read_page_raw():
    header, cards = read_page(PAGE_A, PORTAL_A)
    assert header == "30 resultados"
    assert [c["id_attr"] for c in cards] == ["101", None, "102"]
    assert cards[1]["link_found"] is False
    assert cards[0]["rent_after_text"].strip() == "180.000"
    header, cards = read_page(PAGE_Z, PORTAL_Z)
    assert header == "40 Casas en alquiler"
    assert [c["id_attr"] for c in cards] == ["202", " 203 "]


def test_truncated_and_unclosed_markup():
    # Made-up page cut off in the middle of its second card.
    page = PAGE_A[: PAGE_A.index("Av. Alberdi")]
    header, cards = read_page(page, PORTAL_A)
    assert header == "30 resultados"
    assert len(cards) == 3


@pytest.fixture(scope="module")
def pipe(spark, small):
    snaps = spark.createDataFrame(
        [(URL_A, PAGE_A, 200, FETCHED), (URL_A, PAGE_A, 200, FETCHED), (URL_Z, PAGE_Z, 200, FETCHED)],
        schemas.SNAPSHOTS,
    )
    gaz = spark.createDataFrame([("rosario", "santa fe", "municipio")], "nome string, provincia string, source string")
    return ListingPipeline(spark, small, snapshots=snaps, gazetteer=gaz)


def test_page_layer(pipe):
    rows = {r.base: r for r in pipe.pages.collect()}
    assert rows["portal_a"].imoveis == 30.0 and rows["portal_a"].paginas == 4.0
    assert rows["portal_z"].imoveis == 40.0 and rows["portal_z"].paginas == 3.0
    assert rows["portal_a"].data == "2024-02-21 12:00:00"
    assert (rows["portal_a"].ano, rows["portal_a"].mes, rows["portal_a"].dia) == ("2024", "2", "21")


def test_bronze_a_fields(pipe):
    rows = {r.id: r for r in pipe.bronze_a.collect()}
    assert set(rows) == {"101", "102"}
    r = rows["101"]
    assert (r.aluguel_moeda, r.aluguel_valor, r.expensas_moeda, r.expensas_valor) == ("$", 180000.0, "$", 25000.0)
    assert r.valor_total_aluguel == 205000.0
    assert r.endereco == "san luis 1200"
    assert (r.area_util, r.ambientes, r.antiguidade, r.num_fotos) == (45.0, 1.0, 0.0, 12.0)
    assert r.titulo == "Luminoso & amplio"
    assert r.imobiliaria == "casa norte"
    assert r.descricao == "Sem info"
    assert r.bairro == "República de la Sexta"
    assert r.estado == "santa fe"
    assert r.fotos == ["https://img.example/1.jpg"]
    r = rows["102"]
    assert r.endereco == "av.berdi 500"
    assert r.bairro == "Sem info"
    assert (r.expensas_moeda, r.expensas_valor) == ("Sem info", 50.0)
    assert r.valor_total_aluguel == 500.05
    assert r.fotos == ["Sem info"]
    assert r.wsp == "https://wa.me/5491100"


def test_bronze_a_keeps_one_row_per_repeated_snapshot(pipe):
    assert pipe.bronze_a.count() == 2


def test_bronze_z_fields(pipe):
    rows = {r.id: r for r in pipe.bronze_z.collect()}
    r = rows["202"]
    assert (r.aluguel_moeda, r.aluguel_valor, r.expensas_moeda, r.expensas_valor) == ("USD", 1200.0, "$", 50000.0)
    assert r.valor_total_aluguel == 1250.0
    assert r.endereco == "Córdoba al 900"
    assert (r.area_total, r.area_util, r.ambientes, r.dormitorios, r.banheiros, r.garagens) == (
        300.0, 300.0, 5.0, 3.0, 2.0, 1.0)
    assert r.imobiliaria == "casa sur"
    assert r.bairro == "Centro"
    assert r.estado == ""
    r = rows["203"]
    assert (r.aluguel_moeda, r.aluguel_valor) == ("Sem info", 0.0)
    assert (r.expensas_moeda, r.expensas_valor) == ("$", 5000.0)
    assert r.area_util == 1.0
    assert r.dormitorios == 0.0
    assert r.ambientes == 1.0
    assert r.imobiliaria == "Dueño directo"
    assert r.valor_total_aluguel == 0.0


def test_z_card_counts_once_per_card(pipe):
    assert pipe.bronze_z.count() == 2


def test_silver_normalises_and_defaults_distance(pipe):
    rows = {r.id: r for r in pipe.silver_a.collect()}
    assert rows["101"].bairro == "republica de la sexta"
    assert rows["102"].bairro == "sem info"
    assert rows["101"].distancia_unr == 9999.0
    assert rows["101"].coordenadas == [None, None]


def test_geo_query_strings(spark):
    from rentgrid.operators.geocode import geocode_query

    df = spark.createDataFrame(
        [("mitre 10", "Sem info", "Rosario", "santa fe"), ("mitre 10", "Sem info", "Sem info", "santa fe"),
         (None, "SEM INFO", "São-José", "")],
        "endereco string, bairro string, cidade string, estado string",
    )
    got = [r.q for r in df.select(geocode_query().alias("q")).collect()]
    assert got == ["mitre 10,rosario,santa fe,Argentina", "mitre 10,,santa fe,Argentina", ",sao-jose,Argentina"]


def test_pages_of_one_row_group_are_read_by_several_tasks(spark, scratch, monkeypatch):
    def reader(*_, **__):
        def task_ids(batches):
            from pyspark import TaskContext

            for b in batches:
                task = pa.array([str(TaskContext.get().partitionId())] * b.num_rows)
                cards = pa.nulls(b.num_rows, pa.list_(P._CARD_ARROW))
                yield pa.RecordBatch.from_arrays(
                    [*b.select(["url", "html", "status", "fetched_at", "base"]).columns, task, cards, b.column("html_key")],
                    ["url", "html", "status", "fetched_at", "base", "header_text", "cards", "html_key"])
        return task_ids

    monkeypatch.setattr(P, "_reader", reader)
    rows = [(f"https://www.portal-a.example/casas/alquiler/x?pagina-{i}", "<p>", 200, dt.datetime(2026, 11, 30))
            for i in range(100)]
    spark.createDataFrame(rows, schemas.SNAPSHOTS).coalesce(1).write.parquet(f"{scratch}/pages")
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "1b")
    try:
        read = P.read_distinct_pages(spark.read.parquet(f"{scratch}/pages"), deal=True).select("url", "header_text").collect()
    finally:
        spark.conf.unset(smallest)
    assert len(read) == 100
    assert len({r.header_text for r in read}) > 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dealt_pages_are_moved_once_and_repeats_dropped(spark):
    snaps = spark.createDataFrame([(URL_A, PAGE_A, 200, FETCHED), (URL_A, PAGE_A, 200, FETCHED), (URL_A, PAGE_A, 429, FETCHED),
                                   (URL_A, PAGE_A + " ", 200, FETCHED)], schemas.SNAPSHOTS)
    read = P.read_distinct_pages(snaps, deal=True)
    assert _plan(read).count("Exchange") == 1
    assert sorted(r.status for r in read.collect()) == [200, 200, 429]


@pytest.mark.parametrize("job", [q.photo_fields, q.features_a, q.features_z])
def test_fields_of_one_portal_read_only_its_pages(spark, small, job):
    assert _plan(job(spark, small)).count("MapInArrow") == 1
