"""Golden cases of the column rules (inputs made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from rentgrid.functions.text import fold_ascii_py
from rentgrid.operators import fields as FL
from rentgrid.operators import pages as P
from rentgrid.operators import search as S
from rentgrid.operators import gazetteer as GZ


def test_page_count_rules(spark):
    rows = [("portal_a", float(n)) for n in (0, 10, 11, 30, 50)] + [("portal_z", float(n)) for n in (0, 19, 20, 41)]
    df = spark.createDataFrame(rows, "base string, imoveis double")
    got = [r.p for r in df.select(P.page_count().alias("p")).collect()]
    assert got == [2.0, 2.0, 3.0, 4.0, 4.0, 0.0, 1.0, 2.0, 3.0]


def test_capture_stamp(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 21, 2, 30, 0, 999999, tzinfo=dt.timezone.utc),)],
                               "fetched_at timestamp")
    r = df.select(*P.capture_stamp_columns()).first()
    assert (r.data, r.ano, r.mes, r.dia) == ("2024-02-20 23:30:00", "2024", "2", "20")


def test_url_parts(spark):
    urls = [
        "https://www.portal-a.example/casas/alquiler/villa-x?pagina-3",
        "https://www.portal-a.example/casas/alquiler/villa-x?pagina-2#top",
        "https://www.portal-z.example/casas-alquiler-san-jose-pagina-2.html",
        "https://www.portal-z.example/casas-alquiler-san-jose.html",
        "https://www.portal-z.example/casas-venta-san-jose.html",
        "https://www.portal-a.example/casas/venta/x?pagina-1",
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: (r.base, r.tipo_imovel, r.cidade, r.page) for r in P.url_parts(df).collect()}
    assert got == {
        urls[0]: ("portal_a", "casas", "villa-x", 3),
        urls[1]: ("portal_a", "casas", "villa-x", 2),
        urls[2]: ("portal_z", "casas", "san-jose", 2),
        urls[3]: ("portal_z", "casas", "san-jose", 1),
    }


def _card_frame(spark, base, **raw):
    from rentgrid import schemas

    names = [f.name for f in schemas.CARD.fields]
    row = {n: None for n in names}
    row.update(raw)
    row["base"] = base
    from pyspark.sql import types as T

    schema = T.StructType(list(schemas.CARD.fields) + [T.StructField("base", T.StringType())])
    return spark.createDataFrame([tuple(row[n] for n in names) + (base,)], schema)


def test_rent_and_fee_rules(spark):
    z = _card_frame(spark, "portal_z", rent_text="Pesos 90.000", fees_text="Pesos 5.000 Expensas")
    r = z.select(*[c.alias(n) for n, c in FL.rent_fields().items()]).first()
    assert (r.aluguel_moeda, r.aluguel_valor, r.expensas_moeda, r.expensas_valor) == ("$", 90000.0, "$", 5000.0)
    a = _card_frame(spark, "portal_a", rent_text="Consultar precio", fees_text="+ USD 50 expensas")
    r = a.select(*[c.alias(n) for n, c in FL.rent_fields().items()]).first()
    assert (r.aluguel_moeda, r.aluguel_valor, r.expensas_moeda, r.expensas_valor) == ("Sem info", 0.0, "Sem info", 50.0)


def test_total_rent(spark):
    df = spark.createDataFrame(
        [("$", 100000.0, "USD", 50.0), ("USD", 500.0, "Sem info", 50.0), ("Sem info", 0.0, "$", 9000.0)],
        "aluguel_moeda string, aluguel_valor double, expensas_moeda string, expensas_valor double",
    )
    assert [r.t for r in df.select(FL.total_rent().alias("t")).collect()] == [150000.0, 500.05, 0.0]


def test_normalize_and_fold(spark):
    from rentgrid.functions.text import normalize_name

    df = spark.createDataFrame([("  Núñez   Sur ",), ("Sem info",), ("Ñandú Güemes",)], "b string")
    got = [r.n for r in df.select(normalize_name("b").alias("n")).collect()]
    assert got == ["nunez sur", "sem info", "nandu guemes"]
    twice = [r.n for r in spark.createDataFrame([(g,) for g in got], "b string")
             .select(normalize_name("b").alias("n")).collect()]
    assert twice == got
    assert fold_ascii_py("ÁÉÍÓÚáéíóúñüß") == "AEIOUaeiounuss"


def test_gazetteer_precedence(spark):
    muni = spark.createDataFrame(
        [("x", "p2", "01", 0), ("x", "p3", "01", 1), ("x", "p2", "02", 0)],
        "municipio_tratado string, provincia_tratada string, id_provincia string, pos int",
    )
    dept = spark.createDataFrame([("x", "p1", "f", 0), ("y", "p1", "f", 1)],
                                 "departamento string, provincia string, sheet_file string, sheet_row long")
    got = {r.nome: (r.provincia, r.source) for r in GZ.gazetteer_build(muni, dept).collect()}
    assert got == {"x": ("p3", "municipio"), "y": ("p1", "departamento")}


def test_summary_means(spark):
    rows = [("1", "$", 100.0, "$", 10.0, 0.0, 0.0), ("2", "$", 0.0, "$", 20.0, 2.0, 1.0),
            ("3", "USD", 900.0, "Sem info", 0.0, 3.0, 2.0)]
    df = spark.createDataFrame(rows, "id string, aluguel_moeda string, aluguel_valor double, "
                                     "expensas_moeda string, expensas_valor double, ambientes double, dormitorios double")
    r = S.summary_metrics(df).first()
    assert (r.imoveis, r.aluguel_medio, r.expensas_medio, r.ambientes_medio, r.dormitorios_medio) == (
        3, 50.0, 15.0, 2.5, 1.5)


def test_features_keyword_rule(spark):
    z = _card_frame(spark, "portal_z", feature_texts=["1.200 m² tot.", "2 dorm.", "sin dorm.", "3 amb."])
    r = z.select(*[c.alias(n) for n, c in FL.features_z().items()]).first()
    assert (r.area_total, r.dormitorios, r.ambientes, r.banheiros) == (1.0, 0.0, 3.0, 0.0)


def test_features_are_searched_once_by_whole_icon_class(spark):
    a = _card_frame(spark, "portal_a",
                    feature_icons=["x icono-cantidad_dormitorios2", None, "b  icono-cantidad_dormitorios", "icono-antiguedad", "icono-orientacion"],
                    feature_texts=["7 dorm.", "8", " 3 dorm. ", " A Estrenar", " Norte "])
    r = a.select(*[c.alias(n) for n, c in FL.features_a().items()]).first()
    assert (r.dormitorios, r.antiguidade, r.orientacao, r.ambientes, r.tipo_local) == (3.0, 0.0, "Norte", 0.0, "Sem info")
    assert {rule.count("filter(") for rule in FL.features_a_sql().values()} == {1}


def test_missing_types_example(spark):
    requests = spark.createDataFrame([(1, ["portal_a"], ["rosario", "funes"], ["casas", "ph"])],
                                     "request_id long, portals array<string>, cities array<string>, types array<string>")
    stored = spark.createDataFrame([("portal_a", "rosario", "casas")], "base string, cidade string, tipo_imovel string")
    triples = S.request_triples(requests)
    present = triples.join(stored, ["base", "cidade", "tipo_imovel"], "left_semi").select("request_id", "base", "tipo_imovel")
    wanted = requests.withColumn("base", F.explode("portals")).withColumn("tipo_imovel", F.explode("types"))
    missing = wanted.select("request_id", "base", "tipo_imovel").join(present, ["request_id", "base", "tipo_imovel"], "left_anti")
    assert [r.tipo_imovel for r in missing.collect()] == ["ph"]
