"""Written outputs read back as they were written."""

import os

from pyspark.sql import functions as F
from rentgrid.operators.outputs import write_shortlists
from rentgrid import schemas


def test_shortlist_csv_round_trip(spark, scratch):
    # Made-up shortlist rows.
    row = {c: None for c in schemas.SHORTLIST_COLUMNS}
    row.update(id="7", base="portal_a", cidade="rosario", tipo_imovel="casas", endereco="mitre 10",
               aluguel_valor=1000.0, coordenadas=[-32.9, -60.6], distancia_unr=1.5)
    doubles = {"aluguel_valor", "expensas_valor", "valor_total_aluguel", "area_util", "banheiros",
               "ambientes", "dormitorios", "garagens", "latitude", "longitude", "distancia_unr",
               "distancia_hospital_provincial", "distancia_hospital_baigorria",
               "distancia_hospital_ninos", "distancia_hospital_carrasco"}
    ddl = ", ".join(
        f"{c} {'array<double>' if c == 'coordenadas' else 'double' if c in doubles else 'string'}"
        for c in schemas.SHORTLIST_COLUMNS
    )
    df = spark.createDataFrame([(5, *[row[c] for c in schemas.SHORTLIST_COLUMNS])], f"request_id long, {ddl}")
    out = os.path.join(scratch, "shortlists")
    first = write_shortlists(df, out)
    assert spark.read.option("header", True).csv(first).count() == 1
    # The shortlist of search 5 is now empty and must not come back from an older file.
    later = write_shortlists(df.withColumn("request_id", F.lit(6)), out)
    assert [r.request_id for r in spark.read.option("header", True).csv(later).collect()] == [6]
    back = spark.read.option("header", True).csv(first)
    r = back.first()
    assert r.request_id == 5 and r.id == "7" and r.coordenadas == "[-32.9,-60.6]"
    assert float(r.aluguel_valor) == 1000.0
