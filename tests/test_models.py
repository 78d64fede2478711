"""Model-style queries: laws, brute-force twins and held-out quality."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from icehouse.operators import models
from icehouse.sources.tables import Tables
from tests.oracle import duck


def test_segments_cover_every_client_once(spark, sf_mid):
    seg = models.client_segments(spark, sf_mid, k=4).collect()
    ids = [r["id_cliente"] for r in seg]
    n = duck(sf_mid).execute("SELECT COUNT(*) FROM clientes").fetchone()[0]
    assert len(ids) == len(set(ids)) == n
    assert {r["segment"] for r in seg} <= {0, 1, 2, 3}
    mean = pd.DataFrame([r.asDict() for r in seg]).groupby("segment")["monetary"].apply(lambda s: s.astype(float).mean())
    assert list(mean.sort_index()) == sorted(mean, reverse=True)


def test_forecast_beats_a_flat_mean(spark, sf_mid):
    daily = pd.DataFrame(
        [r.asDict() for r in models.daily_bags(Tables(spark, sf_mid), dt.date(2025, 1, 1), dt.date(2025, 10, 1)).collect()]
    ).pivot(index="fecha", columns="tamano_kg", values="bolsas")
    flat_error = error = 0.0
    for as_of in (dt.date(2025, 3, 1), dt.date(2025, 5, 1), dt.date(2025, 7, 1), dt.date(2025, 9, 1)):
        rows = [r.asDict() for r in models.demand_forecast_daily(spark, sf_mid, as_of).collect()]
        got = pd.DataFrame(rows).pivot(index="fecha", columns="tamano_kg", values="bolsas_pronostico")
        assert got.shape == (28, 4)
        real = daily.loc[got.index]
        before = daily.loc[as_of - dt.timedelta(weeks=8) : as_of - dt.timedelta(days=1)]
        error += (got - real).abs().sum().sum()
        flat_error += (real - before.mean()).abs().sum().sum()
    assert error < flat_error


def test_conversion_model_finds_planted_signal(spark):
    # Quotations made up for the test: half of the clients order nine times in ten,
    # the others once in ten.
    from icehouse.schemas import CLIENTES, COTIZACIONES, DETALLE_COTIZACION

    draw = random.Random(5)
    heads, lines = [], []
    for i in range(3000):
        client = draw.randrange(40)
        won = draw.random() < (0.9 if client % 2 else 0.1)
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i // 5)
        kind = ("Pedido", "Entregado") if won else ("Cotización", "Nuevo")
        heads.append((i, day, day + dt.timedelta(days=7), f"ICE{client:03d}", None, None, None, None, *kind, None))
        lines.append((i, i, "BR5KG", "Bolsa", 10, Decimal("20.00"), Decimal("200.00"), False))
    t = Tables(spark, frames={
        "cotizaciones": spark.createDataFrame(heads, COTIZACIONES),
        "detalle_cotizacion": spark.createDataFrame(lines, DETALLE_COTIZACION),
        "clientes": spark.createDataFrame([], CLIENTES),
    })
    as_of = dt.date(2025, 6, 1)
    model, feats = models.fit_conversion_model(t, as_of)
    first = feats.where(F.col("fecha") < F.lit(dt.date(2024, 1, 31))).select("client_rate").distinct()
    assert first.count() == 1  # nobody has a settled outcome yet
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        model.transform(feats.where(F.col("fecha") >= F.lit(as_of)))
    )
    assert auc > 0.8, auc


def test_conversion_scores_are_probabilities(spark, sf_mid):
    as_of = dt.date(2025, 7, 1)
    t = Tables(spark, sf_mid)
    scores = models.quote_conversion_model(spark, t, as_of=as_of)
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_planted_spike_is_flagged(spark):
    # Lots made up for the test: 70 ordinary days and one day with ten times the output.
    start = dt.datetime(2025, 1, 1, 18, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(71):
        kg = 1000 if i == 65 else 100 + (i % 5)
        rows.append((f"l{i}", "V", 0, 0, 0, 0, kg, None, start + dt.timedelta(days=i), 3600 + (i % 3), 0))
    from icehouse.schemas import MERMAS_REGISTROS, PRODUCCION_LOTES

    lots = spark.createDataFrame(rows, PRODUCCION_LOTES)
    shrink = spark.createDataFrame([], MERMAS_REGISTROS)
    t = Tables(spark, frames={"produccion_lotes": lots, "mermas_registros": shrink})
    flagged = models.production_anomaly_days(spark, t).collect()
    assert [(r["dia"], r["reasons"]) for r in flagged] == [(dt.date(2025, 3, 7), ["produced_kg"])]
