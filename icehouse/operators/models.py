"""Planning models: client segments, demand forecast, quotation scoring and
unusual production days.

Features are built with DataFrame aggregates over the whole tables; the
models are Spark ML estimators (k-means, logistic regression) or plain
window statistics, so training and scoring run distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from icehouse.functions.calendar import local_time
from icehouse.functions.rules import BAG_SIZES, is_delivered
from icehouse.operators.sales import delivered_headers, line_sums
from icehouse.params import DEFAULT_AS_OF
from icehouse.session import shared_dir
from icehouse.sources.tables import Tables, as_tables

# ---------------------------------------------------------------- client segments


def client_features(t: Tables, as_of: dt.date) -> DataFrame:
    """Recency, frequency, monetary value and bag-size mix of every client."""
    headers = delivered_headers(t).where(F.col("fecha_entrega") <= F.lit(as_of))
    sums = line_sums(t)
    per_client = (
        headers.join(sums, "id_cotizacion", "left")
        .groupBy(F.col("cliente_id").alias("id_cliente"))
        .agg(
            F.max("fecha_entrega").alias("last_delivery"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("ingresos"), F.lit(0)).cast("double").alias("monetary"),
            F.coalesce(F.sum("bolsas"), F.lit(0)).cast("double").alias("bags"),
            *[F.coalesce(F.sum(f"qty_{s}"), F.lit(0)).cast("double").alias(f"q{s}") for s in BAG_SIZES],
        )
    )
    joined = t.clientes.select("id_cliente").join(per_client, "id_cliente", "left")
    bags = F.coalesce(F.col("bags"), F.lit(0.0))
    silence = F.datediff(F.lit(as_of), F.col("last_delivery"))
    longest = per_client.agg(F.coalesce(F.max(silence), F.lit(0)).alias("days")).scalar()
    return joined.select(
        "id_cliente",
        # Clients that never received an order have been silent longer than any other.
        F.coalesce(silence, longest + 1).cast("double").alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).cast("double").alias("frequency"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
        *[
            F.when(bags > 0, F.coalesce(F.col(f"q{s}"), F.lit(0.0)) / bags).otherwise(F.lit(0.0)).alias(f"share_{s}kg")
            for s in BAG_SIZES
        ],
    )


def client_segments(
    spark: SparkSession, source, as_of: dt.date = DEFAULT_AS_OF, k: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster clients by recency, frequency, monetary value and size mix (k-means).

    Features are log-scaled where they are heavy-tailed and standardised;
    ``segment`` numbers clusters by falling mean monetary value, so segment 0
    holds the most valuable clients.
    """
    t = as_tables(spark, source)
    feats = client_features(t, as_of)
    shaped = feats.select(
        "*",
        F.log1p("recency_days").alias("_r"),
        F.log1p("frequency").alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"),
    )
    inputs = ["_r", "_f", "_m", *[f"share_{s}kg" for s in BAG_SIZES]]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed, maxIter=20, initSteps=2),
        ]
    )
    # k-means passes over the features many times: keep the one-row-per-client
    # table in the shared folder, where it outlives lost executors.
    shared_dir(spark)
    shaped = shaped.checkpoint()
    scored = pipeline.fit(shaped).transform(shaped)
    order = scored.groupBy("_cluster").agg(F.avg("monetary").alias("_value"))
    rank = F.row_number().over(Window.orderBy(F.desc("_value"), F.asc("_cluster"))) - 1
    # At most k rows: the ranking window is tiny.
    ranked = order.select("_cluster", rank.cast("int").alias("segment"))
    return scored.join(F.broadcast(ranked), "_cluster").select(
        "id_cliente",
        "segment",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(22,2)").alias("monetary"),
        *[F.round(F.col(f"share_{s}kg"), 4).alias(f"share_{s}kg") for s in BAG_SIZES],
    )


# ---------------------------------------------------------------- demand forecast


def daily_bags(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Delivered bags per delivery day and standard size in [start, end), zero filled."""
    headers = delivered_headers(t).where(
        (F.col("fecha_entrega") >= F.lit(start)) & (F.col("fecha_entrega") < F.lit(end))
    )
    per_day = (
        line_sums(t, headers)
        .join(headers.select("id_cotizacion", "fecha_entrega"), "id_cotizacion")
        .groupBy(F.col("fecha_entrega").alias("fecha"))
        .agg(*[F.coalesce(F.sum(f"qty_{s}"), F.lit(0)).alias(f"q{s}") for s in BAG_SIZES])
    )
    days = t.spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1))).alias("fecha")
    )
    wide = days.join(per_day, "fecha", "left")
    cells = F.array(
        *[F.struct(F.lit(s).alias("tamano_kg"), F.coalesce(F.col(f"q{s}"), F.lit(0)).cast("double").alias("bolsas")) for s in BAG_SIZES]
    )
    return wide.select("fecha", F.inline(cells))


def demand_forecast_daily(
    spark: SparkSession,
    source,
    as_of: dt.date = DEFAULT_AS_OF,
    horizon_days: int = 28,
    history_weeks: int = 8,
    busy_day_limit: float = 3.0,
) -> DataFrame:
    """Forecast delivered bags per day and standard size for the next ``horizon_days``.

    The mean of the last ``history_weeks`` weeks plus a weekday effect, which
    counts only as far as weekdays differ by more than chance.  Days above
    ``busy_day_limit`` times the median day, such as a yearly standing order,
    enter with that limit.  History and output are bounded by the calendar,
    not by the number of lines.
    """
    t = as_tables(spark, source)
    hist = daily_bags(t, as_of - dt.timedelta(weeks=history_weeks), as_of)
    limits = hist.groupBy("tamano_kg").agg((F.lit(busy_day_limit) * F.median("bolsas")).alias("_limit"))
    usual = F.when(F.col("_limit") > 0, F.least("bolsas", "_limit")).otherwise(F.col("bolsas"))
    weekdays = (
        hist.join(limits, "tamano_kg")
        .groupBy("tamano_kg", F.dayofweek("fecha").alias("dow"))
        .agg(F.avg(usual).alias("mean"), F.coalesce(F.var_samp(usual), F.lit(0.0)).alias("spread"))
    )
    # Variance of the weekday means, and the part of it that chance explains.
    levels = weekdays.groupBy("tamano_kg").agg(
        F.avg("mean").alias("level"),
        F.var_samp("mean").alias("_seen"),
        (F.avg("spread") / history_weeks).alias("_chance"),
    )
    real = F.greatest(F.lit(0.0), F.coalesce(F.try_divide(F.col("_seen") - F.col("_chance"), F.col("_seen")), F.lit(0.0)))
    future = spark.range(1).select(
        F.explode(F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=horizon_days - 1)))).alias("fecha")
    ).withColumn("dow", F.dayofweek("fecha"))
    return (
        future.join(weekdays, "dow")
        .join(levels, "tamano_kg")
        .select(
            "fecha",
            F.col("tamano_kg").cast("int").alias("tamano_kg"),
            F.round(F.col("level") + real * (F.col("mean") - F.col("level")), 3).alias("bolsas_pronostico"),
        )
    )


# ---------------------------------------------------------------- quotation scoring


def quote_features(t: Tables) -> DataFrame:
    """Per quotation: value, lines, standard-bag share, validity, client history."""
    sums = line_sums(t)
    std_qty = sum((F.coalesce(F.col(f"qty_{s}"), F.lit(0)) for s in BAG_SIZES), F.lit(0))
    heads = t.cotizaciones.join(sums, "id_cotizacion", "left").select(
        "id_cotizacion",
        "cliente_id",
        "fecha",
        "tipo",
        "estatus",
        F.coalesce(is_delivered(F.col("tipo"), F.col("estatus")), F.lit(False)).cast("double").alias("label"),
        F.log1p(F.greatest(F.coalesce(F.col("ingresos"), F.lit(0)).cast("double"), F.lit(0.0))).alias("log_value"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce(F.try_divide(std_qty.cast("double"), F.col("bolsas").cast("double")), F.lit(0.0)).alias("std_share"),
        F.datediff("valido_hasta", "fecha").cast("double").alias("valid_days"),
        F.col("cliente_id").isNull().cast("double").alias("no_client"),
        F.coalesce(F.col("ingresos"), F.lit(0)).cast("decimal(22,2)").alias("gran_total"),
    )
    return heads


def fit_conversion_model(t: Tables, as_of: dt.date, settle_days: int = 30):
    """Fit the conversion model; returns (fitted pipeline, features with client rate).

    Training rows are quotations dated at least ``settle_days`` before
    ``as_of``.  ``client_rate`` is the share of delivered ones among the client's
    quotations that were at least ``settle_days`` old when the quotation was
    made, smoothed towards the overall share; a quotation's own outcome never
    enters it.  Outcomes are counted per client and day first, so the history of
    a busy client is at most one row per day.
    """
    feats = quote_features(t)
    cutoff = F.lit(as_of - dt.timedelta(days=settle_days))
    prior = feats.where(F.col("fecha") < cutoff).agg(F.coalesce(F.avg("label"), F.lit(0.0)).alias("p")).scalar()
    days = feats.groupBy("cliente_id", "fecha").agg(F.sum("label").alias("_won"), F.count(F.lit(1)).alias("_made"))
    settled = Window.partitionBy("cliente_id").orderBy(F.unix_date("fecha")).rangeBetween(
        Window.unboundedPreceding, -settle_days
    )
    won, made = (F.coalesce(F.sum(c).over(settled), F.lit(0)) for c in ("_won", "_made"))
    client_rate = days.select("cliente_id", "fecha", won.alias("_won"), made.alias("_made"))
    with_rate = feats.join(client_rate, ["cliente_id", "fecha"], "left").withColumn(
        "client_rate",
        (F.coalesce("_won", F.lit(0)) + F.lit(5.0) * prior) / (F.coalesce("_made", F.lit(0)) + F.lit(5.0)),
    ).drop("_won", "_made")
    inputs = ["log_value", "n_lines", "std_share", "valid_days", "no_client", "client_rate"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(with_rate.where(F.col("fecha") < cutoff)), with_rate


def quote_conversion_model(
    spark: SparkSession, source, as_of: dt.date = DEFAULT_AS_OF, settle_days: int = 30
) -> DataFrame:
    """Probability that each open quotation becomes a delivered order.

    A logistic regression is trained on quotations whose outcome has settled
    (dated ``settle_days`` or more before ``as_of``); open quotations (type
    'Cotización', not delivered) are scored.
    """
    t = as_tables(spark, source)
    model, with_rate = fit_conversion_model(t, as_of, settle_days)
    open_quotes = with_rate.where((F.col("tipo") == F.lit("Cotización")) & (F.col("label") == 0))
    return model.transform(open_quotes).select(
        "id_cotizacion",
        "cliente_id",
        "fecha",
        "gran_total",
        F.round(vector_to_array("probability")[1], 6).alias("probability"),
    )


# ---------------------------------------------------------------- unusual days


def plant_days(t: Tables) -> DataFrame:
    """Per plant-local day: lots, produced kg, mean freezing time and shrinkage kg."""
    local_day = F.to_date(local_time(F.col("fecha_hora_registro")))
    lots = t.produccion_lotes.groupBy(local_day.alias("dia")).agg(
        F.count(F.lit(1)).alias("lots"),
        F.coalesce(F.sum("total_kg"), F.lit(0)).cast("double").alias("produced_kg"),
        F.avg("tiempo_congelacion_s").cast("double").alias("avg_freeze_s"),
    )
    shrink = t.mermas_registros.groupBy(F.to_date("fecha_hora").alias("dia")).agg(
        F.coalesce(F.sum("kg_merma"), F.lit(0)).cast("double").alias("shrink_kg")
    )
    both = lots.join(shrink, "dia", "full")
    return both.select(
        "dia",
        F.coalesce("lots", F.lit(0)).cast("bigint").alias("lots"),
        F.coalesce("produced_kg", F.lit(0.0)).alias("produced_kg"),
        F.coalesce("shrink_kg", F.lit(0.0)).alias("shrink_kg"),
        "avg_freeze_s",
    )


def production_anomaly_days(
    spark: SparkSession, source, window_days: int = 56, threshold: float = 3.5
) -> DataFrame:
    """Days whose production, shrinkage or freezing time is far from the recent norm.

    For each metric the robust z-score 0.6745 (x - median) / MAD is taken
    against the previous ``window_days`` days (median and median absolute
    deviation from approximate percentiles over a trailing window).  The day
    table has one row per calendar day, so the unpartitioned window is small.
    """
    t = as_tables(spark, source)
    days = plant_days(t)
    trailing = Window.orderBy("dia").rowsBetween(-window_days, -1)
    metrics = ["produced_kg", "shrink_kg", "avg_freeze_s"]
    staged = days
    for m in metrics:
        staged = staged.withColumn(f"_med_{m}", F.percentile_approx(m, 0.5, 1000).over(trailing))
    for m in metrics:
        staged = staged.withColumn(f"_dev_{m}", F.abs(F.col(m) - F.col(f"_med_{m}")))
    for m in metrics:
        staged = staged.withColumn(f"_mad_{m}", F.percentile_approx(f"_dev_{m}", 0.5, 1000).over(trailing))
    zs = []
    for m in metrics:
        z = F.when(
            F.col(f"_mad_{m}") > 0, F.lit(0.6745) * (F.col(m) - F.col(f"_med_{m}")) / F.col(f"_mad_{m}")
        )
        staged = staged.withColumn(f"z_{m}", F.round(z, 3))
        zs.append(F.when(F.abs(F.col(f"z_{m}")) > threshold, F.lit(m)))
    flagged = staged.withColumn("reasons", F.filter(F.array(*zs), lambda x: x.isNotNull()))
    return flagged.where(F.size("reasons") > 0).select(
        "dia", "lots", "produced_kg", "shrink_kg", "avg_freeze_s", *[f"z_{m}" for m in metrics], "reasons"
    )
