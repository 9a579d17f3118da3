"""Learned and statistical views of traffic: a crawler classifier, an
hourly forecast, anomalous hours and behavioural visitor segments.

Features are per-ip or per-hour aggregates computed by Spark; models are
Spark ML estimators trained on the cluster.  Nothing is collected to the
driver but model coefficients and a few scalars.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.fields import SITE_OFFSET_HOURS, hour_start_of, site_day_of
from logloom.functions.tokens import SECTIONS

# Request targets of static assets and of the crawler policy file.
STATIC_PATTERN = r"^/(static|data|uc_server/data|template)/|\.(css|js|png|jpe?g|gif|ico|svg|woff2?)(\?|$)"
ROBOTS_PREFIX = "/robots.txt"
# Words that self-declared crawlers put in their user agent.
BOT_AGENT_PATTERN = r"(?i)(bot|crawl|spider|slurp|fetch|scan|python-requests|curl|wget)"

CRAWLER_FEATURES = (
    "log_hits",
    "static_share",
    "robots",
    "bot_agent",
    "no_referrer_share",
    "hour_spread",
    "night_share",
    "error_share",
    "section_share",
    "log_agents",
)


def _site_hour(ts: str) -> F.Column:
    """Hour of the site's day, whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_micros(F.col(ts)) / F.lit(3_600_000_000)) + F.lit(SITE_OFFSET_HOURS), F.lit(24)).cast("int")


def crawler_features(requests: DataFrame) -> DataFrame:
    """One row per ip with behavioural features (see CRAWLER_FEATURES).
    ``requests`` needs request_time, status_code, referrer and agent."""
    hits = F.count("*")
    hour = _site_hour("request_time")
    per_ip = requests.groupBy("ip").agg(
        hits.alias("hits"),
        F.count_if(F.col("url").rlike(STATIC_PATTERN)).alias("static"),
        F.count_if(F.col("url").startswith(ROBOTS_PREFIX)).alias("robots_hits"),
        F.count_if(F.col("agent").rlike(BOT_AGENT_PATTERN)).alias("bot_hits"),
        F.count_if(F.col("referrer") == "-").alias("no_ref"),
        F.count_distinct(hour).alias("hours"),
        F.count_if(hour < 6).alias("night"),
        F.count_if(F.col("status_code").startswith("4")).alias("errors"),
        F.count_if(F.col("section").isNotNull()).alias("in_section"),
        F.approx_count_distinct("agent").alias("agents"),
    )

    def share(c: str) -> F.Column:
        return (F.col(c) / F.col("hits")).cast("double")

    return per_ip.select(
        "ip",
        F.log1p("hits").alias("log_hits"),
        share("static").alias("static_share"),
        (F.col("robots_hits") > 0).cast("double").alias("robots"),
        share("bot_hits").alias("bot_agent"),
        share("no_ref").alias("no_referrer_share"),
        (F.col("hours") / F.lit(24.0)).alias("hour_spread"),
        share("night").alias("night_share"),
        share("errors").alias("error_share"),
        share("in_section").alias("section_share"),
        F.log1p("agents").alias("log_agents"),
    )


def _fit_score(train: DataFrame, score: DataFrame, features: tuple[str, ...], priors: tuple, into: str) -> DataFrame:
    """``score`` with the probability of y = 1 that a logistic regression
    learns from ``train``, as column ``into``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="weight", regParam=0.01, maxIter=100)
    train_v = assembler.transform(_with_priors(train, features, priors))
    scaler_model = scaler.fit(train_v)
    model = lr.fit(scaler_model.transform(train_v))
    scored = model.transform(scaler_model.transform(assembler.transform(score)))
    return scored.select(*score.columns, vector_to_array("probability").getItem(1).alias(into))


# Feature values of a typical visitor of each kind, self-declared crawler and
# browser.  They join every training set with little weight, so that a model
# can be fitted whatever labels there are.
PRIOR_ROWS = (
    (1.0, {"bot_agent": 1.0, "robots": 1.0, "no_referrer_share": 1.0}),
    (0.0, {"static_share": 0.5, "section_share": 0.3}),
)
PRIOR_WEIGHT = 0.5


def _with_priors(train: DataFrame, features: tuple[str, ...], priors: tuple) -> DataFrame:
    columns = ["y", *features, "weight"]
    rows = [(y, *(values.get(c, 0.0) for c in features), PRIOR_WEIGHT) for y, values in priors]
    typical = train.sparkSession.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    return train.withColumn("weight", F.lit(1.0)).select(*columns).unionByName(typical)


def crawler_classifier(requests: DataFrame, ip_labels: DataFrame, folds: int = 5) -> DataFrame:
    """(ip, crawler_score, is_crawler) for every request ip.

    Labeled ips are scored out of fold: the ip's fold is a hash of the ip,
    and its score comes from a model trained on the other folds only.
    Unlabeled ips are scored by a model trained on every label.  The
    per-ip features are checkpointed once; the six fits read them from
    there instead of re-running the request pipeline.  Two typical rows of
    little weight stand in every training set, also one that lacks a class.
    """
    feats = crawler_features(requests).na.fill(0.0).checkpoint(eager=True)
    labels = ip_labels.select("ip", (F.col("label") == "crawler").cast("double").alias("y"))
    labeled = feats.join(labels, "ip").withColumn("fold", F.pmod(F.xxhash64("ip"), F.lit(folds)))
    unlabeled = feats.join(labels, "ip", "left_anti")

    def scores(train: DataFrame, score: DataFrame) -> DataFrame:
        return _fit_score(train, score, CRAWLER_FEATURES, PRIOR_ROWS, "crawler_score").select("ip", "crawler_score")

    parts = [scores(labeled.where(F.col("fold") != f), labeled.where(F.col("fold") == f)) for f in range(folds)]
    parts.append(scores(labeled, unlabeled))
    scored = reduce(DataFrame.unionByName, parts)
    return scored.select("ip", "crawler_score", (F.col("crawler_score") >= 0.5).alias("is_crawler"))


def crawler_section_share(requests: DataFrame, classified: DataFrame) -> DataFrame:
    """(section, hits, crawler_hits, crawler_share) per section, NULL included.
    Requests are counted per (section, ip) before they meet the flags."""
    per_ip = requests.groupBy("section", "ip").agg(F.count(F.lit(1)).alias("hits"))
    flagged = per_ip.join(classified.select("ip", "is_crawler"), "ip", "left")
    crawler_hits = F.sum(F.when(F.col("is_crawler"), F.col("hits")).otherwise(0))
    return flagged.groupBy("section").agg(
        F.sum("hits").alias("hits"),
        crawler_hits.alias("crawler_hits"),
        (crawler_hits / F.sum("hits")).cast("double").alias("crawler_share"),
    )


# --- returning visitors ---------------------------------------------------------------

RETURN_FEATURES = ("log_hits", "log_week_hits", "log_days", "log_absence")
# A frequent recent visitor comes back, one seen once a month ago doesn't.
RETURN_PRIOR_ROWS = (
    (1.0, {"log_hits": 4.0, "log_week_hits": 3.0, "log_days": 2.0}),
    (0.0, {"log_hits": 0.7, "log_days": 0.7, "log_absence": 3.0}),
)


def returning_visitor_forecast(timed: DataFrame, days: int = 7) -> DataFrame:
    """(ip, return_probability, returned) for every ip seen before the log's
    last ``days`` site days: how likely it comes back in them, and whether it
    did.  The model is learned one period earlier, from who came back then."""
    daily = timed.groupBy("ip", site_day_of("request_time").alias("day")).agg(F.count(F.lit(1)).alias("hits"))
    daily = daily.checkpoint(eager=True)
    last_day = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")

    def seen_before(start: F.Column) -> DataFrame:
        """Visitors before ``start`` and whether they came in the ``days`` from it."""
        ago = F.date_diff(start, "day")
        seen = daily.where(ago > -days).groupBy("ip").agg(
            F.log1p(F.sum(F.when(ago > 0, F.col("hits")))).alias("log_hits"),
            F.log1p(F.sum(F.when((ago > 0) & (ago <= days), F.col("hits")).otherwise(0))).alias("log_week_hits"),
            F.log1p(F.count_if(ago > 0)).alias("log_days"),
            F.log(F.min(F.when(ago > 0, ago)).cast("double")).alias("log_absence"),
            (F.count_if(ago <= 0) > 0).alias("returned"),
        )
        return seen.where("log_hits IS NOT NULL")

    train = seen_before(F.date_sub(last_day, 2 * days - 1)).withColumn("y", F.col("returned").cast("double"))
    visitors = seen_before(F.date_sub(last_day, days - 1))
    scored = _fit_score(train, visitors, RETURN_FEATURES, RETURN_PRIOR_ROWS, "return_probability")
    return scored.select("ip", "return_probability", "returned")


# --- hourly forecast ------------------------------------------------------------------

HOURS_PER_WEEK = 168


def hourly_series(timed: DataFrame) -> DataFrame:
    """(hour_start, actual) for every hour from the first to the last hour
    with a timed request, 0 where there were none.  The hour grid is one
    generated row per hour of the span; counts are joined onto it.  Callers
    that read the series several times checkpoint it: it has one row per
    hour, so it stays small whatever the log size."""
    counts = timed.groupBy(hour_start_of("request_time").alias("hour_start")).agg(F.count("*").alias("actual"))
    span = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return grid.join(counts, "hour_start", "left").select("hour_start", F.coalesce("actual", F.lit(0)).alias("actual"))


def hourly_traffic_forecast(timed: DataFrame, horizon: int = HOURS_PER_WEEK, half_life_weeks: float = 1.0) -> DataFrame:
    """(hour_start, forecast, actual) for the last ``horizon`` hours.

    The forecast for an hour is the recency-weighted mean of the same hour
    of the week over the training hours (all hours before the horizon),
    scaled by the ratio of the last training week's volume to the weighted
    mean weekly volume.  Nothing from the horizon is used.
    """
    series = hourly_series(timed).checkpoint(eager=True)
    first = series.agg(F.min(F.unix_micros("hour_start"))).scalar()
    series = series.withColumn("idx", F.floor((F.unix_micros("hour_start") - first) / F.lit(3_600_000_000)))
    n = series.agg(F.max("idx") + 1).scalar()
    start = n - F.lit(horizon)
    week_hour = F.pmod(F.col("idx"), F.lit(HOURS_PER_WEEK))
    train = series.where(F.col("idx") < start)
    weeks_back = F.floor((start - 1 - F.col("idx")) / F.lit(HOURS_PER_WEEK))
    weight = F.pow(F.lit(0.5), weeks_back / F.lit(half_life_weeks))
    profile = (
        train.withColumn("w", weight)
        .groupBy(week_hour.alias("wh"))
        .agg((F.sum(F.col("w") * F.col("actual")) / F.sum("w")).alias("profile"))
    )
    last_week = train.where(F.col("idx") >= start - F.lit(HOURS_PER_WEEK)).agg(F.avg("actual")).scalar()
    overall = profile.agg(F.avg("profile")).scalar()
    level = F.coalesce(last_week / overall, F.lit(1.0))
    test = series.where(F.col("idx") >= start).withColumn("wh", week_hour)
    joined = test.join(profile, "wh", "left")
    forecast = F.greatest(F.coalesce(F.col("profile") * level, F.lit(0.0)), F.lit(0.0))
    return joined.select("hour_start", forecast.cast("double").alias("forecast"), F.col("actual").cast("bigint"))


def anomalous_traffic_hours(timed: DataFrame, threshold: float = 3.5) -> DataFrame:
    """(hour_start, hits, expected, robust_z, is_anomaly) for every site hour.

    An hour is compared with the same hour of the day over the whole span:
    expected is the median, spread is 1.4826 times the median absolute
    deviation, and |hits - expected| / spread above ``threshold`` flags it.
    """
    series = hourly_series(timed).checkpoint(eager=True).withColumn("hod", _site_hour("hour_start"))
    med = series.groupBy("hod").agg(F.percentile_approx("actual", 0.5, 10_000).alias("expected"))
    dev = series.join(med, "hod").withColumn("dev", F.abs(F.col("actual") - F.col("expected")))
    mad = dev.groupBy("hod").agg((F.percentile_approx("dev", 0.5, 10_000) * 1.4826).alias("spread"))
    scored = dev.join(mad, "hod").withColumn(
        "robust_z", (F.col("actual") - F.col("expected")) / F.greatest(F.col("spread"), F.lit(1.0))
    )
    return scored.select(
        "hour_start",
        F.col("actual").alias("hits"),
        F.col("expected").cast("double").alias("expected"),
        "robust_z",
        (F.abs("robust_z") > threshold).alias("is_anomaly"),
    )


# --- visitor segments --------------------------------------------------------------------

SEGMENT_SECTIONS = [name for name, _ in SECTIONS]


def visitor_segments_kmeans(log: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """(ip, segment, hits, top_section): k-means over each ip's share of
    requests per section (plus unclassified) and its log volume."""
    shares = [
        (F.count_if(F.col("section") == s) / F.count("*")).alias(f"s_{s}") for s in SEGMENT_SECTIONS
    ]
    profile = log.groupBy("ip").agg(
        F.count("*").alias("hits"),
        (F.count_if(F.col("section").isNull()) / F.count("*")).alias("s_none"),
        *shares,
    )
    cols = ["s_none"] + [f"s_{s}" for s in SEGMENT_SECTIONS]
    vec = VectorAssembler(inputCols=cols + ["log_hits"], outputCol="features")
    profile = profile.withColumn("log_hits", F.log1p("hits") / F.lit(10.0)).checkpoint(eager=True)
    data = vec.transform(profile)
    if profile.isEmpty():
        return profile.select("ip", F.lit(0).alias("segment"), "hits", F.lit("").alias("top_section"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(data)
    out = model.transform(data)
    top = F.greatest(*[F.struct(F.col(c).alias("v"), F.lit(c[2:]).alias("name")) for c in cols]).getField("name")
    return out.select("ip", "segment", "hits", top.alias("top_section"))
