"""Scoring requests: parse the submitted form, pick and validate the model,
encode with its dictionaries, predict, present, recommend and log.

Every step is a projection or a join with the fixed-size model catalog or
action rules, so the same expressions serve a batch table and a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import recipe
from ..functions.text import INTEGER_PATTERN, map_values, norm_text, parse_decimal, strip_ws, utc_date
from ..sources.bundles import active_model_id, load_model, model_catalog
from ..sources.sinks import read_or_none
from .prepare import gender_expr

FORM_TEXT = ["gender", "age", "nationality", "product", "product_detail"]
REQUEST_FIELDS = [*FORM_TEXT, *recipe.FORM_CHECKBOXES]
PARSED_COLUMNS = ["request_id", "error", "gender", "age", "nationality", "product",
                  *recipe.FORM_CHECKBOXES]
SCORED_COLUMNS = ["request_id", "model_id", "error", "risk_level", "display", "p_high",
                  "p_low", "pct_high", "pct_low"]


def first_copies(requests: DataFrame) -> DataFrame:
    """One row per request_id: its copy with the earliest ingested_at, plus ``copies``.

    Retries are identical apart from ``ingested_at``; the aggregation is partial
    on the map side, so retries collapse before the shuffle.
    """
    cols = [c for c in requests.columns if c != "request_id"]
    agg = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*cols), "ingested_at").alias("_first"),
        F.count("*").alias("copies"))
    return agg.select("request_id", *[F.col("_first." + c).alias(c) for c in cols], "copies")


def request_error(gender="gender", age="age", nationality="nationality",
                  product="product") -> Column:
    """The form's validation error: first missing required field, then a bad age."""
    fields = {"gender": gender, "age": age, "nationality": nationality, "product": product}
    age_int = _age_int(F.col(age))
    err = None
    for name in recipe.FORM_REQUIRED:
        cond = F.col(fields[name]).isNull()
        err = (F.when(cond, F.lit(f"missing:{name}")) if err is None
               else err.when(cond, F.lit(f"missing:{name}")))
    bad_age = age_int.isNull() | (age_int < 1)
    return err.when(bad_age, F.lit("age"))


def _age_int(age: Column) -> Column:
    return F.when(age.rlike(INTEGER_PATTERN), strip_ws(age).try_cast("int"))


def parse_requests(requests: DataFrame, deduplicate: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Typed form fields and the validation error of each distinct request, and the
    ``carry`` columns as they are."""
    src = first_copies(requests) if deduplicate else requests
    err = request_error()
    return src.select(
        "request_id", err.alias("error"), "gender",
        F.when(err.isNull(), _age_int(F.col("age"))).alias("age"),
        "nationality", "product",
        *[F.col(c).isNotNull().cast("int").alias(c) for c in recipe.FORM_CHECKBOXES], *carry)


def _key(c: str) -> Column:
    return F.upper(strip_ws(F.col(c)))


def attach_models(parsed: DataFrame, requests_model: Column, models: DataFrame,
                  codes: DataFrame) -> DataFrame:
    """Add the chosen model's catalog entry (as struct ``m``) and ``model_id``.

    The model is the request's own, else the active one. The catalog has one row
    per saved bundle, a fixed-size table, so it is broadcast.
    """
    catalog = model_catalog(models, codes)
    chosen = F.coalesce(requests_model, active_model_id(models))
    with_id = parsed.withColumn("model_id", chosen)
    cat = F.broadcast(catalog.select("model_id", F.struct(*catalog.columns).alias("m")))
    return with_id.join(cat, "model_id", "left")


def feature_vector(m: Column) -> Column:
    """The eleven features of a parsed request in training order, using bundle ``m``."""
    exprs = []
    for f in recipe.FEATURES:
        if f in recipe.ENCODED_FEATURES:
            exprs.append(F.coalesce(F.element_at(m[f"{f}_codes"], _key(f)), F.lit(0))
                         .cast("double"))
        elif f == "age":
            exprs.append(((F.coalesce(F.col("age").cast("double"), F.lit(0.0)) - m["age_mean"])
                          / m["age_scale"]).cast("double"))
        else:
            exprs.append(F.col(f).cast("double"))
    return F.array(*exprs)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def prediction_columns(m: Column, features: Column) -> list[Column]:
    """margin, risk_level, probabilities, p_high, p_low for bundle ``m``."""
    margin = m["intercept"] + dot(m["coefficients"], features)
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    code = F.when(margin > 0, F.lit(1)).otherwise(F.lit(0))
    level = F.coalesce(F.element_at(m["risk_by_code"], code), F.lit(recipe.UNDEFINED_CLASS))
    probs = F.transform_values(
        m["risk_level_codes"],
        lambda _, c: F.when(c == 1, p1).when(c == 0, F.lit(1.0) - p1).otherwise(F.lit(0.0)))
    return [margin.alias("margin"), level.alias("risk_level"), probs.alias("probabilities"),
            F.coalesce(F.element_at(probs, F.lit(recipe.HIGH)), F.lit(0.0)).alias("p_high"),
            F.coalesce(F.element_at(probs, F.lit(recipe.LOW)), F.lit(0.0)).alias("p_low")]


def encode_requests(requests: DataFrame, models: DataFrame, codes: DataFrame) -> DataFrame:
    """Valid requests with a usable model: request_id, model_id, m (bundle), features."""
    parsed = parse_requests(requests).join(
        first_copies(requests).select("request_id", F.col("model_id").alias("_asked")),
        "request_id")
    with_model = attach_models(parsed, F.col("_asked"), models, codes)
    ok = with_model.where(F.col("error").isNull() & F.col("m.usable"))
    return ok.select("request_id", "model_id", "m", *PARSED_COLUMNS[2:],
                     feature_vector(F.col("m")).alias("features")).drop("error")


def encode_request_features(requests: DataFrame, models: DataFrame, codes: DataFrame
                            ) -> DataFrame:
    return encode_requests(requests, models, codes).select("request_id", "model_id", "features")


def predict_requests(requests: DataFrame, models: DataFrame, codes: DataFrame) -> DataFrame:
    enc = encode_requests(requests, models, codes)
    return enc.select("request_id", "model_id",
                      *prediction_columns(F.col("m"), F.col("features")))


def present(p_high: Column, p_low: Column, level: Column) -> list[Column]:
    """Display label and percentages rounded half-even to two places."""
    labels = F.create_map(*[F.lit(x) for kv in recipe.DISPLAY_LABELS.items() for x in kv])
    return [F.coalesce(F.element_at(labels, level), level).alias("display"),
            F.bround(p_high * 100, 2).alias("pct_high"), F.bround(p_low * 100, 2).alias("pct_low")]


def score_parsed(parsed_with_model: DataFrame) -> DataFrame:
    """Score rows that carry ``error``, ``model_id`` and bundle ``m``."""
    err = F.coalesce(F.col("error"),
                     F.when(F.col("m").isNull() | ~F.coalesce(F.col("m.usable"), F.lit(False)),
                            F.lit("model")))
    with_err = parsed_with_model.withColumn("error", err)
    ok = F.col("error").isNull()
    feats = feature_vector(F.col("m"))
    cols = prediction_columns(F.col("m"), feats)
    by_name = dict(zip(["margin", "risk_level", "probabilities", "p_high", "p_low"], cols))
    level = F.when(ok, by_name["risk_level"])
    p_high = F.when(ok, by_name["p_high"])
    p_low = F.when(ok, by_name["p_low"])
    scored = with_err.select("*", level.alias("risk_level"), p_high.alias("p_high"),
                             p_low.alias("p_low"))
    return scored.select("*", *present(F.col("p_high"), F.col("p_low"), F.col("risk_level")))


def score_requests(requests: DataFrame, models: DataFrame, codes: DataFrame,
                   deduplicate: bool = True) -> DataFrame:
    """Presented result or error for every distinct request: ``SCORED_COLUMNS`` plus
    the request's own fields (``age_text`` and raw checkboxes ``_box_*``) for the
    prediction log and reports."""
    src = first_copies(requests) if deduplicate else requests
    err = request_error()
    passthrough = [c for c in src.columns
                   if c not in ("model_id", "age", *recipe.FORM_CHECKBOXES)]
    parsed = src.select(
        *passthrough, F.col("model_id").alias("_asked"), F.col("age").alias("age_text"),
        err.alias("error"), F.when(err.isNull(), _age_int(F.col("age"))).alias("age"),
        *[F.col(c).alias(f"_box_{c}") for c in recipe.FORM_CHECKBOXES],
        *[F.col(c).isNotNull().cast("int").alias(c) for c in recipe.FORM_CHECKBOXES])
    with_model = attach_models(parsed, F.col("_asked"), models, codes)
    return score_parsed(with_model)


def score_with_model(requests: DataFrame, models: DataFrame, codes: DataFrame, model_id: int
                     ) -> DataFrame:
    """Every distinct request under one model, whichever it asks for: request_id, error,
    features, risk_level, p_high, p_low. An incomplete model is refused."""
    load_model(models, codes, model_id)
    scored = score_requests(requests.withColumn("model_id", F.lit(model_id).cast("long")), models, codes)
    features = F.when(F.col("error").isNull(), feature_vector(F.col("m")))
    return scored.select("request_id", "error", features.alias("features"), "risk_level", "p_high", "p_low")


def score_cleaned(requests: DataFrame, models: DataFrame, codes: DataFrame) -> DataFrame:
    """Requests scored after their answers were cleaned like the training data, next to the
    plain score's ``plain_risk_level``; ``changed`` tells whether the two differ."""
    def known(field: str, synonyms: dict[str, str], other: str) -> Column:
        value = map_values(norm_text(field), synonyms)
        return F.when(F.map_contains_key(F.col(f"m.{field}_codes"), value), value).otherwise(other)

    plain = score_requests(requests, models, codes)
    gender = gender_expr("gender")
    kept = [c for c in recipe.FORM_CHECKBOXES if c not in ("senior", "migrant")]
    clean = plain.select(
        "request_id", "model_id", "m", F.col("risk_level").alias("plain_risk_level"), "age", *kept,
        F.coalesce("error", F.when(gender.isNull(), "gender")).alias("error"), gender.alias("gender"),
        known("nationality", recipe.NATIONALITY_SYNONYMS, recipe.NATIONALITY_OTHER).alias("nationality"),
        known("product", recipe.PRODUCT_SYNONYMS, recipe.PRODUCT_OTHER).alias("product"),
        (F.col("age") > recipe.SENIOR_AGE).cast("int").alias("senior"))
    clean = clean.withColumn("migrant", (F.col("nationality") == recipe.MIGRANT_NATIONALITY).cast("int"))
    return score_parsed(clean).select(
        "request_id", "model_id", "error", "risk_level", "p_high", "p_low", "plain_risk_level",
        (F.col("risk_level") != F.col("plain_risk_level")).alias("changed"))


def score_raw_records(records: DataFrame, models: DataFrame, codes: DataFrame,
                      model_id: int | None = None) -> DataFrame:
    """Registry records scored as they stand: flags are numbers and nothing is cleaned.

    Unknown categories and flags that are no number count as 0, and a missing age as the
    model's mean. No rows if the model, by default the active one, is not usable.
    """
    number = {c: parse_decimal(c) for c in recipe.FORM_CHECKBOXES if c != "migrant"}
    rows = records.select(
        "record_id", "gender", "nationality", "product", parse_decimal("age").alias("age"),
        *[F.coalesce(n - n % 1, F.lit(0.0)).alias(c) for c, n in number.items()], F.lit(0).alias("migrant"))
    chosen = active_model_id(models) if model_id is None else F.lit(model_id).cast("long")
    m = F.col("m")
    scored = (attach_models(rows, chosen, models, codes).where("m.usable")
              .withColumn("age", F.coalesce("age", "m.age_mean")))
    scored = scored.select("record_id", "model_id", "m", feature_vector(m).alias("features"))
    return scored.select("record_id", "model_id", "features", *prediction_columns(m, F.col("features"))).select(
        "record_id", "model_id", "features", "risk_level", "p_high", "p_low")


def attach_recommendations(predicted: DataFrame, rules: DataFrame) -> DataFrame:
    """Follow-up actions of each request's risk level, in their listed order.

    ``action_rules`` is a fixed-size table, so it is broadcast."""
    return predicted.select("request_id", "risk_level").join(
        F.broadcast(rules), "risk_level").select(
        "request_id", "risk_level", "position", "action", "follow_up")


def unseen_request_values(requests: DataFrame, models: DataFrame, codes: DataFrame
                          ) -> DataFrame:
    """Request values missing from the model's dictionaries (silently coded 0)."""
    enc = encode_requests(requests, models, codes)
    entries = [F.struct(F.lit(f).alias("feature"), _key(f).alias("value"),
                        F.map_contains_key(F.col(f"m.{f}_codes"), F.coalesce(_key(f), F.lit("")))
                        .alias("known"))
               for f in recipe.ENCODED_FEATURES]
    long = enc.select("request_id", "model_id", F.inline(F.array(*entries)))
    unseen = long.where(~F.col("known") | F.col("value").isNull())
    return unseen.groupBy("model_id", "feature", "value").agg(
        F.count("*").alias("n"), F.min("request_id").alias("first_request_id"))


def prediction_log_rows(scored: DataFrame) -> DataFrame:
    """Scored requests without error, in the prediction log's text layout."""
    ok = scored.where(F.col("error").isNull())
    box = {c: F.when(F.col(f"_box_{c}").isNotNull(), F.lit("Si")).otherwise(F.lit("No"))
           for c in recipe.FORM_CHECKBOXES}
    return ok.select(
        F.col("received_at").alias("logged_at"), "request_id", "model_id", "gender",
        F.col("age_text").alias("age"),
        *[box[c].alias(c) for c in ["senior", "disability", "conflict_victim", "indigenous",
                                     "lgbtiq", "association"]],
        "product", "nationality", "product_detail",
        F.when(F.col("_box_migrant").isNotNull(), F.lit("1")).otherwise(F.lit("0"))
        .alias("migrant"),
        "risk_level", F.col("pct_high").alias("prob_vulnerable"))


def append_prediction_log(scored: DataFrame, log: DataFrame) -> DataFrame:
    """New log rows: scored requests whose request_id is not yet in the log."""
    logged = log.select("request_id").where(F.col("request_id").isNotNull())
    return prediction_log_rows(scored).join(logged, "request_id", "left_anti").select(
        "logged_at", "request_id", "model_id", "gender", "age", "senior", "disability",
        "conflict_victim", "indigenous", "lgbtiq", "association", "product", "nationality",
        "product_detail", "migrant", "risk_level", "prob_vulnerable")


class PredictionLogSink:
    """An append-only prediction log table that never takes a request_id twice.

    New rows are checked against the ids already in the stored log (and in any
    earlier log passed as ``previous``); each append lands in its own folder,
    written completely before it becomes visible under the log path.
    """

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame | None:
        return read_or_none(self.spark, self.path)

    def append(self, rows: DataFrame, previous: DataFrame | None = None) -> int:
        known = [df.select("request_id") for df in (self.read(), previous) if df is not None]
        fresh = rows.where(F.col("request_id").isNotNull())
        for ids in known:
            fresh = fresh.join(ids.where(F.col("request_id").isNotNull()), "request_id",
                               "left_anti")
        fresh = fresh.dropDuplicates(["request_id"]).select(*rows.columns)
        fresh.write.mode("append").parquet(self.path)
        return self.read().count()


def request_error_summary(scored: DataFrame) -> DataFrame:
    """Invalid requests per UTC day, channel and error, with their share of the day's."""
    counts = scored.groupBy(utc_date("received_at").alias("day"), "channel", "error").agg(
        F.count("*").alias("n"))
    w = Window.partitionBy("day", "channel")
    return (counts.withColumn("share", F.col("n") / F.sum("n").over(w))
            .where(F.col("error").isNotNull()))


def late_request_report(requests: DataFrame) -> DataFrame:
    """Per UTC day and channel: requests, late arrivals (over an hour), worst lag, retries."""
    per_request = requests.groupBy("request_id").agg(
        F.min_by(F.struct("received_at", "channel"), "ingested_at").alias("_f"),
        F.min("ingested_at").alias("first_ingested"), F.count("*").alias("copies"))
    lag = (F.unix_micros("first_ingested") - F.unix_micros("_f.received_at")) / F.lit(1e6)
    return per_request.select(utc_date("_f.received_at").alias("day"),
                              F.col("_f.channel").alias("channel"), lag.alias("lag"),
                              "copies").groupBy("day", "channel").agg(
        F.count("*").alias("requests"), F.count_if(F.col("lag") > 3600).alias("late"),
        F.max("lag").alias("max_lag_s"), F.sum(F.col("copies") - 1).cast("long").alias("retries"))


def valid_options(models: DataFrame, codes: DataFrame) -> DataFrame:
    """(model_id, feature, position, option) the scoring form may offer per model."""
    feats = models.select("model_id", F.posexplode("features").alias("_pos", "feature"))
    dict_opts = codes.where(F.col("feature").isin(recipe.ENCODED_FEATURES)).select(
        "model_id", "feature", (F.col("code") + 1).cast("int").alias("position"),
        F.col("value").alias("option"))
    flag_opts = [(f, 1, "0") for f in recipe.BINARY_FEATURES] + \
                [(f, 2, "1") for f in recipe.BINARY_FEATURES] + [("age", 1, recipe.AGE_HINT)]
    fixed = models.sparkSession.createDataFrame(
        flag_opts, "feature string, position int, option string")
    with_dict = feats.join(dict_opts, ["model_id", "feature"])
    with_fixed = feats.join(F.broadcast(fixed), "feature")
    return (with_dict.select("model_id", "feature", "position", "option")
            .unionByName(with_fixed.select("model_id", "feature", "position", "option")))


def feature_importance(models: DataFrame, codes: DataFrame) -> DataFrame:
    """Features of each usable model ranked by the magnitude of their coefficient."""
    catalog = model_catalog(models, codes).where(F.col("usable"))
    pairs = catalog.select("model_id", F.posexplode(F.arrays_zip(
        F.col("features").alias("feature"), F.col("coefficients").alias("coefficient")))
        .alias("position", "fc"))
    w = Window.partitionBy("model_id").orderBy(F.desc("magnitude"), F.asc("position"))
    out = pairs.select("model_id", F.col("fc.feature").alias("feature"),
                       F.col("fc.coefficient").alias("coefficient"),
                       F.abs("fc.coefficient").alias("magnitude"), "position")
    return out.select(
        "model_id", "feature", "coefficient", "magnitude",
        F.row_number().over(w).cast("int").alias("rank"),
        F.when(F.col("coefficient") > 0, F.lit("raises Bajo"))
        .when(F.col("coefficient") < 0, F.lit("raises Alto")).otherwise(F.lit("none"))
        .alias("direction"))


def score_registry(prepared: DataFrame, models: DataFrame, codes: DataFrame,
                   model_ids: list[int]) -> DataFrame:
    """Prediction of each listed usable model for every prepared record, with the
    record's rule-based label coded by that model's dictionary.

    The model ids are a short list taken from the fixed-size model table, so each
    record is paired with them through a broadcast equi-join on model_id.
    """
    catalog = model_catalog(models, codes).where(F.col("usable") & F.col("model_id").isin(
        [int(i) for i in model_ids]))
    cat = F.broadcast(catalog.select("model_id", F.struct(*catalog.columns).alias("m")))
    ids = F.array(*[F.lit(int(i)).cast("long") for i in model_ids]) if model_ids else \
        F.array().cast("array<bigint>")
    paired = prepared.withColumn("model_id", F.explode(ids)).join(cat, "model_id")
    feats = feature_vector(F.col("m"))
    margin = F.col("m.intercept") + dot(F.col("m.coefficients"), feats)
    return paired.select(
        "record_id", "model_id",
        F.element_at(F.col("m.risk_level_codes"), F.col("risk_level")).cast("int").alias("label"),
        F.when(margin > 0, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("p1"),
        margin.alias("margin"))
