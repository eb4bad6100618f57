"""A learned classifier of actor logins: AI agent, automation bot or human.

The fixed login rules miss agents and bots that are not on their lists. This
model learns from hand-labelled logins, using the login text (the rule label,
suffixes and name tokens) and how the login behaves (volume, spread over
repositories and hours, the mix of event types). Features are computed from
distinct events, so repeated rows and row order do not change a login's
features or prediction.

The rules' verdict is one feature among others, so the model can contradict an
entry of the lists. It is trained on all labelled logins, so the listed agents
teach it what agents do (they review pull requests, bots do not), which is
what finds the agents and bots that no list names.

Feature building is one aggregation per login; training runs on the labelled
logins only; prediction is a distributed ``transform`` over every login.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions import actors, calendar

LABELS = ["ai_agent", "bot", "human"]

# Event types whose share of a login's events is a feature.
TYPE_SHARES = ["PushEvent", "PullRequestEvent", "IssueCommentEvent", "PullRequestReviewEvent",
               "PullRequestReviewCommentEvent", "WatchEvent", "ForkEvent", "CreateEvent",
               "IssuesEvent", "DeleteEvent", "ReleaseEvent"]

# Name fragments that hint at an automated or AI account.
NAME_HINTS = {
    "hint_bot": r"(?i)bot",
    "hint_ai": r"(?i)(^|[^a-z])ai([^a-z]|$)",
    "hint_agent": r"(?i)agent|pilot|assist|sweep|patch|coder|gpt|llm",
    "hint_ci": r"(?i)ci|action|deploy|release|stale|sonar|codecov|renovate|depend",
    "hint_digits": r"\d{2,}",
}

SEED = 20240401


def _share(count: Column, total: Column) -> Column:
    return F.coalesce(count.cast("double") / total, F.lit(0.0))


def login_features(events: DataFrame) -> DataFrame:
    """One feature row per distinct non-empty login of the event table."""
    distinct_events = (events.where(F.col("actor_login") != "")
                       .select("actor_login", "event_id", "event_type", "repo_name", "created_at")
                       .dropDuplicates())
    hour = calendar.utc_hour(F.col("created_at"))
    dow = calendar.utc_day_of_week(F.col("created_at"))
    per_login = distinct_events.groupBy("actor_login").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_name").alias("repos"),
        F.count_distinct("event_type").alias("types"),
        F.count_distinct(calendar.utc_date(F.col("created_at"))).alias("days"),
        F.count_distinct(hour).alias("hours"),
        F.count_if(~calendar.is_business_hour(hour)).alias("off_hours"),
        F.count_if(calendar.is_weekend(dow)).alias("weekend"),
        *[F.count_if(F.col("event_type") == t).alias(f"n_{t}") for t in TYPE_SHARES],
    )
    total = F.col("events")
    login = F.col("actor_login")
    rule = actors.actor_type(login)
    return per_login.select(
        "actor_login",
        F.log1p("events").alias("log_events"),
        F.log1p("repos").alias("log_repos"),
        F.col("types").cast("double").alias("types"),
        F.col("hours").cast("double").alias("hours"),
        _share(F.col("repos"), total).alias("repo_spread"),
        _share(F.col("events"), F.col("days")).alias("events_per_day"),
        _share(F.col("off_hours"), total).alias("off_hours_share"),
        _share(F.col("weekend"), total).alias("weekend_share"),
        *[_share(F.col(f"n_{t}"), total).alias(f"share_{t}") for t in TYPE_SHARES],
        *[F.when(rule == label, 1.0).otherwise(0.0).alias(f"rule_{i}")
          for i, label in enumerate(actors.ACTOR_TYPES)],
        F.when(rule.isin(actors.AI_AGENT_TYPES), 1.0).otherwise(0.0).alias("rule_ai"),
        F.when(rule.isin(actors.BOT_TYPES), 1.0).otherwise(0.0).alias("rule_bot"),
        F.when(login.endswith("[bot]"), 1.0).otherwise(0.0).alias("suffix_bot"),
        F.when(F.lower(login).endswith("[bot]"), 1.0).otherwise(0.0).alias("suffix_bot_any_case"),
        F.when(F.lower(login).endswith("-bot"), 1.0).otherwise(0.0).alias("suffix_dash_bot"),
        F.when(login != F.trim(login), 1.0).otherwise(0.0).alias("padded"),
        *[F.when(login.rlike(rx), 1.0).otherwise(0.0).alias(name) for name, rx in NAME_HINTS.items()],
        F.length(login).cast("double").alias("login_length"),
    )


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c != "actor_login"]


def build_pipeline(features: DataFrame, trees: int = 120, depth: int = 8,
                   subset: str = "sqrt") -> Pipeline:
    indexer = StringIndexer(inputCol="label", outputCol="label_index",
                            stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=feature_columns(features), outputCol="features")
    forest = RandomForestClassifier(labelCol="label_index", featuresCol="features",
                                    numTrees=trees, maxDepth=depth, seed=SEED,
                                    featureSubsetStrategy=subset)
    return Pipeline(stages=[indexer, assembler, forest])


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows of labelled logins, in a fixed order for a reproducible fit."""
    return (features.join(labels.select("actor_login", "label"), "actor_login", "inner")
            .orderBy("actor_login"))


def fit(features: DataFrame, labels: DataFrame) -> PipelineModel:
    """Train the forest on every labelled login."""
    return build_pipeline(features).fit(labelled(features, labels))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``predicted_label`` and its confidence ``score`` for every login."""
    scored = model.transform(features.withColumn("label", F.lit(LABELS[0])))
    probs = vector_to_array(F.col("probability"))
    index = F.col("prediction").cast("int")
    names = F.array(*[F.lit(x) for x in sorted(LABELS)])
    return scored.select(
        "actor_login",
        F.element_at(names, index + 1).alias("predicted_label"),
        F.element_at(probs, index + 1).alias("score"))


def cross_validate(features: DataFrame, labels: DataFrame, folds: int = 5,
                   min_events: int = 5) -> DataFrame:
    """Accuracy and per-label recall under k-fold cross-validation by login.

    Only labelled logins with at least ``min_events`` distinct events are
    scored. Folds come from a hash of the login, so a login is never in both
    the training and the test side.
    """
    data = labelled(features, labels).withColumn(
        "fold", F.pmod(F.xxhash64("actor_login"), F.lit(folds)))
    scored = None
    for k in range(folds):
        model = fit(features, data.where(F.col("fold") != k).select("actor_login", "label"))
        enough = F.col("log_events") >= float(math.log1p(min_events))
        test = data.where((F.col("fold") == k) & enough)
        part = predict(model, test.drop("fold", "label")).join(
            test.select("actor_login", "label"), "actor_login")
        scored = part if scored is None else scored.unionByName(part)
    hit = (F.col("predicted_label") == F.col("label")).cast("double")
    overall = scored.agg(F.avg(hit).alias("value")).select(
        F.lit("accuracy").alias("metric"), "value")
    recall = scored.groupBy("label").agg(F.avg(hit).alias("value")).select(
        F.concat(F.lit("recall_"), F.col("label")).alias("metric"), "value")
    return overall.unionByName(recall)


def rule_label(login: Column) -> Column:
    """The fixed rules' verdict in the classifier's labels."""
    kind = actors.actor_type(login)
    return (F.when(kind.isin(actors.AI_AGENT_TYPES), F.lit("ai_agent"))
            .when(kind.isin(actors.BOT_TYPES), F.lit("bot")).otherwise(F.lit("human")))


def rule_disagreements(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Logins whose learned label differs from the fixed rules', busiest first.

    ``predictions`` has one row per login; the event counts are one
    aggregate per login joined to it.
    """
    volume = events.groupBy("actor_login").agg(F.count(F.lit(1)).alias("events"))
    labelled = predictions.select(
        "actor_login", actors.actor_type(F.col("actor_login")).alias("rule_type"),
        rule_label(F.col("actor_login")).alias("rule_label"), "predicted_label", "score")
    return (labelled.where(F.col("rule_label") != F.col("predicted_label"))
            .join(volume, "actor_login", "left")
            .select("actor_login", "rule_type", "rule_label", "predicted_label", "score",
                    F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"))
            .orderBy(F.col("events").desc(), F.col("actor_login").asc()))
