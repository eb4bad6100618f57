"""Counting newly found AI agents in all of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions import actors
from forgepulse.operators import marts, staging
from forgepulse.plans.build import TABLE_SPECS, mart_table
from forgepulse.sources import sinks
from forgepulse.sources.versions import key_of


def new_agents(labels: DataFrame) -> DataFrame:
    """Logins that people labelled as AI agents and the login rules do not know."""
    return labels.where((F.col("label") == "ai_agent") & ~actors.is_ai_agent(F.col("actor_login"))).select("actor_login").distinct()


def with_new_agents(stg: DataFrame, agents: DataFrame) -> DataFrame:
    """The staging view with the given logins as AI agents of type ``Other AI``."""
    found = F.col("_found").isNotNull()
    return (stg.join(agents.withColumn("_found", F.lit(True)), "actor_login", "left")
            .withColumn("is_ai_agent", F.col("is_ai_agent") | found)
            .withColumn("actor_type", F.when(found, actors.OTHER_AI_TYPE).otherwise(F.col("actor_type")))
            .select(*stg.columns))


def adopt_new_agents(spark: SparkSession, table: str, marts_folder: str, labels: DataFrame) -> DataFrame:
    """Count hand-labelled AI agents in the stored AI agent mart; the AI share before and after, per date.

    Only dates with events of new agents are rewritten, all in one step.
    """
    old = staging.staged_events(sinks.read_event_table(spark, table))
    agents = new_agents(labels)
    stg = with_new_agents(old, agents)
    is_new = F.col("actor_type") == actors.OTHER_AI_TYPE
    ai_before, ai_after = F.count_if(F.col("is_ai_agent") & ~is_new), F.count_if("is_ai_agent")
    share = lambda n: F.round(F.try_divide(F.col(n).cast("double"), F.col("total_events")) * 100.0, 2)
    report = stg.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"), F.count_distinct(F.when(is_new, F.col("actor_login"))).alias("new_agents"),
        ai_before.alias("ai_events_before"), ai_after.alias("ai_events_after")).select(
        "*", share("ai_events_before").alias("ai_percentage_before"), share("ai_events_after").alias("ai_percentage_after"))

    days = [r["event_date"] for r in stg.where(is_new).select("event_date").distinct().collect()]
    if days:
        spec = next(s for s in TABLE_SPECS if s.name == "ai_agent_stats")
        stored = mart_table(spark, marts_folder, spec)
        rows = marts.ai_agent_stats(stg.where(F.col("event_date").isin(days)))
        # A second run finds these rows in place and writes nothing.
        held = stored.read(rows.schema).where(F.col("stats_date").isin(days)).select(*rows.columns)
        if rows.exceptAll(held).limit(1).count() or held.exceptAll(rows).limit(1).count():
            change = sinks.stage_dates(rows, stored, list(spec.cluster_columns))
            parts = stored.staged(change)
            stored.publish({key_of(d): parts[key_of(d)] for d in days}, change)
    return report
