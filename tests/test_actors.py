from pyspark.sql import functions as F

from forgepulse.functions import actors
from forgepulse.operators import staging

# Every listed login and the label the rules give it.
LISTED = {
    "Claude": "Claude", "claude[bot]": "Claude", "Claude[bot]": "Claude",
    "Copilot": "Copilot", "copilot[bot]": "Copilot", "github-copilot[bot]": "Copilot",
    "copilot-pull-request-review[bot]": "Copilot",
    "cursor[bot]": "Cursor",
    "coderabbitai[bot]": "CodeRabbit", "coderabbitai-qa[bot]": "CodeRabbit",
    "coderabbitaidev[bot]": "CodeRabbit",
    "lovable-dev[bot]": "Lovable",
    "gemini[bot]": "Gemini", "gemini-code-assist[bot]": "Gemini",
    "chatgpt[bot]": "ChatGPT",
    "dependabot[bot]": "Dependabot", "renovate[bot]": "Dependabot",
    "greenkeeper[bot]": "Dependabot", "pyup-bot": "Dependabot", "pyup%[bot]": "Dependabot",
    "github-actions[bot]": "CI/CD Bot", "vercel[bot]": "CI/CD Bot", "netlify[bot]": "CI/CD Bot",
    "circleci[bot]": "CI/CD Bot", "travis-ci[bot]": "CI/CD Bot", "pull[bot]": "CI/CD Bot",
    "mergify[bot]": "CI/CD Bot", "pytorch-bot[bot]": "CI/CD Bot",
    "kennethreitz-release-bot": "CI/CD Bot",
    "snyk-bot": "Security/Quality Bot", "codecov-io[bot]": "Security/Quality Bot",
    "codecov[bot]": "Security/Quality Bot", "coveralls[bot]": "Security/Quality Bot",
    "imgbot": "Security/Quality Bot", "imgbot[bot]": "Security/Quality Bot",
}

# Near misses: none of them is an AI agent.
NEAR_MISSES = {
    "claude": "Human",
    "COPILOT[bot]": "Other Bot",
    "dependabot-preview[bot]": "Dependabot",
    "dependabotfan": "Dependabot",
    "pyup-x[bot]": "Other Bot",
    "swa-runner-app[bot]": "Other Bot",
    "robot": "Human",
    " Copilot": "Human",
    "Copilot ": "Human",
    "cursor[Bot]": "Human",
    "": "Human",
}


def classify(spark, logins):
    df = spark.createDataFrame([(x,) for x in logins], "actor_login string")
    rows = df.select("actor_login", actors.actor_type(F.col("actor_login")).alias("t"),
                     actors.is_ai_agent(F.col("actor_login")).alias("ai")).collect()
    return {r["actor_login"]: (r["t"], r["ai"]) for r in rows}


def test_listed_logins(spark):
    got = classify(spark, list(LISTED))
    for login, label in LISTED.items():
        assert got[login][0] == label, login
        assert got[login][1] == (label in actors.AI_AGENT_TYPES), login


def test_near_misses(spark):
    got = classify(spark, list(NEAR_MISSES))
    for login, label in NEAR_MISSES.items():
        assert got[login] == (label, False), login


def test_null_login_is_human_and_never_null(spark):
    df = spark.createDataFrame([(None,)], "actor_login string")
    row = df.select(actors.actor_type(F.col("actor_login")).alias("t"),
                    actors.is_ai_agent(F.col("actor_login")).alias("ai")).first()
    assert (row["t"], row["ai"]) == ("Human", False)


def test_fifteen_ai_logins_and_twelve_labels():
    assert len(actors.ALL_AI_LOGINS) == 15
    assert len(actors.ACTOR_TYPES) == 12


def test_classify_actors_one_row_per_login(spark):
    df = spark.createDataFrame([("a",), ("a",), ("Copilot",), ("",)], "actor_login string")
    out = staging.classify_actors(df).collect()
    assert sorted(r["actor_login"] for r in out) == ["", "Copilot", "a"]
