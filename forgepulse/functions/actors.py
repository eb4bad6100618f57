"""Actor classification by fixed login rules.

Matching is exact and case-sensitive. ``[bot]`` is literal text and ``%`` in
``pyup%[bot]`` is a literal character, not a wildcard. The first matching rule
wins; a login that matches none, including ``''`` and NULL, is ``Human``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# AI coding agent families and their exact logins, in rule order.
AI_AGENT_LOGINS = [
    ("Claude", ["Claude", "claude[bot]", "Claude[bot]"]),
    ("Copilot", ["Copilot", "copilot[bot]", "github-copilot[bot]",
                 "copilot-pull-request-review[bot]"]),
    ("Cursor", ["cursor[bot]"]),
    ("CodeRabbit", ["coderabbitai[bot]", "coderabbitai-qa[bot]", "coderabbitaidev[bot]"]),
    ("Lovable", ["lovable-dev[bot]"]),
    ("Gemini", ["gemini[bot]", "gemini-code-assist[bot]"]),
    ("ChatGPT", ["chatgpt[bot]"]),
]

# Dependency-update bots: any login starting with this prefix, or one of the
# exact logins below.
DEPENDENCY_BOT_PREFIX = "dependabot"
DEPENDENCY_BOT_LOGINS = ["renovate[bot]", "greenkeeper[bot]", "pyup-bot", "pyup%[bot]"]

# Build, deploy and merge automation.
CICD_BOT_LOGINS = [
    "github-actions[bot]", "vercel[bot]", "netlify[bot]", "circleci[bot]",
    "travis-ci[bot]", "pull[bot]", "mergify[bot]", "pytorch-bot[bot]",
    "kennethreitz-release-bot",
]

# Security scanning, coverage and image-optimisation bots.
SECURITY_QUALITY_BOT_LOGINS = [
    "snyk-bot", "codecov-io[bot]", "codecov[bot]", "coveralls[bot]", "imgbot", "imgbot[bot]",
]

# Any other login ending with this literal suffix is some other bot.
BOT_SUFFIX = "[bot]"

AI_AGENT_TYPES = [label for label, _ in AI_AGENT_LOGINS]
BOT_TYPES = ["Dependabot", "CI/CD Bot", "Security/Quality Bot", "Other Bot"]
HUMAN_TYPE = "Human"
# AI agents that people found and no rule lists.
OTHER_AI_TYPE = "Other AI"
ACTOR_TYPES = AI_AGENT_TYPES + BOT_TYPES + [HUMAN_TYPE]

ALL_AI_LOGINS = [login for _, logins in AI_AGENT_LOGINS for login in logins]


def is_ai_agent(login: Column) -> Column:
    """True exactly for the logins of the seven AI agent families; never NULL."""
    return F.coalesce(login.isin(ALL_AI_LOGINS), F.lit(False))


def actor_type(login: Column) -> Column:
    """One of the twelve actor labels, first matching rule wins."""
    rules: list[tuple[Column, str]] = [
        (login.isin(logins), label) for label, logins in AI_AGENT_LOGINS
    ]
    rules += [
        (login.startswith(DEPENDENCY_BOT_PREFIX) | login.isin(DEPENDENCY_BOT_LOGINS), "Dependabot"),
        (login.isin(CICD_BOT_LOGINS), "CI/CD Bot"),
        (login.isin(SECURITY_QUALITY_BOT_LOGINS), "Security/Quality Bot"),
        (login.endswith(BOT_SUFFIX), "Other Bot"),
    ]
    expr = None
    for condition, label in rules:
        # A NULL login makes every condition NULL, which does not match.
        expr = F.when(condition, label) if expr is None else expr.when(condition, label)
    return expr.otherwise(HUMAN_TYPE)
