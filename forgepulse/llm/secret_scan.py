"""Secrets in texts, found with a trigram inverted index and native expressions.

Each rule is a regular expression. The trigrams it cannot match without become
a Boolean query; an index from those trigrams to the texts that hold them
answers the query by intersecting postings, and only the candidates are
searched with the expression. Rules without mandatory trigrams search every
text. Spans count characters (code points), their end is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.expressions import let
from forgepulse.llm.trigram_queries import trigram_query


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``group`` has at least ``length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1
    any_case: bool = False


# Credentials assigned to a name, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, length=8, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# A private key from its BEGIN line to its END line. Without an END line, or with
# dashes before the lines as in a diff, it goes to the last line of Base64; header
# lines and quote or comment marks may stand in between. Possessive groups keep
# the matching of long keys from nesting.
_GAP = r"""(?:[\s>#*+|"',;]|\\[nr]|-(?!-))*+"""
_KEY_HEADERS = rf"(?:{_GAP}[A-Z][A-Za-z-]*+:\x20[^\n\\]*+)*+"
_KEY_LINES = rf"(?:{_GAP}[A-Za-z0-9+/]{{30,}}+=*+)++"
_LAST_LINE = r"""(?:["',;+\x20]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t>#*|"'-]*+[A-Za-z0-9+/]++=*+(?=["'\\]|\s*(?:\n|\Z)))?+"""
_KEY_END = r"-----END [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----"
PRIVATE_KEY = (rf"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----{_KEY_HEADERS}"
               rf"(?:[^-]*+{_KEY_END}|{_KEY_LINES}{_LAST_LINE}(?:{_GAP}-?{_KEY_END})?+)?+")

# Published token formats of common services, private keys and signed web tokens.
FORMAT_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("code_host", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_api", r"AIza[0-9A-Za-z_-]{35,}"),
    SecretRule("payment", r"(sk|rk)_live_[0-9A-Za-z]{16,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}"),
)

RULES = BASE_RULES + FORMAT_RULES


SPANS = "array<struct<start:int,end:int,kind:string>>"
# Matches whose positions are summed up in one go, so that a text with very
# many matches takes time in proportion to them.
CHUNK = 128


def _spans(text: Column, rule: SecretRule) -> Column:
    """Leftmost non-overlapping matches of a rule as (start, end, kind) structs.

    Splitting a text by the pattern gives the gaps between the same matches
    that extracting it gives, so running sums of both lengths are positions.
    """
    pattern = ("(?i)" if rule.any_case else "") + rule.pattern
    value = (lambda match: F.regexp_extract(match, pattern, rule.group)) if rule.group else (lambda match: match)
    steps = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")),
        lambda at: F.struct(F.length(at["gap"]).alias("gap"),
                            F.coalesce(F.length(at["match"]), F.lit(0)).alias("match"),
                            F.coalesce(F.length(value(at["match"])) >= rule.length, F.lit(False)).alias("found")))
    total = lambda lengths: F.aggregate(lengths, F.lit(0), lambda a, b: a + b)

    def add(state: Column, at: Column) -> Column:
        start, end = state["end"] + at["gap"], state["end"] + at["gap"] + at["match"]
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("end"), F.when(at["found"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def in_chunks(chunks: Column) -> Column:
        sums = F.transform(chunks, lambda chunk: total(F.transform(chunk, lambda at: at["gap"] + at["match"])))
        return let(sums, lambda sums: F.flatten(F.transform(chunks, lambda chunk, k: F.aggregate(
            chunk, F.struct(total(F.slice(sums, 1, k)).alias("end"), F.lit([]).cast(SPANS).alias("spans")),
            add, lambda state: state["spans"]))))

    found = let(steps, lambda steps: let(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / CHUNK).cast("int")),
                    lambda k: F.slice(steps, k * CHUNK + 1, F.lit(CHUNK))), in_chunks))
    return F.when(text.rlike(pattern), found).otherwise(F.lit([]).cast(SPANS))


def postings(documents: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """The inverted index: (trigram, _row_key) for every trigram that a rule asks for.

    ``_row_key`` hashes id and text. Rows that share a key share their postings,
    which can only add candidates.
    """
    wanted = sorted({t for rule in rules for needed in trigram_query(rule.pattern) or () for t in needed})
    held = let(F.lower("text"), lambda lowered: F.filter(
        F.array(*[F.when(F.contains(lowered, F.lit(t)), F.lit(t)) for t in wanted]), lambda t: t.isNotNull()))
    return documents.select(_row_key().alias("_row_key"), F.explode(held).alias("trigram"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def candidates(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Rows whose postings answer a rule's query: _row_key and the kinds to verify.

    The postings of an alternative are intersected by counting, per row, how
    many of its trigrams are present.
    """
    queries = [(rule.kind, needed) for rule in rules for needed in trigram_query(rule.pattern) or ()]
    held = F.collect_set("trigram").alias("held")
    kinds = F.array_distinct(F.filter(F.array(*[
        F.when(F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(needed))))) == len(needed), F.lit(kind))
        for kind, needed in queries]), lambda kind: kind.isNotNull()))
    return (index.groupBy("_row_key").agg(held).select("_row_key", kinds.alias("_to_verify"))
            .where(F.size("_to_verify") > 0))


def find_secrets(documents: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Adds ``secret_spans`` to documents: an array of (start, end, kind), by start.

    Spans of one kind never overlap, those of different kinds may; at equal
    starts they come in the order of the rules. Null and empty texts have no
    spans. Every row is kept, repeated rows and null ids included.
    """
    found = candidates(postings(documents, rules), rules)
    marked = documents.withColumn("_row_key", _row_key()).join(found, "_row_key", "left").drop("_row_key")
    text = F.coalesce("text", F.lit(""))
    nothing = F.lit([]).cast(SPANS)
    per_rule = [_spans(text, rule) if trigram_query(rule.pattern) is None else
                F.when(F.array_contains("_to_verify", rule.kind), _spans(text, rule)).otherwise(nothing)
                for rule in rules]
    order = F.array(*[F.lit(rule.kind) for rule in rules])
    ranked = F.transform(F.concat(*per_rule), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return marked.withColumn("secret_spans", spans).drop("_to_verify")


# Characters of a text that are redacted together.
PIECE = 4096


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap or touch give one mark.

    ``spans`` are sorted by start. The text is cut into pieces, so that the time
    grows with its length also when it is full of secrets.
    """
    def piece(chunk: Column, k: Column) -> Column:
        base = k * PIECE
        own = F.filter(spans, lambda s: (s["start"] >= base) & (s["start"] < base + PIECE))
        reached = F.coalesce(F.array_max(F.transform(F.filter(spans, lambda s: s["start"] < base), lambda s: s["end"])), F.lit(0))
        rest = lambda end: F.greatest(end - base, F.lit(0))

        def step(done: Column, span: Column) -> Column:
            gap = F.substring(chunk, rest(done["end"]) + 1, F.greatest(span["start"] - base - rest(done["end"]), F.lit(0)))
            fresh = (span["start"] > done["end"]) | (done["end"] == 0)
            return F.struct(F.greatest(done["end"], span["end"]).alias("end"),
                            F.when(fresh, F.concat(done["parts"], F.array(gap, F.lit(mark)))).otherwise(done["parts"]).alias("parts"))

        state = F.struct(reached.cast("int").alias("end"), F.lit([]).cast("array<string>").alias("parts"))
        return F.aggregate(own, state, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(chunk, rest(s["end"]) + 1, PIECE)))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, F.array_join(F.transform(pieces, piece), "")).otherwise(text)
