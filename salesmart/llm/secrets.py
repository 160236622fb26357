r"""Find secrets such as passwords and access keys in texts, through a trigram index.

Each rule's pattern implies trigrams that any match must hold: ``AKIA[A-Z]+``
needs ``aki`` and ``kia``. An inverted index from those trigrams to documents
gives, by intersection, the few documents where a rule can match, and only they
are searched with its pattern. A pattern without such trigrams is searched for
everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import only_keys, row_key

_MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlaps, whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned passwords and tokens, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: A key runs on to its END line or, if that is missing, to the end of its base64 text.
_KEY_MARGIN = r"""(?:\\[nr]|[\s>#|*"',;\\])*+"""
_KEY_TEXT = (
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_KEY_MARGIN}(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*+)*+"
    rf"(?:(?:{_KEY_MARGIN}[A-Za-z0-9+/]{{20,}}+={{0,2}})++"
    rf"(?:{_KEY_MARGIN}[A-Za-z0-9+/]{{1,19}}+={{0,2}}(?=[\"',;]*[^\S\n]*(?:\n|\Z)))?)?)"
)
#: Tokens of code hosts, web services and chats, signed web tokens, and private keys.
SERVICE_RULES = (
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("web_api", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + _KEY_TEXT),
)


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of a parsed pattern can match, or None if they are many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(x[0]) == "LITERAL" for x in value):
        return {chr(x[1]).lower() for x in value}
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        parts = [_sequence(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind == "MAX_REPEAT" and value[1] == 1:
        inner = _sequence(value[2])
        return inner and inner | {""}
    return None


def _sequence(nodes: Sequence[tuple]) -> set[str] | None:
    found = {""}
    for node in nodes:
        following = _strings(node)
        if following is None or len(found) * len(following) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in following}
    return found


def required_trigrams(pattern: str) -> list[list[set[str]]]:
    """Trigrams, in lower case, that a text with a match of ``pattern`` holds.

    Of every inner list at least one set must be there in full. The result is
    empty if the pattern requires no trigram.
    """
    runs, nodes = [{""}], list(regex_parser.parse(pattern))
    for node in nodes:
        following = _strings(node)
        if following is None or len(runs[-1]) * len(following) > _MOST_STRINGS:
            runs.append({""})
        else:
            runs[-1] = {a + b for a in runs[-1] for b in following}
    choices = [[{x[i : i + 3] for i in range(len(x) - 2)} for x in sorted(run)] for run in runs if min(map(len, run)) >= 3]
    return [[x for x in sets if not any(y < x for y in sets)] for sets in choices]


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (trigram, row_key) of the given trigrams in the texts of ``docs`` (row_key, text)."""
    low = F.lower("text")
    held = F.array_compact(F.array(*(F.when(low.contains(x), F.lit(x)) for x in trigrams)))
    return docs.select("row_key", F.explode(held).alias("trigram"))


def _candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """row_key and the kinds of the rules that can match there."""

    def holds(rule: Rule) -> Column:
        clauses = []
        for choices in required_trigrams(rule.pattern):
            complete = [F.size(F.array_except(F.array(*map(F.lit, sorted(x))), "held")) == 0 for x in choices]
            clauses.append(reduce(Column.__or__, complete))
        return reduce(Column.__and__, clauses)

    held = postings.groupBy("row_key").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*(F.when(holds(rule), F.lit(rule.kind)) for rule in rules)))
    return held.select("row_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule, place: int) -> Column:
    """Places of the rule's matches in ``text``: what lies between matches tells where each one starts."""
    matches, secrets = (F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(x)) for x in (0, rule.group))
    parts = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), matches.alias("match"), secrets.alias("secret"))
    kind = "array<struct<start: int, place: int, end: int, kind: string>>"

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(F.length(part["secret"]) >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.cast(kind).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
    found = F.aggregate(parts, start, step, lambda done: done["spans"])
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(F.array().cast(kind))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """doc_id, row_key and spans of every row of ``docs`` (doc_id, text).

    ``spans`` holds start, end (exclusive, both in characters) and kind of all
    matches, in order of start and then of ``rules``. A null text is empty.
    Repeated rows are reported each. ``docs`` is read several times, so pass a
    stored table.
    """
    docs = docs.select("doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    places = {rule: place for place, rule in enumerate(rules)}
    indexed = [rule for rule in rules if required_trigrams(rule.pattern)]
    everywhere = [rule for rule in rules if rule not in indexed]
    trigrams = sorted({x for rule in indexed for choices in required_trigrams(rule.pattern) for choice in choices for x in choice})

    none = F.array().cast("array<struct<start: int, place: int, end: int, kind: string>>")
    found = docs.select("doc_id", "row_key", F.concat(none, *(_spans(rule, places[rule]) for rule in everywhere)).alias("spans"))
    if indexed:
        candidates = _candidates(trigram_index(docs, trigrams), indexed).checkpoint()
        texts = only_keys(docs.select("row_key", "text"), candidates, "row_key").join(candidates, "row_key").dropDuplicates(["row_key"])
        searched = [F.when(F.array_contains("kinds", rule.kind), _spans(rule, places[rule])).otherwise(none) for rule in indexed]
        verified = texts.select("row_key", F.concat(*searched).alias("more")).where(F.size("more") > 0)
        found = found.join(verified, "row_key", "left").select("doc_id", "row_key", F.concat("spans", F.coalesce("more", none)).alias("spans"))
    ordered = F.transform(F.array_sort("spans"), lambda x: F.struct(x["start"], x["end"], x["kind"]))
    return found.select("doc_id", "row_key", ordered.alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", rules: Sequence[Rule] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other columns and rows stay.

    Spans that overlap are replaced together. A null text stays null.
    """
    keyed = docs.withColumn("_key", row_key())
    secrets = find_secrets(docs, rules).where(F.size("spans") > 0).dropDuplicates(["row_key"]).select(F.col("row_key").alias("_key"), F.col("spans").alias("_spans"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        text = F.when(span["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), text.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cleaned = F.aggregate("_spans", start, step, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return keyed.join(secrets, "_key", "left").withColumn("text", F.when(F.isnull("_spans"), F.col("text")).otherwise(cleaned)).select(*docs.columns)
