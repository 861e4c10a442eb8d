"""Find credentials in texts through a trigram inverted index.

Each rule is a regular expression.  From it follows a Boolean query over
trigrams: any text that matches holds all trigrams of at least one of the
rule's literal strings.  An inverted index lists, for every trigram that some
rule names, the documents that hold it; intersecting the lists leaves the
candidates, and only those are searched with the rule itself.  A rule without
a mandatory trigram (a bare run of hexadecimal digits) searches every text.

All of it is DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as token
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.common import block_sums, let, text_key, total_before, with_text

MASK = "[secret]"


@dataclass(frozen=True)
class Rule:
    """``pattern``'s last group ``value`` (0: the whole match) ends the match and is the secret itself;
    matches whose value has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


ASSIGN = Rule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    value=2,
    least=6,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
KEY_BLOCK = Rule("key_block", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]+")
WEB_TOKEN = Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+")
RULES = (*BASE_RULES, KEY_BLOCK, WEB_TOKEN)

MOST_STRINGS = 64


def _strings(nodes) -> set[str] | None:
    """Every string that the parsed expression can match; None if there are too many to list."""
    found = {""}
    for node in nodes:
        more = _strings_of(*node)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def _strings_of(kind, value) -> set[str] | None:
    if kind is token.LITERAL:
        return {chr(value).lower()}
    if kind is token.IN and all(k is token.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is token.SUBPATTERN:
        return _strings(value[-1])
    if kind is token.BRANCH:
        parts = [_strings(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is token.MAX_REPEAT and value[1] == 1:
        inner = _strings(value[2])
        return None if inner is None else inner | {""} if value[0] == 0 else inner
    return None


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Lower-case trigram sets of which a matching text holds at least one set whole; empty if there is no such condition.

    The longest stretch of the expression that matches a short list of strings decides."""
    stretches, run = [], {""}
    for node in parser.parse(pattern):
        more = _strings_of(*node)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a in run for b in more}
        else:
            stretches.append(run)
            run = more or {""}
    best = max([*stretches, run], key=lambda s: min(map(len, s)))
    if min(map(len, best)) < 3:
        return []
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, text_key, rules): the documents whose trigrams meet each rule's query, by intersected postings."""
    clauses = [
        (r, c, gram, len(grams))
        for r, rule in enumerate(rules)
        for c, grams in enumerate(trigram_query(rule.pattern))
        for gram in sorted(grams)
    ]
    wanted = docs.sparkSession.createDataFrame(clauses, "rule int, clause int, trigram string, needed int")
    trigrams = F.array(*[F.lit(g) for g in sorted({c[2] for c in clauses})])
    held = let(F.lower("text"), lambda text: F.filter(trigrams, lambda g: F.contains(text, g)))
    postings = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.explode(held).alias("trigram")).distinct()
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "text_key", "rule", "clause")
        .agg(F.count("*").alias("held"), F.first("needed").alias("needed"))
        .where("held = needed")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(row, text, rules): every row of ``docs``, whole, beside the rules it is a candidate for."""
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("doc_id").alias("id"),
        text_key(F.col("text")).alias("key"),
    )
    found = candidates(docs, rules)
    same = rows["key"].eqNullSafe(found["text_key"]) & rows["id"].eqNullSafe(found["doc_id"])
    return rows.join(found, same, "left").select("row", "text", "rules")


def _applies(rule: Rule, position: int) -> Column:
    """Whether the rule can match this row's text."""
    listed = F.coalesce(F.array_contains("rules", position), F.lit(False)) if trigram_query(rule.pattern) else F.lit(True)
    return listed & F.col("text").rlike(rule.pattern)


def _matches(text: Column, rule: Rule) -> Column:
    """gaps: the texts around the matches; found: the matches; values: their secret parts."""
    every = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    return F.struct(
        F.split(text, rule.pattern, -1).alias("gaps"), every(0).alias("found"), every(rule.value).alias("values")
    )


def _spans(text: Column, rule: Rule, position: int) -> Column:
    """Array of (start, kind, end) in code points."""

    def place(m: Column) -> Column:
        steps = F.transform(m["found"], lambda x, i: (F.length(x) + F.length(F.get(m["gaps"], i))).cast("long"))
        return let(steps, lambda s: let(block_sums(s), lambda blocks: located(m, total_before(s)(blocks))))

    def located(m: Column, before) -> Column:
        spans = F.transform(
            m["found"],
            lambda x, i: let(
                before(i) + F.length(F.get(m["gaps"], i)),
                lambda start: F.struct(
                    start.alias("start"),
                    F.lit(position).alias("kind"),
                    (start + F.length(x)).alias("end"),
                    F.length(F.get(m["values"], i)).alias("size"),
                ),
            ),
        )
        return F.transform(F.filter(spans, lambda s: s["size"] >= rule.least), lambda s: s.dropFields("size"))

    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return F.when(_applies(rule, position), let(_matches(text, rule), place)).otherwise(none)


def _joined(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    write = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), write), ",")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``found``, an array of (start, kind, end), kind being the rule's position.

    A null text counts as empty and has no secrets.  Matches of one rule do not
    overlap; those of different rules may.  Repeated rows get equal results."""
    rows = _with_candidates(docs, rules)
    parts = [_spans(F.col("text"), rule, k) for k, rule in enumerate(rules)]
    return rows.select(F.col("row.doc_id").alias("doc_id"), F.concat(*parts).alias("found"))


def report(found: DataFrame, rules: tuple[Rule, ...] = RULES, base: int = len(BASE_RULES)) -> DataFrame:
    """Counts of the first ``base`` rules, a digest of their spans, and all spans as text."""
    of = lambda k: F.filter("found", lambda s: s["kind"] == k)
    own = F.filter("found", lambda s: s["kind"] < base)
    counts = [F.size(of(k)).cast("long").alias(f"n_{rules[k].kind}") for k in range(base)]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(own, rules), 256).alias("base_sha256"), _joined(F.col("found"), rules).alias("spans")
    )


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret value in ``text`` replaced by a mask; other texts, nulls included, stay as they are.

    The name before an assigned value stays, so that the sentence remains readable."""

    def masked(text: Column, rule: Rule) -> Column:
        def rebuilt(m: Column) -> Column:
            hide = lambda x, value: F.when(
                F.length(value) >= rule.least,
                F.concat(F.substring(x, F.lit(1), F.length(x) - F.length(value)), F.lit(MASK)),
            ).otherwise(x)
            kept = F.transform(m["found"], lambda x, i: F.concat(F.get(m["gaps"], i), hide(x, F.get(m["values"], i))))
            return F.concat(F.array_join(kept, ""), F.element_at(m["gaps"], -1))

        return let(_matches(text, rule), rebuilt)

    rows = _with_candidates(docs, rules)
    for k, rule in enumerate(rules):
        rows = rows.withColumn("text", F.when(_applies(rule, k), masked(F.col("text"), rule)).otherwise(F.col("text")))
    return with_text(rows.withColumn("text", F.when(F.col("row.text").isNotNull(), F.col("text"))), docs.columns)
