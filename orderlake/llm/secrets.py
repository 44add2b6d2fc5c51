r"""Secrets in texts, found through a trigram inverted index.

Every rule is a regular expression.  From its literal parts follows a Boolean
query: one of several sets of trigrams must be present wherever the rule can
match.  The index holds a posting for each document and each trigram that some
query names.  Intersecting the postings gives the candidates of a rule, and only
those are searched with the expression.  A rule without a mandatory trigram,
such as runs of hexadecimal digits, searches every text.

All of it is DataFrame functions, with no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import fresh_name, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Credentials with a form of their own: private key blocks, signed web tokens and tokens with issuer prefixes.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"(?:ghp|gho|ghs|ghu)_[A-Za-z0-9]{36,}"),
)
#: Alternatives that a query may have before the rest of an expression is left out of it.
MAX_ALTERNATIVES = 64


def _literals(nodes, before: list[tuple[tuple[str, ...], str]]) -> list[tuple[tuple[str, ...], str]]:
    """Extend alternatives, each the literals ended so far and the one still growing, by what ``nodes`` must contain."""
    ended = lambda alternatives: [((*done, run), "") for done, run in alternatives]
    for kind, value in nodes:
        if kind is kinds.LITERAL:
            before = [(done, run + chr(value).lower()) for done, run in before]
        elif kind is kinds.SUBPATTERN:
            before = _literals(value[-1], before)
        elif kind is kinds.BRANCH and len(value[1]) * len(before) <= MAX_ALTERNATIVES:
            before = [x for branch in value[1] for x in _literals(branch, before)]
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1) and 2 * len(before) <= MAX_ALTERNATIVES:
            before = [*before, *_literals(value[2], before)]
        elif kind is kinds.MAX_REPEAT and value[0] > 0:
            before = ended(_literals(value[2], before))
        else:
            before = ended(before)
    return before


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which is in every text that ``pattern`` matches; empty if nothing is mandatory."""
    found = {
        frozenset(literal[i : i + 3] for literal in (*done, run) for i in range(len(literal) - 2))
        for done, run in _literals(parser.parse(pattern), [((), "")])
    }
    return [] if frozenset() in found else sorted((a for a in found if not any(b < a for b in found)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """The inverted index: one row (trigram, doc_id) for each of the trigrams that a text has in any case."""
    lowered = docs.select(F.col(id_col).alias("doc_id"), F.lower(F.col(text_col)).alias("lowered"))
    present = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def rule_candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]], id_col: str, text_col: str) -> DataFrame:
    """Documents whose postings satisfy a query: doc_id and the kinds that may match there."""
    terms = [(kind, f"{kind}/{i}", len(query), t) for kind, sets in queries.items() for i, query in enumerate(sets) for t in sorted(query)]
    index = postings(docs, sorted({t[3] for t in terms}), id_col, text_col)
    wanted = docs.sparkSession.createDataFrame(terms, "kind string, query string, needed int, trigram string")
    met = index.join(F.broadcast(wanted), "trigram").groupBy("doc_id", "kind", "query", "needed").agg(F.count_distinct("trigram").alias("met"))
    return met.where("met = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("maybe"))


#: Matches whose places are added up together; long lists are added up block by block.
BLOCK = 200
SPANS = "array<struct<start:int,rule:int,kind:string,end:int>>"


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches that don't overlap, as (start, order, kind, end); starts add up from the text between matches."""
    pattern = F.lit(rule.pattern)
    whole, part = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))
    none = F.array().cast(SPANS)

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        spans = F.when(F.length(piece["part"]) >= rule.least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def block(pieces: Column, first: Column) -> Column:
        return F.aggregate(F.slice(pieces, first, BLOCK), F.struct(F.lit(0).alias("at"), none.alias("spans")), step)

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), s["rule"].alias("rule"), s["kind"].alias("kind"), (s["end"] + by).alias("end")))

    # One-element arrays name a value, so that it is computed once and not for each block.
    blocks = F.transform(F.array(pieces), lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda first: block(p, first)))[0]
    begins = lambda b: F.aggregate(b, F.array(F.lit(0)), lambda at, x: F.concat(at, F.array(F.element_at(at, -1) + x["at"])))
    placed = F.transform(F.array(blocks), lambda b: F.zip_with(b, F.slice(begins(b), 1, F.size(b)), lambda x, by: moved(x["spans"], by)))[0]
    return F.when(text.rlike(rule.pattern), F.flatten(placed)).otherwise(none)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every whole text, one row per input row.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of
    those three kinds) and spans (of all kinds), each span as kind:start:end in
    characters, by start.  NULL and empty texts have none.  Rows that share an
    id, or have none, are searched each on its own text.
    """
    rules = (*BASE_RULES, *MORE_RULES)
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    maybe = fresh_name(docs, "maybe")
    candidates = rule_candidates(docs, {k: q for k, q in queries.items() if q}, id_col, text_col)
    candidates = stored(candidates, "secret-candidates").select(F.col("doc_id").alias("candidate"), F.col("maybe").alias(maybe))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.join(candidates, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast(SPANS)
    found = {
        r.kind: F.when(F.array_contains(maybe, r.kind), _spans(F.col("text"), r, i)).otherwise(none) if queries[r.kind] else _spans(F.col("text"), r, i)
        for i, r in enumerate(rules)
    }
    rows = rows.select("doc_id", *(spans.alias(kind) for kind, spans in found.items()))
    base = [r.kind for r in BASE_RULES]
    return rows.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(_joined(F.array_sort(F.concat(*base))), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat(*found))).alias("spans"),
    )
