r"""Personal data in texts: exact patterns, and weaker ones that several labelers vote on.

Addresses, numbers and cards with a strict form always count.  Looser spans are
candidates: phone numbers without a country code, written-out e-mail addresses,
account and identity numbers.  For each candidate, labelers look at its form, at
lists of known prefixes, and at the words before it, and vote for, against or
not at all.  Expectation-maximisation over all votes in the corpus estimates how
reliable each labeler is, without any labelled data.  The resulting
probabilities train the classifier of spans that decides, which also sees what a
span and its surroundings look like.

Votes and traits are few, so the corpus reaches the driver as counts of their
patterns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import fresh_name, per_row, stored

BASE_KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = ("local_phone", "written_email", "account", "identity")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: National phone number; e-mail address with its signs written out; bank account number; identity number.
LOOSE = {
    "local_phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{3,5})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])"),
    "written_email": re.compile(r"\b[A-Za-z0-9._-]{2,40} ?[\[(]at[\])] ?[A-Za-z0-9-]{2,40}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z]{2,20}){1,3}\b"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}\b"),
    "identity": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
}
LOOSE_HINT = re.compile(r"[0-9][ .)-]{1,2}[0-9]|[\[(]at[\])]|[A-Z]{2}[0-9]{2}")
#: Words that announce personal data, and words that announce other numbers.
CUES = re.compile(r"\b(?:phone|tel|telephone|call|fax|mobile|cell|contact|e-?mail|mail|write to|iban|account|konto|cuenta|compte|ssn|social security|appel\w*|telefon\w*|tel[eé]fono)\b", re.I)
OTHER_CUES = re.compile(r"\b(?:isbn|issn|order|version|part|item|model|serial|invoice|page|pages|no|nr|ref|id|rfc|doi|fig|table)\b\W*$", re.I)
CONTEXT = 40
LABELERS = ("form", "list", "cue", "other_cue", "run_on")
EM_STEPS = 50
SPANS = "array<struct<kind:string,start:int,end:int,votes:string>>"


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return text.translate(_NOT_DIGITS)


_NOT_DIGITS = {ord(c): None for c in " ().+-"}


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards in linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four strict kinds, each kind from left to right."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() > 15 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _votes(kind: str, text: str, start: int, end: int) -> str:
    """One sign per labeler: + for personal data, - against, 0 for no vote."""
    span, before = text[start:end], text[max(0, start - CONTEXT) : start]
    if kind == "account":
        moved = (span[4:] + span[:4]).replace(" ", "")
        form = int("".join(str(int(c, 36)) for c in moved)) % 97 == 1
    elif kind == "identity":
        form = span[:3] not in ("000", "666") and span[0] != "9" and span[4:6] != "00" and span[-4:] != "0000"
    else:
        form = kind == "written_email" or 9 <= len(_digits(span)) <= 12
    listed = {"account": span[:2] in ("DE", "FR", "ES", "GB", "IT", "NL", "AT", "BE", "CH", "PL", "PT", "IE"), "written_email": span.lower().endswith(("com", "org", "net", "edu", "de", "fr", "es", "info")), "local_phone": span[0] in "(0"}.get(kind)
    return "".join((
        "+" if form else "-",
        "0" if listed is None else "+" if listed else "0",
        "+" if CUES.search(before) else "0",
        "-" if OTHER_CUES.search(before) else "0",
        "-" if re.search(r"[0-9][\W_]{1,2}$", before) or re.match(r"[\W_]{1,2}[0-9]", text[end : end + 3]) else "0",
    ))


def _traits(text: str, start: int, end: int) -> str:
    """What the span and its surroundings look like: its length, what separates its parts, what is around it."""
    span, before = text[start:end], text[max(0, start - 2) : start].rstrip(" ")
    return "".join((
        "sml"[(end - start > 12) + (end - start > 20)],
        "p" if "(" in span else "." if "." in span else "-" if "-" in span else "_" if " " in span else "0",
        ":" if before[-1:] in (":", "=") else "(" if before[-1:] in ("(", "[", "<") else "^" if before[-1:] in ("", "\n") else "0",
        "$" if text[end : end + 1] in ("", "\n") else "." if text[end] in ".,;)" else "0",
    ))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans that don't overlap, in order."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a < merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def _overlaps(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    i = bisect_left(taken, (end,))
    return i > 0 and taken[i - 1][1] > start


def candidate_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Strict spans, without votes, and loose ones that don't overlap them, with votes and traits."""
    base = base_spans(text)
    found = [(*span, "") for span in base]
    if LOOSE_HINT.search(text):
        taken = _merged([(a, b) for _, a, b in base])
        for kind, pattern in LOOSE.items():
            free = [m.span() for m in pattern.finditer(text) if not _overlaps(taken, *m.span())]
            found += [(kind, a, b, _votes(kind, text, a, b) + _traits(text, a, b)) for a, b in free]
            taken = _merged([*taken, *free])
    return found


def _spans(text: Column) -> Column:
    return per_row(lambda t: (candidate_spans(t),), f"found {SPANS}", text)["found"]


@dataclass
class SpanModel:
    """Reliability of each labeler, as the chance of each vote on other spans and on personal data; and accepted patterns."""

    reliability: np.ndarray
    accepted: list[tuple[str, str]]


def fit_span_model(patterns: dict[tuple[str, str], int]) -> SpanModel:
    """Estimate reliabilities from counts of (kind, votes), then train the span classifier on the estimates."""
    if not patterns:
        return SpanModel(np.full((2, len(LABELERS), 3), 1 / 3), [])
    keys = sorted(patterns)
    counts = np.array([patterns[k] for k in keys], float)
    votes = np.array([["-0+".index(v) for v in k[1][: len(LABELERS)]] for k in keys])
    traits = [list(enumerate(k[1][len(LABELERS) :])) for k in keys]
    known_traits = sorted({t for ts in traits for t in ts})
    kinds = np.array([LOOSE_KINDS.index(k[0]) for k in keys])
    belief = 1 / (1 + np.exp(-1.5 * (votes - 1).sum(axis=1)))
    for _ in range(EM_STEPS):
        sides = np.stack([1 - belief, belief]) * counts
        chance = np.array([[[side[votes[:, i] == v].sum() + 1 + 2 * (v == 2 * s) for v in range(3)] for i in range(len(LABELERS))] for s, side in enumerate(sides)])
        chance /= chance.sum(axis=2, keepdims=True)
        prior = np.array([(sides[1][kinds == k].sum() + 1) / (counts[kinds == k].sum() + 2) for k in range(len(LOOSE_KINDS))])[kinds]
        odds = np.log(prior / (1 - prior)) + sum(np.log(chance[1, i, votes[:, i]] / chance[0, i, votes[:, i]]) for i in range(len(LABELERS)))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    has_trait = np.array([[t in ts for t in known_traits] for ts in traits]).reshape(len(keys), -1)
    x = np.c_[np.eye(len(LOOSE_KINDS))[kinds], (votes == 2), (votes == 0), has_trait].astype(float)
    solution = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps of a logistic regression on the estimated labels
        p = 1 / (1 + np.exp(-np.clip(x @ solution, -30, 30)))
        slope = x.T @ (counts * (belief - p)) - solution
        solution += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1]), slope)
    return SpanModel(chance, [k for k, odds in zip(keys, x @ solution, strict=True) if odds > 0])


def _accepted(rows: DataFrame, spans: str) -> Column:
    """The spans that count, by start; ``rows`` must be stored, for their votes are counted first."""
    votes = rows.select(F.explode(spans).alias("s")).where("s.votes != ''").groupBy("s.kind", "s.votes").count()
    model = fit_span_model({(r.kind, r.votes): r["count"] for r in votes.collect()})
    patterns = F.array(*(F.lit(f"{kind} {votes}") for kind, votes in model.accepted)).cast("array<string>")
    return F.filter(spans, lambda s: (s["votes"] == "") | F.array_contains(patterns, F.concat_ws(" ", s["kind"], s["votes"])))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data of every whole text, one row per input row.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of those
    spans) and spans (of all kinds), each as kind:start:end in characters,
    grouped by kind.  NULL and empty texts have none.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), _spans(F.col(text_col)).alias("found")), "personal-data")
    of_kind = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    base = F.filter("found", lambda s: s["votes"] == "")
    return rows.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(_accepted(rows, "found")).alias("spans"),
    )


def _mask(text: str, spans: list[dict]) -> str:
    """The text with its spans replaced by their kind; where spans overlap, one label stands for all."""
    parts, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            parts += [text[at : s["start"]], f"<{s['kind'].upper()}>"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


def _masked(text: Column, spans: Column) -> Column:
    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_mask(t, list(s)) if isinstance(t, str) and s is not None and len(s) else t for t, s in zip(texts, found, strict=True)], dtype=object)

    return masked(text, spans)


def mask_personal_data(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The same rows with personal data in the text replaced by labels such as <EMAIL>, and the length brought up to date."""
    spans = fresh_name(docs, "personal_data")
    rows = stored(docs.withColumn(spans, _spans(F.col(text_col))), "personal-data-rows")
    masked = rows.withColumn(text_col, _masked(F.col(text_col), _accepted(rows, spans)))
    if length_col in docs.columns:
        changed = F.when(F.size(spans) > 0, F.length(text_col)).otherwise(F.col(length_col))
        masked = masked.withColumn(length_col, changed.cast(docs.schema[length_col].dataType))
    return masked.select(*(F.col(f"`{c}`") for c in docs.columns))
