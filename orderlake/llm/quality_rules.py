"""Quality rules: fixed limits on word statistics, and robust outliers per language and source.

The statistics of each text become a vector of roughly normal values.  For each
language and source the minimum-covariance-determinant estimate gives a centre
and a covariance that junk can't pull away: each concentration step refits both
on the three quarters of documents nearest to the last fit.  A document whose
Mahalanobis distance is too large is rejected.

Few documents say little about their group, and a single one nothing but itself.
Each fit is therefore drawn towards the one of its language, and that towards
the one of all documents, the more the fewer documents it has.

A step needs one aggregation.  Documents are counted and summed by group and
distance class, so a source with a third of all rows reaches the fit as a few
dozen sums per task.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import WHITE_SPACE, fresh_name, per_row, stored, utf8

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, capitals long, marks long"
#: Features of the outlier test and the least spread each is given, so that groups without any variation still allow some.
FEATURES = {"word_length": 0.12, "symbols": 0.12, "capitals": 0.10, "marks": 0.15}
#: Share of a group's documents that each fit uses, and what makes the covariance of that share fit all of them.
CORE_SHARE, CORE_SCALE = 0.75, 1.5
STEPS = 3
#: Documents from which on a group's own covariance, and its own centre, count more than those of the fit above it.
PRIOR_DOCUMENTS, PRIOR_CENTRE = 50, 10
MAX_DISTANCE = 4.5
#: Squared distances are counted in classes of a quarter power of two.
CLASSES = 96
#: Parts of a group that meet their fit in different tasks, so that one large source doesn't load one task.
SALTS = 32
_WEIGHTS = np.random.default_rng(8).integers(1, 2**63, WINDOW_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CAPITALS, _MARKS = string.ascii_uppercase.encode(), string.punctuation.encode()


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``window`` words that occur twice or more, the first time included."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - window + 1
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys += hashes[i : i + n] * _WEIGHTS[i]
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return 0
    starts = order[np.r_[same, False] | np.r_[False, same]]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges)[:-1] > 0).sum())


def word_statistics(text: str) -> tuple[int, ...]:
    """The values of STATISTICS for one text."""
    data = utf8(text)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(data) - len(data.translate(None, _CAPITALS)),
        len(data) - len(data.translate(None, _MARKS)),
    )


def _base_failed(s: str) -> Column:
    n, repeated = F.col(f"{s}.n_words"), F.col(f"{s}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)


def _features(s: str) -> dict[str, Column]:
    """Shares per word or character, transformed so that clean texts spread about normally."""
    words, chars = F.greatest(F.col(f"{s}.n_words"), F.lit(1)), F.greatest(F.col(f"{s}.word_chars"), F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col(f"{s}.n_symbols") / words),
        "capitals": F.sqrt(F.col(f"{s}.capitals") / chars),
        "marks": F.sqrt(F.col(f"{s}.marks") / words),
    }


def _squared_distance(x: list[Column], fit: str = "") -> Column:
    """Mahalanobis distance to the fit in columns m0.. and p00.. (upper half of the precision matrix), or in those fields of ``fit``."""
    total = F.lit(0.0)
    for i in range(len(x)):
        for j in range(i, len(x)):
            apart = (x[i] - F.col(f"{fit}m{i}")) * (x[j] - F.col(f"{fit}m{j}"))
            total = total + F.col(f"{fit}p{i}{j}") * apart * (1 if i == j else 2)
    return F.greatest(total, F.lit(0.0))


UPPER = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
_CENTRE, _COVARIANCE = [f"m{i}" for i in range(len(FEATURES))], [f"v{i}{j}" for i, j in UPPER]
_PRECISION = [f"p{i}{j}" for i, j in UPPER]
#: The group of all documents.
ALL = "all"


def _inverse(upper: np.ndarray) -> np.ndarray:
    """Upper halves of the precision matrices for upper halves of covariances, one a row, with the least spread added."""
    full = np.zeros((len(upper), len(FEATURES), len(FEATURES)))
    for k, (i, j) in enumerate(UPPER):
        full[:, i, j] = full[:, j, i] = upper[:, k]
    inverse = np.linalg.inv(full + np.diag(np.square(list(FEATURES.values()))))
    return np.stack([inverse[:, i, j] for i, j in UPPER], axis=1)


def _refit(sums: pd.DataFrame) -> pd.DataFrame:
    """Centre, precision and covariance of one group's nearest CORE_SHARE, from its sums by distance class."""
    sums = sums.sort_values("class")
    n = sums["n"].to_numpy(float)
    before = np.cumsum(n) - n
    core = sums[before < CORE_SHARE * n.sum()]
    count = float(core["n"].sum())
    centre = np.array([core[f"s{i}"].sum() / count for i in range(len(FEATURES))])
    covariance = np.array([core[f"s{i}{j}"].sum() / count - centre[i] * centre[j] for i, j in UPPER]) * CORE_SCALE * count / (count + PRIOR_DOCUMENTS)
    values = [*centre, *_inverse(covariance[None])[0], *covariance, count]
    return pd.DataFrame([[sums["grp"].iloc[0], sums["above"].iloc[0], *values]], columns=["grp", "above", *_CENTRE, *_PRECISION, *_COVARIANCE, "count"])


def _drawn_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Draw each group's fit towards its language's, after that towards the one of all documents."""
    for rows in batches:
        centre, covariance = (rows[[f"all_{c}" for c in names]].to_numpy(float) for names in (_CENTRE, _COVARIANCE))
        for level in ("lang_", ""):
            n = rows[[f"{level}count"]].to_numpy(float)
            centre = (n * rows[[level + c for c in _CENTRE]].to_numpy(float) + PRIOR_CENTRE * centre) / (n + PRIOR_CENTRE)
            covariance = rows[[level + c for c in _COVARIANCE]].to_numpy(float) + covariance * PRIOR_DOCUMENTS / (n + PRIOR_DOCUMENTS)
        yield pd.DataFrame(np.c_[centre, _inverse(covariance)], columns=_CENTRE + _PRECISION).assign(grp=rows["grp"].to_numpy())


def robust_fits(vectors: DataFrame) -> DataFrame:
    """One row per ``grp`` with the centre and precision of its minimum-covariance-determinant estimate, drawn towards that of its ``lang``."""
    x = list(FEATURES)

    def group(grp: Column, above: Column) -> Column:
        return F.struct(grp.alias("grp"), above.alias("above"))

    lang, everything = F.concat(F.lit("lang"), "lang"), F.lit(ALL)
    levels = F.array(group(everything, everything), group(lang, everything), group(F.concat(F.lit("group"), "grp"), lang))
    vectors = vectors.select(F.inline(levels), *x)
    start = {f"m{i}": F.percentile_approx(c, 0.5, 1000) for i, c in enumerate(x)}
    start |= {f"p{i}{j}": F.lit(1 / FEATURES[x[i]] ** 2 if i == j else 0.0) for i, j in UPPER}
    fits = vectors.groupBy("grp").agg(*(c.alias(k) for k, c in start.items()))
    schema = "grp string, above string, " + ", ".join(f"{k} double" for k in [*_CENTRE, *_PRECISION, *_COVARIANCE, "count"])
    salts = F.when(F.col("grp") == ALL, 8 * SALTS).otherwise(SALTS)
    salted = vectors.withColumn("salt", F.pmod(F.xxhash64(*x), salts).cast("int"))
    for _ in range(STEPS):
        distance = F.least(F.floor(4 * F.log2(1 + 16 * _squared_distance([F.col(c) for c in x]))), F.lit(CLASSES)).cast("int")
        near = salted.join(fits.select("grp", *start).withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1))), ["grp", "salt"]).withColumn("class", distance)
        sums = [F.min("above").alias("above"), F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(f"s{i}") for i, c in enumerate(x))]
        sums += [F.sum(F.col(x[i]) * F.col(x[j])).alias(f"s{i}{j}") for i, j in UPPER]
        fits = near.groupBy("grp", "class").agg(*sums).groupBy("grp").applyInPandas(_refit, schema)
    fits = stored(fits, "quality-group-fits")

    def named(level: str) -> DataFrame:
        return fits.select(*(F.col(c).alias(f"{level}_{c}") for c in ("grp", *_CENTRE, *_COVARIANCE, "count")))

    groups = fits.where(F.col("grp").startswith("group")).withColumn("grp", F.expr("substring(grp, 6)"))
    joined = groups.join(named("lang"), F.col("above") == F.col("lang_grp")).join(F.broadcast(named("all").where(F.col("all_grp") == ALL)))
    return joined.mapInPandas(_drawn_together, ", ".join(f"{c} double" for c in _CENTRE + _PRECISION) + ", grp string").select("grp", *_CENTRE, *_PRECISION)


def _judged(rows: DataFrame, statistics: str, lang_col: str, source_col: str, names: dict[str, str]) -> DataFrame:
    """Add the columns ``names`` gives for base_failed, distance and kept; ``rows`` must be stored."""
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in (lang_col, source_col))
    group = F.concat_ws("\n", lang, source)
    vectors = rows.where(~_base_failed(statistics)).select(group.alias("grp"), lang.alias("lang"), *(c.alias(k) for k, c in _features(statistics).items()))
    fits = stored(robust_fits(vectors), "quality-fits")
    key = fresh_name(rows, "grp")
    fits = fits.select(F.col("grp").alias(key), F.struct(*fits.columns[1:]).alias(names["distance"]))
    joined = rows.withColumn(key, group).join(fits, key, "left")
    fit = names["distance"]
    distance = F.sqrt(_squared_distance(list(_features(statistics).values()), f"{fit}."))
    judged = joined.withColumn(fit, distance).withColumn(names["base_failed"], _base_failed(statistics))
    return judged.withColumn(names["kept"], ~F.col(names["base_failed"]) & (F.coalesce(F.col(fit), F.lit(0.0)) <= MAX_DISTANCE)).drop(key)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Word statistics and the verdict on every whole text, one row per input row.

    Columns: doc_id, the statistics, base_failed (too few words, or too many in
    repeated passages), distance (Mahalanobis, NULL where nothing could be
    fitted) and kept.  NULL texts have no words and fail.  Rows with a NULL
    language or source form groups of their own.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), per_row(word_statistics, STATISTICS, F.col(text_col)).alias("s"))
    judged = _judged(stored(rows, "quality"), "s", "lang", "source", {k: k for k in ("base_failed", "distance", "kept")})
    return judged.select("doc_id", "s.*", "base_failed", "distance", "kept")


def drop_low_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns."""
    statistics = fresh_name(docs, "word_statistics")
    rows = stored(docs.withColumn(statistics, per_row(word_statistics, STATISTICS, F.col(text_col))), "quality-rows")
    names = {k: fresh_name(rows, f"quality_{k}") for k in ("base_failed", "distance", "kept")}
    return _judged(rows, statistics, lang_col, source_col, names).where(F.col(names["kept"])).select(*(F.col(f"`{c}`") for c in docs.columns))
