"""Text statistics and robust multivariate outliers per language and source.

A few plain rules reject hopeless texts. The others are judged by how unusual their statistics
are among texts of the same language and source. Mean and covariance come from the minimum
covariance determinant: the half of a group whose covariance has the smallest determinant, so
that bad texts can't widen the estimate that should expose them. It is found by concentration
steps: take the half nearest to the current estimate, estimate anew, repeat. Every step is one
grouped sum over a narrow table, pre-aggregated before its shuffle, so a source with a third of
all rows is no special case. A group's estimate is blended with that of its language, and this with
that of all texts, the more so the fewer texts it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.llm.storage import stored
from huddle.llm.text import Texts, hash_spans, mix, per_text, spans, text_blocks, windows, words

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CONTINUES = (np.arange(256) & 0xC0) == 0x80

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _counts(per_item: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(per_item)])
    return total[first[1:]] - total[first[:-1]]


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of several texts: is it equal to an earlier one of its text, and does it occur there more than once."""
    keys = mix(hashes + mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    later, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    return later, repeated


def text_statistics(texts: Texts) -> list[np.ndarray]:
    """The ``STATISTICS`` of each text."""
    data, bounds = texts.data, texts.bounds
    starts, ends, hashes, first = words(texts)
    points = np.concatenate([[0], np.cumsum(~_CONTINUES[data])])
    line_starts, line_ends, _ = spans(data != 10, bounds)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_owner = np.searchsorted(bounds, line_starts, "right") - 1
    dup_lines, _ = _repeats(hash_spans(data, line_starts, line_ends), line_owner)
    window, owner, at = windows(hashes, first, 3)
    _, repeated = _repeats(window, owner)
    covered = np.zeros(len(hashes) + 1, bool)
    for i in range(3):
        covered[at[repeated] + i] = True
    return [
        np.diff(first),
        _counts(points[ends] - points[starts], first),
        _counts(_SYMBOL[data], bounds),
        np.bincount(line_owner[dup_lines], minlength=len(texts)),
        _counts(covered[:-1], first),
    ]


def with_statistics(docs: DataFrame, id_col: str, text_col: str, group_cols: list[str]) -> DataFrame:
    """``(id, groups..., STATISTICS)`` for each row of ``docs``; null texts have no words."""

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                same = [batch.column(i).slice(texts.first_row, len(texts)) for i in (0, *range(2, batch.num_columns))]
                found = [pa.array(x.astype(np.int64)) for x in text_statistics(texts)]
                yield pa.RecordBatch.from_arrays([*same, *found], names=["id", *groups, *STATISTICS])

    groups = [f"group_{i}" for i in range(len(group_cols))]
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(g) for c, g in zip(group_cols, groups, strict=True)]
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *named)
    return source.mapInArrow(run, ", ".join(["id long", *[f"{g} string" for g in groups], *[f"{s} long" for s in STATISTICS]]))


#: What a deviation of one unit means: 5% in mean word length, and steps in the square roots of the
#: shares of symbols and of repeated words. One unit is added to a group's own spread, so that a group
#: of texts without any symbol or repeated word doesn't reject the first one that has a few.
UNITS = (0.05, 0.05, 0.1)


def _vector() -> list[Column]:
    """The statistics that don't grow with a text, transformed towards a symmetric distribution."""
    n = F.greatest("n_words", F.lit(1))
    raw = [F.log(F.col("word_chars") / n), F.sqrt(F.col("n_symbols") / n), F.sqrt(F.col("n_repeat_words") / n)]
    return [(x / F.lit(u)).alias(f"x{i}") for i, (x, u) in enumerate(zip(raw, UNITS, strict=True))]


#: Scales the covariance of the nearest half of a 3-dimensional normal sample to that of the whole sample.
_HALF_TO_ALL = 2.46
_X = range(len(UNITS))
_PAIRS = [(i, j) for i in _X for j in _X if i <= j]


def _inverse(cov: np.ndarray) -> np.ndarray:
    return np.linalg.inv(cov + np.eye(len(UNITS)))


def _estimates(half: DataFrame) -> DataFrame:
    """Per group: number ``n``, mean vector ``m``, covariance ``c`` and its inverse ``w`` of the rows given."""
    sums = half.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in _X],
        *[F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"c{i}{j}") for i, j in _PAIRS],
    )

    def invert(frames):
        for f in frames:
            mean = f[[f"m{i}" for i in _X]].to_numpy()
            cov = np.zeros((len(f), len(UNITS), len(UNITS)))
            for i, j in _PAIRS:
                cov[:, i, j] = cov[:, j, i] = f[f"c{i}{j}"].to_numpy() - mean[:, i] * mean[:, j]
            cov *= _HALF_TO_ALL
            flat = {"c": list(cov.reshape(len(f), -1)), "w": list(_inverse(cov).reshape(len(f), -1))}
            yield pd.DataFrame({"group": f["group"], "n": f["n"], "m": list(mean), **flat})

    return sums.mapInPandas(invert, "group string, n long, m array<double>, c array<double>, w array<double>")


def _blended(estimates: DataFrame, groups: DataFrame, prior: float) -> DataFrame:
    """``(own, m, w)`` for each row of ``groups(groups)``, an array from all texts down to the ``own`` group.

    Each level's estimate is mixed with the one above it, which counts as much as ``prior`` texts.
    The mixture's covariance includes how far apart the two means are, so that a small group that
    differs from the others is judged with more tolerance, not by the others' standards.
    """

    levels = groups.select("groups", F.posexplode("groups").alias("level", "group")).join(estimates, "group")
    chains = levels.groupBy("groups").agg(F.array_sort(F.collect_list(F.struct("level", "n", "m", "c"))).alias("levels"))
    chains = chains.select(F.element_at("groups", -1).alias("own"), *[F.col(f"levels.{x}").alias(x) for x in "nmc"])

    def blend(frames):
        for f in frames:
            means, inverses = [], []
            for numbers, level_means, covs in zip(f["n"], f["m"], f["c"], strict=True):
                mean, cov = np.array(level_means[0]), np.reshape(covs[0], (len(UNITS), -1))
                for n, own_mean, own_cov in zip(numbers[1:], level_means[1:], covs[1:], strict=True):
                    share, apart = n / (n + prior), own_mean - mean
                    cov = share * np.reshape(own_cov, cov.shape) + (1 - share) * cov + share * (1 - share) * np.outer(apart, apart)
                    mean = mean + share * apart
                means.append(mean)
                inverses.append(_inverse(cov).reshape(-1))
            yield pd.DataFrame({"own": f["own"], "m": means, "w": inverses})

    return chains.mapInPandas(blend, "own string, m array<double>, w array<double>")


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` under the estimate ``m``, ``w`` of the same row."""
    off = [F.col(f"x{i}") - F.col("m")[i] for i in _X]
    return sum((off[i] * off[j] * F.col("w")[i * len(UNITS) + j] for i in _X for j in _X), F.lit(0.0))


def _nearest_half(measured: DataFrame) -> DataFrame:
    """Of each group, the rows whose ``distance`` is at most the group's median."""
    middle = measured.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    return measured.join(middle, "group").where("distance <= middle")


def flag_outliers(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source"),
    prior: float = 20.0, steps: int = 4, max_distance: float = 25.0,
) -> DataFrame:
    """``(id_col, STATISTICS, base_failed, distance, kept)``, one row per row of ``docs``.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half of their words in
    repeated 3-word windows; they take no part in the estimates and have no distance. Others are
    kept if their squared distance is at most ``max_distance``. The estimate of the
    groups above, by the leading ``group_cols`` and of all texts, counts as ``prior`` texts of each group. Null texts have no words
    and fail; null languages or sources form a group of their own; an empty table gives an empty result.
    """
    found = with_statistics(docs, id_col, text_col, list(group_cols))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    groups = F.array(F.lit(""), *[F.to_json(F.struct(*[f"group_{i}" for i in range(n + 1)])) for n in range(len(group_cols))])
    rows = stored(found.select("id", groups.alias("groups"), *STATISTICS, failed.alias("base_failed")), "statistics")
    judged = rows.where("not base_failed").select("groups", *_vector())
    grouped = judged.select(F.explode("groups").alias("group"), *[f"x{i}" for i in _X])
    center = grouped.groupBy("group").agg(*[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"center{i}") for i in _X])
    off = sum(((F.col(f"x{i}") - F.col(f"center{i}")) ** 2 for i in _X), F.lit(0.0))
    half = _nearest_half(grouped.join(center, "group").withColumn("distance", off))
    for _ in range(steps):
        estimates = stored(_estimates(half), "estimates")
        half = _nearest_half(grouped.join(estimates, "group").withColumn("distance", _distance()))
    of_group = stored(_blended(estimates, judged.select("groups").distinct(), prior), "estimates")
    scored = rows.select("*", F.element_at("groups", -1).alias("own"), *_vector()).join(of_group, "own", "left")
    distance = F.when(~F.col("base_failed"), _distance())
    kept = ~F.col("base_failed") & (distance <= max_distance)
    return scored.select(F.col("id").alias(id_col), *STATISTICS, "base_failed", distance.alias("distance"), kept.alias("kept"))
