"""Quality rules for texts, and robust outliers among their statistics.

Plain rules reject texts that are too short or repeat themselves. Beyond them,
each language and source has its own idea of a normal text: for each such
group, the minimum covariance determinant finds the centre and scatter of the
three quarters of its texts that lie closest together, whatever the rest looks
like. A text whose transformed statistics lie far from that centre, by
Mahalanobis distance, is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from practice_atlas.llm.common import documents, map_batches, text_slices
from practice_atlas.session import materialise

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
_SYMBOLS = b"#*$%&|<>"

#: Share of a group that its centre and scatter are estimated from.
CORE = 0.75
#: A normal text is rejected once in so many.
ONE_IN = 1_000_000
#: Transformed statistics, and a tolerance that is added to each one's spread:
#: a tenth in a text's mean word length or in a share, a half in the logarithm
#: of its symbols. Where most texts of a group repeat no line at all, a text
#: that repeats one isn't an outlier yet.
STATISTICS = ("word_length", "symbols", "repeated_lines", "repeated_words")
TOLERANCE = (0.1, 0.5, 0.1, 0.1)

_P = len(STATISTICS)
_PAIRS = [(i, j) for i in range(_P) for j in range(i, _P)]
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_MAX_STEPS = 20
#: Rows of a group are dealt into so many shares, each with its own copy of the
#: group's estimate, so that a join never brings a large group into one task.
_SHARES = 32


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words inside a window of ``width`` words that occurs more than once."""
    n = len(words)
    if n <= width:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, i) for i, w in enumerate(words)], dtype=np.int64)
    if len(seen) == n:
        return 0
    windows, top = ids[: n - width + 1], n
    for k in range(1, width):
        if top * n >= 1 << 63:  # number the windows so far anew, so that keys stay exact
            distinct, windows = np.unique(windows, return_inverse=True)
            top = len(distinct)
        windows, top = windows * n + ids[k : n - width + 1 + k], top * n
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(n + 1, dtype=np.int64)
    edges[: len(again)] += again
    edges[width : width + len(again)] -= again
    return int((np.cumsum(edges[:n]) > 0).sum())


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The numbers of ``_COUNTS`` for one UTF-8 text."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    seen: set[bytes] = set()
    lines = repeated = 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeated += line in seen
            seen.add(line)
    symbols = len(joined) - len(joined.translate(None, _SYMBOLS))
    return len(words), len(joined.decode("utf-8", "replace")), symbols, lines, repeated, repeated_words(words)


def text_counts(rows: DataFrame, text: str = "text") -> DataFrame:
    """``rows`` with the counts of each text in place of the text itself."""
    others = [f for f in rows.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            counts = [count_text(t) for t in batch.column(text).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in others], *[pa.array(c, pa.int64()) for c in zip(*counts)]],
                [*[f.name for f in others], *_COUNTS],
            )

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return map_batches(rows, run, kept + ", ".join(f"{c} long" for c in _COUNTS))


def _statistics() -> dict[str, Column]:
    """Statistics that compare texts of any length: short texts, whose shares
    swing, are drawn towards ordinary values."""
    words = F.col("n_words") + 50.0
    return {
        "word_length": F.log((F.col("word_chars") + 250.0) / words),
        "symbols": F.log1p(100.0 * F.col("n_symbols") / words),
        "repeated_lines": F.col("n_dup_lines") / (F.col("n_lines") + 5.0),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def _chi2(x: float, freedom: int) -> float:
    """Distribution function of chi-squared for an even ``freedom``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def _quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2(middle, freedom) < share else (low, middle)
    return high


_NAMES = [f"mean_{i}" for i in range(_P)] + [f"inverse_{i}_{j}" for i, j in _PAIRS] + ["log_determinant"]
_ESTIMATE = "_group string, start int, " + ", ".join(f"{n} double" for n in _NAMES)


def _estimate_row(group: str, start: int, mean: np.ndarray, scatter: np.ndarray) -> tuple:
    scatter = scatter + np.diag(np.square(TOLERANCE))
    inverse = np.linalg.inv(scatter)
    return (group, start, *mean, *[inverse[i, j] for i, j in _PAIRS], np.linalg.slogdet(scatter)[1])


def _scatter(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance from sums."""
    n = row["n"]
    mean = np.array([row[f"sum_{i}"] for i in range(_P)]) / n
    scatter = np.zeros((_P, _P))
    for i, j in _PAIRS:
        scatter[i, j] = scatter[j, i] = row[f"sum_{i}_{j}"] - n * mean[i] * mean[j]
    return mean, scatter / n


def _first_estimates(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Three starts for each group: its medians with quartile ranges, its
    medians with the tolerance alone, and its plain mean and covariance."""
    for table in tables:
        out = []
        for row in table.to_dict("records"):
            mean, scatter = _scatter(row)
            quartiles = np.array([row[f"quartiles_{i}"] for i in range(_P)], dtype=float)
            ranges = np.diag(np.square((quartiles[:, 2] - quartiles[:, 0]) / 1.349))
            starts = [(quartiles[:, 1], ranges), (quartiles[:, 1], 0 * ranges), (mean, scatter)]
            out += [_estimate_row(row["_group"], start, *guess) for start, guess in enumerate(starts)]
        yield pd.DataFrame(out, columns=["_group", "start", *_NAMES])


def _next_estimates(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # The core's scatter is smaller than a normal group's by this factor.
    factor = CORE / _chi2(_quantile(CORE, _P), _P + 2)
    for table in tables:
        out = []
        for row in table.to_dict("records"):
            mean, scatter = _scatter(row)
            out.append(_estimate_row(row["_group"], row["start"], mean, factor * scatter))
        yield pd.DataFrame(out, columns=["_group", "start", *_NAMES])


def _sums() -> list[Column]:
    x = [F.col(s) for s in STATISTICS]
    return [F.count("*").alias("n"), *[F.sum(x[i]).alias(f"sum_{i}") for i in range(_P)],
            *[F.sum(x[i] * x[j]).alias(f"sum_{i}_{j}") for i, j in _PAIRS]]


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined to its group's estimate."""
    off = [F.col(s) - F.col(f"mean_{i}") for i, s in enumerate(STATISTICS)]
    total = F.lit(0.0)
    for i, j in _PAIRS:
        total = total + off[i] * off[j] * F.col(f"inverse_{i}_{j}") * (1 if i == j else 2)
    return F.greatest(total, F.lit(0.0))


def _concentrate(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step for every group and start: the mean and scatter
    of the ``CORE`` of its rows that are closest by the present estimate.

    Sums are kept for each narrow band of distance (1.6% wide), so a group of
    any size comes down to some hundred rows before it meets in one place. The
    band in which the core's share is reached counts in full.
    """
    band = F.floor(F.log(F.col("_far") + 1e-9) * 64)
    bands = rows.join(estimates, ["_group", "_share"]).withColumn("_far", _distance()).groupBy("_group", "start", band.alias("_band")).agg(*_sums())
    group = Window.partitionBy("_group", "start")
    before = F.coalesce(F.sum("n").over(group.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    core = bands.withColumn("_before", before).withColumn("_all", F.sum("n").over(group)).where(F.col("_before") < CORE * F.col("_all"))
    names = ["n", *[f"sum_{i}" for i in range(_P)], *[f"sum_{i}_{j}" for i, j in _PAIRS]]
    return _stored(core.groupBy("_group", "start").agg(*[F.sum(c).alias(c) for c in names]).mapInPandas(_next_estimates, _ESTIMATE))


def _stored(estimates: DataFrame) -> DataFrame:
    """``estimates`` with a copy for each share, as a table: its size is known
    when a join with it is planned, so a small one is never joined by shuffle."""
    return materialise(estimates.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1)))), "core_estimates")


def core_estimates(rows: DataFrame) -> DataFrame:
    """One estimate for each ``_group`` and ``_share`` of ``rows``: the one with the smallest
    determinant after two steps from each start, concentrated until no group's
    determinant falls any more."""
    quartiles = [F.percentile_approx(s, [0.25, 0.5, 0.75]).alias(f"quartiles_{i}") for i, s in enumerate(STATISTICS)]
    estimates = _stored(rows.groupBy("_group").agg(*_sums(), *quartiles).mapInPandas(_first_estimates, _ESTIMATE))
    for _ in range(2):
        estimates = _concentrate(rows, estimates)
    best = Window.partitionBy("_group", "_share").orderBy("log_determinant", "start")
    estimates = estimates.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").drop("_rank")
    for _ in range(_MAX_STEPS):
        then = estimates.select("_group", "_share", F.col("log_determinant").alias("_then"))
        estimates = _concentrate(rows, estimates)
        if not estimates.join(then, ["_group", "_share"]).where("log_determinant < _then - 0.01").take(1):
            break
    return estimates


def judge_texts(rows: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``rows`` without the text, with its counts, ``base_failed``, ``distance``
    (squared Mahalanobis) and ``kept``.

    A null text has no words and fails. Null is a language or source like any
    other. A text that is alone in its group is kept unless a plain rule
    rejects it.
    """
    named = F.to_json(F.array(*[F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")) for g in groups]))
    counted = text_counts(rows.withColumn("_group", named), text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    share = F.pmod(F.monotonically_increasing_id(), F.lit(_SHARES)).cast("int")
    judged = materialise(counted.withColumns({**_statistics(), "base_failed": failed, "_share": share}), "judge_texts")
    estimates = core_estimates(judged.select("_group", "_share", *STATISTICS))
    limit = _quantile(1 - 1 / ONE_IN, _P)
    return (
        judged.join(estimates, ["_group", "_share"])
        .withColumn("distance", _distance())
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))
        .drop("_group", "_share", "start", *_NAMES, *STATISTICS)
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns. Rows are told apart by
    id; rows that share an id stay if all of them pass. Rows without an id stay."""
    judged = judge_texts(docs.select("doc_id", "lang", "source", "text"))
    bad = judged.where("not kept and doc_id is not null").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge_texts(documents(spark, folder).select("doc_id", "lang", "source", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
