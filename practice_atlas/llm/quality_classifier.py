"""A quality classifier that learns which passages of a text matter.

Labels exist for whole texts, but what makes a text bad may stand in one
passage of many. Every passage is encoded; gated attention gives each one a
weight; the text is scored by the weighted mean of its encoded passages. All
of it is learned together from the labels of whole texts (attention-based
multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from practice_atlas.llm.common import count_words, documents, map_batches, text_slices
from practice_atlas.sources.tables import read_table

PASSAGE_WORDS = 64
#: Labelled texts of each class that the model is fitted on at most, each with
#: all its passages.
TRAINING_TEXTS = 1500
#: Of these, those are taken that hold about this many passages in each class, so
#: that what fitting keeps in memory has a limit however long texts are.
TRAINING_PASSAGES = 100_000
#: Passages that a step of fitting holds at once at most (a single longer text
#: still goes whole).
PASSAGES_AT_ONCE = 8192
THRESHOLD = 0.3

_HIDDEN, _GATE = 16, 8
_EPOCHS, _RATE, _DECAY = 150, 0.02, 1e-3
_FEATURES = 256 + 3

Model = dict[str, np.ndarray]


def passage_features(text: bytes | None) -> np.ndarray:
    """A row for each passage: the root of each byte's share, the share of
    distinct words, the share of words equal to the one before, and mean word
    length. A text without words is one passage of zeros."""
    words = (text or b"").split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), _FEATURES), dtype=np.float32)
    for row, at in zip(out, range(0, len(words), PASSAGE_WORDS)):
        part = words[at : at + PASSAGE_WORDS]
        joined = b"".join(part)
        row[:256] = np.bincount(np.frombuffer(joined, np.uint8), minlength=256)
        row[:256] /= len(joined)
        row[256] = len(set(part)) / len(part)
        row[257] = sum(map(bytes.__eq__, part[1:], part)) / len(part)
        row[258] = min(len(joined) / len(part), 50) / 10
    np.sqrt(out[:, :256], out=out[:, :256])
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: Model, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of texts whose passages begin at ``starts``, with all steps."""
    sizes = np.diff(np.append(starts, len(passages)))
    scaled = (passages - model["mean"]) / model["scale"]
    encoded = np.tanh(scaled @ model["encode"] + model["shift"])
    tanh, gate = np.tanh(encoded @ model["attend"]), _sigmoid(encoded @ model["gate"])
    energy = (tanh * gate) @ model["weigh"]
    weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    pooled = np.add.reduceat(weight[:, None] * encoded, starts, axis=0)
    score = _sigmoid(pooled @ model["score"] + model["bias"])
    return {
        "sizes": sizes, "scaled": scaled, "encoded": encoded, "tanh": tanh, "gate": gate, "weight": weight, "pooled": pooled, "score": score
    }


def _slopes(model: Model, passages: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> Model:
    """How the loss, summed over some texts, changes with each parameter."""
    f = _forward(model, passages, starts)
    spread = lambda x: np.repeat(x, f["sizes"], axis=0)
    off = f["score"] - wanted
    d_pooled = spread(off[:, None] * model["score"])
    d_weight = (f["encoded"] * d_pooled).sum(axis=1)
    d_energy = f["weight"] * (d_weight - spread(np.add.reduceat(f["weight"] * d_weight, starts)))
    d_product = d_energy[:, None] * model["weigh"]
    d_tanh = d_product * f["gate"] * (1 - f["tanh"] ** 2)
    d_gate = d_product * f["tanh"] * f["gate"] * (1 - f["gate"])
    d_encoded = f["weight"][:, None] * d_pooled + d_tanh @ model["attend"].T + d_gate @ model["gate"].T
    d_encoded *= 1 - f["encoded"] ** 2
    return {
        "encode": f["scaled"].T @ d_encoded, "shift": d_encoded.sum(axis=0), "attend": f["encoded"].T @ d_tanh,
        "gate": f["encoded"].T @ d_gate, "weigh": (f["tanh"] * f["gate"]).T @ d_energy,
        "score": f["pooled"].T @ off, "bias": np.array([off.sum()]),
    }


def _parts(sizes: np.ndarray) -> list[slice]:
    """Texts of these ``sizes`` in runs of at most ``PASSAGES_AT_ONCE`` passages."""
    cuts, held = [0], 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > PASSAGES_AT_ONCE:
            cuts.append(i)
            held = 0
        held += n
    return [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(sizes)])]


def fit(texts: list[np.ndarray], labels: list[int]) -> Model:
    """Fit the model to passages of texts and their 0/1 labels, by Adam. Every
    step follows all texts, whose slopes are summed part by part. With labels of one class only, every score is 0.5."""
    rng = np.random.default_rng(0)
    start = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = {
        "encode": start(_FEATURES, _HIDDEN), "shift": np.zeros(_HIDDEN), "attend": start(_HIDDEN, _GATE),
        "gate": start(_HIDDEN, _GATE), "weigh": start(_GATE), "score": np.zeros(_HIDDEN), "bias": np.zeros(1),
    }
    fixed = {"mean": np.zeros(_FEATURES), "scale": np.ones(_FEATURES)}
    if len(set(labels)) < 2:
        return model | fixed
    sizes, wanted = np.array([len(t) for t in texts]), np.array(labels, dtype=float)
    parts = _parts(sizes)
    passages = lambda part: np.concatenate(texts[part], dtype=np.float64)
    mean = sum(passages(p).sum(axis=0) for p in parts) / sizes.sum()
    variance = sum(((passages(p) - mean) ** 2).sum(axis=0) for p in parts) / sizes.sum()
    fixed = {"mean": mean, "scale": np.sqrt(variance) + 0.01}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    for epoch in range(1, _EPOCHS + 1):
        slopes = {k: np.zeros_like(v) for k, v in model.items()}
        for part in parts:
            starts = np.cumsum(sizes[part]) - sizes[part]
            for name, slope in _slopes(model | fixed, passages(part), starts, wanted[part]).items():
                slopes[name] += slope / len(wanted)
        for name, slope in slopes.items():
            first, second = moments[name]
            slope = slope + _DECAY * model[name]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            model[name] = model[name] - _RATE * (first / (1 - 0.9**epoch)) / (np.sqrt(second / (1 - 0.999**epoch)) + 1e-8)
    return model | fixed


def training_sample(texts: DataFrame, labels: DataFrame, label: str) -> tuple[list[np.ndarray], list[int]]:
    """All passages and the labels of at most ``TRAINING_TEXTS`` texts of each class,
    chosen by a hash of their ids, and of those as many as have ``TRAINING_PASSAGES``
    passages; only the last one may go beyond that. ``texts`` has doc_id and text,
    ``labels`` doc_id and ``label``."""
    chosen = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    picks = [
        chosen.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS) for k in (0, 1)
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for text, value in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("label").to_pylist()):
                rows = passage_features(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], pa.int32()), pa.array([rows.astype(np.float16).tobytes()], pa.binary())], ["label", "passages"]
                )

    # The picks have a fixed number of rows at most.
    picked = F.broadcast(picks[0].union(picks[1]))
    sizes = texts.join(picked, "doc_id").select("doc_id", "label", F.ceil(count_words(F.col("text")) / PASSAGE_WORDS).alias("passages"))
    in_order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    fitting = sizes.withColumn("_before", F.coalesce(F.sum("passages").over(in_order), F.lit(0))).where(F.col("_before") < TRAINING_PASSAGES)
    sample = texts.join(F.broadcast(fitting.select("doc_id", "label").distinct()), "doc_id")
    labelled = sample.select("text", F.col("label").cast("int").alias("label"))
    rows = map_batches(labelled, run, "label int, passages binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["passages"])))  # the same fit, whatever order tasks end in
    return [np.frombuffer(r["passages"], np.float16).reshape(-1, _FEATURES) for r in rows], [r["label"] for r in rows]


def score_texts(rows: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``rows`` with ``score``, from 0 to 1, in place of the text. A null text
    is scored like an empty one."""
    others = [f for f in rows.schema.fields if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            passages = [passage_features(t) for t in batch.column(text).cast(pa.binary()).to_pylist()]
            starts = np.concatenate([[0], np.cumsum([len(p) for p in passages])[:-1]]).astype(int)
            scores = _forward(model, np.concatenate(passages), starts)["score"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in others], pa.array(scores, pa.float64())], [*[f.name for f in others], "score"]
            )

    return map_batches(rows, run, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others) + "score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document. A fifth of the documents, by a
    checksum of their ids, is held out: their labels are never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, folder).select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    model = fit(*training_sample(docs, labels, "quality"))
    return score_texts(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))), model).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
