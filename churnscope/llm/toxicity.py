"""Toxic documents, told by how well two dictionaries compress their windows.

One zstandard dictionary is trained on ordinary text, one on the wording that
sets toxic text apart. Both compressors know the ordinary one, so ordinary text
takes the same length in both, and a window that is shorter with the toxic
dictionary holds toxic wording. The thresholds on these savings are calibrated
on labelled documents that no dictionary was trained on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.stage import slices


@dataclass(frozen=True)
class Settings:
    """most_samples: labelled documents used of each class, chosen by a hash of
    their ids; dictionary_texts: ordinary ones among them that the ordinary dictionary
    is trained on, all others serving to count words. A word counts as toxic wording if it occurs in `least_documents`
    toxic ones and `ratio` times as often there as in ordinary ones."""

    most_samples: int = 4000
    dictionary_texts: int = 2000
    window_words: int = 8
    least_documents: int = 20
    ratio: float = 12.0
    toxic_bytes: int = 4096
    ordinary_bytes: int = 32768


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of the id; never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the end of the samples where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b" ".join(samples)[-size:]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=6, min_match=4, target_length=16,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(compression_params=how, dict_data=words)


def _runs(words: list[bytes], size: int) -> list[bytes]:
    return [b" ".join(words[i: i + size]) for i in range(0, len(words), size)]


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    window_words: int
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def features(self, texts: Iterator[str | None]) -> np.ndarray:
        """Of each whole text: its largest saving, the three largest, the windows
        that save 3 bytes against the root of all windows, and the log of these."""
        with_toxic, without = _compressor(self.toxic + b" " + self.ordinary), _compressor(self.ordinary)
        rows = []
        for text in texts:
            windows = _runs((text or "").encode().split(), self.window_words)
            saved = np.sort([len(without.compress(b" " + w)) - len(with_toxic.compress(b" " + w)) for w in windows] or [0])
            rows.append((saved[-1], saved[-3:].sum(), (saved >= 3).sum() / len(saved) ** 0.5, np.log(len(saved)), 1.0))
        return np.array(rows, float).reshape(-1, 5)

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weighted logistic regression with a slight ridge, by Newton's method."""
    w, ridge = np.zeros(x.shape[1]), 1e-2 * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (p - y)) + ridge @ w)
    return w


def fit(toxic: list[str], ordinary: list[str], ordinary_weight: float = 1.0, settings: Settings = Settings()) -> ToxicityModel:
    """Train on texts of both classes; `ordinary_weight` tells how many ordinary
    documents each sampled one stands for. Every third text calibrates. Without
    texts of both classes, every score is 0."""
    split = lambda texts: ([t for i, t in enumerate(texts) if i % 3], texts[::3])
    (toxic, toxic_test), (ordinary, ordinary_test) = split(toxic), split(ordinary)
    model = ToxicityModel(b"", b"", settings.window_words, np.array([0, 0, 0, 0, -30.0]))
    if not toxic or not ordinary:
        return model
    often = Counter(w for t in toxic for w in set(t.encode().split()))
    least = min(settings.least_documents, max(1, len(toxic) // 20))
    often = {w: n for w, n in often.items() if n >= least}
    usual = Counter(w for t in ordinary for w in often.keys() & set(t.encode().split()))
    telling = {w for w, n in often.items() if n / len(toxic) >= settings.ratio * (usual[w] + 1) / (len(ordinary) + 1)}
    wording = [w for t in toxic for w in t.encode().split() if w in telling]
    wording = [wording[i] for i in np.random.default_rng(0).permutation(len(wording))]
    model.toxic = _dictionary(settings.toxic_bytes, _runs(wording, 4)) if wording else b""
    model.ordinary = _dictionary(settings.ordinary_bytes, [r for t in ordinary[: settings.dictionary_texts] for r in _runs(t.encode().split(), 12)])

    x = model.features([*toxic_test, *ordinary_test])
    y = np.arange(len(x)) < len(toxic_test)
    weight = np.where(y, 1.0, ordinary_weight)
    model.weights = _logistic(x, y, weight)
    # A score of one half stands where the F1 of the calibration texts is best.
    at = x @ model.weights
    order = np.argsort(-at)
    hits, taken = np.cumsum(y[order]), np.cumsum(weight[order])
    best = int(np.argmax(2 * hits / (taken + y.sum())))
    model.weights[-1] -= (at[order[best]] + at[order[min(best + 1, len(at) - 1)]]) / 2
    return model


def fit_labelled(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> ToxicityModel:
    """Train on documents (doc_id, text) with labels (doc_id, toxic), held-out ones
    excepted, from a sample of at most `most_samples` of each class."""
    known = labels.where("toxic in (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.most_samples)
              for kind in (0, 1)]
    rows = (docs.select("doc_id", "text").join(chosen[0].unionAll(chosen[1]), "doc_id")
            .select(F.xxhash64("doc_id").alias("at"), "toxic", F.coalesce("text", F.lit("")).alias("text")).toPandas())
    rows = rows.sort_values(["at", "text"])
    texts = [rows[rows["toxic"] == kind]["text"].tolist() for kind in (0, 1)]
    return fit(texts[1], texts[0], max(1.0, counts.get(0, 0) / settings.most_samples), settings)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the whole text of every document: doc_id, held_out, score between 0
    and 1, and predicted, 1 from a score of one half on. Null texts are empty.
    The score depends on the text alone."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = model.scores(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), pa.array(scores),
                                   pa.array((scores >= 0.5).astype(np.int32))],
                                  names=["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"))
            .mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int"))
