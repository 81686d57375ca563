"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from attention_curves.llm.batches import map_batches, texts_of

BITS = 14  # n-grams are hashed into 2 ** 14 features
SIZES = (1, 2, 3)
CHUNK = 1 << 20  # characters scored at a time
UNKNOWN = "und"

_LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class Model:
    """Languages, and the log-probability of every feature (rows) in each of them (columns)."""
    languages: list[str]
    prior: np.ndarray
    features: np.ndarray


def features_of(text: str) -> np.ndarray:
    """Hashed n-grams of a text's words in lower case; other characters count as word gaps.  Empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _LETTERS[codes]
    if not letters.any():
        return np.zeros(0, np.int64)
    codes = np.where(letters, codes, 32)
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    found, rank = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(SIZES) + 1):
        if n > len(codes):
            break
        rank = (rank[:len(codes) - n + 1] + codes[n - 1:]) * np.uint32(2654435761) ^ np.uint32(n)
        rank ^= rank >> np.uint32(15)
        if n in SIZES:
            found.append(rank * np.uint32(2246822519) >> np.uint32(32 - BITS))
    return np.concatenate(found).astype(np.int64)


def train(docs: DataFrame, smoothing: float = 0.5) -> Model:
    """Learn from all rows with a ``lang``: each task counts n-grams, Spark adds the counts up.

    What reaches the driver is one number per language and feature.  Rows with a
    null text or language teach nothing.
    """
    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(texts_of(batch), batch.column("lang").to_pylist()):
                row = counts.setdefault(lang, np.zeros((1 << BITS) + 1, np.int64))
                found = features_of(text)
                row[:-1] += np.bincount(found, minlength=1 << BITS) if len(found) > 2000 else 0
                if len(found) <= 2000:
                    np.add.at(row, found, 1)
                row[-1] += 1  # the document itself
        for lang, row in counts.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(row[at])], names=["lang", "feature", "n"])

    found = (docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
             .mapInArrow(run, "lang string, feature bigint, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    table = np.zeros(((1 << BITS) + 1, len(languages)))
    table[found["feature"].astype(int), found["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] = found["n"]
    counts = table[:-1] + smoothing
    return Model(languages, np.log(table[-1] / max(table[-1].sum(), 1)), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def score(text: str, model: Model) -> tuple[str, float]:
    """The likeliest language of a text and its probability under the model."""
    found = features_of(text)
    if not len(found) or not model.languages:
        return UNKNOWN, 0.0
    likely = model.prior.copy()
    for at in range(0, len(found), CHUNK):
        likely += model.features.take(found[at:at + CHUNK], axis=0).sum(axis=0, dtype=np.float64)
    best = int(likely.argmax())
    return model.languages[best], float(1 / np.exp(np.maximum(likely - likely[best], -700)).sum())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Predicted language of every text: ``doc_id, lang_pred, score``.

    Only the text counts.  A null text, one without letters, or a model that
    learned nothing gives ``und`` with score 0.  The language whose name comes
    first wins a tie.  Repeated rows are repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def work(batch):
            found = [score(t, shared.value) for t in texts_of(batch)]
            return batch.column("doc_id"), [x for x, _ in found], [p for _, p in found]
        return work

    return map_batches(docs.select("doc_id", "text"), make, "doc_id bigint, lang_pred string, score double")
