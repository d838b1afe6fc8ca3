"""Quality scores for documents by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every
passage is encoded, a gated attention learned from the document labels gives
each passage its weight, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.llm.hashing import span_hashes, word_spans
from cellwise.llm.workers import forget_worker_state, slices_by_bytes, text_bytes

PASSAGE_WORDS = 64
HIDDEN = 24
ATTENTION = 12
EPOCHS = 250
MAX_DOCUMENTS = 4000
MAX_PASSAGES = 512
# Bytes of text whose features are computed at a time; they take about 75 times as much memory.
SLICE_BYTES = 1 << 18

# Kinds of bytes: lower, upper, digit, blank, line end, comma and stop, other marks in pairs, bytes beyond ASCII.
KINDS = np.full(256, 7, np.uint8)
KINDS[128:] = 8
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\r\n\v\f", b",.", b"'-\"():;?")):
    KINDS[list(_bytes)] = _kind
N_KINDS = 9
FEATURES = N_KINDS * N_KINDS + 6


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage of ``PASSAGE_WORDS`` words, and the number of passages before each text.

    Features are how often one kind of byte follows another, the length of words, and how much words and pairs of
    words repeat within the passage. A text without words is one passage of zeros.
    """
    starts, ends, before = word_spans(data, offsets)
    words = np.diff(before)
    passages = np.maximum(1, -(-words // PASSAGE_WORDS))
    at = np.concatenate([[0], np.cumsum(passages)])
    text = np.repeat(np.arange(len(words)), words)
    owner = at[text] + (np.arange(len(starts)) - before[text]) // PASSAGE_WORDS
    n = int(at[-1])
    features = np.zeros((n, FEATURES), np.float32)
    if not len(starts):
        return features, at
    size = np.bincount(owner, minlength=n).astype(np.float32)
    filled = np.maximum(size, 1)
    # Every byte belongs to the passage of the word that it is in or follows.
    word_of = np.searchsorted(starts, np.arange(len(data)), "right") - 1
    passage_of = owner[np.maximum(word_of, 0)]
    kinds = KINDS[data].astype(np.int64)
    pairs = passage_of[1:] * (N_KINDS * N_KINDS) + kinds[:-1] * N_KINDS + kinds[1:]
    counts = np.bincount(pairs, minlength=n * N_KINDS * N_KINDS).reshape(n, -1)
    features[:, : N_KINDS * N_KINDS] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    hashes = span_hashes(data, starts, ends, lower=True)
    length = (ends - starts).astype(np.float64)

    def distinct(values: np.ndarray, group: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, group))
        new = np.ones(len(order), bool)
        new[1:] = (values[order][1:] != values[order][:-1]) | (group[order][1:] != group[order][:-1])
        return np.bincount(group[order][new], minlength=n)

    same = owner[1:] == owner[:-1]
    couples = (hashes[1:] + hashes[:-1] * np.uint64(3))[same]
    mean = np.bincount(owner, length, n) / filled
    rest = features[:, N_KINDS * N_KINDS :]
    rest[:, 0] = distinct(hashes, owner) / filled
    rest[:, 1] = distinct(couples, owner[1:][same]) / np.maximum(size - 1, 1)
    rest[:, 2] = np.bincount(owner[1:][same], hashes[1:][same] == hashes[:-1][same], n) / filled
    rest[:, 3] = mean / 10
    rest[:, 4] = np.sqrt(np.maximum(np.bincount(owner, length**2, n) / filled - mean**2, 0)) / 10
    rest[:, 5] = np.log1p(size) / 5
    return features, at


def passage_slices(data: np.ndarray, offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, features, passages before each text) for runs of texts of about ``limit`` bytes.

    A longer text comes in several parts, one after the other, cut where a passage begins or, in words of that length,
    within one.
    """
    forget_worker_state()
    for a, b in slices_by_bytes(offsets, limit):
        start, end = int(offsets[a]), int(offsets[b])
        while end - start > limit:
            starts, _, _ = word_spans(data[start : start + limit], np.array([0, limit]))
            whole = (len(starts) - 1) // PASSAGE_WORDS * PASSAGE_WORDS
            cut = start + (int(starts[whole]) if whole > 0 else limit)
            yield a, b, *passage_features(data[start:cut], np.array([0, cut - start]))
            start = cut
        yield a, b, *passage_features(data[start:end], np.maximum(offsets[a : b + 1], start) - start)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and document score, trained together."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: dict[str, np.ndarray]):
        self.mean, self.scale, self.weights = mean, scale, weights

    def _forward(self, features: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, at[:-1]
        x = (features - self.mean) / self.scale
        code, view, gate = self._encode(x)
        energy = (view * gate) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), np.diff(at)))
        share = energy / np.repeat(np.add.reduceat(energy, starts), np.diff(at))
        bag = np.add.reduceat(share[:, None] * code, starts, axis=0)
        return {"x": x, "code": code, "view": view, "gate": gate, "share": share, "bag": bag, "score": _sigmoid(bag @ w["out"] + w["out_bias"])}

    def score(self, data: np.ndarray, offsets: np.ndarray, limit: int = SLICE_BYTES) -> np.ndarray:
        """Scores of whole texts. The attention over a long text is summed part by part."""
        w, n = self.weights, len(offsets) - 1
        peak, total, bag = np.full(n, -np.inf), np.zeros(n), np.zeros((n, HIDDEN))
        for a, b, features, at in passage_slices(data, offsets, limit):
            code, view, gate = self._encode((features - self.mean) / self.scale)
            energy = (view * gate) @ w["attend"]
            top = np.maximum(peak[a:b], np.maximum.reduceat(energy, at[:-1]))
            share, before = np.exp(energy - np.repeat(top, np.diff(at))), np.exp(peak[a:b] - top)
            total[a:b] = total[a:b] * before + np.add.reduceat(share, at[:-1])
            bag[a:b] = bag[a:b] * before[:, None] + np.add.reduceat(share[:, None] * code, at[:-1], axis=0)
            peak[a:b] = top
        return _sigmoid((bag / total[:, None]) @ w["out"] + w["out_bias"])

    def _encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encoding of each passage, and the two sides of its gated attention."""
        code = np.tanh(x @ self.weights["encode"] + self.weights["encode_bias"])
        return code, np.tanh(code @ self.weights["view"]), _sigmoid(code @ self.weights["gate"])

    def _slopes(self, f: dict[str, np.ndarray], at: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the loss for all weights, given the slope ``error`` for each document's score before the sigmoid."""
        w, sizes = self.weights, np.diff(at)
        bag = np.repeat(error[:, None] * w["out"], sizes, axis=0)
        gain = (bag * f["code"]).sum(1)
        energy = f["share"] * (gain - np.repeat(np.add.reduceat(f["share"] * gain, at[:-1]), sizes))
        both = energy[:, None] * w["attend"]
        view, gate = both * f["gate"] * (1 - f["view"] ** 2), both * f["view"] * f["gate"] * (1 - f["gate"])
        code = (f["share"][:, None] * bag + view @ w["view"].T + gate @ w["gate"].T) * (1 - f["code"] ** 2)
        return {
            "encode": f["x"].T @ code, "encode_bias": code.sum(0), "view": f["code"].T @ view, "gate": f["code"].T @ gate,
            "attend": (f["view"] * f["gate"]).T @ energy, "out": f["bag"].T @ error, "out_bias": np.array(error.sum()),
        }

    @classmethod
    def fit(cls, features: np.ndarray, at: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> AttentionModel:
        """Train with Adam on all documents at once; both labels weigh the same in all."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        weights = {
            "encode": draw(features.shape[1], HIDDEN), "encode_bias": np.zeros(HIDDEN), "view": draw(HIDDEN, ATTENTION),
            "gate": draw(HIDDEN, ATTENTION), "attend": draw(ATTENTION), "out": draw(HIDDEN), "out_bias": np.array(0.0),
        }
        model = cls(features.mean(0), features.std(0) + 1e-2, weights)
        share = labels.mean()
        balance = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) / len(labels)
        slow, fast = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
        for step in range(1, epochs + 1):
            found = model._forward(features, at)
            for name, slope in model._slopes(found, at, (found["score"] - labels) * balance).items():
                slope = slope + 1e-4 * weights[name]
                slow[name] = 0.9 * slow[name] + 0.1 * slope
                fast[name] = 0.99 * fast[name] + 0.01 * slope**2
                weights[name] = weights[name] - 0.02 * (slow[name] / (1 - 0.9**step)) / (np.sqrt(fast[name] / (1 - 0.99**step)) + 1e-8)
        return model


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text") -> AttentionModel | float:
    """Learn ``labels.quality`` (0 or 1) of whole documents that are not held out.

    A sample of ``max_documents`` labelled documents at most, chosen by a hash of the id, is read by the Spark driver as
    features of ``MAX_PASSAGES`` passages each at most, spread evenly over longer texts. Null labels are left out. If all labels are equal, or there are none, the result is that label
    or 0.5, which then is every document's score.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col("quality").cast("double").alias("label")).where("label in (0, 1)")
    marked = marked.where(~held_out(F.col("id"))).orderBy(F.xxhash64("id"), "id", "label").limit(max_documents)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(marked), "id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [[] for _ in range(batch.num_rows)]
            for a, _, features, at in passage_slices(*text_bytes(batch.column("text"))):
                for row, (s, e) in enumerate(zip(at, at[1:]), a):
                    bags[row].append(features[s:e])
            rows = [np.concatenate(bag) for bag in bags]
            rows = [bag[np.unique(np.linspace(0, len(bag) - 1, MAX_PASSAGES).round().astype(int))].tobytes() for bag in rows]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(rows, pa.binary())], names=["id", "label", "features"])

    rows = texts.select("id", "label", "text").mapInArrow(encode, f"id {dict(texts.dtypes)['id']}, label double, features binary")
    rows = sorted(rows.collect(), key=lambda row: (row["id"], row["label"], row["features"]))
    answers = np.array([row["label"] for row in rows])
    if len(set(answers)) < 2:
        return float(answers[0]) if len(answers) else 0.5
    bags = [np.frombuffer(row["features"], np.float32).reshape(-1, FEATURES) for row in rows]
    return AttentionModel.fit(np.concatenate(bags), np.concatenate([[0], np.cumsum([len(bag) for bag in bags])]), answers)


def quality_score(model: AttentionModel | float):
    """A column function: the score of a whole text, from 0 to 1, higher for better quality. Null is scored as empty."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array(np.full(len(texts), model) if isinstance(model, float) else model.score(*text_bytes(texts)))

    return score


def with_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5 on) added.

    Only the text goes into a score. Null and empty texts are scored too, repeated rows each, and an empty table stays
    empty. Input columns with the three names are replaced.
    """
    score = quality_score(fit_quality(docs, labels, id_col=id_col, text_col=text_col))
    return (
        docs.drop("held_out", "score", "predicted")
        .withColumn("held_out", held_out(F.col(id_col)))
        .withColumn("score", score(text_col))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
