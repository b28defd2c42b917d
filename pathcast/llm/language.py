"""Language identification by a small bidirectional recurrent network over bytes.

The network reads every byte of a text in segments, in both directions, gives
each position a probability per language, and a document gets the mean over all
its positions. It is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.text import slices
from pathcast.operators.relational import bounded_broadcast

# Bytes read in one go; a longer text is several segments.
SEGMENT = 128

# Segments that a task labels side by side.
SEGMENTS_AT_ONCE = 2048

# Labelled documents per language, and characters of each, that the network learns from.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARACTERS = 400

UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """A gated recurrent layer that reads segments from one end."""

    def __init__(self, draw: np.random.Generator, units: int):
        self.units = units
        self.weights = {"byte": draw.normal(0, 0.3, (256, 3 * units)).astype(np.float32),
                        "state": draw.normal(0, 0.3, (units, 3 * units)).astype(np.float32)}

    def states(self, steps: np.ndarray, trace: list | None = None) -> Iterator[np.ndarray]:
        """The state after each of the steps; ``steps`` has a row per step and a column per segment."""
        units = self.units
        state = np.zeros((steps.shape[1], units), np.float32)
        for codes in steps:
            seen, kept = self.weights["byte"][codes], state @ self.weights["state"]
            gates = _sigmoid(seen[:, :2 * units] + kept[:, :2 * units])
            update, reset = gates[:, :units], gates[:, units:]
            fresh = np.tanh(seen[:, 2 * units:] + reset * kept[:, 2 * units:])
            if trace is not None:
                trace.append((codes, state, update, reset, fresh, kept[:, 2 * units:]))
            state = fresh + update * (state - fresh)
            yield state

    def gradients(self, trace: list, of_states: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time from the gradient of every state."""
        found = {name: np.zeros_like(w) for name, w in self.weights.items()}
        carried = np.zeros_like(of_states[0])
        inputs = np.empty((len(trace), carried.shape[0], 3 * self.units), np.float32)
        for t in reversed(range(len(trace))):
            codes, before, update, reset, fresh, kept = trace[t]
            carried = carried + of_states[t]
            of_fresh = carried * (1 - update) * (1 - fresh * fresh)
            of_update = carried * (before - fresh) * update * (1 - update)
            of_reset = of_fresh * kept * reset * (1 - reset)
            inputs[t] = np.concatenate([of_update, of_reset, of_fresh], axis=1)
            of_kept = np.concatenate([of_update, of_reset, of_fresh * reset], axis=1)
            found["state"] += before.T @ of_kept
            carried = carried * update + of_kept @ self.weights["state"].T
        codes = np.concatenate([step[0] for step in trace])
        order = np.argsort(codes, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(codes[order]) > 0])
        found["byte"][codes[order][first]] = np.add.reduceat(inputs.reshape(len(codes), -1)[order], first)
        return found


class ByteLanguageModel:
    """Labels every byte of a text with the chance of each language."""

    def __init__(self, languages: list[str], units: int = 8, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Direction(draw, units), Direction(draw, units)
        self.out = {"weight": draw.normal(0, 0.3, (2 * units, len(languages))).astype(np.float32),
                    "bias": np.zeros(len(languages), np.float32)}

    def chances(self, segments: np.ndarray) -> np.ndarray:
        """Summed chances of each language over the non-zero bytes of every segment."""
        steps = np.ascontiguousarray(segments.T)
        units = self.ahead.units
        scores = np.empty((*steps.shape, len(self.languages)), np.float32)
        for t, state in enumerate(self.ahead.states(steps)):
            scores[t] = state @ self.out["weight"][:units] + self.out["bias"]
        for t, state in enumerate(self.back.states(steps[::-1]), 1):
            scores[-t] += state @ self.out["weight"][units:]
        return (_softmax(scores) * (steps != 0)[:, :, None]).sum(axis=0)

    def fit(self, segments: np.ndarray, labels: np.ndarray, steps: int = 160, batch: int = 256, rate: float = 0.02,
            seed: int = 12) -> "ByteLanguageModel":
        draw = np.random.default_rng(seed)
        layers = [self.ahead.weights, self.back.weights, self.out]
        memory = [{k: [np.zeros_like(w), np.zeros_like(w)] for k, w in layer.items()} for layer in layers]
        units = self.ahead.units
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(segments), batch)
            codes, wanted = np.ascontiguousarray(segments[chosen].T), labels[chosen]
            traces: tuple[list, list] = ([], [])
            ahead = np.stack(list(self.ahead.states(codes, traces[0])))
            back = np.stack(list(self.back.states(codes[::-1], traces[1])))[::-1]
            states = np.concatenate([ahead, back], axis=2)
            error = _softmax(states @ self.out["weight"] + self.out["bias"])
            error[:, np.arange(batch), wanted] -= 1
            error *= (codes != 0)[:, :, None] / max(1, np.count_nonzero(codes))
            of_states = error @ self.out["weight"].T
            flat = error.reshape(-1, error.shape[2])
            slopes = [self.ahead.gradients(traces[0], of_states[:, :, :units]),
                      self.back.gradients(traces[1], of_states[::-1, :, units:]),
                      {"weight": states.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0)}]
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for layer, slope, past in zip(layers, slopes, memory):
                for k, (mean, square) in past.items():
                    mean += 0.1 * (slope[k] - mean)
                    square += 0.01 * (slope[k] ** 2 - square)
                    layer[k] -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        return self


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def _segments(text: bytes) -> np.ndarray:
    padded = np.zeros(-(-len(text) // SEGMENT) * SEGMENT, np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return padded.reshape(-1, SEGMENT)


def train_language_model(labelled: DataFrame) -> ByteLanguageModel | None:
    """A model of the languages in ``labelled`` (columns ``text`` and ``lang``); None if it has no usable row.

    It learns from a stretch of at most ``SAMPLE_CHARACTERS`` characters, at a
    random place, of at most ``SAMPLE_DOCUMENTS`` different texts per language.
    """
    usable = labelled.filter("lang is not null and length(text) > 0").withColumn("draw", F.xxhash64("text"))
    latest = F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARACTERS + 2)
    stretch = F.substring("text", (1 + F.pmod("draw", latest)).cast("int"), F.lit(SAMPLE_CHARACTERS))
    # Only texts with a low draw are ranked: somewhat more than are needed, however many there are.
    texts = usable.groupBy("lang").agg(F.approx_count_distinct("draw", 0.02).alias("texts")).checkpoint()
    low = F.col("draw") / 2.0 ** 64 + 0.5 < 1.5 * SAMPLE_DOCUMENTS / F.col("texts")
    sample = (usable.join(bounded_broadcast(texts), "lang").filter(low)
              .groupBy("lang", "draw").agg(F.min(stretch).alias("text"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
              .filter(F.col("place") <= SAMPLE_DOCUMENTS).orderBy("lang", "place").toPandas())
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    parts = [_segments(text.encode()) for text in sample["text"]]
    labels = np.repeat(sample["lang"].map(languages.index).to_numpy(), [len(part) for part in parts])
    # every language is drawn equally often
    each = np.bincount(labels).max()
    even = np.concatenate([np.resize(np.flatnonzero(labels == i), each) for i in range(len(languages))])
    return ByteLanguageModel(languages).fit(np.concatenate(parts)[even], labels[even])


def identify_languages(docs: DataFrame, model: ByteLanguageModel | None) -> DataFrame:
    """``(document, lang_pred, score)``: each row as a struct, its language and the chance of it.

    Whole texts are read. Null texts and texts without a letter get ``und`` and
    score 0, as does every text without a model. Only ``text`` is read; repeated
    rows stay, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: list[str | None]) -> tuple[list[str], list[float]]:
        model = shared.value
        readable = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))] if model else []
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        parts, owners, waiting = [], [], 0
        totals = np.zeros((len(texts), len(model.languages) if model else 1))

        def flush() -> None:
            owner = np.concatenate(owners)
            segments = np.concatenate(parts)
            for at in range(0, len(segments), SEGMENTS_AT_ONCE):
                np.add.at(totals, owner[at:at + SEGMENTS_AT_ONCE], model.chances(segments[at:at + SEGMENTS_AT_ONCE]))

        for i in readable:
            parts.append(_segments(texts[i].encode()))
            owners.append(np.full(len(parts[-1]), i))
            waiting += len(parts[-1])
            if waiting >= 4 * SEGMENTS_AT_ONCE:
                flush()
                parts, owners, waiting = [], [], 0
        if parts:
            flush()
        for i in readable:
            best = int(totals[i].argmax())
            names[i], scores[i] = model.languages[best], float(totals[i, best] / max(totals[i].sum(), 1e-9))
        return names, scores

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, scores = label(batch.column(0).field("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["document", "lang_pred", "score"])

    held = docs.select(F.struct("*").alias("document"))
    schema = held.select("document", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return held.mapInArrow(apply, schema)
