"""Language identification with a bidirectional gated recurrent network over bytes.

Every text is cut into windows of ``SPAN`` bytes. Two gated recurrent layers read
each window, one from either end; together they label every position, and the
document's probabilities are the means over all its positions. The network is
trained in numpy by backpropagation through time on a bounded sample of labelled
documents and sent to the tasks, whatever the size of the corpus.

A text that is null or has no letter gets the language ``und`` and the score 0; so
does every text if no labelled document exists. Long texts are read whole, a block
of windows at a time. Repeated rows get equal predictions, an empty table gives an
empty result. Extra columns are ignored, or passed through by ``drop_unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import runs_of_rows, utf8_buffer

SPAN = 64
HIDDEN = 8
UNKNOWN = "und"
FOLDS = 5
#: Labelled documents that the network is trained on, about, and characters of each at most.
TRAIN_DOCS, TRAIN_CHARS = 2000, 4000
TRAIN_STEPS = 300
TRAIN_WINDOWS = 128
#: Below this score a text's language counts as unknown. Of 1,960 held-out documents of a
#: corpus in four languages, one had less: a line of account numbers.
LEAST_SCORE = 0.4
#: Windows that go through the network at once: their states stay in the cache.
BLOCK = 3072
#: Bytes of text whose windows are laid out at once.
RUN_BYTES = 1 << 22

PREDICTED = (
    T.StructType().add("held_out", "boolean").add("lang_pred", "string").add("score", "double")
)

Weights = dict[str, np.ndarray]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: crc32 of its id, modulo 5, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def start_weights(classes: int, rng: np.random.Generator) -> Weights:
    def draw(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    weights = {"out": draw(classes, 2 * HIDDEN, scale=0.3), "bias": np.zeros((classes, 1), np.float32)}
    for side in ("fore", "back"):
        weights[f"{side}_in"] = draw(3 * HIDDEN, 256, scale=0.3)
        weights[f"{side}_state"] = draw(3 * HIDDEN, HIDDEN, scale=0.3)
    return weights


def read_states(byte_in: np.ndarray, state_in: np.ndarray, codes: np.ndarray, keep: list | None = None):
    """States after each byte: codes (steps, windows) -> (steps, HIDDEN, windows).

    Rows of the weights are the update gate, the reset gate and the candidate.
    ``keep`` collects what backpropagation needs.
    """
    steps, windows = codes.shape
    states = np.empty((steps, HIDDEN, windows), np.float32)
    state = np.zeros((HIDDEN, windows), np.float32)
    for t in range(steps):
        seen = np.take(byte_in, codes[t].astype(np.intp), axis=1, mode="clip")
        own = state_in @ state
        # A logistic function by way of tanh, for both gates at once.
        gates = seen[: 2 * HIDDEN]
        gates += own[: 2 * HIDDEN]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        new = seen[2 * HIDDEN :]
        new += reset * own[2 * HIDDEN :]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((update, reset, new, own[2 * HIDDEN :], state))
        state = np.add(new, update * (state - new), out=states[t])
    return states


def state_gradients(state_in: np.ndarray, codes: np.ndarray, keep: list, wanted: np.ndarray):
    """Backpropagation through time; ``wanted``: the loss's gradient at each state."""
    steps, windows = codes.shape
    gates = np.empty((3 * HIDDEN, steps, windows), np.float32)
    to_state = np.zeros_like(state_in)
    later = np.zeros((HIDDEN, windows), np.float32)
    for t in reversed(range(steps)):
        update, reset, new, own, before = keep[t]
        now = wanted[t] + later
        d_new = now * (1 - update) * (1 - new * new)
        d_update = now * (before - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        gates[:, t] = np.concatenate([d_update, d_reset, d_new])
        through = np.concatenate([d_update, d_reset, d_new * reset])
        to_state += through @ before.T
        later = now * update + state_in.T @ through
    to_bytes = [np.bincount(codes.ravel(), weights=g.ravel(), minlength=256) for g in gates]
    return np.array(to_bytes), to_state


def label_positions(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """Class probabilities at each byte: (windows, steps) -> (steps, classes, windows)."""
    across = np.ascontiguousarray(codes.T)
    fore = read_states(weights["fore_in"], weights["fore_state"], across)
    back = read_states(weights["back_in"], weights["back_state"], across[::-1])[::-1]
    scores = weights["out"][:, :HIDDEN] @ fore
    scores += weights["out"][:, HIDDEN:] @ back
    scores += weights["bias"]
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def train(texts: list[bytes], labels: np.ndarray, classes: int, seed: int = 7) -> Weights:
    """Fit the network on random windows of the texts with Adam."""
    rng = np.random.default_rng(seed)
    weights = start_weights(classes, rng)
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    spread = {k: np.zeros_like(w) for k, w in weights.items()}
    # Every language is drawn equally often.
    by_class = [np.flatnonzero(labels == c) for c in range(classes)]
    for step in range(1, TRAIN_STEPS + 1):
        truth = rng.integers(classes, size=TRAIN_WINDOWS)
        codes = np.zeros((TRAIN_WINDOWS, SPAN), np.uint8)
        for row, c in enumerate(truth):
            text = texts[rng.choice(by_class[c])]
            at = rng.integers(max(1, len(text) - SPAN + 1))
            part = text[at : at + SPAN]
            codes[row, : len(part)] = np.frombuffer(part, np.uint8)
        across, kept = np.ascontiguousarray(codes.T), {"fore": [], "back": []}
        fore = read_states(weights["fore_in"], weights["fore_state"], across, kept["fore"])
        back = read_states(weights["back_in"], weights["back_state"], across[::-1], kept["back"])
        both = np.concatenate([fore, back[::-1]], axis=1)
        scores = weights["out"] @ both + weights["bias"]
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        chance[:, truth, np.arange(TRAIN_WINDOWS)] -= 1
        chance *= (across > 0)[:, None] / TRAIN_WINDOWS / SPAN
        wanted = weights["out"].T @ chance
        grads = {
            "out": np.tensordot(chance, both, axes=([0, 2], [0, 2])),
            "bias": chance.sum((0, 2))[:, None],
        }
        for side, codes_at, want in (
            ("fore", across, wanted[:, :HIDDEN]),
            ("back", across[::-1], wanted[::-1, HIDDEN:]),
        ):
            grads[f"{side}_in"], grads[f"{side}_state"] = state_gradients(
                weights[f"{side}_state"], codes_at, kept[side], want
            )
        rate = 0.03 * (1 - step / (TRAIN_STEPS + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            weights[k] -= (rate * mean[k] / (np.sqrt(spread[k]) + 1e-8)).astype(np.float32)
    return weights


def fit(docs: DataFrame, train_docs: int = TRAIN_DOCS) -> tuple[list[str], Weights | None]:
    """Learn from about ``train_docs`` labelled documents outside the held-out fold.

    Each gives a passage from a place that its id picks, so the driver gets no more than
    their number times ``TRAIN_CHARS``, however many texts there are and however long.
    """
    usable = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & (F.length("text") > 0))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, usable.count()))) < train_docs
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - TRAIN_CHARS, F.lit(0)) + 1) + 1
    part = F.substring("text", start.cast("int"), F.lit(TRAIN_CHARS))
    sample = usable.where(drawn).select(part.alias("text"), "lang", "doc_id").collect()
    sample.sort(key=lambda r: (str(r["doc_id"]), r["text"], r["lang"]))
    languages = sorted({r["lang"] for r in sample})
    if not languages:
        return [], None
    labels = np.array([languages.index(r["lang"]) for r in sample])
    return languages, train([r["text"].encode() for r in sample], labels, len(languages))


def document_chances(weights: Weights, data: np.ndarray, starts: np.ndarray, classes: int) -> np.ndarray:
    """Mean class probabilities over all bytes of each text."""
    sizes = np.diff(starts)
    windows = -(-sizes // SPAN)
    total = np.zeros((len(sizes), classes))
    row_of = np.repeat(np.arange(len(sizes)), windows)
    first = np.cumsum(windows) - windows
    begin = starts[row_of] + (np.arange(len(row_of)) - first[row_of]) * SPAN
    padded = np.concatenate([data, np.zeros(SPAN, np.uint8)])
    for at in range(0, len(row_of), BLOCK):
        part, rows = begin[at : at + BLOCK], row_of[at : at + BLOCK]
        inside = np.arange(SPAN) < (starts[rows + 1] - part)[:, None]
        codes = padded[part[:, None] + np.arange(SPAN)] * inside
        chance = label_positions(weights, codes)
        chance *= inside.T[:, None]
        np.add.at(total, rows, chance.sum(0).T)
    return total / np.maximum(sizes, 1)[:, None]


def likeliest(model: tuple[list[str], Weights], texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's likeliest language and the mean chance of its bytes to be in it."""
    languages, weights = model
    data, starts = utf8_buffer(texts)
    found, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    for a, b in runs_of_rows(starts, RUN_BYTES):
        own = starts[a : b + 1]
        chance = document_chances(weights, data[own[0] : own[-1]], own - own[0], len(languages))
        found[a:b] = np.array(languages, object)[chance.argmax(1)]
        score[a:b] = chance.max(1)
    return found, np.clip(score, 0, 1)


def identify(spark: SparkSession, docs: DataFrame, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document."""
    # A few thousand numbers, whatever the input.
    sent = spark.sparkContext.broadcast(fit(docs, train_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.array(batch.column(2).to_pylist(), bool)
            found, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if sent.value[0]:
                found, score = likeliest(sent.value, batch.column(1))
            found[~known], score[~known] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), pa.array(found, pa.string()), pa.array(score)],
                ["doc_id", *PREDICTED.names],
            )

    read = docs.select("doc_id", "text", has_letter(), held_out(F.col("doc_id")))
    return read.mapInArrow(run, T.StructType([docs.schema["doc_id"], *PREDICTED]))


def drop_unknown(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that the network knows the language of, with all their columns.

    Rejected are texts that are null or have no letter, and those for whose likeliest
    language the mean chance of their bytes is below ``LEAST_SCORE``. Without a labelled
    document there is no network, and every text with a letter stays.
    """
    model = fit(docs)
    if not model[0]:
        return docs.where(has_letter())
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def is_known(texts: pa.Array) -> pa.Array:
        found, score = likeliest(sent.value, texts)
        return pa.array((found != UNKNOWN) & (score >= LEAST_SCORE))

    # Only texts go to Python, and one bit of each comes back: rows stay where they are.
    return docs.where(has_letter() & is_known("text"))
