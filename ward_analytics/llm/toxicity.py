"""Toxicity scores from a small bidirectional recurrent network, trained and run in numpy.

Each word enters as the sum of a word vector and of vectors of its character sequences, so that
inflected and misspelt forms of a known word still count; long runs without white space
enter as several overlapping pieces.  Gated recurrent units read a
window of words in both directions, attention weighs their states, and the pooled state gives
the window's score.  Windows overlap and cover the whole text; a text is as toxic as
its most toxic window.  Training follows the same rule: each labelled text teaches through the
window that scores highest at the time.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


WINDOW, STRIDE = 32, 24
UNITS, INPUTS = 8, 12
#: Rows of the word and of the character table; bytes of a piece, about, and of a character sequence.
TABLE, PIECE, GRAM = 1 << 14, 24, 4
#: The network learns from at most so many labelled texts of each kind, and windows of each text.
MAX_TOXIC, MAX_CLEAN, MAX_WINDOWS = 3000, 6000, 24
STEPS, BATCH, RATE = 160, 96, 0.03
#: Words whose inputs a task keeps; texts scored together.
MEMORY, SLICE = 250_000, 500
_EDGE = " \t\n.,;:!?\"'()[]{}<>|*#&%$-_"


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def pieces(text: str) -> list[str]:
    """The words of a text, also joined ones; longer ones are cut into pieces that overlap by a third."""
    words = text.replace("/", " ").replace("-", " ").replace("_", " ").split()
    if not words or max(map(len, words)) * (1 if text.isascii() else 4) <= PIECE:
        return words
    out = []
    for w in words:
        size = len(w) if w.isascii() else len(w.encode(errors="replace"))
        if size <= PIECE:
            out.append(w)
        else:
            width = max(3, PIECE * len(w) // size)
            lap = width // 3
            out += [w[i:i + width] for i in range(0, len(w) - lap, width - lap)]
    return out


def spelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each word in the word table, and of its character sequences (0: none)."""
    spelling = [("<" + w.strip(_EDGE)).lower().encode() for w in words]
    size = max(GRAM, *map(len, spelling))
    b = np.array(spelling, f"S{size}").view(np.uint8).reshape(-1, size).astype(np.uint32)
    prime = np.uint32(0x01000193)
    grams, own = np.zeros((len(b), size - GRAM + 1), np.uint32), np.zeros(len(b), np.uint32)
    for i in range(GRAM):
        grams = (grams ^ b[:, i:i + grams.shape[1]]) * prime
    for i in range(size):
        own = np.where(b[:, i] > 0, (own ^ b[:, i]) * prime, own)

    def row(h):
        return (h ^ (h >> np.uint32(15))) % np.uint32(TABLE - 1) + np.uint32(1)

    return row(own), np.where(b[:, GRAM - 1:] > 0, row(grams), 0)


def windows(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window over texts of ``n`` words; at least one each."""
    per = np.maximum(0, -(-(n - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(n)), per)
    k = np.arange(len(text)) - np.repeat(np.cumsum(per) - per, per)
    return np.minimum(k * STRIDE, np.maximum(n[text] - WINDOW, 0)), text


class Network:
    """Parameters by name; zero word and character vectors leave unknown words neutral."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def some(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"word": np.zeros((TABLE, INPUTS), np.float32), "char": np.zeros((TABLE, INPUTS), np.float32),
                  "W0": some(INPUTS, 3 * UNITS), "U0": some(UNITS, 3 * UNITS), "b0": np.zeros(3 * UNITS, np.float32),
                  "W1": some(INPUTS, 3 * UNITS), "U1": some(UNITS, 3 * UNITS), "b1": np.zeros(3 * UNITS, np.float32),
                  "look": some(2 * UNITS), "out": some(2 * UNITS), "bias": np.array([-1.0], np.float32)}

    def inputs(self, word: np.ndarray, chars: np.ndarray) -> np.ndarray:
        return self.p["word"][word] + self.p["char"][chars].sum(1)

    def _read(self, x: np.ndarray, way: int, keep: list | None) -> np.ndarray:
        """States [time, window, unit] of one direction over projected inputs."""
        u, h = self.p[f"U{way}"], np.zeros((x.shape[1], UNITS), np.float32)
        states = np.empty((*x.shape[:2], UNITS), np.float32)
        for t in range(len(x)) if way == 0 else range(len(x) - 1, -1, -1):
            g = h @ u
            gate = _sigmoid(x[t, :, :2 * UNITS] + g[:, :2 * UNITS])
            z, r = gate[:, :UNITS], gate[:, UNITS:]
            new = np.tanh(x[t, :, 2 * UNITS:] + r * g[:, 2 * UNITS:])
            if keep is not None:
                keep.append((t, h, g, z, r, new))
            h = new + z * (h - new)
            states[t] = h
        return states

    def forward(self, x0: np.ndarray, x1: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit per window, from the projected inputs of both directions."""
        steps = ([], []) if keep is not None else (None, None)
        both = np.concatenate([self._read(x0, 0, steps[0]), self._read(x1, 1, steps[1])], 2)
        look = both @ self.p["look"]
        weight = np.exp(look - look.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnu->nu", weight, both)
        if keep is not None:
            keep.update(steps=steps, both=both, weight=weight, pooled=pooled)
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, x: np.ndarray, keep: dict, d: np.ndarray) -> tuple[dict, np.ndarray]:
        """Of all but the tables, and of the inputs ``x`` [time, window, input]; ``d``: of the logits."""
        both, weight = keep["both"], keep["weight"]
        d_pooled = d[:, None] * self.p["out"]
        d_weight = np.einsum("tnu,nu->tn", both, d_pooled)
        d_look = weight * (d_weight - (weight * d_weight).sum(0))
        g = {"out": keep["pooled"].T @ d, "bias": np.array([d.sum()]),
             "look": np.einsum("tn,tnu->u", d_look, both)}
        d_both = weight[:, :, None] * d_pooled + d_look[:, :, None] * self.p["look"]
        d_x = np.zeros_like(x)
        for way in (0, 1):
            u, d_h = self.p[f"U{way}"], np.zeros((x.shape[1], UNITS), np.float32)
            d_u, d_in = np.zeros_like(u), np.zeros((*x.shape[:2], 3 * UNITS), np.float32)
            for t, h, gate, z, r, new in reversed(keep["steps"][way]):
                d_h = d_h + d_both[t, :, way * UNITS:(way + 1) * UNITS]
                d_new = d_h * (1 - z) * (1 - new * new)
                d_z = d_h * (h - new) * z * (1 - z)
                d_r = d_new * gate[:, 2 * UNITS:] * r * (1 - r)
                d_gate = np.concatenate([d_z, d_r, d_new * r], 1)
                d_in[t] = np.concatenate([d_z, d_r, d_new], 1)
                d_u += h.T @ d_gate
                d_h = d_h * z + d_gate @ u.T
            g[f"U{way}"], g[f"b{way}"] = d_u, d_in.sum((0, 1))
            g[f"W{way}"] = np.einsum("tni,tng->ig", x, d_in)
            d_x += d_in @ self.p[f"W{way}"].T
        return g, d_x

    def score(self, texts: list[str], memory: WordInputs) -> np.ndarray:
        """Probability per text: that of its highest window."""
        words = [pieces(t) for t in texts]
        n = np.array([len(t) for t in words])
        ids, base = memory.rows(self, words), np.cumsum(n) - n
        start, text = windows(n)
        logits = []
        for i in range(0, len(start), 2048):
            s, t = start[i:i + 2048], text[i:i + 2048]
            at = s + np.arange(WINDOW)[:, None]
            x = memory.table[ids[np.where(at < n[t], base[t] + at, -1)]]
            logits.append(self.forward(x[:, :, :3 * UNITS], x[:, :, 3 * UNITS:]))
        return _sigmoid(np.maximum.reduceat(np.concatenate(logits), np.searchsorted(text, np.arange(len(n))))
                        .astype(float))


class WordInputs:
    """Projected inputs of the words met so far; starts anew when full."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.table = np.zeros((0, 6 * UNITS), np.float32)

    def rows(self, net: Network, words: list[list[str]]) -> np.ndarray:
        """The table row of every word in turn, then that of no word."""
        met = set().union(*words)
        new = [w for w in met if w not in self.known]
        if not self.known or len(self.known) + len(new) > MEMORY:
            self.known, new = {"": 0}, list(met)
            self.table = np.empty((max(MEMORY, len(new)) + 1, 6 * UNITS), np.float32)
            self.table[0] = np.concatenate([net.p["b0"], net.p["b1"]])
        if new:
            first = len(self.known)
            project = np.concatenate([net.p["W0"], net.p["W1"]], 1)
            new.sort(key=len)  # words of about one length take the least memory
            self.known.update(zip(new, range(first, first + len(new))))
            for i in range(0, len(new), 10_000):
                some = new[i:i + 10_000]
                self.table[first + i:first + i + len(some)] = net.inputs(*spelled(some)) @ project + self.table[0]
        return np.fromiter(map(self.known.__getitem__, chain(*words, [""])), np.int64)


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> Network:
    """A network fitted to labelled texts by Adam; without texts of both kinds an untrained one."""
    net, rng = Network(seed), np.random.default_rng(seed)
    if not 0 < toxic.sum() < len(toxic):
        return net
    words = [pieces(t) for t in texts]
    vocabulary = {w: i + 1 for i, w in enumerate(sorted({w for t in words for w in t}))}
    word, chars = spelled(["", *vocabulary])
    word[0], chars[0] = 0, 0
    ids = [np.array([vocabulary[w] for w in t] + [0] * (WINDOW - len(t))) for t in words]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    kinds = np.flatnonzero(toxic == 1), np.flatnonzero(toxic != 1)
    for step in range(1, STEPS + 1):
        batch = np.concatenate([rng.choice(kinds[0], BATCH // 3), rng.choice(kinds[1], BATCH - BATCH // 3)])
        start, text = windows(np.array([len(words[i]) for i in batch]))
        rows = np.stack([ids[batch[t]][s:s + WINDOW] for s, t in zip(start, text)], 1)
        used, at = np.unique(rows, return_inverse=True)
        x = net.inputs(word[used], chars[used])
        x0, x1 = (x @ net.p[f"W{k}"] + net.p[f"b{k}"] for k in (0, 1))
        at = at.reshape(rows.shape)
        logit = net.forward(x0[at], x1[at])
        order = np.lexsort((-logit, text))
        best = order[np.searchsorted(text[order], np.arange(len(batch)))]
        at, keep = at[:, best], {}
        d = (_sigmoid(net.forward(x0[at], x1[at], keep)) - toxic[batch]).astype(np.float32) / BATCH
        grads, d_x = net.gradients(x[at], keep, d)
        d_used = np.stack([np.bincount(at.ravel(), d_x[:, :, i].ravel(), len(used)) for i in range(INPUTS)], 1)
        d_used = d_used.astype(np.float32)
        for table, index in (("word", word[used][:, None]), ("char", chars[used])):
            grads[table] = np.stack([np.bincount(index.ravel(), np.repeat(d_used[:, i], index.shape[1]), TABLE)
                                     for i in range(INPUTS)], 1).astype(np.float32)
            grads[table][0] = 0
        for k, g in grads.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            net.p[k] -= (RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-6)).astype(np.float32)
    return net


def excerpt(text: str) -> str:
    """The text, or of a longer one ``MAX_WINDOWS`` windows spread from its start to its end."""
    words = pieces(text)
    if len(words) <= MAX_WINDOWS * WINDOW:
        return text
    return " ".join(w for s in np.linspace(0, len(words) - WINDOW, MAX_WINDOWS).astype(int) for w in words[s:s + WINDOW])


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, key: str, text: str) -> tuple[list[str], np.ndarray]:
    """The texts that the network learns from, and their labels; bounded by the MAX settings."""
    known = labels.where(learn & F.col("toxic").isNotNull()).select(key, "toxic")
    order = F.xxhash64(F.col(key), F.lit(1))
    chosen = (known.where("toxic = 1").orderBy(order).limit(MAX_TOXIC)
              .unionByName(known.where("toxic = 0").orderBy(order).limit(MAX_CLEAN)))
    def run(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(map(excerpt, b.column(1).to_pylist()), pa.string()), b.column(2)],
                                             names=["key", "text", "toxic"])

    rows = (docs.select(key, F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), key)
            .select(F.col(key).alias("key"), "text", F.col("toxic").cast("double").alias("toxic"))
            .mapInArrow(run, StructType([StructField("key", docs.schema[key].dataType), StructField("text", StringType()),
                                         StructField("toxic", DoubleType())]))
            .orderBy("key", "text").select("text", "toxic").toPandas())
    return rows["text"].tolist(), rows["toxic"].to_numpy(float)


def score(docs: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, 0 to 1, of every whole text.

    ``labels`` has ``key`` and ``toxic`` (0 or 1, null: unknown); only its rows that satisfy
    ``learn`` teach.  Only the text is an input of the score; null and empty texts score like a text of
    unknown words.  A column ``toxicity`` of ``docs`` is replaced.
    """
    net = train(*labelled_sample(docs, labels, learn, key, text))
    shared = docs.sparkSession.sparkContext.broadcast(net)  # some 2 MB, whatever the input
    kept = [f for f in docs.schema if f.name != "toxicity"]

    def run(batches):
        memory = WordInputs()
        for whole_batch in batches:
            for i in range(0, whole_batch.num_rows, SLICE):
                b = whole_batch.slice(i, SLICE)
                found = shared.value.score([t or "" for t in b.column(text).to_pylist()], memory)
                yield pa.RecordBatch.from_arrays([*(b.column(f.name) for f in kept), pa.array(found)],
                                                 names=[*(f.name for f in kept), "toxicity"])

    return docs.select(*(f.name for f in kept)).mapInArrow(
        run, StructType([*kept, StructField("toxicity", DoubleType())]))
