"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes forwards and backwards and gives each position a probability
for every language; a document's probabilities are the mean over its positions. It is trained
here, in numpy, by backpropagation through time on short windows of labelled texts. Long texts
are read in segments side by side, so that every byte counts and one pass over many texts
works on whole matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Units of each direction.
UNITS = 10
#: Bytes that the network reads at a stretch, and stretches that it reads side by side.
SEGMENT = 256
BESIDE = 2048
#: The symbol behind the end of a text: the network keeps its state there.
END = 256
#: Bounds of the training sample: texts per language, windows taken from each, bytes per window.
TEXTS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 4
WINDOW = 48
STEPS = 350
BATCH = 128
UNKNOWN = "und"


@dataclass
class Direction:
    """Weights of one direction. ``table`` holds what each byte adds to the three gates."""

    table: np.ndarray  # 3 x 257 x units: update, reset, candidate
    back: np.ndarray  # 3 x units x units

    def step(self, symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what the way back needs. Gates are logistic, written as tanh."""
        z = np.tanh(0.5 * (self.table[0].take(symbols, 0) + h @ self.back[0])) * 0.5 + 0.5
        r = np.tanh(0.5 * (self.table[1].take(symbols, 0) + h @ self.back[1])) * 0.5 + 0.5
        u = h @ self.back[2]
        n = np.tanh(self.table[2].take(symbols, 0) + r * u)
        return h + z * (n - h), z, r, u, n

    def gradient(self, symbols: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of table and back, given those of the state at every step (steps x texts x units)."""
        h = np.zeros(outer.shape[1:], np.float32)
        kept = []
        for column in symbols:
            after, *gates = self.step(column, h)
            kept.append((h, *gates))
            h = after
        table, back = np.zeros_like(self.table), np.zeros_like(self.back)
        flow = np.zeros_like(h)
        for column, grad, (h, z, r, u, n) in zip(symbols[::-1], outer[::-1], kept[::-1]):
            flow = flow + grad
            dn = flow * z * (1 - n * n)
            dz = flow * (n - h) * z * (1 - z)
            dr = dn * u * r * (1 - r)
            du = dn * r
            flow = flow * (1 - z) + dz @ self.back[0].T + dr @ self.back[1].T + du @ self.back[2].T
            back += np.stack([h.T @ dz, h.T @ dr, h.T @ du])
            hot = np.zeros((len(column), END + 1), np.float32)
            hot[np.arange(len(column)), column] = 1
            table += np.stack([hot.T @ dz, hot.T @ dr, hot.T @ dn])
        return table, back

    def states(self, symbols: np.ndarray) -> np.ndarray:
        h, out = np.zeros((symbols.shape[1], self.back.shape[1]), np.float32), []
        for column in symbols:
            h = self.step(column, h)[0]
            out.append(h)
        return np.stack(out)


@dataclass
class ByteNetwork:
    """A trained labeller: languages, both directions, and the layer above their states."""

    languages: list[str]
    ahead: Direction
    behind: Direction
    top: np.ndarray  # 2 x units x languages
    bias: np.ndarray

    def positions(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each position (first the last one) the probabilities of all texts; symbols are steps x texts."""
        ahead = self.ahead.states(symbols)
        h = np.zeros(ahead.shape[1:], np.float32)
        ones = np.ones((len(self.bias), len(self.bias)), np.float32)
        for t in range(len(symbols) - 1, -1, -1):
            h = self.behind.step(symbols[t], h)[0]
            odds = np.exp(np.minimum(ahead[t] @ self.top[0] + h @ self.top[1] + self.bias, 60))
            yield t, odds / (odds @ ones)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Texts x languages: the mean probabilities over all bytes of each text; no text is empty."""
        sizes = np.array([len(t) for t in texts])
        per_text = -(-sizes // SEGMENT)
        of = np.repeat(np.arange(len(texts)), per_text)
        total = np.zeros((len(texts), len(self.bias)))
        flat = np.frombuffer(b"".join(texts), np.uint8)
        starts = np.repeat(np.cumsum(sizes) - sizes, per_text)
        within = (np.arange(len(of)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * SEGMENT
        left = np.minimum(np.repeat(sizes, per_text) - within, SEGMENT)
        order = np.argsort(-left, kind="stable")
        for first in range(0, len(of), BESIDE):
            own = order[first:first + BESIDE]
            steps = np.arange(left[own[0]])[:, None]
            inside = steps < left[own]
            symbols = np.where(inside, flat[np.minimum((starts + within)[own] + steps, len(flat) - 1)], END).astype(np.intp)
            held = np.zeros((len(own), len(self.bias)), np.float32)
            for t, found in self.positions(symbols):
                held += found * inside[t][:, None]
            np.add.at(total, of[own], held)
        return total / sizes[:, None]


def train(texts: list[bytes], labels: list[str], seed: int = 5) -> ByteNetwork:
    """Fits the network to windows of the texts, by Adam, each language as often as others."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    windows, goal = [], []
    for text, label in zip(texts, labels):
        for at in rng.integers(0, max(1, len(text) - WINDOW), WINDOWS_PER_TEXT):
            window = np.full(WINDOW, END)
            piece = np.frombuffer(text[at:at + WINDOW], np.uint8)
            window[:len(piece)] = piece
            windows.append(window)
            goal.append(languages.index(label))
    windows, goal = np.array(windows), np.array(goal)
    share = 1 / np.bincount(goal)[goal]

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    net = ByteNetwork(languages, Direction(weights(3, END + 1, UNITS), weights(3, UNITS, UNITS)),
                      Direction(weights(3, END + 1, UNITS), weights(3, UNITS, UNITS)), weights(2, UNITS, len(languages)),
                      np.zeros(len(languages), np.float32))
    parts = [net.ahead.table, net.ahead.back, net.behind.table, net.behind.back, net.top, net.bias]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        for direction in (net.ahead, net.behind):
            direction.table[0, END] = -30  # closes the update gate
        chosen = rng.choice(len(windows), BATCH, p=share / share.sum())
        symbols, inside = windows[chosen].T, (windows[chosen].T != END)[:, :, None]
        ahead, behind = net.ahead.states(symbols), net.behind.states(symbols[::-1])[::-1]
        odds = ahead @ net.top[0] + behind @ net.top[1] + net.bias
        odds = np.exp(odds - odds.max(2, keepdims=True))
        error = odds / odds.sum(2, keepdims=True)
        error[:, np.arange(BATCH), goal[chosen]] -= 1
        error = (error * inside / max(1, inside.sum())).astype(np.float32)
        below = [error @ net.top[i].T for i in range(2)]
        grads = [*net.ahead.gradient(symbols, below[0]), *net.behind.gradient(symbols[::-1], below[1][::-1]),
                 np.stack([np.einsum("tbu,tbl->ul", s, error) for s in (ahead, behind)]), error.sum((0, 1))]
        rate = 0.02 * min(1, 2 * (1 - step / (STEPS + 1)))
        for p, g, m, s in zip(parts, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    for direction in (net.ahead, net.behind):
        direction.table[0, END] = -30
    return net


def held_out(id_column: Column) -> Column:
    """True for the fifth of the ids that training leaves out."""
    return F.crc32(id_column.cast("string")) % 5 == 0


def training_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str,
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> list[tuple[bytes, str]]:
    """About ``texts_per_language`` labelled texts of each language, chosen by a hash of their id.

    Each gives a few windows of its bytes, from anywhere in the text; only these reach the driver.
    """
    usable = docs.filter(~F.coalesce(held_out(F.col(id_col)), F.lit(True)) & F.col(lang_col).isNotNull() & F.rlike(text_col, F.lit(r"\p{L}")))
    counts = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    whole = F.col(text_col).cast("binary")
    place = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("place")), F.greatest(F.octet_length(text_col) - WINDOWS_PER_TEXT * WINDOW, F.lit(1)))
    rows = (usable.filter(draw < share[F.col(lang_col)])
            .select(F.substring(whole, (place + 1).cast("int"), F.lit(WINDOWS_PER_TEXT * WINDOW)).alias("piece"), F.col(lang_col).alias("lang"))
            .orderBy("lang", "piece").collect())
    return [(bytes(r["piece"]), r["lang"]) for r in rows]


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with held_out, lang_pred and score; columns of these names are replaced.

    The network learns from a bounded sample of the rows that are not held out and have a
    language. Its prediction sees the whole text and nothing else. Null texts and texts without a letter are
    ``und`` with score 0, as all are where no row has a label.
    """
    net = None
    if sample := training_sample(docs, id_col, text_col, lang_col):
        net = train(*map(list, zip(*sample)))
    return label(docs, net, text_col).withColumn("held_out", F.coalesce(held_out(F.col(id_col)), F.lit(False)))


def label(docs: DataFrame, net: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score by a trained network."""
    held = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = held.value
        for texts in batches:
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            full = np.flatnonzero(texts.notna())
            if own is not None and len(full):
                found = own.pooled([texts.iat[i] for i in full])
                lang[full] = np.array(own.languages, object)[found.argmax(1)]
                score[full] = np.clip(found.max(1), 0, 1)
            yield pd.DataFrame({"lang": lang, "score": score})

    readable = F.when(F.rlike(text_col, F.lit(r"\p{L}")), F.col(text_col).cast("binary"))
    others = [c for c in docs.columns if c not in ("lang_pred", "score", "_found")]
    return docs.select(*others, predict(readable).alias("_found")).select(
        *others, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
