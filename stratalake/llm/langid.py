"""Language identification with a convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide over
each window's bytes, the maximum of each filter is pooled, and a softmax layer
turns the pooled values into language probabilities.  A text's probabilities are
the mean over its windows.  Training and inference are written in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from stratalake.llm.folds import held_out, hash_sample
from stratalake.session import read_input, ship_package

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Texts per language from which the network learns, and windows taken from each.
TEXTS_PER_LANGUAGE = 600
WINDOWS_PER_TEXT = 2
UNKNOWN = "und"


@dataclass
class ByteConvNet:
    languages: list[str]
    embedding: np.ndarray                 # 256 x EMBEDDING
    filters: list[np.ndarray]             # per width: width x EMBEDDING x FILTERS
    bias: np.ndarray                      # one per filter
    output: np.ndarray                    # filters x languages
    output_bias: np.ndarray
    _tables: list | None = None

    def _pair_tables(self) -> list[list[np.ndarray]]:
        """Filter responses to every byte pair (or last single byte), so sliding is a table look-up."""
        if self._tables is None:
            tables = []
            for filters in self.filters:
                taps = [self.embedding @ tap for tap in filters]
                parts = [(taps[i][:, None] + taps[i + 1][None]).reshape(65536, -1) for i in range(0, len(taps) - 1, 2)]
                tables.append(parts + ([taps[-1]] if len(taps) % 2 else []))
            self._tables = tables
        return self._tables

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each row of bytes; rows are padded with zero bytes."""
        pairs = (windows[:, :-1].astype(np.int32) << 8) | windows[:, 1:]
        pooled = []
        for filters, tables in zip(self.filters, self._pair_tables()):
            places = windows.shape[1] - len(filters) + 1
            total = None
            for i, table in enumerate(tables):
                source = pairs if len(table) == 65536 else windows
                part = table.take(source[:, 2 * i:2 * i + places].ravel(), axis=0)
                total = part if total is None else np.add(total, part, out=total)
            pooled.append(total.reshape(len(windows), places, -1).max(axis=1))
        return softmax(np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0) @ self.output + self.output_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def text_windows(data: bytes) -> np.ndarray:
    """All bytes of a text as rows of WINDOW bytes; only a text shorter than that is padded.

    The last row ends with the text and overlaps the one before, so each row tells as much.
    """
    if len(data) > WINDOW:
        data = data[:len(data) // WINDOW * WINDOW] + (data[-WINDOW:] if len(data) % WINDOW else b"")
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def train(windows: np.ndarray, labels: Sequence[str], epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 3) -> ByteConvNet:
    """Fit the network with Adam on rows of bytes and their languages."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.5, (256, EMBEDDING))]
    params += [rng.normal(0, (w * EMBEDDING) ** -0.5, (w, EMBEDDING, FILTERS)) for w in WIDTHS]
    params += [np.zeros(total), rng.normal(0, total ** -0.5, (total, len(languages))), np.zeros(len(languages))]
    params = [p.astype(np.float32) for p in params]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for low in range(0, len(order), batch):
            rows = order[low:low + batch]
            grads = _gradients(params, windows[rows], target[rows])
            step += 1
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteConvNet(languages, params[0], params[1:1 + len(WIDTHS)], params[-3], params[-2], params[-1])


def _gradients(params: list[np.ndarray], windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    embedding, filters, (bias, output, output_bias) = params[0], params[1:1 + len(WIDTHS)], params[-3:]
    count = len(windows)
    embedded = embedding[windows]
    peaks, pooled = [], []
    for f in filters:
        width = len(f)
        places = windows.shape[1] - width + 1
        views = np.concatenate([embedded[:, i:i + places] for i in range(width)], axis=2)
        response = views @ f.reshape(-1, FILTERS)
        peak = response.argmax(axis=1)
        peaks.append(peak)
        pooled.append(np.take_along_axis(response, peak[:, None], axis=1)[:, 0])
    hidden = np.concatenate(pooled, axis=1) + bias
    active = np.maximum(hidden, 0)
    error = softmax(active @ output + output_bias)
    error[np.arange(count), target] -= 1
    error /= count
    back = (error @ output.T) * (hidden > 0)
    embedding_grad, filter_grads = np.zeros_like(embedding), []
    rows = np.arange(count)[:, None]
    for i, (f, peak) in enumerate(zip(filters, peaks)):
        part = back[:, i * FILTERS:(i + 1) * FILTERS]
        grad = np.empty_like(f)
        for tap in range(len(f)):       # only the pooled place of each filter passes a gradient
            seen = windows[rows, peak + tap]
            grad[tap] = np.einsum("nfe,nf->ef", embedding[seen], part)
            np.add.at(embedding_grad, seen, part[..., None] * f[tap].T)
        filter_grads.append(grad)
    return [embedding_grad, *filter_grads, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def learn_languages(spark: SparkSession, docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteConvNet | None:
    """Train on ``texts_per_language`` texts of every language, drawn by hash outside the held-out fold.

    Each text gives windows at places drawn by hash from its whole length.  Texts without a
    language or without letters teach nothing; None if all are like that.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out("doc_id") & F.rlike("text", F.lit(r"\p{L}")))
    picked = hash_sample(known.select("doc_id", "lang"), "lang", texts_per_language)
    span = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    cuts = F.array(*[F.substr("text", (F.pmod(F.xxhash64("doc_id", F.lit(i)), span) + 1).cast("int"), F.lit(WINDOW)) for i in range(WINDOWS_PER_TEXT)])
    rows = known.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi").select("lang", cuts.alias("cuts")).collect()
    if not rows:
        return None
    rows.sort()
    pairs = [(cut.encode()[:WINDOW].ljust(WINDOW, b"\0"), r["lang"]) for r in rows for cut in r["cuts"]]
    return train(np.frombuffer(b"".join(p[0] for p in pairs), np.uint8).reshape(-1, WINDOW), [p[1] for p in pairs])


def language_of(net: ByteConvNet) -> Callable[[Column | str], Column]:
    """A function of a text column: the text's language and its probability, as a struct.

    Only the text goes to Python and only the answer comes back.
    """
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            means = np.zeros((len(texts), len(net.languages)))
            waiting: list[tuple[int, float, np.ndarray]] = []
            held = 0

            def flush() -> None:
                if waiting:
                    found = net.probabilities(np.concatenate([w for _, _, w in waiting]))
                    sizes = [len(w) for _, _, w in waiting]
                    np.add.at(means, np.repeat([i for i, _, _ in waiting], sizes), found * np.repeat([s for _, s, _ in waiting], sizes)[:, None])
                    waiting.clear()

            for i, text in enumerate(texts):
                if not text.is_valid:
                    continue
                windows = text_windows(text.as_py().encode())
                for low in range(0, len(windows), 512):
                    waiting.append((i, 1 / len(windows), windows[low:low + 512]))
                    held += len(waiting[-1][2])
                    if held >= 256:
                        flush()
                        held = 0
            flush()
            names = pa.array([net.languages[i] for i in means.argmax(axis=1)], pa.string())
            yield pa.StructArray.from_arrays([names, pa.array(means.max(axis=1, initial=0).clip(0, 1))], ["lang_pred", "score"])

    return arrow_udf(predict, "lang_pred string, score double").asNondeterministic()


def predict_languages(spark: SparkSession, docs: DataFrame, net: ByteConvNet | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs``, as struct ``doc``, with lang_pred and score, its probability.

    Reads the text alone.  Null texts and texts without a letter are ``und`` with score 0,
    and so is every text where there is no network.
    """
    ship_package(spark)
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.struct(*keep).alias("doc"), (language_of(net)("text") if net else unknown).alias("found"), F.rlike("text", F.lit(r"\p{L}")).alias("letters"))
    found = F.when(F.col("letters"), F.col("found")).otherwise(unknown)
    return rows.select("doc", found.alias("found")).select("doc", "found.lang_pred", "found.score")


def drop_unidentified(spark: SparkSession, docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is found with a probability of ``least`` or more.

    Where no row has a language to learn from, none can be rejected and all stay.
    """
    net = learn_languages(spark, docs)
    if net is None:
        return docs
    found = predict_languages(spark, docs, net, docs.columns)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select("doc.*")


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the corpus's languages and predict that of every document."""
    docs = read_input(spark, tables_dir, "documents")
    found = predict_languages(spark, docs, learn_languages(spark, docs))
    return found.select("doc.doc_id", held_out("doc.doc_id").alias("held_out"), "lang_pred", "score")
