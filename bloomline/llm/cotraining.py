"""Score documents with two classifiers that teach each other.

One classifier sees only which words a text holds, the other only its
metadata and layout: source, language, length, line and character shares.
In each round every classifier labels the unlabelled documents it is sure of
for the other. Their calibrated scores are then combined and applied to all
documents.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exchange import slices
from .words import Words

U64 = np.uint64
FIT_ROWS = 10_000
MOST_WORDS = 500
_SHARES = [np.isin(np.arange(256), list(x)) for x in (
    range(65, 91), range(48, 58), b"#*$%&|<>@{}[]", b".,;:!?'\"()-", range(128, 256), b"\n")]
_GROUPS = 32


def word_codes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit word fingerprints of each document: document, word."""
    pair = np.unique((words.doc.astype(U64) << U64(32)) | (words.hashes() >> U64(32)))
    return (pair >> U64(32)).astype(np.int64), (pair & U64(0xFFFFFFFF)).astype(np.uint32)


def page_features(words: Words, columns: list) -> np.ndarray:
    """Metadata and layout of each document as numbers."""
    n, h = words.n_docs, words.hashes()
    size, count = np.maximum(np.diff(words.offsets), 1), np.maximum(words.counts, 1)
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (words.doc[1:] == words.doc[:-1])
    out = [np.log(size), size / count / 10, np.bincount(words.doc[again], minlength=n) / count]
    for mask in _SHARES:
        total = np.concatenate([[0], np.cumsum(mask[words.raw])])
        out.append((total[words.offsets[1:]] - total[words.offsets[:-1]]) / size)
    dense = np.stack(out, axis=1)
    groups = np.zeros((n, _GROUPS * len(columns)))
    for k, column in enumerate(columns):
        code = [zlib.crc32(str(x).encode()) % _GROUPS for x in column.to_pylist()]
        groups[np.arange(n), np.array(code, np.int64) + k * _GROUPS] = 1
    return np.concatenate([dense, np.sqrt(np.abs(dense)), groups], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last coefficient is the intercept."""
    x = np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-2
    beta = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        beta -= step
        if np.abs(step).max() < 1e-4:
            break
    return beta


@dataclass
class CoTrained:
    words: np.ndarray  # ascending fingerprints of the words that matter
    text: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    page: np.ndarray
    mixed: np.ndarray

    def text_view(self, n: int, doc: np.ndarray, code: np.ndarray) -> np.ndarray:
        return _presence(n, doc, code, self.words) @ self.text[:-1] + self.text[-1]

    def page_view(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.spread) @ self.page[:-1] + self.page[-1]

    def combine(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.mixed[0] * text + self.mixed[1] * page + self.mixed[2], -30, 30)))


def _presence(n: int, doc: np.ndarray, code: np.ndarray, words: np.ndarray) -> np.ndarray:
    out = np.zeros((n, len(words)), np.float32)
    if len(words):
        at = np.minimum(np.searchsorted(words, code), len(words) - 1)
        hit = words[at] == code
        out[doc[hit], at[hit]] = 1
    return out


def _telling_words(n: int, doc: np.ndarray, code: np.ndarray, good: np.ndarray,
                   labelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words whose share of good documents differs most surely from the average, and by what log ratio."""
    own = labelled[doc]
    word, place = np.unique(code[own], return_inverse=True)
    count = np.bincount(place, minlength=len(word))
    hits = np.bincount(place, good[doc[own]], len(word))
    rate = good[labelled].mean() if labelled.any() else 0.5
    sure = np.abs(hits - rate * count) / np.sqrt(np.maximum(count * rate * (1 - rate), 1e-9) + 1)
    best = np.argsort(-np.where(count >= 3, sure, 0), kind="stable")[:MOST_WORDS]
    best = np.sort(best[(count[best] >= 3) & (sure[best] > 2.5)])
    right = good[labelled].sum()
    ratio = np.log((hits[best] + 1) / (right + 2)) - np.log((count[best] - hits[best] + 1) / (labelled.sum() - right + 2))
    return word[best], np.abs(ratio)


def co_train(doc: np.ndarray, code: np.ndarray, pages: np.ndarray, label: np.ndarray, rounds: int = 3,
             sure: float = 0.95) -> CoTrained:
    """Fit both views. ``label``: 1 good, 0 bad, -1 unlabelled; a fifth of the labelled rows calibrates."""
    n, known = len(label), np.flatnonzero(label >= 0)
    held = np.zeros(n, bool)
    held[known[::5]] = len(known) >= 50
    labelled = (label >= 0) & ~held
    good = np.maximum(label, 0).astype(float)
    words, ratio = _telling_words(n, doc, code, good, labelled)  # telling words may weigh more
    mean, spread = (pages.mean(axis=0), pages.std(axis=0) + 1e-3) if n else (np.zeros(pages.shape[1]), np.ones(pages.shape[1]))
    views = [_presence(n, doc, code, words) * ratio, (pages - mean) / spread]
    target, weight = [good.copy(), good.copy()], [labelled.astype(float), labelled.astype(float)]
    free = np.flatnonzero(label < 0)
    for turn in range(rounds + 1):
        beta = [fit_logistic(v, t, w) for v, t, w in zip(views, target, weight)]
        logit = [v @ b[:-1] + b[-1] for v, b in zip(views, beta)]
        if turn < rounds:
            edge = np.log(sure / (1 - sure))
            for own, other in ((0, 1), (1, 0)):
                said = logit[own][free]
                pick = free[(np.abs(said) > edge) & ~((np.abs(logit[other][free]) > edge) & (said * logit[other][free] < 0))]
                target[other][pick], weight[other][pick] = logit[own][pick] > 0, 0.2
    check = held if held.any() else labelled
    mixed = fit_logistic(np.stack([x[check] for x in logit], axis=1), good[check], np.ones(check.sum()), 0.1)
    return CoTrained(words, beta[0] * np.append(ratio, 1.0), mean, spread, beta[1], mixed)


def quality_scores(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("source", "lang"), doc_id: str = "doc_id",
                   text: str = "text", fit_rows: int = FIT_ROWS, rounds: int = 3) -> DataFrame:
    """Chance that each document is good, from its words, its page and both, and whether it is kept (0.5 or more).

    ``labels`` holds doc_id and good (boolean). The classifiers are fitted on
    at most ``fit_rows`` labelled and as many unlabelled documents, chosen by
    a hash of the id, one row of each; all documents are scored. Contradictory labels count as
    bad, null ones are ignored. Without labels every score is 0.5. Null or
    empty texts are scored by their metadata and the absence of words.
    """

    def views(block):
        words = Words(block.column(1), lower=True)
        return words.n_docs, *word_codes(Words(block.column(1), bare=True)), page_features(words, block.columns[2 : 2 + len(metadata)])

    def gather(batches):
        for batch in batches:
            for block in slices(batch):
                n, doc, code, pages = views(block)
                cut = np.searchsorted(doc, np.arange(n + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([code[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                     pa.array([p.tobytes() for p in pages], pa.binary()), block.column(2 + len(metadata))], ["words", "page", "good"])

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), *[F.col(c).cast("string") for c in metadata])
    known = (labels.where("good IS NOT NULL").groupBy(F.col(doc_id).cast("long").alias("id")).agg(F.min("good").cast("int").alias("good")))
    first = lambda ids: ids.where("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(fit_rows)
    pool = rows.select("id").distinct().join(known.select("id"), "id", "left_anti")
    chosen = first(known).unionAll(first(pool).select("id", F.lit(-1).alias("good")))
    own = ["text", *metadata]  # one row of each id, however often it is repeated
    one = rows.join(F.broadcast(chosen), "id").groupBy("id", "good").agg(F.min(F.struct(*own)).alias("row")).select("id", "row.*", "good")
    sample = one.mapInArrow(gather, "words binary, page binary, good int").toArrow()
    codes = [np.frombuffer(x.as_py(), np.uint32) for x in sample["words"]]
    width = 2 * (3 + len(_SHARES)) + _GROUPS * len(metadata)
    model = co_train(np.repeat(np.arange(len(codes)), [len(c) for c in codes]), np.concatenate([*codes, np.zeros(0, np.uint32)]),
                     np.frombuffer(b"".join(x.as_py() for x in sample["page"])).reshape(-1, width),
                     sample["good"].to_numpy().astype(np.int64), rounds)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for block in slices(batch):
                n, doc, code, pages = views(block)
                by_text, by_page = sent.value.text_view(n, doc, code), sent.value.page_view(pages)
                both = sent.value.combine(by_text, by_page)
                chance = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
                yield pa.RecordBatch.from_arrays([block.column(0), *map(pa.array, (chance(by_text), chance(by_page), both, both >= 0.5))],
                                                 ["id", "text_score", "page_score", "score", "kept"])

    return rows.mapInArrow(score, "id long, text_score double, page_score double, score double, kept boolean").withColumnRenamed("id", doc_id)
