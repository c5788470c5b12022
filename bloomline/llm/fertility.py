"""Reject documents whose text a public tokeniser breaks up unusually.

Clean prose of one language has a narrow range of characters per token,
hardly needs byte fallback and spreads over many tokens. Junk falls outside:
symbol runs and shouting shatter into short tokens, copied lines reuse few.
Long texts repeat more tokens than short ones, so evenness is compared with
what is usual at a text's length.
Each language's band comes from the quartiles of its distinct texts: copies
and near copies count once, however many there are, and no band is narrower
than is usual among the languages.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .exchange import saved, slices
from .tokens import piece_tokens
from .words import Words, runs

MEASURES = {"chars_per_token": 0.01, "byte_share": 0.01, "relative_evenness": 0.0125}  # with the least range that says anything
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BYTE_IDS = 3, 259  # the byte pieces, after unknown, start and end


def _inside(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are in the mask."""
    total = np.concatenate([[0], np.cumsum(mask)])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated_words(words: Words, window: int = 8) -> np.ndarray:
    """Words of each text that lie in a run of ``window`` words found there more than once."""
    first, codes = words.windows(window)
    doc = words.doc[first].astype(np.uint32)
    order = np.argsort(codes)
    order = order[np.argsort(doc[order], kind="stable")]
    start = runs(codes[order]) if len(order) else np.zeros(0, np.int64)
    start = np.union1d(start, runs(doc[order])).astype(np.int64)
    size = np.diff([*start, len(order)])
    hit = first[order[np.repeat(size > 1, size)]]
    depth = np.bincount(hit, minlength=len(words.doc) + 1) - np.bincount(hit + window, minlength=len(words.doc) + 1)
    return np.bincount(words.doc[np.cumsum(depth)[:-1] > 0], minlength=words.n_docs)


def sketches(words: Words, window: int = 5) -> pa.Array:
    """The least fingerprint of each text's runs of ``window`` words, which copies share and most near copies too."""
    first, codes = words.windows(window)
    doc = words.doc[first]
    start, least = runs(doc), np.zeros(words.n_docs, np.uint64)
    if len(start):
        least[doc[start]] = np.minimum.reduceat(codes, start)
    return pa.array(least.view(np.int64))


def _measure(block, language, model: bytes) -> pa.RecordBatch:
    words = Words(block.column(1))
    raw, n = words.raw, words.n_docs
    ids, size = piece_tokens(model).of(words, words.starts, words.ends)
    owner = np.repeat(words.doc, size)
    chars = _inside(((raw & 0xC0) != 0x80) & ~np.isin(raw, [0x20, *range(9, 14)]), words.offsets)
    tokens = np.bincount(owner, minlength=n)
    fallback = np.bincount(owner[(ids >= _BYTE_IDS[0]) & (ids < _BYTE_IDS[1])], minlength=n)
    pair = np.sort((owner.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64))
    start = runs(pair)
    count = np.diff([*start, len(pair)])
    spread = np.bincount((pair[start] >> np.uint64(32)).astype(np.int64), count * np.log2(np.maximum(count, 1)), n)
    with np.errstate(divide="ignore", invalid="ignore"):
        entropy = np.log2(tokens) - spread / tokens
        values = {"chars_per_token": chars / tokens, "byte_share": fallback / tokens, "entropy": entropy,
                  "evenness": np.where(tokens > 1, entropy / np.log2(tokens), 1.0)}
    lines, data = np.zeros(n, np.int64), raw.tobytes()
    for d, (a, b) in enumerate(zip(words.offsets.tolist(), words.offsets[1:].tolist())):
        own = data[a : b - 1].split(b"\n")
        if len(own) > 1:
            own = [x for x in own if x and x.strip()]
            lines[d] = len(own) - len(set(own))
    return pa.RecordBatch.from_arrays(
        [block.column(0), language, sketches(words), *map(pa.array, (words.counts, chars, _inside(_SYMBOL[raw], words.offsets), lines,
                                                    repeated_words(words)))]
        + [pa.array(v, mask=tokens == 0) for v in values.values()],
        ["id", "language", "sketch", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *values])


def usual_evenness(texts: DataFrame) -> Column:
    """The evenness usual at a row's n_words: medians of ``texts`` by half octaves of length, joined by straight lines."""
    octaves = 2 * F.log2(F.greatest("n_words", F.lit(1)))
    medians = texts.groupBy(F.floor(octaves).alias("step")).agg(
        *[F.percentile_approx(c, 0.5, 1000) for c in ("n_words", "evenness")]).orderBy("step").collect()
    if not medians:
        return F.lit(0.0)
    first, steps = medians[0][0], np.arange(medians[0][0], medians[-1][0] + 2)
    curve = F.array(*[F.lit(float(x)) for x in line_through(2 * np.log2([m[1] for m in medians]), np.array([m[2] for m in medians]), steps)])
    low = F.least(F.greatest(F.floor(octaves) - first, F.lit(0)), F.lit(len(steps) - 2)).cast("int")
    return curve[low] + (curve[low + 1] - curve[low]) * (octaves - first - low)


def line_through(x: np.ndarray, y: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Straight lines between the points, carried on beyond the first and last."""
    out = np.interp(at, x, y)
    if len(x) > 1:
        slope = np.diff(y) / np.maximum(np.diff(x), 1)  # two points close together give no steep line
        out += slope[0] * np.minimum(at - x[0], 0) + slope[-1] * np.maximum(at - x[-1], 0)
    return out


def fertility_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang",
                    model: str | None = None, fence: float = 2.0) -> DataFrame:
    """Measures and verdict for every document.

    ``model`` is the path of a sentence-piece vocabulary with byte fallback
    (default: piece_bpe_32k.model in the folder TOKENIZER_DIR names); its
    contents travel with the tasks. Per document: n_words, word_chars (code
    points in words), n_symbols, n_dup_lines, n_repeat_words, chars_per_token,
    byte_share, entropy (bits per token), evenness (entropy over its
    maximum), base_failed and kept. base_failed: fewer than 20 words, or over
    30 percent of them in repeated 8-word runs. kept: not base_failed and
    chars_per_token, byte_share and evenness, less the evenness usual at that
    length, each within ``fence`` interquartile ranges of its language's
    quartiles, a range that widens for short texts. The quartiles are those
    of distinct texts, near copies counted once, and the range is at least
    the median one of all languages. Null or empty texts have no measures and
    fail; documents without a language form one group.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def measure(batches):
        for batch in batches:
            for block in slices(batch):
                yield _measure(block, block.column(2), vocabulary.value)

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text), F.col(language).cast("string").alias("language"))
    found = saved(rows.mapInArrow(
        measure, "id long, language string, sketch long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, chars_per_token double, byte_share double, entropy double, evenness double"), "fertility")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    # of each set of copies one, picked by its measures alone so that the order of rows has no say
    own = ["n_words", "chars_per_token", "byte_share", "evenness"]
    one = F.min(F.struct(F.xxhash64(*own), *own)).alias("one")
    texts = cut_lineage(found.where("NOT base_failed").groupBy("language", "sketch").agg(one).select("language", "one.*"))
    relative = F.col("evenness") - usual_evenness(texts)
    texts, found = (df.withColumn("relative_evenness", relative) for df in (texts, found))
    bands = cut_lineage(texts.groupBy(F.col("language").alias("__language")).agg(
        F.count("*").alias("__texts"), *[F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"__{m}") for m in MEASURES]))
    width = {m: F.col(f"__{m}")[1] - F.col(f"__{m}")[0] for m in MEASURES}
    usual = bands.agg(*[F.percentile(width[m], 0.5, F.col("__texts")).alias(f"__usual_{m}") for m in MEASURES])
    fits = F.lit(True)
    for m, least in MEASURES.items():
        # averages over few words vary more
        room = fence * F.greatest(width[m], f"__usual_{m}", F.lit(least)) * (1 + 5 / F.sqrt(F.greatest("n_words", F.lit(1))))
        fits = fits & F.col(m).between(F.col(f"__{m}")[0] - room, F.col(f"__{m}")[1] + room)
    return (found.join(bands.crossJoin(usual), F.col("language").eqNullSafe(F.col("__language")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
            .drop("language", "sketch", "relative_evenness", "__language", "__texts", *[f"__{m}" for m in MEASURES], *[f"__usual_{m}" for m in MEASURES])
            .withColumnRenamed("id", doc_id))
