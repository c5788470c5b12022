"""Token ids of whole columns of text from public tokeniser vocabularies.

Subword tokenisers never merge across the start of white space, so a text's
ids are those of its pieces in turn. Pieces repeat heavily; each distinct
one is encoded once per worker and looked up afterwards.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from itertools import chain

import numpy as np

from .words import Words

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# UTF-8 of U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000
_WIDE_SPACE = [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
MOST_PIECES = 1_000_000  # a worker forgets its pieces beyond this many
JOINED = 64  # pieces encoded in one call
_SPACES = " \t\n\v\f\r"
_loaded: dict[tuple[str, int], PieceTokens] = {}


class PieceTokens:
    """Ids of distinct pieces of text, kept from block to block.

    ``encode`` gives the ids of a list of texts in a row, and how many each
    has. Known pieces are held as sorted fingerprints, a few bytes each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)
        self.start = np.zeros(1, np.int64)

    def of(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given spans in order, and how many each span has."""
        code, first, place = np.unique(words.span_hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.codes) > MOST_PIECES:
            self._clear()
        at = np.searchsorted(self.codes, code)
        new = np.ones(len(code), bool)
        inside = at < len(self.codes)
        new[inside] = self.codes[at[inside]] != code[inside]
        if new.any():
            raw, own = words.raw.tobytes(), first[new]
            ids, sizes = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[own].tolist(), ends[own].tolist())])
            self.slots = np.insert(self.slots, at[new], np.arange(len(self.codes), len(self.codes) + len(own)))
            self.codes = np.insert(self.codes, at[new], code[new])
            self.ids = np.concatenate([self.ids, ids])
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(sizes)])
            at = np.searchsorted(self.codes, code)
        slot = self.slots[at][place]
        begin, size = self.start[slot], self.start[slot + 1] - self.start[slot]
        offset = np.cumsum(size) - size
        return self.ids[np.repeat(begin - offset, size) + np.arange(size.sum())], size


def _in_a_row(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes


def rank_tokens(ranks: bytes) -> PieceTokens:
    """Byte-level BPE from the contents of a rank file (base64 piece and id on each line)."""

    def load():
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        return lambda texts: _in_a_row([coder.encode_ordinary(t) for t in texts])

    return _once("ranks", ranks, load)


def piece_tokens(model: bytes) -> PieceTokens:
    """A sentence-piece model from the contents of its file."""

    def load():
        import sentencepiece

        coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: _in_a_row(coder.encode(texts, num_threads=1))

    return _once("piece", model, load)


def vocabulary_tokens(data: bytes) -> PieceTokens:
    """Any subword model from the contents of its ``tokenizers`` JSON file; its special strings become special ids."""

    def load():
        from tokenizers import Tokenizer

        coder = Tokenizer.from_buffer(data)
        lengths = _byte_lengths(coder)

        def encode(texts):
            found = lengths is not None and _joined_ids(coder, lengths, texts)
            return found or _in_a_row([coder.encode(t, add_special_tokens=False).ids for t in texts])

        return encode

    return _once("vocabulary", data, load)


def _byte_lengths(coder) -> np.ndarray | None:
    """How many bytes of text each id stands for, or None unless all of a text's bytes reach its ids unchanged."""
    from tokenizers import pre_tokenizers

    split = coder.pre_tokenizer
    if coder.normalizer is not None or not isinstance(split, pre_tokenizers.ByteLevel) or split.add_prefix_space or not split.use_regex:
        return None
    vocabulary = coder.get_vocab(with_added_tokens=True)
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        lengths[i] = len(token)  # one character for each byte
    for i, token in coder.get_added_tokens_decoder().items():
        lengths[i] = len(token.content.encode())
    return lengths


def _joined_ids(coder, lengths: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """Ids of the texts in a row, and how many each has.

    A call costs more than the few letters of a piece, so many go in as one
    text. No id crosses from one into the next where white space starts, and
    the bytes that ids stand for tell where each piece ends. None if an end
    is not met, as with special strings that take in the space around them.
    """
    begin = [i for i, t in enumerate(texts) if i % JOINED == 0 or t[:1] not in _SPACES or texts[i - 1][-1:].isspace()]
    found = [coder.encode("".join(texts[a:b]), add_special_tokens=False).ids for a, b in zip(begin, [*begin[1:], len(texts)])]
    ids = _in_a_row(found)[0]
    reached = np.cumsum(lengths[ids])
    ends = np.cumsum([len(t.encode()) for t in texts])
    last = np.searchsorted(reached, ends)
    if last[-1] == len(ids) - 1 and (reached[last] == ends).all():
        return ids, np.diff(last, prepend=-1)
    return None


def pieces(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of the pieces whose ids, joined, are those of the whole texts.

    A piece is a word with the white space before it; what follows the last
    word is one too. White space outside ASCII at the end of a word belongs
    to the run that follows, so there the pieces stay together.
    """
    raw, end = words.raw, words.ends
    tail = np.zeros(len(end), np.int64)
    for back in (3, 2, 1):
        tail = tail << 8 | raw[np.maximum(end - back, 0)]
    cut = end[~(np.isin(tail, _WIDE_SPACE) | np.isin(tail & 0xFFFF, (0xC285, 0xC2A0)))]
    last = words.offsets[1:] - 1  # without the space that ends each text in the buffer
    ends = np.sort(np.concatenate([cut, last]))
    doc = np.searchsorted(last, ends)
    starts = np.maximum(np.concatenate([[0], ends[:-1]])[: len(ends)], words.offsets[doc])
    full = ends > starts
    return starts[full], ends[full], doc[full]


def _once(kind: str, data: bytes, load: Callable) -> PieceTokens:
    key = (kind, hash(data))
    if key not in _loaded:
        _loaded[key] = PieceTokens(load())
    return _loaded[key]
