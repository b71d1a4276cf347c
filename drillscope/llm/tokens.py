"""Token ids of whole texts by the ``tokenizers`` library, with a memory for words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from drillscope.llm.texts import byte_slices, span_hashes, tidy, utf8_buffer

#: Text bytes encoded at a time; a longer text is still encoded whole.
BLOCK = 1 << 20
#: Parts of words remembered by a process before it starts afresh.
PARTS = 500_000
#: Kinds of characters.
OTHER, LETTER, MARK, SPACE = range(4)


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``size`` of them, in a row."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _kinds(tokenizer) -> np.ndarray:
    """What each character below U+4000 is to the tokenizer.

    A letter here is one that stays in a word with a letter before it and is always cut from punctuation
    after it. Some letters change before the text is split, so the tokenizer itself is asked.
    """
    kinds = np.full(0x4000, OTHER, np.uint8)
    kinds[[i for i in range(len(kinds)) if chr(i).isspace()]] = SPACE
    kinds[[i for i in range(33, 127) if not chr(i).isalnum()]] = MARK
    letters = [c for c in map(chr, range(0x3000)) if c.isalnum()]
    changed = tokenizer.normalizer.normalize_str(".".join(letters)).split(".") if tokenizer.normalizer else letters
    kept = [(c, n) for c, n in zip(letters, changed) if len(n) == 1 and n.isalnum()]
    # Eight characters for each letter: it stands at the first place and, after another letter, at the fifth.
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str("".join(f"{n}.\n\na{n}.\n" for _, n in kept))
    begins = np.zeros(8 * len(kept) + 1, bool)
    begins[[start for _, (start, _) in pieces]] = True
    cut = begins[:-1].reshape(-1, 8)
    kinds[[ord(c) for (c, _), x in zip(kept, cut[:, 1] & ~cut[:, 5] & cut[:, 6]) if x]] = LETTER
    return kinds


class _Ids:
    """Rows of ids, one after the other."""

    def __init__(self):
        self.ids, self.start, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, size: np.ndarray) -> None:
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size, self.ids = np.concatenate([self.size, size]), np.concatenate([self.ids, ids])

    def found(self, code: np.ndarray) -> np.ndarray:
        return self.ids[_runs(self.start[code], self.size[code])]


class WordTokenizer:
    """Encodes texts in parts of words and remembers the ids of each part.

    The tokenizer files this is for split a text before each space that stands between other
    characters, so a word with its leading space gets the same ids wherever it occurs. White space
    on both sides of a space may be grouped otherwise; such a text is encoded as a whole. Words are cut
    further where the tokenizer always cuts: before ASCII punctuation (without the apostrophe) that
    follows a letter, and around a line break between other characters. Where the tokenizer drops
    white space or capitals, parts that differ only in them are one.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one process for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kinds = _kinds(self.tokenizer)
        self.byte_kinds = np.concatenate([self.kinds[:128], np.full(128, OTHER, np.uint8)])
        stop, blank, spaced, bare = self._encode([" .", " \n ", " a", "a"])
        self.stop = stop[0] if len(stop) == 1 else -1
        self.drops_space = not blank and spaced == bare
        self.drops_case = bool(self.tokenizer.normalizer) and self.tokenizer.normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.forget()

    def forget(self) -> None:
        self.parts, self.hashes, self.codes = _Ids(), np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """For each byte, the kind of its character."""
        kind = self.byte_kinds[data]
        high = np.flatnonzero(data >= 0xC2)
        for low, top, size in ((0xC0, 0xE0, 2), (0xE0, 0xE4, 3)):
            lead = high[(data[high] >= low) & (data[high] < top)]
            code = data[lead].astype(np.int64) - low
            for i in range(1, size):
                code = code << 6 | data[lead + i] & 63
            for i in range(size):
                kind[lead + i] = self.kinds[code]
        return kind

    def _split(self, data: np.ndarray, kind: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes to look up, where words start and where parts start; ``head`` marks the starts of texts."""
        word = head | (data == 32)
        words = np.flatnonzero(word)
        mark = np.flatnonzero(kind == MARK)
        part = word.copy()
        part[mark[(kind[mark - 1] == LETTER) & (data[mark] != 39)]] = True
        line = np.flatnonzero(data[1:-1] == 10) + 1
        inner = np.isin([OTHER, LETTER, MARK, SPACE], [LETTER, MARK])
        line = line[inner[kind[line - 1]] & inner[kind[line + 1]] & ~head[line] & ~head[line + 1]]
        part[line] = True
        part[line[kind[line + 1] == LETTER] + 1] = True
        # Special tokens stay as they are.
        special = mark[data[mark] == 60]
        special = special[data[np.minimum(special + 1, len(data) - 1)] == 124]
        at = np.unique(np.searchsorted(words, special, "right") - 1)
        whole = _runs(words[at], np.append(words, len(data))[at + 1] - words[at])
        part[whole] = word[whole]
        text = data
        if self.drops_case:
            text = np.where((data > 64) & (data < 91), data + 32, data)
            kept = np.append(whole, np.flatnonzero(data[1:] > 127))  # some accents join a capital or a small letter only
            text[kept] = data[kept]
        return text, words, np.flatnonzero(part)

    def _learn(self, text: np.ndarray, kind: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode new parts.

        Those that may follow a space are encoded as one text with a full stop between them, which
        is much cheaper than a text for each.
        """
        first = start + (text[start] == 32)
        other = np.concatenate([[0], np.cumsum((kind == SPACE) | (text == 46) | (text == 60))])
        plain = (other[end] == other[first]) & (end > first) & (self.drops_space | (first > start))
        size = np.zeros(len(start), np.int64)
        length = (end - first)[plain]
        at = np.cumsum(length + 3) - length - 3
        joined = np.full(int((length + 3).sum()), 32, np.uint8)
        joined[at + length + 2] = 46
        joined[_runs(at + 1, length)] = text[_runs(first[plain], length)]
        found = np.array(self._encode([joined.tobytes().decode()])[0], np.uint32)
        stops = np.flatnonzero(found == self.stop)
        if len(stops) != len(length):  # a tokenizer without such a full stop
            plain[:], found, stops = False, found[:0], stops[:0]
        own = self._encode([text[s:e].tobytes().decode() for s, e in zip(start[~plain].tolist(), end[~plain].tolist())])
        size[plain] = np.diff(stops, prepend=-1) - 1
        size[~plain] = lengths = np.fromiter(map(len, own), np.int64, len(own))
        place = np.zeros(len(start), np.int64)
        place[plain] = stops - size[plain]
        place[~plain] = len(found) + np.cumsum(lengths) - lengths
        ids = np.concatenate([found, np.fromiter(chain.from_iterable(own), np.uint32, lengths.sum())])
        self.parts.add(ids[_runs(place, size)], size)

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each part, and whether it is known."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.codes[at], self.hashes[at] == hashes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the n + 1 offsets of the texts among them."""
        if len(self.hashes) > PARTS:
            self.forget()
        data, rows = utf8_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        head = np.zeros(len(data) + 1, bool)
        head[rows] = True
        kind = self._byte_kinds(data)
        text, words, start = self._split(data, kind, head[:-1])
        end = np.append(start[1:], len(data))
        first = start + ((data[start] == 32) & (end > start + 1)) if self.drops_space else start
        hashes = span_hashes(text, first, end - 1)
        code, known = self._known(hashes)
        if not known.all():
            missing = np.flatnonzero(~known)
            new, at, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
            own = len(self.codes) + np.arange(len(new))
            self._learn(text, kind, first[missing[at]], end[missing[at]])
            code[missing] = own[again]
            place = np.searchsorted(self.hashes, new)
            self.hashes, self.codes = np.insert(self.hashes, place, new), np.insert(self.codes, place, own)
        ids = self.parts.found(code)
        offsets = np.concatenate([[0], np.cumsum(self.parts.size[code])])[np.searchsorted(start, rows)]
        if self.drops_space:
            return ids, offsets
        # White space before a space, or a text that starts with some: the whole text is encoded as it is.
        space = np.append(kind == SPACE, True)
        opens = words[space[words] & (space[words + 1] | head[words + 1])]
        loose = opens[head[opens] | space[opens - 1]]
        whole = np.unique(np.searchsorted(rows, loose, "right") - 1)
        if len(whole):
            found = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            for i, own in zip(whole.tolist(), self._encode(texts.take(pa.array(whole)).to_pylist())):
                found[i] = np.array(own, np.uint32)
            ids, offsets = np.concatenate(found), np.concatenate([[0], np.cumsum([len(r) for r in found])])
        return ids, offsets


_LOADED: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, which is read once in a process."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def encoding(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on the batches of a partition, which leaves no tokenizer with its memory behind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            _LOADED.clear()

    return tidy(run)


def vocabulary_size(path: str) -> int:
    return _tokenizer(path).tokenizer.get_vocab_size()


def token_blocks(column: pa.Array, path: str, end_id: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The rows of a text column in blocks: (rows, ids, offsets of the rows), each row closed by ``end_id``.

    Null texts count as empty.
    """
    at = 0
    for texts in byte_slices(column, BLOCK):
        ids, offsets = _tokenizer(path).encode(texts)
        yield slice(at, at + len(texts)), np.insert(ids, offsets[1:], end_id).astype(np.uint32), offsets + np.arange(len(offsets))
        at += len(texts)
