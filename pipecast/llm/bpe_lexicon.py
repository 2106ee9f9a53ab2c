"""Byte-level BPE with a lexicon of frequent words.

Most words of a corpus are a few frequent ones. Their token ids are computed
once and compiled into a minimal acyclic transducer: an automaton in which words
share prefixes and suffixes, and whose arc outputs add up to the word's number in
a table of ids. Tasks memory-map the compiled file and look up all words of a
chunk of text together. Words outside the lexicon are merged pair by pair.
"""

from __future__ import annotations

import functools
import json
import re
import sys
import unicodedata

import numpy as np

#: Lexicon words are at most this long, in bytes.
LONGEST_WORD = 64
#: Characters that are split and looked up at a time.
CHUNK_CHARS = 1_000_000
#: Merged words that a worker remembers.
REMEMBERED = 200_000

#: Lone surrogates, which no text holds, stand for the end of a text and for the
#: k-th special token.
END, SPECIAL = 0xD800, 0xD801
BLANK, SPACE, LETTER, NUMBER, OTHER, MARK = range(6)
WHITE_SPACE = (*range(0x9, 0xE), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
CUT = re.compile(r"(?<=[!-~])(?=[ \n])")


def is_mark(word: bytes) -> bool:
    """Whether a word is a lone surrogate, as no text has it."""
    return word[:1] == b"\xed" and word[1:2] >= b"\xa0"


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[list(WHITE_SPACE)] = BLANK
    table[0x20] = SPACE
    table[END:0xE000] = MARK
    return table


def split_words(text: str) -> tuple[bytes, np.ndarray]:
    """The text as bytes and the offsets at which its words begin.

    A word is a run of letters, digits or other signs with the space before it, a
    contraction such as 's, or a run of white space without the character that
    belongs to the next word.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    kind = _classes()[codes]
    before, after = np.append(np.uint8(MARK), kind[:-1]), np.append(kind[1:], np.uint8(MARK))
    visible = lambda k: (k >= LETTER) & (k <= OTHER)
    begins = np.where(kind <= SPACE, (before > SPACE) | visible(after), (kind != before) & (before != SPACE) | (kind == MARK) | (before == MARK))
    quotes = np.flatnonzero((codes == ord("'")) & begins)
    for suffix in CONTRACTIONS:
        at = quotes[quotes + len(suffix) < len(codes)]
        for k, letter in enumerate(suffix, 1):
            at = at[codes[at + k] == ord(letter)]
        begins[at + 1] = False
        end = at + len(suffix) + 1
        begins[end[end < len(codes)]] = True
    starts = np.flatnonzero(begins)
    raw = text.encode("utf-8", "surrogatepass")
    if len(raw) != len(codes):
        widths = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        starts = (np.cumsum(widths) - widths)[starts]
    return raw, starts


def pieces(text: str, chunk: int):
    """Parts of a long text, cut where a word ends in any case."""
    at = 0
    while len(text) - at > chunk and (cut := CUT.search(text, at + chunk)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


class Merges:
    """Vocabulary and merge rules of a tokenizers file of kind byte-level BPE."""

    def __init__(self, file_text: str):
        data = json.loads(file_text)
        splitter, model = data["pre_tokenizer"], data["model"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or data["normalizer"]:
            raise ValueError("not a plain byte-level BPE file")
        # Printable bytes stand for themselves, the others for characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        names = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*plain}))}
        back = {name: b for b, name in names.items()}
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.of_byte = [vocabulary[names[b]] for b in range(256)]
        self.token_bytes: list[bytes] = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            self.token_bytes[number] = token.encode() if token in self.special else bytes(back[c] for c in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        pairs = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.rank = {(a, b): k for k, (a, b, _) in enumerate(pairs)}
        self.joined = [new for *_, new in pairs]

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: the adjacent pair of lowest rank is joined, the
        first one of several, until no rule applies."""
        ids = [self.of_byte[b] for b in word]
        rank, last = self.rank.get, len(self.joined)
        ranks = [rank(pair, last) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < last:
            at = ranks.index(best)
            ids[at : at + 2] = [self.joined[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), last)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), last)
        return ids


def _minimal_automaton(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States (final, arcs) of the smallest automaton that accepts the sorted
    words. Targets come before their sources; the start is the last state."""
    states: dict[tuple, int] = {}
    path: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            path[-1][1][-1][1] = states.setdefault((final, tuple(map(tuple, arcs))), len(states))

    previous = b""
    for word in words:
        common = next((k for k, (a, b) in enumerate(zip(word, previous)) if a != b), min(len(word), len(previous)))
        close(common)
        for byte in word[common:]:
            path[-1][1].append([byte, -1])
            path.append([False, []])
        path[-1][0] = True
        previous = word
    close(0)
    final, arcs = path[0]
    return [*states, (final, tuple(map(tuple, arcs)))]


def compile_lexicon(words: list[bytes], merges: Merges) -> np.ndarray:
    """The transducer and its table of ids as one array of 32-bit numbers.

    Arcs lie in shared rows: the arc of a state for byte b is in slot
    ``base[state] + b`` if that slot names the state as its owner.
    """
    words = sorted({w for w in words if 0 < len(w) <= LONGEST_WORD and not is_mark(w)})
    states = _minimal_automaton(words)
    below: list[int] = []
    for final, arcs in states:
        below.append(final + sum(below[target] for _, target in arcs))
    size = sum(len(arcs) for _, arcs in states)
    base = np.zeros(len(states), np.int32)
    slots = np.full((3, 2 * size + 1024), -1, np.int32)
    taken = bytearray(slots.shape[1] + 512)
    free, filling = 256, False
    for state in sorted(range(len(states)), key=lambda s: -len(states[s][1])):
        final, arcs = states[state]
        if not arcs:
            continue
        if len(arcs) == 1 and not filling:  # single arcs fill the gaps that the others left
            free, filling = 256, True
        while taken[free]:
            free += 1
        first, at = arcs[0][0], free
        while any(taken[at - first + byte] for byte, _ in arcs):
            at += 1
        if at > free + 100:  # don't search crowded slots again and again
            free = at
        if at + 256 > slots.shape[1]:
            slots = np.pad(slots, ((0, 0), (0, size + 1024)), constant_values=-1)
            taken.extend(bytes(size + 1024))
        base[state] = at - first
        number = int(final)
        for byte, target in arcs:
            taken[at - first + byte] = 1
            slots[:, at - first + byte] = state, target, number
            number += below[target]
    ids = [merges.merge(w) for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    parts = [base, np.array([final for final, _ in states]), *slots, ends, np.array([i for x in ids for i in x])]
    return np.concatenate([np.array([len(parts), *map(len, parts)]), *parts]).astype(np.int32)


class Codec:
    """Encodes and decodes texts with merge rules and a compiled lexicon."""

    def __init__(self, merges: Merges, lexicon: np.ndarray):
        self.merges = merges
        sizes = lexicon[1 : 1 + lexicon[0]]
        parts = np.split(lexicon[1 + lexicon[0] :], np.cumsum(sizes)[:-1])
        self.base, self.final, self.owner, self.target, self.number, self.ends, self.ids = parts
        self.start = len(self.base) - 1
        self.special = list(merges.special.items())
        self.token_bytes = np.array(merges.token_bytes, dtype=object)
        self.decimals = np.array([b"%d" % k for k in range(len(merges.token_bytes))], dtype=object)
        self.seen: dict[bytes, list[int]] = {}

    def _numbers(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's number in the lexicon, -1 if it isn't there."""
        numbers = np.full(len(starts), -1, np.int64)
        at = np.flatnonzero(lengths <= LONGEST_WORD)
        state, number, place, left = np.full(len(at), self.start), np.zeros(len(at), np.int64), starts[at], lengths[at]
        while len(at):
            slot = self.base[state] + raw[place]
            on = np.flatnonzero(self.owner[slot] == state)
            slot, at, place, left = slot[on], at[on], place[on] + 1, left[on] - 1
            state, number = self.target[slot], number[on] + self.number[slot]
            done = left == 0
            known = done & (self.final[state] > 0)
            numbers[at[known]] = number[known]
            on = np.flatnonzero(~done)
            at, place, left, state, number = at[on], place[on], left[on], state[on], number[on]
        return numbers

    def _merged(self, word: bytes) -> list[int]:
        ids = self.seen.get(word)
        if ids is None:
            code = ord(word.decode("utf-8", "surrogatepass")) if is_mark(word) else 0
            ids = [] if code == END else [self.special[code - SPECIAL][1]] if code else self.merges.merge(word)
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            self.seen[word] = ids
        return ids

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        raw, starts = split_words(chr(END).join([*texts, ""]))
        lengths = np.diff(np.append(starts, len(raw)))
        numbers = self._numbers(np.frombuffer(raw, np.uint8), starts, lengths)
        rest = np.flatnonzero(numbers < 0)
        merged = [self._merged(raw[a : a + n]) for a, n in zip(starts[rest].tolist(), lengths[rest].tolist())]
        begin, count = np.empty((2, len(starts)), np.int64)
        known = np.flatnonzero(numbers >= 0)
        begin[known] = self.ends[numbers[known]]
        count[known] = self.ends[numbers[known] + 1] - begin[known]
        count[rest] = np.fromiter(map(len, merged), np.int64, len(merged))
        begin[rest] = len(self.ids) + np.cumsum(count[rest]) - count[rest]
        table = np.append(self.ids, np.array([i for x in merged for i in x], np.int32))
        ends = np.cumsum(count)
        flat = table[np.arange(ends[-1]) + np.repeat(begin - ends + count, count)]
        mark = chr(END).encode("utf-8", "surrogatepass")
        last = [k for k, a in zip(rest.tolist(), starts[rest].tolist()) if raw[a : a + 3] == mark]
        return np.split(flat, ends[last])[:-1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text."""
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        held: list[tuple[int, str]] = []
        size = 0

        def flush() -> None:
            for (k, _), ids in zip(held, self._ids([part for _, part in held])):
                parts[k].append(ids)
            held.clear()

        for k, text in enumerate(texts):
            for number, (token, _) in enumerate(self.special):
                text = text.replace(token, chr(SPECIAL + number))
            for part in pieces(text, CHUNK_CHARS):
                held.append((k, part))
                size += len(part)
                if size >= CHUNK_CHARS:
                    flush()
                    size = 0
        if held:
            flush()
        return [p[0] if len(p) == 1 else np.concatenate(p) for p in parts]

    def text_of_ids(self, ids: np.ndarray) -> bytes:
        """The ids as decimal numbers, joined by commas."""
        return b",".join(self.decimals[ids].tolist())

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid text become U+FFFD."""
        return b"".join(self.token_bytes[ids].tolist()).decode("utf-8", "replace")
