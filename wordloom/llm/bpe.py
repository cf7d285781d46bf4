"""Byte-level BPE as a lazily determinised finite-state transducer.

A rank table fixes, for every byte string, one sequence of tokens: the one
that merging the lowest-ranked neighbours gives.  A sequence is that one
exactly when each of its tokens encodes to itself and so does each pair of
neighbours.  Reading a piece byte by byte, the transducer therefore only has
to follow the token boundaries that such pairs allow.  A state is the set of
boundaries still possible, kept relative to the last token that all of them
agree on; tokens are emitted as soon as all agree, which takes at most as many
bytes as the longest token has.  Many pieces are read at once, byte by byte in
step.  States and steps are made when several of them need them and are then
looked up; what few need, such as the end of a rare word, is run through in the
same way without keeping its steps.

Decoding is streamed as well: token ids become bytes in blocks, and
:class:`Utf8Stream` turns bytes into text while it remembers an unfinished
character between blocks.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import regex

#: How the .tiktoken rank files cut a text into pieces; each piece is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What a remembered word takes besides its characters and ids.
WORD_BYTES = 220

#: So many pieces at once must need a step for it to be kept.
SHARED = 16

#: Longer pieces (in bytes) are read by themselves.
LONG = 1000

#: Texts are encoded in blocks of about so many characters.
BLOCK = 1 << 20

#: Marks a boundary that no sequence of tokens has reached.
UNREACHED = -2

#: Finds a space that white space or the end of the text follows.
WIDE_SPACE = regex.compile(r" (?:\s|$)").search


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return parse_ranks(file.read())


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file's lines (base64 token, space, id)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines.splitlines()))}


def merge(ranks: dict[bytes, int], text: bytes, until: int = 1) -> list[bytes]:
    """Parts of ``text`` after merging the lowest-ranked neighbours again and
    again, leftmost first, until nothing merges or ``until`` parts are left."""
    parts = [text[i : i + 1] for i in range(len(text))]
    while len(parts) > until:
        rank, at = min((ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == 1 << 60:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer:
    """Encodes pieces of bytes.  ``max_states`` bounds the states that are kept,
    ``max_pairs`` the neighbours whose fit is remembered; full tables start anew."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 16_384, max_pairs: int = 1 << 20):
        if missing := 256 - sum(len(t) == 1 for t in ranks):
            raise ValueError(f"the rank table lacks {missing} of the 256 single bytes")
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self._sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self._sizes[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        # The tokens as a tree.  Nodes that go on come first and have a row with the
        # next node for each byte, or -1; every node has its token, or -1.
        inner = {b"": 0}
        for text in ranks:
            for end in range(len(text) - 1, 0, -1):
                if text[:end] in inner:
                    break
                inner[text[:end]] = len(inner)
        nodes = inner | {text: n for n, text in enumerate((t for t in ranks if t not in inner), len(inner))}
        self._inner = len(inner)
        self._tree = np.full((len(inner), 256), -1, np.int32)
        for text, node in nodes.items():
            if text:
                self._tree[inner[text[:-1]], text[-1]] = node
        self._token = np.array([ranks.get(text, -1) for text in nodes], np.int32)
        self.max_states = max_states
        self._made: dict[int, tuple[int, int] | None] = {}
        # Pairs of neighbours, each in the place that its hash gives, and whether they fit.
        self._pairs = np.full(max_pairs, -1, np.int64)
        self._fit = np.zeros(max_pairs, bool)
        self._start_anew()

    def _start_anew(self) -> None:
        """Forgets all states and steps."""
        # A state: the last emitted token and the live ways on from it, each as
        # (tree node of the token being read, tokens before it).
        self._states = [(-1, ((0,),))]
        self._ids = {self._states[0]: 0}
        # The state after each byte, or -1, and what the step there emits, if anything.
        self._steps = np.full((64, 256), -1, np.int32)
        self._emits = np.zeros((64, 256), bool)
        self._out: dict[int, tuple[int, ...]] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``: a pair of the same id for
        a single byte, None if merging its bytes never gives the token."""
        if token not in self._made:
            text = self.tokens[token]
            parts = [text, text] if len(text) == 1 else merge(self.ranks, text, until=2)
            self._made[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._made[token]

    def _fits(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before`` (-1: the start of a piece).

        It may unless, at some time while both were being made, the parts that
        touched would have merged with each other first.  The merges are undone
        from the last to the first; ``limit`` is the rank at which the touching
        parts at hand went into larger ones."""
        if self._halves(token) is None:
            return False
        if before < 0:
            return True
        ranks, tokens, made, left, right, limit = self.ranks, self.tokens, self._made, before, token, 1 << 60
        while (fits := ranks.get(tokens[left] + tokens[right], limit) >= limit):
            inner, outer = (made.get(left) or self._halves(left))[1], (made.get(right) or self._halves(right))[0]
            if inner != left and (left > right or outer == right):
                left, limit = inner, left
            elif outer != right:
                right, limit = outer, right + 1  # of equal merges the left one comes first
            else:
                break
        return fits

    def _fits_all(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """``_fits`` for many pairs; each new pair is looked at once."""
        pairs = (before.astype(np.int64) + 1) << 32 | token
        places = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)).astype(np.int64) % len(self._pairs)
        fits, known = self._fit[places], self._pairs[places] == pairs
        if not known.all():
            new, at = np.unique(pairs[~known], return_inverse=True)
            found = np.fromiter(map(self._fits, ((new >> 32) - 1).tolist(), (new & 0xFFFFFFFF).tolist()), bool, len(new))
            fits[~known] = found[at]
            # Of new pairs with the same place, one is kept, with its own answer.
            places = places[~known]
            self._pairs[places] = np.arange(len(places))
            kept = self._pairs[places] == np.arange(len(places))
            self._pairs[places[kept]], self._fit[places[kept]] = new[at[kept]], found[at[kept]]
        return fits

    def _step(self, state: int, byte: int) -> None:
        """Makes the step from ``state`` over ``byte``."""
        last, live = self._states[state]
        after = []
        for way in live:
            node = int(self._tree[way[0], byte])
            if node < 0:
                continue
            if node < self._inner:
                after.append((node, *way[1:]))
            token = int(self._token[node])
            if token >= 0 and self._fits(way[-1] if len(way) > 1 else last, token):
                after.append((0, *way[1:], token))
        out = after[0][1:]
        for way in after:
            while out != way[1 : len(out) + 1]:
                out = out[:-1]
        if out:
            last, agreed = out[-1], len(out) + 1
            after = [(way[0], *way[agreed:]) for way in after]
        key = (last, tuple(after))
        if (to := self._ids.get(key)) is None:
            to = self._ids[key] = len(self._states)
            self._states.append(key)
            if to == len(self._steps):
                self._steps = np.concatenate((self._steps, np.full_like(self._steps, -1)))
                self._emits = np.concatenate((self._emits, np.zeros_like(self._emits)))
        self._steps[state, byte] = to
        if out:
            self._emits[state, byte] = True
            self._out[state << 8 | byte] = out

    def _follow(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Takes pieces as far as kept steps lead and enters the emitted tokens in
        ``ends``.  Returns the boundary up to which each piece is done."""
        done = starts.copy()
        piece, state, at = np.arange(len(starts)), np.zeros(len(starts), np.int64), starts
        while len(piece):
            byte = data[at]
            to = self._steps[state, byte]
            if (to < 0).any():
                needed, times = np.unique((state << 8 | byte)[to < 0], return_counts=True)
                for edge in needed[times >= SHARED].tolist():
                    if len(self._states) < self.max_states:
                        self._step(edge >> 8, edge & 255)
                to = self._steps[state, byte]
            emits = np.flatnonzero((to >= 0) & self._emits[state, byte])
            edges, which = np.unique(state[emits] << 8 | byte[emits], return_inverse=True)
            outs = [self._out[edge] for edge in edges.tolist()]
            for turn in range(max(map(len, outs), default=0)):
                token = np.array([out[turn] if turn < len(out) else -1 for out in outs])[which]
                some, token = piece[emits[token >= 0]], token[token >= 0]
                done[some] += self._sizes[token]
                ends[done[some]] = token
            on = (to >= 0) & (at + 1 < stops[piece])
            piece, state, at = piece[on], to[on].astype(np.int64), at[on] + 1
        return done

    def _run(self, data: np.ndarray, at: np.ndarray, stops: np.ndarray, ends: np.ndarray) -> None:
        """Takes pieces from boundary ``at`` to their ends without keeping steps.

        ``ends`` gets the token that ends at each boundary reached: exactly one
        sequence of tokens leads to a boundary, so that tells them all."""
        while len(at):
            reached = ends[at] != UNREACHED
            start, stop, to = at[reached], stops[reached], at[reached]
            node, found = np.zeros(len(start), np.int32), []
            while len(to):
                node = self._tree[node, data[to]]
                to = to + 1
                is_token = (node >= 0) & (self._token[node] >= 0)
                found.append((start[is_token], to[is_token], self._token[node[is_token]]))
                on = (node >= 0) & (node < self._inner) & (to < stop)
                start, stop, to, node = start[on], stop[on], to[on], node[on]
            if found:
                start, to, token = map(np.concatenate, zip(*found))
                fits = self._fits_all(ends[start], token)
                ends[to[fits]] = token[fits]
            at = at + 1
            left = at < stops
            at, stops = at[left], stops[left]

    @cached_property
    def _found(self):
        """Finds all tokens in a piece (as Latin-1, one character a byte) in one pass."""
        found = ahocorasick.Automaton()
        for text, token in self.ranks.items():
            found.add_word(text.decode("latin-1"), (token, len(text)))
        found.make_automaton()
        return found.iter

    def _run_long(self, piece: bytes) -> tuple[int, ...]:
        """Like ``_run``, for one piece of any length."""
        ends, fits = [-1, *[None] * len(piece)], {}
        for i, (token, size) in self._found(piece.decode("latin-1")):
            if ends[i + 1] is None and (before := ends[i + 1 - size]) is not None:
                if (known := fits.get((before, token))) is None:
                    known = fits[before, token] = self._fits(before, token)
                if known:
                    ends[i + 1] = token
        ids, end = [], len(piece)
        while end:
            ids.append(ends[end])
            end -= len(self.tokens[ids[-1]])
        return tuple(ids[::-1])

    def encode(self, pieces: Iterable[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Token ids of each of the different ``pieces``, none of them empty."""
        known, some = {}, []
        for piece in pieces:
            if (whole := self.ranks.get(piece)) is not None:
                known[piece] = (whole,)
            elif len(piece) > LONG:
                known[piece] = self._run_long(piece)
            else:
                some.append(piece)
        if not some:
            return known
        if len(self._states) >= self.max_states:
            self._start_anew()
        data = np.frombuffer(b" ".join(some), np.uint8)  # the space keeps the boundaries of neighbours apart
        sizes = np.fromiter(map(len, some), np.int64, len(some))
        stops = np.cumsum(sizes + 1) - 1
        starts = stops - sizes
        ends = np.full(len(data) + 1, UNREACHED, np.int32)
        ends[starts] = -1
        self._run(data, self._follow(data, starts, stops, ends), stops, ends)

        taken, at, first = np.zeros(len(ends), bool), stops, starts
        while len(at):
            taken[at] = True
            at = at - self._sizes[ends[at]]
            at, first = at[at > first], first[at > first]
        ids = ends[taken].tolist()
        bounds = np.cumsum(taken)[stops].tolist()
        known.update((piece, tuple(ids[a:b])) for piece, a, b in zip(some, [0, *bounds], bounds))
        return known


class Utf8Stream:
    """Text from bytes that arrive in blocks: a state machine that carries the
    bytes of an unfinished character over to the next block.  Invalid bytes
    become U+FFFD."""

    def __init__(self) -> None:
        self._machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, block: bytes) -> str:
        return self._machine.decode(block)

    def close(self) -> str:
        return self._machine.decode(b"", True)


class Encoder:
    """Texts to token ids.  Encoded words are remembered in up to about
    ``max_bytes`` of memory; a full one starts anew."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_bytes: int = 64 << 20):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(pattern).findall
        self.max_bytes, self.held = max_bytes, 0
        self.words: dict[str, tuple[int, ...]] = {}

    def _encode_block(self, texts: list[str]) -> Iterator[list[tuple[int, ...]]]:
        """The split pattern always cuts before a space that something other than
        white space follows, so the stretches from one such space to the next can be
        encoded, and remembered, by themselves."""
        if self.held > self.max_bytes:
            self.words, self.held = {}, 0
        parts = [[text] if WIDE_SPACE(text) else text.split(" ") for text in texts]
        new = list(set(chain.from_iterable(words[1:] for words in parts)).difference(self.words))
        pieces = [piece.encode("utf-8") for piece in self.split("".join([f" {word}" for word in new]))]
        firsts = [[piece.encode("utf-8") for piece in self.split(words[0])] for words in parts]
        known = self.transducer.encode(set(pieces).union(*firsts))

        starts = [n for n, piece in enumerate(pieces) if piece[0] == 32]
        for word, (start, end) in zip(new, pairwise([*starts, len(pieces)]), strict=True):
            ids = known[pieces[start]] if end == start + 1 else tuple(chain.from_iterable(map(known.__getitem__, pieces[start:end])))
            self.words[word] = ids
            self.held += WORD_BYTES + 4 * len(word) + 8 * len(ids)
        for first, words in zip(firsts, parts):
            yield [*map(known.__getitem__, first), *map(self.words.__getitem__, words[1:])]

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[tuple[int, ...]]]:
        """Token ids of each text, in several tuples."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def encode(self, text: str) -> list[int]:
        return [i for ids in self.encode_all([text]) for i in chain.from_iterable(ids)]


class Decoder:
    """Token ids back to text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {i: token for token, i in ranks.items()}

    def blocks(self, ids, size: int = 65_536) -> Iterator[bytes]:
        """The bytes of ``ids``, in blocks of so many tokens."""
        for start in range(0, len(ids), size):
            yield b"".join(map(self.tokens.__getitem__, ids[start : start + size]))

    def decode(self, ids) -> str:
        stream = Utf8Stream()
        return "".join(map(stream.feed, self.blocks(ids))) + stream.close()
