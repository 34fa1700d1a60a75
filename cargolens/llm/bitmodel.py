"""A language model that predicts running text bit by bit, by logistic mixing of hashed contexts.

Each byte is a path of bits through a code tree, which depends on the byte before
and gives likely bytes short paths.  Several contexts, from the last two bytes to
the last two words, each say how often a 0 and a 1 followed in the training
texts.  Their log odds are combined by weights, which the contexts known select,
and the result is corrected by how such results turned out.

Bit counts of texts add up, so any number of tasks can count their own texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

#: Slots of a context's table, as a power of two.
SLOTS = 22
#: Contexts: so many last bytes; then the word so far, alone and with the word before.
ORDERS = (2, 3, 5)
CONTEXTS = len(ORDERS) + 2
#: Log odds are kept as whole steps; where a context was rarely met, these uses of either bit keep them mild.
STEP, LEAST_SEEN = 1 / 8, 0.4
#: The weights' choices: which of the contexts are known.
GATES = 1 << CONTEXTS
#: Mixed log odds are rounded to buckets, of which so many make 1 and which reach up to the limit.
FINE, LIMIT = 8, 12
BUCKETS = 2 * FINE * LIMIT + 1
#: How far the first step moves a weight, and for how many uses of a bucket its own value counts.
RATE, PLAIN_USES = 0.01, 50.0
#: Bytes whose bits are looked up together: few, so that all about them stays in a processor's cache.
BLOCK = 1 << 12
#: Bytes whose bits of the same depth make one step when learning the mix.
STRIDE = 1 << 15
#: Log10 probabilities are summed as whole numbers, of which so many make 1, so that sums don't depend on their order.
GRAIN = 1 << 24
#: Bytes read together; in a longer text, contexts begin anew after so many.
PIECE = 1 << 21
SPACE, END = 0x20, 0x0A
#: Odd factors that tell the places of a word's bytes apart.
_FACTORS = np.random.default_rng(10).integers(1 << 31, size=256, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def plain_text(text: str | None) -> bytes:
    """What is modelled of a text: its words, A-Z lower-cased, between single spaces, and an end."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()) + b"\n"


def pieces(texts: Sequence[bytes], limit: int = PIECE) -> Iterator[tuple[list[int], list[bytes]]]:
    """Runs of texts, or of pieces of long ones, with the place of each one's text; a run's size is bounded."""
    places, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), limit):
            part = text[at:at + limit]
            if size + len(part) > limit and parts:
                yield places, parts
                places, parts, size = [], [], 0
            places.append(i)
            parts.append(part)
            size += len(part)
    if parts:
        yield places, parts


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Values at places that are known to be inside, which saves looking for others."""
    return values.take(places, mode="clip")


class CodeTrees:
    """Paths of all bytes after each byte: ``nodes[k, 256 * before + byte]`` is where bit k is told, ``bits`` that bit."""

    def __init__(self, counts: np.ndarray) -> None:
        paths = [path for row in (counts + counts.sum(axis=0) / 1e3 + 1e-3) for path in self._paths(row)]
        self.lengths = np.array([len(p) for p in paths], np.uint8)
        self.nodes = np.zeros((self.lengths.max(), len(paths)), np.uint8)
        self.bits = np.zeros_like(self.nodes)
        for b, path in enumerate(paths):
            for k, (node, bit) in enumerate(path):
                self.nodes[k, b], self.bits[k, b] = node, bit
        # The same paths laid end to end.
        self._turns = np.array([2 * node + bit for path in paths for node, bit in path], np.uint16)
        self._firsts = np.cumsum(self.lengths, dtype=np.intp) - self.lengths

    def follow(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All bits on the steps' paths, one step after the other: whose they are, and twice their node and the bit."""
        lengths = _at(self.lengths, steps).astype(np.intp)
        owners = np.repeat(np.arange(len(steps)), lengths)
        places = _at(_at(self._firsts, steps) - np.cumsum(lengths) + lengths, owners)
        places += np.arange(len(owners))
        return owners, _at(self._turns, places)

    @staticmethod
    def _paths(counts: np.ndarray) -> list[tuple]:
        heap = [(float(n), b, b) for b, n in enumerate(counts)]
        heapq.heapify(heap)
        while len(heap) > 1:
            (m, i, left), (n, j, right) = heapq.heappop(heap), heapq.heappop(heap)
            heapq.heappush(heap, (m + n, min(i, j), (left, right)))
        paths, level, number = [()] * 256, [(heap[0][2], ())], 0
        while level:  # nodes near the root get small numbers, so that they lie together in a table
            below = []
            for tree, path in level:
                if isinstance(tree, int):
                    paths[tree] = path
                else:
                    below += [(branch, (*path, (number, bit))) for bit, branch in enumerate(tree)]
                    number += 1
            level = below
        return paths


class Reading:
    """Texts laid end to end, with each byte's contexts inside its own text."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.symbols = np.frombuffer(b"".join(texts), np.uint8)
        # The byte before, which is an end for a text's first, and the byte.
        self.steps = np.zeros(len(self.symbols), np.uint32)
        self.steps[1:] = self.symbols[:-1]
        self.steps[self.starts] = END
        self.steps = (self.steps << np.uint32(8)) | self.symbols

    def _last(self) -> Iterator[np.ndarray]:
        """Hashes of each byte's last bytes in its text, by ``ORDERS``."""
        codes, value = self.symbols + np.uint32(1), np.zeros(len(self.symbols), np.uint32)
        for k in range(1, max(ORDERS) + 1):
            past = codes[:-k] * _FACTORS[-k]
            for j in range(k):  # those that would reach into the text before
                over = self.starts[self.sizes > j] + j
                past[over[over >= k] - k] = 0
            value[k:] += past
            if k in ORDERS:
                yield value

    def _words(self) -> Iterator[np.ndarray]:
        """Hashes of each byte's word so far, alone and with the word before."""
        opens = np.concatenate([[False], self.symbols[:-1] == SPACE])[:len(self.symbols)]
        opens[self.starts] = True
        begins = np.flatnonzero(opens)
        lengths = np.diff(begins, append=len(opens))
        place = np.arange(len(opens)) - np.repeat(begins, lengths)
        sums = np.zeros(len(opens) + 1, np.uint32)
        np.cumsum((self.symbols + np.uint32(1)) * _FACTORS.take(place, mode="wrap"), out=sums[1:], dtype=np.uint32)
        so_far = sums[:-1] - np.repeat(sums[begins], lengths)
        yield so_far
        before = np.zeros(len(begins), np.uint32)
        before[1:] = np.diff(sums[begins])
        before[np.searchsorted(begins, self.starts)] = 0
        yield so_far + np.repeat((before ^ (before >> np.uint32(15))) * _FACTORS[0], lengths)

    def contexts(self) -> Iterator[np.ndarray]:
        """Where each context's counts begin in its table, for every byte."""
        for values in (self._last(), self._words()):
            for value in values:
                yield (value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOTS)


def step_counts(texts: Sequence[bytes]) -> np.ndarray:
    """How often each byte follows each byte."""
    return np.bincount(Reading(texts).steps, minlength=1 << 16).reshape(256, 256)


def count_bits(trees: CodeTrees, texts: Sequence[bytes], counts: np.ndarray) -> None:
    """Add to ``counts[context, 2 * slot + bit]`` how often each bit followed each context."""
    reading = Reading(texts)
    for table, context in zip(counts, reading.contexts()):
        # Equal contexts with equal bytes are counted together, in the order of the table.
        steps = context.astype(np.uint64)
        steps <<= np.uint64(16)
        steps |= reading.steps
        steps.sort()
        begins = np.flatnonzero(np.concatenate([[True], steps[1:] != steps[:-1]]))[:len(steps)]
        times = np.diff(begins, append=len(steps)).astype(np.uint32)
        steps = steps[begins]
        for at in range(0, len(steps), BLOCK):
            part = steps[at:at + BLOCK]
            owners, turns = trees.follow((part & np.uint64(0xFFFF)).astype(np.intp))
            cells = _at((part >> np.uint64(16) << np.uint64(1)).astype(np.intp), owners)
            cells ^= turns
            np.add.at(table, cells, _at(times[at:at + BLOCK], owners))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of a 1 for slots given as pairs of counts, in whole steps."""
    zeros, ones = counts.reshape(-1, 2).T.astype(np.float32)
    return np.clip(np.rint(np.log((ones + LEAST_SEEN) / (zeros + LEAST_SEEN)) / STEP), -127, 127).astype(np.int8)


class BitModel:
    """Log odds by context, and how to mix them."""

    def __init__(self, trees: CodeTrees, odds: np.ndarray) -> None:
        self.trees, self.odds = trees, odds
        self.weights = np.full((CONTEXTS, GATES), 0.3, np.float32)
        self.refine(np.zeros(BUCKETS * 512))

    def refine(self, met: np.ndarray) -> None:
        """Set the log10 probabilities of a 0 and a 1 by bucket and node from how often each came true there."""
        met = met.reshape(BUCKETS, 256, 2)
        plain = 1 / (1 + np.exp(-np.linspace(-LIMIT, LIMIT, BUCKETS)))[:, None]
        ones = np.clip((met[..., 1] + PLAIN_USES * plain) / (met.sum(axis=2) + PLAIN_USES), 1e-5, 1 - 1e-5)
        self.told = np.rint(np.log10(np.stack([1 - ones, ones], axis=2)) * GRAIN).astype(np.int32).ravel()

    def learn(self, told: Iterable[tuple[np.ndarray, ...]]) -> None:
        """Take the mix that separate ``MixFit`` tell, each weight by how often it was used."""
        weights, uses, met = self.weights * 1e-3, np.full(GATES, 1e-3), np.zeros(BUCKETS * 512)
        for own, used, cells in told:
            weights, uses, met = weights + own * used, uses + used, met + cells
        self.weights = (weights / uses).astype(np.float32)
        self.refine(met)

    def bits(self, reading: Reading) -> Iterator[tuple]:
        """The texts' bits, some bytes' at a time: their bytes' places, twice their nodes and the bits, and each context's log odds in steps."""
        contexts = list(reading.contexts())
        for at in range(0, len(reading.steps), BLOCK):
            owners, turns = self.trees.follow(reading.steps[at:at + BLOCK].astype(np.intp))
            nodes = (turns >> np.uint16(1)).astype(np.intp)
            inputs = []
            for odds, context in zip(self.odds, contexts):
                slots = _at(context[at:at + BLOCK].astype(np.intp), owners)
                slots ^= nodes
                inputs.append(_at(odds, slots))
            owners += at
            yield owners, turns, inputs

    def levels(self, reading: Reading) -> Iterator[tuple]:
        """The same by depth, for many bytes at a time and without their places."""
        contexts = list(reading.contexts())
        for at in range(0, len(reading.steps), STRIDE):
            length = self.trees.lengths[reading.steps[at:at + STRIDE]]
            order = np.argsort(~length, kind="stable")  # long paths first, so that those left at a depth lie together
            left = len(order) - np.cumsum(np.bincount(length))
            steps, *slots = (_at(values[at:at + STRIDE], order).astype(np.intp) for values in (reading.steps, *contexts))
            for nodes, bits, m in zip(self.trees.nodes, self.trees.bits, (len(order), *left[1:])):
                if m:
                    node = _at(nodes, steps[:m]).astype(np.intp)
                    yield 2 * node.astype(np.uint16) + _at(bits, steps[:m]), [_at(odds, slot[:m] ^ node) for odds, slot in zip(self.odds, slots)]

    def mix(self, inputs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of a 1 for each bit, and which weights gave them."""
        known = np.zeros(len(inputs[0]), np.uint8)
        for value in inputs[::-1]:
            known += known
            known += value != 0
        gate = known.astype(np.intp)
        mixed = np.zeros(len(gate), np.float32)
        for weights, value in zip(self.weights * np.float32(STEP), inputs):
            part = _at(weights, gate)
            part *= value
            mixed += part
        return np.clip(mixed, -LIMIT, LIMIT, out=mixed), gate

    @staticmethod
    def cells(mixed: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Where ``told`` has the chance of each bit."""
        cells = (mixed * np.float32(FINE) + np.float32(FINE * LIMIT + 0.5)).astype(np.int32)
        cells *= 512
        cells += turns
        return cells

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Log10 probability of each text."""
        reading = Reading(texts)
        total = np.zeros(len(texts), np.int64)
        for places, turns, inputs in self.bits(reading):
            told = _at(self.told, self.cells(self.mix(inputs)[0], turns))
            first, last = np.searchsorted(reading.starts, places[[0, -1]], side="right") - 1
            begins = np.searchsorted(places, reading.starts[first:last + 1])
            total[first:last + 1] += np.add.reduceat(told, begins, dtype=np.int64)
        return total / GRAIN

    def score_whole(self, texts: Sequence[bytes]) -> np.ndarray:
        """Log10 probability of each text, however long."""
        total = np.zeros(len(texts))
        for places, parts in pieces(texts):
            np.add.at(total, places, self.score(parts))
        return total


class MixFit:
    """Learns how to mix from texts that the model's counts leave out; what separate tasks learnt adds up."""

    def __init__(self, trees: CodeTrees) -> None:
        self.model = BitModel(trees, np.zeros((CONTEXTS, 0), np.int8))
        self.slopes = np.full((CONTEXTS, GATES), 1e-6)
        self.uses = np.zeros(GATES)
        self.met = np.zeros(BUCKETS * 512, np.int64)

    def read(self, odds: np.ndarray, texts: Sequence[bytes]) -> None:
        """Adapt the weights after each prediction from ``odds``, by steps that shrink as slopes add up."""
        self.model.odds = odds
        cells = []
        for turns, inputs in self.model.levels(Reading(texts)):
            mixed, gate = self.model.mix(inputs)
            cells.append(self.model.cells(mixed, turns))
            missed = (turns & np.uint16(1)) - 1 / (1 + np.exp(-mixed))
            uses = np.bincount(gate, minlength=GATES)
            self.uses += uses
            for weights, slopes, value in zip(self.model.weights, self.slopes, inputs):
                slope = np.bincount(gate, missed * value, GATES) * STEP / np.maximum(uses, 1)
                slopes += slope**2
                weights += RATE * slope / np.sqrt(slopes)
        if cells:
            self.met += np.bincount(np.concatenate(cells), minlength=len(self.met))

    def told(self) -> tuple[np.ndarray, ...]:
        """Weights, how often each choice of them was used, and what came true by node and bucket."""
        return self.model.weights, self.uses, self.met
