"""Distinct sampled SentencePiece segmentations of texts, and their decoding.

All ways to cut a text into pieces form a lattice whose paths have probabilities.
Sampling k paths without replacement equals perturbing each path's log-probability
with Gumbel noise and taking the k largest.  The search never lists paths: a set
of paths has the perturbed value of its best one, drawn from the set's total mass.
Best first, a set gives up its best path and is split by where others leave that
path; their values are drawn below it.  Pieces don't cross from a letter to a
following blank, so the lattice falls apart into words, and a task keeps those it
has built for the texts that follow.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.flat import mixed, row_blocks
from harmonia.llm.tables import read_table

BLANK = "▁"
SAMPLES = 2
SEED = 17
# Bytes of text that are sampled together.
BLOCK_BYTES = 1 << 18
# Characters of distinct words that a task keeps the lattice of before it starts anew.
MOST_PLACES = 250_000
# Words whose lattice is built together; few enough for a processor's cache.
WORDS_AT_ONCE = 5000
# Log-probability of a character that only its bytes can spell.
SPELLED = -25.0
# The most that Gumbel noise from numbers of 52 bits can be.
MOST_NOISE = 37.0
# Places of a path whose sets of others that leave there are all weighed; of later ones only those with much noise are.
FIRST_PLACES = 128

SAMPLED = "doc_id bigint, sample int, ids array<int>, log_prob double, log_inclusion double, exact boolean"


class Pieces(NamedTuple):
    """The pieces of a model as a trie: ``steps`` are pairs of node and character by their hash, -1 where there is none.

    ``heads`` has the nodes of first characters by code point, 0 where no piece begins so.
    """

    heads: np.ndarray
    steps: np.ndarray
    nodes: np.ndarray
    piece: np.ndarray
    log_prob: np.ndarray
    byte_ids: np.ndarray
    spelling: np.ndarray


@lru_cache(maxsize=1)
def load_pieces(model_file: str) -> Pieces:
    """Pieces with log-probabilities by Zipf's law from the order of their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    is_byte = np.array([model.is_byte(i) for i in range(n)])
    usable = [i for i in range(n) if not (is_byte[i] or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = sorted(usable, key=model.get_score, reverse=True)
    weight = 1 / (np.arange(len(ranked)) + 2.7)
    log_prob = np.full(n, SPELLED)
    log_prob[ranked] = np.log(weight / weight.sum())
    trie: dict[tuple[int, int], int] = {}
    piece = [-1]
    for i in usable:
        node = 0
        for char in names[i]:
            node = trie.setdefault((node, ord(char)), len(trie) + 1)
            if node == len(piece):
                piece.append(-1)
        piece[node] = i
    keys = np.array([node << 21 | char for node, char in trie], np.int64)
    steps = np.full(4 << len(keys).bit_length(), -1)
    slot = _slots(keys, steps)
    left = np.arange(len(keys))
    while len(left):
        free = left[steps[slot[left]] < 0]
        steps[slot[free]] = keys[free]
        left = left[steps[slot[left]] != keys[left]]
        slot[left] = (slot[left] + 1) % len(steps)
    nodes = np.zeros(len(steps), np.int32)
    nodes[slot] = list(trie.values())
    heads = np.zeros(max(char for node, char in trie if not node) + 2, np.int64)
    for (node, char), after in trie.items():
        if not node:
            heads[char] = after
    spelling = np.empty(n, object)
    spelling[:] = [
        bytes([int(name[3:5], 16)]) if byte else b"" if model.is_control(i) else name.replace(BLANK, " ").encode()
        for i, (name, byte) in enumerate(zip(names, is_byte))
    ]
    return Pieces(heads, steps, nodes, np.array(piece), log_prob, np.flatnonzero(is_byte), spelling)


def _slots(keys: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Where to look first for ``keys`` in ``steps``, whose length is a power of two; the next places follow."""
    return (keys * 0x1E3779B97F4A7C15 >> 32) & (len(steps) - 1)


def _next_nodes(keys: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The nodes that pairs of node and character lead to, 0 where no piece goes on so."""
    slot = _slots(keys, pieces.steps)
    met = pieces.steps[slot]
    other = np.flatnonzero((met != keys) & (met >= 0))
    while len(other):
        slot[other] = (slot[other] + 1) % len(pieces.steps)
        met[other] = pieces.steps[slot[other]]
        other = other[(met[other] != keys[other]) & (met[other] >= 0)]
    return np.where(met >= 0, pieces.nodes[slot], 0)


class Lattice(NamedTuple):
    """The arcs of some words, sorted by start, over the places of their characters end to end.

    For words: the place of the first character.  For places: the end of the word, and the
    first arc.  For arcs: start, stop, piece, probability among the arcs of its start, and
    the sum of probabilities up to and with its own.
    """

    words: np.ndarray
    end_of: np.ndarray
    first: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray
    share: np.ndarray
    reach: np.ndarray


def build_lattice(words: list[str], pieces: Pieces) -> Lattice:
    """All pieces that fit into ``words``, with each arc's probability among those of its start."""
    chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    end_of = np.repeat(ends, sizes)
    node = pieces.heads[np.minimum(chars, len(pieces.heads) - 1)]
    at = np.flatnonzero(node)
    node = node[at]
    starts, stops, found = [], [], []
    step = 1
    while len(at):
        whole = pieces.piece[node] >= 0
        starts.append(at[whole])
        stops.append(at[whole] + step)
        found.append(pieces.piece[node[whole]])
        on = at + step < end_of[at]
        at, node = at[on], node[on]
        node = _next_nodes(node << 21 | chars[at + step], pieces)
        on = np.flatnonzero(node)
        at, node = at[on], node[on].astype(np.int64)
        step += 1
    known = np.zeros(len(chars), bool)
    known[starts[0] if starts else []] = True
    spelled = np.flatnonzero(~known)
    # A character of several bytes stands as minus its code point until ids are asked for.
    code = chars[spelled]
    start = np.concatenate([*starts[::-1], spelled])
    stop = np.concatenate([*stops[::-1], spelled + 1])
    piece = np.concatenate([*found[::-1], np.where(code < 128, pieces.byte_ids[np.minimum(code, 127)], -code - 1)])
    score = np.where(piece >= 0, pieces.log_prob[piece], SPELLED)

    order = np.argsort(start, kind="stable")
    start, stop, piece, score = (x[order] for x in (start, stop, piece, score))
    first = np.searchsorted(start, np.arange(len(chars) + 1))

    # Log-masses from the ends of words backwards: arcs in the order of what remains at their start.
    left = end_of[start] - start
    order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
    edges = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2))
    here, there = start[order], np.where(stop == end_of[start], len(chars), stop)[order]
    new = np.append(True, here[1:] != here[:-1])[: len(here)]
    heads, of = np.flatnonzero(new), np.cumsum(new) - 1
    mass = np.zeros(len(chars) + 1)
    weight = score[order]
    for (a, b), (c, d) in zip(pairwise(edges), pairwise(np.searchsorted(heads, edges))):
        value, head, one = weight[a:b] + mass[there[a:b]], heads[c:d], of[a:b] - c
        top = np.maximum.reduceat(value, head - a)
        value = np.exp(value - top[one])
        total = np.add.reduceat(value, head - a)
        mass[here[head]] = top + np.log(total)
        weight[a:b] = value / total[one]
    share = np.zeros(len(start))
    share[order] = weight
    running = np.cumsum(share)
    reach = np.minimum(running - np.append(0, running)[first[start]], 1)
    places = (x.astype(np.int32) for x in (ends - sizes, end_of, first, start, stop, piece))
    return Lattice(*places, share, reach.astype(np.float32))


def split_words(texts: list[str]) -> pa.ListArray:
    """The words of each text, with the blanks before them; a line end is a word, as are blanks before one."""
    return pc.split_pattern(pa.array(map(_spaced, texts), pa.string()), " ")


def _spaced(text: str) -> str | None:
    """The words of a text with a space between them, which is free once blanks have their own sign."""
    if not text:
        return None
    text = (BLANK + text.replace(" ", BLANK)).replace(BLANK, " " + BLANK)
    while f"{BLANK} {BLANK}" in text:
        text = text.replace(f"{BLANK} {BLANK}", BLANK + BLANK)
    return text.replace("\n", " \n ").replace("  ", " ").strip(" ")


class Words(defaultdict):
    """The numbers of the words met so far, and their common lattice in room that is kept for later words."""

    def __init__(self, pieces: Pieces):
        super().__init__(count().__next__)
        self.pieces = pieces
        self.none = self.lattice = build_lattice([], pieces)
        self.room = list(self.lattice)

    def numbered(self, texts: pa.ListArray) -> list[np.ndarray]:
        """The numbers of the words of each text, all of them in the lattice."""
        if len(self.lattice.end_of) > MOST_PLACES:
            self.clear()
            self.default_factory = count().__next__
            self.lattice = self.none
        before = len(self)
        words = texts.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.__getitem__, different), np.int64, len(different))[words.indices.to_numpy()]
        if len(self) > before:
            new = list(islice(reversed(self), len(self) - before))[::-1]
            for first in range(0, len(new), WORDS_AT_ONCE):
                self._append(build_lattice(new[first : first + WORDS_AT_ONCE], self.pieces))
        return np.split(numbers, texts.offsets.to_numpy()[1:-1])

    def _append(self, more: Lattice) -> None:
        """Put the words of ``more`` after those of the lattice."""
        places, arcs = np.int32(len(self.lattice.end_of)), np.int32(len(self.lattice.start))
        more = more._replace(
            words=more.words + places,
            end_of=more.end_of + places,
            first=more.first + arcs,
            start=more.start + places,
            stop=more.stop + places,
        )
        used = Lattice(*map(len, self.lattice))
        used = used._replace(first=used.first - 1)
        self.room = [_with_tail(*x) for x in zip(self.room, used, more)]
        self.lattice = Lattice(*(room[: n + len(x)] for room, n, x in zip(self.room, used, more)))


def _with_tail(room: np.ndarray, used: int, tail: np.ndarray) -> np.ndarray:
    """``room`` with ``tail`` after its first ``used`` values, moved to twice the room where it doesn't fit."""
    total = used + len(tail)
    if total > len(room):
        room, old = np.empty(2 * total, room.dtype), room
        room[:used] = old[:used]
    room[used:total] = tail
    return room


def _uniform(key: np.ndarray | np.uint64, n: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 that depend on ``key`` and the count ``n`` alone."""
    bits = mixed(mixed(key + n.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def _gumbel(uniform: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform))


def walk(lattice: Lattice, place: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Random arcs from each of ``place`` to the end of its word: all arcs end to end, and how many each has."""
    end = lattice.end_of[place] if len(place) else place
    steps, count = [], np.zeros(len(place), np.int64)
    open_ = np.arange(len(place))
    here = place
    while len(open_):
        uniform = _uniform(key[open_], np.array([len(steps)]))
        arc, last = lattice.first[here], lattice.first[here + 1] - 1
        short = np.flatnonzero((lattice.reach[arc] < uniform) & (arc < last))
        while len(short):
            arc[short] += 1
            short = short[(lattice.reach[arc[short]] < uniform[short]) & (arc[short] < last[short])]
        steps.append((open_, arc))
        count[open_] += 1
        here = lattice.stop[arc]
        on = here < end[open_]
        open_, here = open_[on], here[on]
    first = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), np.int64)
    for i, (which, arc) in enumerate(steps):
        out[first[which] + i] = arc
    return out, count


class _Search:
    """The best-first search over one text's segmentations."""

    def __init__(self, words: np.ndarray, key: np.uint64):
        self.words, self.key = words, key
        self.paths: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        # Sets of paths that leave each path: places on it, and value of the best.
        self.branches: list[tuple[np.ndarray, np.ndarray]] = []
        # Sets that left one before: value of the best; path, place on it, and arcs taken there already.
        self.again: list[tuple[float, int, int, tuple[int, ...]]] = []
        self.found: list[tuple[np.ndarray, float]] = []

    def best(self) -> tuple[float, int, int, tuple[int, ...]] | None:
        """The set with the largest value, or None when all segmentations are found."""
        tops = [(i, int(at[best.argmax()]), float(best.max())) for i, (at, best) in enumerate(self.branches) if len(at)]
        sets = [(value, i, place, (int(self.paths[i][0][place]),)) for i, place, value in tops]
        top = max([*sets, *self.again], default=None)
        return top if top and top[0] > -np.inf else None

    def leave(self, lattice: Lattice, top: tuple[float, int, int, tuple[int, ...]]) -> tuple[int, np.ndarray]:
        """Take the set ``top`` apart: an arc that leaves its path, and what remains beside it as a set."""
        value, path, place, taken = top
        if top in self.again:
            self.again.remove(top)
        else:
            at, best = self.branches[path]
            best[np.searchsorted(at, place)] = -np.inf
        arcs, word, total = self.paths[path]
        start = lattice.start[arcs[place]]
        others = np.array([i for i in range(lattice.first[start], lattice.first[start + 1]) if i not in taken])
        share = lattice.share[others]
        draw = _uniform(self.key, (len(self.paths) + 1 << 50) + np.arange(2))
        arc = int(others[min(int(np.searchsorted(np.cumsum(share), draw[0] * share.sum())), len(others) - 1)])
        rest = share[others != arc].sum()
        if rest > 1e-12:
            mass = total[place] - np.log(lattice.share[arcs[place]]) + np.log(rest)
            self.again.append((float(-np.logaddexp(-value, -(mass + _gumbel(draw[1])))), path, place, (*taken, arc)))
        return arc


def sample_texts(texts: list[str], keys: np.ndarray, known: Words, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text its sampled segmentations: ids, log-probability and log-probability of being among the samples."""
    words = known.numbered(split_words(texts))
    lattice, pieces = known.lattice, known.pieces
    searches = [_Search(w, k) for w, k in zip(words, mixed(keys + np.uint64(SEED)))]
    roots = _gumbel(_uniform(mixed(keys + np.uint64(SEED)), np.zeros(len(keys), np.int64)))
    none = np.zeros(0, np.int64)
    _extend(lattice, [(search, none, none, None, 0, float(root)) for search, root in zip(searches, roots)], samples)
    for _ in range(samples - 1):
        grown = []
        for search in searches:
            if top := search.best():
                arc = search.leave(lattice, top)
                value, path, place, _taken = top
                arcs, word, _total = search.paths[path]
                grown.append((search, np.append(arcs[:place], arc), word[: place + 1], arc, int(word[place]), value))
        _extend(lattice, grown, samples)
    out = []
    for search in searches:
        left = search.best()
        rows = []
        for arcs, log_prob in search.found:
            ahead = log_prob - left[0] if left else np.inf
            inclusion = ahead if ahead < -30 else 0.0 if ahead > 5 else float(np.log(-np.expm1(-np.exp(ahead))))
            rows.append((_ids(lattice.piece[arcs], pieces), log_prob, inclusion))
        out.append(rows)
    return out


def _extend(lattice: Lattice, grown: list[tuple], samples: int) -> None:
    """Walk on from where each search left a path, through the rest of that word and all later ones."""
    if not grown:
        return
    later = [search.words[at if arc is None else at + 1 :] for search, _arcs, _word, arc, at, _value in grown]
    inside = np.array([arc is not None and lattice.stop[arc] < lattice.end_of[lattice.start[arc]] for _, _, _, arc, _, _ in grown])
    sizes = np.fromiter(map(len, later), np.int64, len(later))
    stops = [lattice.stop[grown[i][3]] for i in np.flatnonzero(inside)]
    places = np.insert(lattice.words[np.concatenate(later)], (np.cumsum(sizes) - sizes)[inside], stops)
    sizes += inside
    keys = np.array([search.key for search, *_ in grown]) + (_paths(grown) + 1 << 32).astype(np.uint64)
    of, nth = _ranges(np.zeros(len(sizes), np.int64), sizes)
    found, steps = walk(lattice, places, mixed(keys[of] + nth.astype(np.uint64)))
    done, token = 0, 0
    paths = []
    for (search, arcs, word, arc, at, value), n, begun in zip(grown, sizes.tolist(), inside.tolist()):
        size = steps[done : done + n]
        total = int(size.sum())
        first = at if arc is None or begun else at + 1
        more = np.repeat(np.arange(first, first + n), size)
        paths.append((search, np.concatenate([arcs, found[token : token + total]]), np.concatenate([word, more]), value, len(arcs)))
        done, token = done + n, token + total
    _add(lattice, paths, samples)


def _paths(grown: list[tuple]) -> np.ndarray:
    """How many paths each search has."""
    return np.array([len(search.paths) for search, *_ in grown])


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of some half-open ranges end to end: the range of each, and the number."""
    sizes = last - first
    of = np.repeat(np.arange(len(sizes)), sizes)
    return of, np.arange(len(of)) + (first - np.cumsum(sizes) + sizes)[of]


def _add(lattice: Lattice, paths: list[tuple], samples: int) -> None:
    """Give searches a path each, with its perturbed value, and the sets that leave it from some place on.

    Of these sets only those are kept that can be among the ``samples`` best.
    """
    ends = np.cumsum([len(arcs) for _, arcs, _, _, _ in paths])
    begins = np.append(0, ends[:-1])
    share = lattice.share[np.concatenate([arcs for _, arcs, _, _, _ in paths])]
    log_share = np.log(share)
    total = np.empty(len(share))
    for begin, end in zip(begins.tolist(), ends.tolist()):
        np.cumsum(log_share[begin:end], out=total[begin:end])
    keys = np.array([search.key for search, *_ in paths])
    draws = (_paths(paths) + 1 << 40) - begins

    def weighed(at: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        rest = 1 - share[at]  # 0 where a place has a single arc
        log_rest = np.where(rest < 1e-12, -np.inf, np.log(np.maximum(rest, 1e-300)))
        return total[at] - log_share[at] + log_rest + _gumbel(uniform)

    near = begins + [since for *_, since in paths]
    last = np.minimum(near + max(FIRST_PLACES, samples), ends)
    of, at = _ranges(near, last)
    best = weighed(at, _uniform(keys[of], draws[of] + at))

    # Later sets weigh less than the path up to them, so only rare noise lifts them among the best.
    far, ahead = last.copy(), np.zeros(len(paths))
    cuts = np.cumsum(last - near)
    for i in np.flatnonzero(last < ends).tolist():
        least = np.sort(best[cuts[i] - last[i] + near[i] : cuts[i]])[-samples]
        far[i] += np.searchsorted(-total[last[i] - 1 : ends[i] - 1], MOST_NOISE - least, "right")
        ahead[i] = min(total[last[i] - 1] - least, 0.0)
    of_far, at_far = _ranges(last, far)
    uniform = _uniform(keys[of_far], draws[of_far] + at_far)
    rare = np.flatnonzero(1 - uniform <= 1.001 * np.exp(ahead)[of_far])
    of, at = np.append(of, of_far[rare]), np.append(at, at_far[rare])
    best = np.append(best, weighed(at_far[rare], uniform[rare]))

    order = np.argsort(of, kind="stable")
    of, at = of[order], (at - begins[of])[order]
    best = -np.logaddexp(-np.array([value for _, _, _, value, _ in paths])[of], -best[order])
    cuts = np.searchsorted(of, np.arange(len(paths) + 1)).tolist()
    for (search, arcs, word, _value, _since), begin, end, (a, b) in zip(paths, begins.tolist(), ends.tolist(), pairwise(cuts)):
        search.paths.append((arcs, word, total[begin:end]))
        search.found.append((arcs, float(total[end - 1]) if len(arcs) else 0.0))
        search.branches.append((at[a:b], best[a:b]))


def _ids(piece: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Piece ids, with spelled characters as the ids of their bytes."""
    if not len(piece) or piece.min() >= 0:
        return piece.astype(np.int32)
    parts = [
        [i] if i >= 0 else pieces.byte_ids[list(chr(-i - 1).encode("utf-8", "replace"))].tolist() for i in piece.tolist()
    ]
    return np.array(list(chain.from_iterable(parts)), np.int32)


def spelled_text(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that piece ids spell."""
    return b"".join(pieces.spelling[ids].tolist()).removeprefix(b" ").decode("utf-8", "replace")


def spelled_texts(ids: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> Iterator[bytes]:
    """The UTF-8 bytes that each run of ``ids`` between ``offsets`` spells."""
    spelled = pc.take(pa.array(pieces.spelling, pa.binary()), pa.array(ids))
    _, places, data = spelled.buffers()
    places = np.frombuffer(places, np.int32)[offsets].tolist()
    data = data.to_pybytes() if data else b""
    return (data[i:j].removeprefix(b" ") for i, j in pairwise(places))


def decoded(ids: Column, model_file: str) -> Column:
    """The text that an array of piece ids spells; null ids give null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        pieces = load_pieces(model_file)
        return pa.array([spelled_text(x.values.to_numpy(), pieces) if x.is_valid else None for x in ids], pa.string())

    return decode(ids)


def sampled_segmentations(docs: DataFrame, model_file: str, samples: int = SAMPLES) -> DataFrame:
    """Distinct segmentations of each text: doc_id, sample (from 0), ids, log_prob, log_inclusion and exact.

    ``docs`` needs doc_id (bigint), which seeds the samples, and text.  log_prob is the
    segmentation's log-probability, log_inclusion that of being among the samples, and
    exact tells whether the ids decode to the text.  A text with fewer segmentations
    has fewer rows; null and empty texts have one without ids.  Blanks stay as they
    are, and a text that holds U+2581 itself decodes with a space there.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_file)
        known = Words(pieces)
        for batch in batches:
            for first, last, _, _ in row_blocks(batch.column(1), BLOCK_BYTES):
                docs_, texts = (column.slice(first, last - first) for column in batch.columns)
                texts = texts.fill_null("").to_pylist()
                found = sample_texts(texts, docs_.fill_null(0).to_numpy().view(np.uint64), known, samples)
                counts = [len(rows) for rows in found]
                rows = [row for rows in found for row in rows]
                text_of = np.repeat(np.arange(len(texts)), counts)
                offsets = np.cumsum([0, *(len(ids) for ids, _, _ in rows)])
                ids = np.concatenate([ids for ids, _, _ in rows])
                whole = [text.encode() for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        docs_.take(pa.array(text_of)),
                        pa.array([i for n in counts for i in range(n)], pa.int32()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                        pa.array([log_prob for _, log_prob, _ in rows], pa.float64()),
                        pa.array([inclusion for _, _, inclusion in rows], pa.float64()),
                        pa.array([text == whole[i] for text, i in zip(spelled_texts(ids, offsets, pieces), text_of)]),
                    ],
                    ["doc_id", "sample", "ids", "log_prob", "log_inclusion", "exact"],
                )

    return docs.select("doc_id", "text").mapInArrow(sample, SAMPLED)


def document_segmentations(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Sampled segmentations of the whole documents table.

    The model is ``piece_bpe_32k.model`` of the folder in TOKENIZER_DIR unless a file is given.
    """
    return sampled_segmentations(read_table(spark, data_dir, "documents"), model_file or default_model())


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
