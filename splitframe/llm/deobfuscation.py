"""Normalize leetspeak, spaced-out letters and elongated words with a noisy-channel decoder.

Each input character has one or more candidates: the character itself, a letter it resembles, or a deletion.
Viterbi decoding finds the most likely path through this lattice, combining a character language model
with the channel cost of each candidate.

After three consecutive unambiguous characters, all paths converge to the same state. The lattice therefore
splits into independent, mostly short segments, which are decoded to completion in one vectorized pass.
"""

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitframe.llm.arrays import (
    lengths_to_offsets,
    rebatch_by_size,
    parent_indices,
    concat_ranges,
    is_run_start,
)
from splitframe.llm.corpus import select_texts

# Maps each character to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
_MASK = "*"
# Characters that may have been inserted into a word; spaced-out letters may also be separated by spaces.
_FILLER_CHARS = ".-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Channel costs, in hundredths of a nat like the model costs. Dropping a character also avoids its
# model cost, so deletions are expensive unless the context clearly suggests obfuscation.
_HOMOGLYPH_COST = 200
_SUSPICIOUS_DROP_COST = 30
_PLAIN_DROP_COST = 600
_MAX_DIGIT_COST = 1000

# Model alphabet: a word boundary, a to z, one symbol for all digits, and hash buckets for all other letters.
_GAP, _DIGIT, _SYMBOLS = 0, 27, 40
_NGRAM_ORDER = 4
_NUM_STATES = _SYMBOLS ** (_NGRAM_ORDER - 1)
_NO_SYMBOL = -1
_SEPARATOR = "\n" * _NGRAM_ORDER
_BATCH_BYTES = 2**20


def _build_symbol_table() -> np.ndarray:
    codes = np.arange(0x110000, dtype="<u4")
    symbols = np.where(
        np.strings.isalpha(codes.view("<U1")),
        _DIGIT + 1 + codes % (_SYMBOLS - _DIGIT - 1),
        _GAP,
    )
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    symbols[ord("0") : ord("9") + 1] = _DIGIT
    return symbols.astype(np.int8)


def _build_flag_table(characters: Iterable[str]) -> np.ndarray:
    flags = np.zeros(0x110000, bool)
    flags[[ord(character) for character in characters]] = True
    return flags


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased texts, joined and enclosed by separators, and the separator offsets."""
    lowered = [text.lower() for text in texts.to_pylist()]
    codes = np.frombuffer(
        _SEPARATOR.join(["", *lowered, ""]).encode("utf-32-le"), "<i4"
    )
    return codes, lengths_to_offsets([len(text) + len(_SEPARATOR) for text in lowered])


@dataclass(frozen=True)
class CharacterModel:
    """A 4-gram model storing the cost of each symbol given the previous three. Its size is fixed at 5 MB."""

    costs: np.ndarray


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character 4-gram model on all texts, smoothed with Witten-Bell interpolation.

    4-grams with a digit next to a letter are excluded so the model does not learn the obfuscations
    it is meant to reverse. Digits are instead allowed in any context at a capped cost.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_table = _build_symbol_table()
        counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
        for batch in rebatch_by_size(batches):
            symbols = symbol_table[_to_code_points(batch["text"])[0][1:]]
            ngrams = np.zeros(len(symbols) - _NGRAM_ORDER + 1, np.int32)
            for offset in range(_NGRAM_ORDER):
                ngrams = ngrams * _SYMBOLS + symbols[offset : offset + len(ngrams)]
            np.add.at(counts, ngrams, 1)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_ngrams, "gram bigint, count bigint")
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count")).toArrow()
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    counts = counts.reshape((_SYMBOLS,) * _NGRAM_ORDER)
    letters = np.setdiff1d(np.arange(_SYMBOLS), (_GAP, _DIGIT))
    for axis in range(_NGRAM_ORDER - 1):
        adjacent_counts = np.moveaxis(counts, (axis, axis + 1), (0, 1))
        adjacent_counts[_DIGIT, letters] = adjacent_counts[letters, _DIGIT] = 0

    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for n_marginalized in reversed(range(_NGRAM_ORDER)):
        order_counts = counts.sum(axis=tuple(range(n_marginalized)))
        n_continuations = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probs = (order_counts + n_continuations * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_continuations
        )
    costs = np.rint(-100 * np.log(probs)).astype(np.int16)
    costs[..., _DIGIT] = np.minimum(costs[..., _DIGIT], _MAX_DIGIT_COST)
    return CharacterModel(costs.ravel())


@dataclass(frozen=True)
class Lattice:
    """One arc per candidate for each ambiguous character and the three after it, sorted by position."""

    position: np.ndarray
    code: np.ndarray
    cost: np.ndarray


def _argmin_by_group(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum-cost element of each group, in ascending group order."""
    order = np.argsort(groups, kind="stable")
    is_start = is_run_start(groups[order])
    costs = costs[order]
    min_indices = order[
        costs
        == np.minimum.reduceat(costs, np.flatnonzero(is_start))[np.cumsum(is_start) - 1]
    ]
    return min_indices[is_run_start(groups[min_indices])]


class Decoder:
    """Deobfuscates batches of texts. Create one instance per task to reuse its lookup tables."""

    def __init__(self, model: CharacterModel):
        self._costs = model.costs
        self._symbols = _build_symbol_table()
        self._is_lookalike = _build_flag_table(set(HOMOGLYPHS) - {_MASK})
        self._interrupts = _build_flag_table(_FILLER_CHARS)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely original of each text, in lowercase."""
        codes, offsets = _to_code_points(texts)
        lattice = self.lattice(codes)
        path = self.best_path(codes, lattice)
        codes = codes.copy()
        codes[lattice.position[path]] = lattice.code[path]
        restored = codes[codes != _NO_SYMBOL].tobytes().decode("utf-32-le")
        offsets = offsets - np.searchsorted(
            np.flatnonzero(codes == _NO_SYMBOL), offsets
        )
        spans = pairwise(offsets.tolist())
        return pa.array(
            [restored[start + len(_SEPARATOR) : stop] for start, stop in spans],
            pa.string(),
        )

    def lattice(self, codes: np.ndarray) -> Lattice:
        """Build the candidate lattice for ``codes``, which must start and end with a separator."""
        symbols = self._symbols[codes]
        is_homoglyph = self._is_lookalike[codes]
        is_filler = self._interrupts[codes]
        is_letter = (symbols != _GAP) & (symbols != _DIGIT)
        in_word = is_letter | is_homoglyph
        follows_word = np.roll(in_word, 1)
        precedes_word = np.roll(in_word, -1)

        is_isolated = in_word & ~follows_word & ~precedes_word
        between_isolated = (
            (is_filler | (codes == ord(" ")))
            & np.roll(is_isolated, 1)
            & np.roll(is_isolated, -1)
        )
        is_spacing = between_isolated & (
            np.roll(between_isolated, 2) | np.roll(between_isolated, -2)
        )
        is_inner_filler = is_filler & follows_word & precedes_word

        # Digits and punctuation are ambiguous only in a run adjacent to a letter, so numbers are preserved.
        ambiguous = np.flatnonzero(is_homoglyph | is_spacing | is_inner_filler)
        run_ids = np.cumsum(is_run_start(ambiguous - np.arange(len(ambiguous)))) - 1
        ambiguous = ambiguous[
            np.bincount(run_ids, is_letter[ambiguous - 1] | is_letter[ambiguous + 1])[
                run_ids
            ]
            > 0
        ]

        may_repeat = is_letter.copy()
        may_repeat[ambiguous] = True
        is_repeat = may_repeat & (codes == np.roll(codes, 1))
        is_suspicious = is_spacing | is_repeat & (
            np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
        )
        droppable = np.append(
            np.flatnonzero(is_repeat), ambiguous[~is_homoglyph[ambiguous]]
        )

        in_lattice = np.zeros(len(codes), bool)
        for offset in range(_NGRAM_ORDER):
            in_lattice[np.append(droppable, ambiguous) + offset] = True
        positions = np.flatnonzero(in_lattice)
        ambiguous_codes = codes[ambiguous]
        arc_groups = [
            (positions, codes[positions], 0),
            (
                droppable,
                _NO_SYMBOL,
                np.where(
                    is_suspicious[droppable], _SUSPICIOUS_DROP_COST, _PLAIN_DROP_COST
                ),
            ),
            *(
                (
                    ambiguous[ambiguous_codes == ord(homoglyph)],
                    ord(letter),
                    _HOMOGLYPH_COST,
                )
                for homoglyph, letters in HOMOGLYPHS.items()
                for letter in letters
            ),
        ]
        columns = np.concatenate(
            [np.broadcast_arrays(*group) for group in arc_groups], axis=1
        )
        return Lattice(*columns[:, np.argsort(columns[0], kind="stable")])

    def best_path(self, codes: np.ndarray, lattice: Lattice) -> np.ndarray:
        """Return the indices of the arcs on the minimum-cost (Viterbi) path."""
        first_arc = np.flatnonzero(is_run_start(lattice.position))
        n_arcs = np.diff(np.append(first_arc, len(lattice.position)))
        positions = lattice.position[first_arc]
        emitted = np.where(
            lattice.code == _NO_SYMBOL, _NO_SYMBOL, self._symbols[lattice.code]
        )

        is_segment_start = is_run_start(positions - np.arange(len(positions)))
        is_segment_end = np.roll(is_segment_start, -1)
        step = np.flatnonzero(is_segment_start)
        state, cost = np.zeros((2, len(step)), np.int64)
        for lag in range(_NGRAM_ORDER - 1, 0, -1):
            state = state * _SYMBOLS + self._symbols[codes[positions[step] - lag]]

        # Each surviving path is stored as a node with its last arc and a backpointer to the previous node.
        arcs = array("q")
        parents = array("q")
        end_nodes = array("q")
        node = np.full(len(step), -1)
        while len(step):
            source = parent_indices(n_arcs[step])
            arc = concat_ranges(first_arc[step], n_arcs[step])
            step = step[source]
            state = state[source]
            symbol = emitted[arc]
            ngram = state * _SYMBOLS + symbol
            is_deletion = symbol == _NO_SYMBOL
            cost = (
                cost[source]
                + lattice.cost[arc]
                + np.where(is_deletion, 0, self._costs[ngram])
            )
            state = np.where(is_deletion, state, ngram % _NUM_STATES)

            # Keep the minimum-cost path per state, or across all states at the end of a segment.
            best = _argmin_by_group(
                step * _NUM_STATES + np.where(is_segment_end[step], 0, state), cost
            )
            survivors = np.arange(len(arcs), len(arcs) + len(best))
            is_done = is_segment_end[step[best]]
            arcs.frombytes(arc[best].tobytes())
            parents.frombytes(node[source[best]].tobytes())
            end_nodes.frombytes(survivors[is_done].tobytes())
            active, node = best[~is_done], survivors[~is_done]
            step = step[active] + 1
            state = state[active]
            cost = cost[active]

        node = np.asarray(end_nodes)
        backpointers = np.asarray(parents)
        on_best_path = np.zeros(len(arcs), bool)
        while len(node := node[node >= 0]):
            on_best_path[node] = True
            node = backpointers[node]
        return np.asarray(arcs)[on_best_path]


def deobfuscate_batches(
    batches: Iterable[pa.RecordBatch], model: CharacterModel
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Rebatch a task's rows by size and yield each batch with its deobfuscated texts."""
    decoder = None
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        decoder = decoder or Decoder(model)
        yield batch, decoder.restore(batch["text"])


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return each row's ``doc_id`` and most likely original ``text`` in lowercase. Null texts become empty strings."""

    def restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, restored in deobfuscate_batches(batches, model):
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": restored})

    return select_texts(docs).mapInArrow(restore, "doc_id bigint, text string")
