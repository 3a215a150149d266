"""SentencePiece segmentation lattice with Viterbi and n-best decoding.

Nodes are character boundaries and edges are pieces. A forward Viterbi pass, vectorized over many
words, computes the best score at each node. These scores are an exact heuristic for a backward A*
search, which therefore yields complete paths in score order without expanding unnecessary nodes
(Nagata, 1994).
"""

import heapq
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gridpanel.llm.arrays import lengths_to_offsets, pack, unpack

SPACE_MARK = "▁"

# An out-of-vocabulary character scores this much lower than the rarest piece.
_UNKNOWN_PENALTY = 10.0

# Scores are quantized to multiples of this step so that sums are exact in any order.
_SCORE_STEP = 2.0**-20

# Word separator, greater than any Unicode code point.
_BOUNDARY_SENTINEL = (1 << 21) - 1


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE ranks to log probabilities by Zipf's law."""
    if (scores != scores.round()).any():
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())


class PieceModel:
    """A SentencePiece model's vocabulary and scores, with a trie for matching pieces in text."""

    def __init__(self, path: str):
        processor = self._processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self.pieces = {
            i: processor.id_to_piece(i).replace(SPACE_MARK, " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if any(" " in piece.lstrip(" ") for piece in self.pieces.values()):
            raise ValueError("the model has pieces that span several words")
        self.longest = max(map(len, self.pieces.values()))
        self.unknown = len(ids)
        self.no_piece = len(ids) + 1

        log_probs = _log_probabilities(
            np.array([processor.get_score(i) for i in self.pieces])
        )
        scores = np.full(len(ids) + 2, -np.inf)
        scores[[*self.pieces, self.unknown]] = (
            *log_probs,
            log_probs.min() - _UNKNOWN_PENALTY,
        )
        self.scores = (scores / _SCORE_STEP).round() * _SCORE_STEP

        self._byte_ids = np.array([i for i in ids if processor.is_byte(i)], np.int32)
        surfaces = {i: piece.encode() for i, piece in self.pieces.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())}
        surfaces[processor.unk_id()] = "⁇".encode()
        self._surfaces = pa.array([surfaces.get(i, b"") for i in ids])
        self._prefix = self.normalize("a").removesuffix("a").encode()

        # The trie's root is state 0, and transition n leads to state n + 1.
        transitions, terminal_states = {}, []
        for piece in self.pieces.values():
            state = 0
            for character in piece:
                state = transitions.setdefault(
                    state << 21 | ord(character), len(transitions) + 1
                )
            terminal_states.append(state)
        self._branches = pd.Index(list(transitions))
        id_type = np.min_scalar_type(self.no_piece)
        self._piece_at = np.full(len(transitions) + 1, self.no_piece, id_type)
        self._piece_at[terminal_states] = list(self.pieces)

    def normalize(self, text: str) -> str:
        """Apply the model's normalization and replace its space markers with plain spaces."""
        return self._processor.normalize(text).replace(SPACE_MARK, " ")

    def match(self, code_points: np.ndarray) -> np.ndarray:
        """Match the pieces that end before each code point. Row ``n`` holds length ``n + 1``."""
        matches = np.full(
            (self.longest, len(code_points)), self.no_piece, self._piece_at.dtype
        )
        positions = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        for row in matches:
            states = (
                self._branches.get_indexer(states << 21 | code_points[positions]) + 1
            )
            positions = positions[states > 0] + 1
            states = states[states > 0]
            row[positions] = self._piece_at[states]
        char_ids = matches[0, 1:]
        char_ids[
            (char_ids == self.no_piece) & (code_points[:-1] != _BOUNDARY_SENTINEL)
        ] = self.unknown
        return matches

    def spell(
        self, pieces: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-edge token counts for edges ending in ``code_points``.

        Unknown characters are encoded as UTF-8 bytes if the model supports byte fallback.
        """
        ids = pieces.astype(np.int32)
        token_counts = np.ones(len(pieces), np.int64)
        unknown_indices = np.flatnonzero(pieces == self.unknown)
        if len(unknown_indices) and len(self._byte_ids):
            token_counts[unknown_indices] += np.searchsorted(
                [0x7F, 0x7FF, 0xFFFF], code_points[unknown_indices]
            )
            utf8_bytes = (
                code_points[unknown_indices].tobytes().decode("utf-32-le").encode()
            )
            ids = np.repeat(ids, token_counts)
            ids[ids == self.unknown] = self._byte_ids[
                np.frombuffer(utf8_bytes, np.uint8)
            ]
        else:
            ids[unknown_indices] = self._processor.unk_id()
        return ids, token_counts

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids. Out-of-range ids map to unknown, and invalid UTF-8 to U+FFFD."""
        ids = np.where((ids >= 0) & (ids < self.unknown), ids, self._processor.unk_id())
        content, byte_offsets = unpack(
            self._surfaces.take(ids.astype(np.int32, copy=False))
        )
        texts = pack(content, byte_offsets[offsets]).to_pylist()
        decoded = [
            text.removeprefix(self._prefix).decode(errors="replace") for text in texts
        ]
        return pa.array(decoded, pa.string())


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """Load a model and cache it in the worker process."""
    return PieceModel(path)


class Lattice:
    """The concatenated lattices of a batch of words, with the forward pass already computed.

    For each word, ``scores`` holds the best path's score and ``regrets`` its margin over the next.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        utf32_bytes = unpack(words)[0].tobytes().decode().encode("utf-32-le")
        self._model = model
        self._codes = np.insert(
            np.frombuffer(utf32_bytes, "<u4"), lengths.cumsum(), _BOUNDARY_SENTINEL
        )
        self._starts = lengths_to_offsets(lengths + 1)[:-1]
        self._ends = self._starts + lengths
        self._ending = model.match(self._codes)

        self._best = np.zeros(len(self._codes))
        self._step = np.zeros(len(self._codes), np.int16)
        self.regrets = self._sweep(lengths)[self._ends]
        self.scores = self._best[self._ends]

    def _sweep(self, lengths: np.ndarray) -> np.ndarray:
        """Set each node's best score and backpointer, and return its margin over the second best.

        All words advance one character per iteration. They are sorted longest first, so the active
        words are always a prefix of the array.
        """
        margins = np.full(len(self._codes), np.inf)
        nodes = self._starts[np.argsort(-lengths, kind="stable")]
        score_history = deque([np.zeros(len(nodes))], self._model.longest)
        for n_active in len(lengths) - np.bincount(lengths).cumsum()[:-1]:
            nodes = nodes[:n_active] + 1
            (best, second_best), steps = np.full((2, n_active), -np.inf), np.zeros(
                n_active, np.int16
            )
            for step, (pieces, prev_scores) in enumerate(
                zip(self._ending, score_history), 1
            ):
                scores = prev_scores[:n_active] + self._model.scores.take(
                    pieces.take(nodes)
                )
                np.maximum(steps, (scores > best) * np.int16(step), out=steps)
                np.maximum(second_best, np.minimum(scores, best), out=second_best)
                np.maximum(best, scores, out=best)
            score_history.appendleft(best)
            self._best[nodes], self._step[nodes] = best, steps
            margins[nodes] = np.minimum(best - second_best, margins[nodes - steps])
        return margins

    def best_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of every word's best path, and the per-word offsets into them."""
        on_path = np.zeros(len(self._codes), bool)
        nodes = self._ends
        while len(nodes := nodes[self._step[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self._step[nodes]
        nodes = np.flatnonzero(on_path)
        pieces = self._ending[self._step[nodes] - 1, nodes]
        ids, token_counts = self._model.spell(pieces, self._codes[nodes - 1])
        return (
            ids,
            lengths_to_offsets(token_counts)[
                np.append(np.searchsorted(nodes, self._starts), len(nodes))
            ],
        )

    def paths(self, words: Sequence[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the loss and per-word token ids of each path through a word sequence, best first.

        Partial paths are ranked by loss: the score gap between their best completion and the best
        path overall. Ties go to the path nearest the start, which avoids expanding all tied paths.
        """
        tiebreaker = count()
        heap = [(0.0, len(words), 0, next(tiebreaker), None)]
        while heap:
            loss, word_index, node, _, path = heapq.heappop(heap)
            if word_index == len(words) or node == self._starts[words[word_index]]:
                if word_index == 0:
                    yield loss, self._ids_by_word(path, len(words))
                    continue
                word_index, node = word_index - 1, self._ends.item(
                    words[word_index - 1]
                )
            for step, piece in enumerate(self._ending[:, node].tolist(), 1):
                if piece != self._model.no_piece:
                    score = self._best.item(node - step) + self._model.scores.item(
                        piece
                    )
                    new_loss = loss + self._best.item(node) - score
                    new_path = (word_index, node, piece, path)
                    heapq.heappush(
                        heap,
                        (new_loss, word_index, node - step, next(tiebreaker), new_path),
                    )

    def _ids_by_word(self, path: tuple | None, n_words: int) -> list[list[int]]:
        ids: list[list[int]] = [[] for _ in range(n_words)]
        while path:
            word_index, node, piece, path = path
            if piece == self._model.unknown:
                ids[word_index] += self._model.spell(
                    np.array([piece]), self._codes[[node - 1]]
                )[0].tolist()
            else:
                ids[word_index].append(piece)
        return ids
