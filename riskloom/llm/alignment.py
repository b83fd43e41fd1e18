"""Seed-and-extend text alignment: expands shingle matches into full shared passages, tolerating edits."""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskloom.llm.linking import Similarity

# Below these sizes, NumPy call overhead outweighs the computation itself.
_SHINGLE_BATCH_SIZE = 512
_SMALL_HIT_COUNT = 32


def min_matching_run_length(similarity: Similarity, min_words: int) -> int:
    """Return the number of consecutive words that similar passages are guaranteed to share.

    The worst case is a word inserted into the middle of a short passage.
    """
    threshold, shingle_words = similarity
    if threshold == 1:
        return min_words
    shortest = (
        (shingle_words - 1 + threshold * shingle_words) / (1 - threshold)
        + shingle_words
        - 1
    )
    return min(min_words, math.ceil(shortest / 2))


class _MatchRun(NamedTuple):
    """A run of consecutive shingles in the later text that match the source."""

    start: int
    end: int
    origin: int
    origin_end: int


class Alignment(NamedTuple):
    """Aligns the shingle sequence of a later text with that of its source.

    ``lines`` holds the line number of each word in the later text. If both texts come from the same
    document, ``lead`` is the word offset of the later text relative to the source.
    """

    later: np.ndarray
    source: np.ndarray
    lines: np.ndarray
    lead: int | None
    similarity: Similarity
    min_words: int

    def passages(self, hits: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield the later and source word ranges of similar passages around ``hits``, which must be sorted."""
        extra_words = self.similarity.shingle_words - 1
        visited_by_shift = {}
        covered = bytearray(len(self.later) + extra_words)
        for start, origin in self._seeds(hits, covered):
            is_covered = (
                covered.find(0, max(start - self.min_words, 0), start + self.min_words)
                < 0
            )
            if (
                is_covered
                or bisect(visited_by_shift.get(origin - start, ()), start) % 2
            ):
                continue
            seed = self._run(start, origin)
            chain = self._chain(seed)
            runs = spans = chain
            if len(chain) > 1:
                runs = [
                    run if run is seed else self._run(run.start, run.origin)
                    for run in chain
                ]
                spans = sorted(
                    [*self._similar_parts(chain), *runs],
                    key=lambda span: (span.start, -span.end),
                )
            for run in runs:
                # Runs with the same shift are identical or disjoint, so their starts and ends alternate.
                bounds = visited_by_shift.setdefault(run.origin - run.start, [])
                if not (index := bisect(bounds, run.start)) % 2:
                    bounds[index:index] = run.start, run.end
            for span in spans:
                first = span.start
                end = span.end + extra_words
                source_start = span.origin
                source_end = span.origin_end + extra_words
                if self._overlaps(span, span):
                    # Periodic text: treat the fewest whole periods that reach min_words as the source of the rest.
                    period = first + self.lead - source_start
                    source_end = (
                        source_start + math.ceil(self.min_words / period) * period
                    )
                    first = source_end - self.lead
                if (
                    min(end - first, source_end - source_start) >= self.min_words
                    and 0 in covered[first:end]
                ):
                    covered[first:end] = b"\1" * (end - first)
                    yield first, end, source_start, source_end

    def _seeds(self, hits: np.ndarray, covered: bytearray) -> Iterator[list[int]]:
        """Yield a strided sample of the hits, then all hits, skipping those well inside ``covered`` ranges.

        Sampling first covers periodic text in large steps instead of producing one passage per word.
        """
        yield from hits[:: math.ceil(self.min_words / 2)].tolist()
        if len(hits) > _SMALL_HIT_COUNT:
            uncovered = np.flatnonzero(np.frombuffer(covered, np.uint8) == 0)
            starts = hits[:, 0]
            hits = hits[
                uncovered.searchsorted(starts - self.min_words)
                < uncovered.searchsorted(starts + self.min_words)
            ]
        yield from hits.tolist()

    def _run(self, start: int, origin: int) -> _MatchRun:
        later = self.later
        source = self.source
        shift = origin - start
        radius = _SHINGLE_BATCH_SIZE
        lower_bound = max(0, -shift)
        upper_bound = min(len(later), len(source) - shift)
        while True:
            low = max(lower_bound, start - radius)
            high = min(upper_bound, start + radius)
            mismatches = (
                later[low:high] != source[low + shift : high + shift]
            ).tobytes()
            prev_mismatch = mismatches.rfind(1, 0, start - low)
            next_mismatch = mismatches.find(1, start - low)
            if (prev_mismatch >= 0 or low == lower_bound) and (
                next_mismatch >= 0 or high == upper_bound
            ):
                run_start = low + prev_mismatch + 1
                run_end = low + next_mismatch if next_mismatch >= 0 else high
                return _MatchRun(run_start, run_end, run_start + shift, run_end + shift)
            radius *= 4

    def _nearest_run(self, start: int, origin: int, step: int) -> _MatchRun | None:
        """Find the nearest run past an edit. A gap of ``min_words`` words is a separate passage, not an edit."""
        if start < 0 or origin < 0:
            return None
        window = self.min_words + self.similarity.shingle_words - 1
        later = self.later[start::step][:window].tolist()
        source = self.source[origin::step][:window].tolist()
        if not (shared := set(later).intersection(source)):
            return None
        distance = min(map(max, map(later.index, shared), map(source.index, shared)))
        if distance < len(later) and later[distance] in source[: distance + 1]:
            return self._run(
                start + step * distance, origin + step * source.index(later[distance])
            )
        return self._run(
            start + step * later.index(source[distance]), origin + step * distance
        )

    def _overlaps(self, first: _MatchRun, last: _MatchRun) -> bool:
        """Check whether the passage from ``first`` to ``last`` overlaps its own source."""
        return (
            self.lead is not None
            and last.origin_end + self.similarity.shingle_words - 1
            > first.start + self.lead
        )

    def _skips_line(self, prev_run: _MatchRun, next_run: _MatchRun) -> bool:
        return (
            self.lines[next_run.start]
            - self.lines[prev_run.end + self.similarity.shingle_words - 2]
            > 1
        )

    def _chain(self, seed: _MatchRun) -> list[_MatchRun]:
        """Extend ``seed`` in both directions into an ordered chain of disjoint runs separated only by edits."""
        chain = [seed]
        while run := self._nearest_run(chain[-1].end, chain[-1].origin_end, 1):
            overlap = max(
                0, chain[-1].end - run.start, chain[-1].origin_end - run.origin
            )
            run = run._replace(start=run.start + overlap, origin=run.origin + overlap)
            if self._skips_line(chain[-1], run) or self._overlaps(chain[0], run):
                break
            chain.append(run)
        while run := self._nearest_run(chain[0].start - 1, chain[0].origin - 1, -1):
            overlap = max(0, run.end - chain[0].start, run.origin_end - chain[0].origin)
            run = run._replace(
                end=run.end - overlap, origin_end=run.origin_end - overlap
            )
            if self._skips_line(run, chain[0]) or self._overlaps(run, chain[-1]):
                break
            chain.insert(0, run)
        return chain

    def _similar_parts(self, chain: list[_MatchRun]) -> Iterator[_MatchRun]:
        """Cover the chain with the longest multi-run spans that meet the similarity threshold."""
        threshold, (start, end, origin, origin_end) = (
            self.similarity.threshold,
            np.array(chain).T,
        )
        cumulative_shared = np.cumsum(end - start)
        # A span meets the threshold if the score at its end is at least the score at its start.
        start_scores = (1 + threshold) * (
            cumulative_shared - (end - start)
        ) - threshold * (start + origin)
        end_scores = (1 + threshold) * cumulative_shared - threshold * (
            end + origin_end
        )
        furthest = (
            np.searchsorted(
                -np.maximum.accumulate(end_scores[::-1])[::-1],
                1e-6 - start_scores,
                "right",
            )
            - 1
        )
        first_indices = np.unique(np.maximum.accumulate(furthest), return_index=True)[
            1
        ].tolist()
        last_covered = -1
        for first, next_first in pairwise([*first_indices, len(chain)]):
            if next_first <= last_covered or furthest[first] <= first:
                continue
            runs = chain[first : furthest[first] + 1]
            if span := self._confirmed(runs[0], runs[-1]):
                last_covered = furthest[first]
                yield span
            else:
                yield from filter(None, map(self._confirmed, runs, runs[1:]))

    def _confirmed(self, first: _MatchRun, last: _MatchRun) -> _MatchRun | None:
        """Return the span from ``first`` to ``last`` if its distinct shingles meet the Jaccard threshold."""
        later = set(self.later[first.start : last.end].tolist())
        source = set(self.source[first.origin : last.origin_end].tolist())
        shared_count = len(later & source)
        is_similar = self.similarity.is_reached(
            shared_count, len(later) + len(source) - shared_count
        )
        return (
            _MatchRun(first.start, last.end, first.origin, last.origin_end)
            if is_similar
            else None
        )
