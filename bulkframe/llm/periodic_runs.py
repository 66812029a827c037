"""Stretches of text that repeat one phrase over and over, found exactly and cut to one copy.

A run is a longest stretch of words with a smallest period: words that far apart are equal
throughout. Runs come from a suffix automaton. Its suffix links form a tree in which every path
from a word's state to the root holds the suffixes of the text up to that word. Appending a word
gives that whole path a new last occurrence, as an access in a link-cut tree does, and meets the
segments that earlier words left on it. If a segment's last occurrence lies no further back than its
longest suffix is long, the two copies touch or overlap: a square, and with the full length of the
suffix the run up to this word. The tree is known beforehand, so its preferred paths are stacks of
segments on heavy paths, and a text of n words takes O(n log n) steps.

Most texts hold no run. Before a text gets an automaton, places where no short phrase recurs often
enough are ruled out for a whole block of texts at once. What is left is never less than each run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_REPEATS = 4
BLOCK_BYTES = 4 << 20
_PHRASE = 4


class SuffixAutomaton:
    """All substrings of a word sequence. State 0 is the empty one; ``link`` leads to shorter suffixes."""

    def __init__(self, codes: list[int]):
        self.length, self.link, self.prefix = [0], [-1], []
        length, link, moves, last = self.length, self.link, [{}], 0
        for size, code in enumerate(codes, 1):
            new = len(length)
            length.append(size)
            link.append(0)
            moves.append({})
            while last >= 0 and code not in moves[last]:
                moves[last][code] = new
                last = link[last]
            if last >= 0:
                target = moves[last][code]
                if length[target] != length[last] + 1:
                    copy = len(length)
                    length.append(length[last] + 1)
                    link.append(link[target])
                    moves.append(moves[target].copy())
                    link[target] = copy
                    while last >= 0 and moves[last].get(code) == target:
                        moves[last][code] = copy
                        last = link[last]
                    target = copy
                link[new] = target
            self.prefix.append(new)
            last = new

    def path_tops(self) -> list[int]:
        """For each state the top of its heavy path, on which each state leads to its largest subtree."""
        order = np.argsort(self.length, kind="stable").tolist()
        link, size, heavy = self.link, [1] * len(order), [0] * len(order)
        for state in reversed(order[1:]):
            parent = link[state]
            size[parent] += size[state]
            if not heavy[parent] or size[state] > size[heavy[parent]]:
                heavy[parent] = state
        tops = list(range(len(order)))
        for state in order[1:]:
            if link[state] and heavy[link[state]] == state:
                tops[state] = tops[link[state]]
        return tops


def find_runs(codes: list[int], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run with ``min_length`` words and ``min_repeats`` (at least 2) periods."""
    automaton = SuffixAutomaton(codes)
    length, link, tops = automaton.length, automaton.link, automaton.path_tops()
    segments: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for here, state in enumerate(automaton.prefix):
        below = -1
        while state:
            top, size = tops[state], length[state]
            # Segments of a heavy path, the one nearest the root last: longest suffix and last occurrence.
            path = segments.setdefault(top, [])
            nearest = path[-1][1] if path else below
            covered = 0
            while path and covered < size:
                longest, seen = path[-1]
                covered, period = min(longest, size), here - seen
                # A segment that goes on below was met there with its longest suffix.
                if covered >= (min_repeats - 1) * period and covered + period >= min_length and seen != below:
                    ends[here - covered - period + 1, period] = here
                if longest > size:
                    break
                path.pop()
            path.append((size, here))
            below, state = nearest, link[top]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


@dataclass
class _Block:
    """Words of several texts on end; text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    words: list[bytes]
    first: np.ndarray


def _possible_places(block: _Block, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``(text, start, end)`` of separate places that hold every run between them.

    Inside a run each short phrase has occurred one period before, from the second period on. So a run
    needs a stretch of recurring phrases that is long for the distance at which they recur. Phrases
    are compared by hash, which can only add places.
    """
    count, more = len(block.words), min_repeats - 1
    phrase = min(_PHRASE, *(max(min_length - period, more * period) for period in range(1, min_length + 1)))
    if count < min_length:
        return []
    text = np.repeat(np.arange(len(block.first) - 1, dtype=np.uint64), np.diff(block.first))
    hashes = np.fromiter(map(hash, block.words), np.int64, count).view(np.uint64)
    mixed = text * np.uint64(0x9E3779B97F4A7C15)
    for shift in range(phrase):
        mixed[:count - shift] = (mixed[:count - shift] ^ hashes[shift:]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed, kind="stable")
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    # How far back the phrase at each word occurred last; 0 for new ones, and around the texts.
    back = np.zeros(count + 2, np.int64)
    back[order[same + 1] + 1] = order[same + 1] - order[same]
    for cut in range(1, phrase):
        back[np.maximum(block.first[1:] - cut, 0) + 1] = 0
    edges = np.flatnonzero(np.diff(back > 0))
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return []
    nearest = np.minimum.reduceat(np.where(back > 0, back, count), starts + 1)
    found = np.flatnonzero(stops - starts >= more * nearest - phrase + 1)
    places: list[tuple[int, int, int]] = []
    for start, stop in zip(starts[found].tolist(), stops[found].tolist()):
        row, longest_period = int(text[start]), (stop - start + phrase - 1) // more
        low = max(int(block.first[row]), start - longest_period)
        while places and places[-1][0] == row and low < places[-1][2]:
            low = min(low, places.pop()[1])
        places.append((row, low, stop + phrase - 1))
    return places


def _runs_of_block(texts: list[bytes], min_length: int, min_repeats: int) -> tuple[list[bytes], list[list[dict]]]:
    """Each text with every run cut to its first period, and its runs."""
    words = [text.split() for text in texts]
    first = np.cumsum([0, *map(len, words)])
    runs: list[list[dict]] = [[] for _ in texts]
    flat = _Block([word for row in words for word in row], first)
    for row, start, end in _possible_places(flat, min_length, min_repeats):
        codes: dict[bytes, int] = {}
        place = [codes.setdefault(word, len(codes)) for word in flat.words[start:end]]
        before = start - int(first[row])
        runs[row] += [{"start": before + low, "length": length, "period": period}
                      for low, length, period in find_runs(place, min_length, min_repeats)]
    for row, found in enumerate(runs):
        if found:
            found.sort(key=lambda run: (run["start"], run["period"]))
            kept = np.ones(len(words[row]), bool)
            for run in found:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words[row] = [words[row][i] for i in np.flatnonzero(kept)]
    return [b" ".join(row) for row in words], runs


_RESULT = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("runs", pa.list_(pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])))])


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``BLOCK_BYTES`` of text, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
    low = 0
    while low < len(ends):
        limit = BLOCK_BYTES + (ends[low - 1] if low else 0)
        high = max(low + 1, int(np.searchsorted(ends, limit)))
        yield batch.slice(low, high - low)
        low = high


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Return ``doc_id, text, runs``: each row's words joined by single spaces, runs cut to one period.

    ``runs`` lists all runs of at least ``min_length`` words and ``min_repeats`` periods as structs
    ``start, length, period`` in words, by start and period. Words are separated by ASCII white space.
    Every row gives one row, also where ids are missing or repeated; a null or empty text gives an
    empty one without runs. Other columns are ignored.
    """
    if min_repeats < 2 or min_length < 2:
        raise ValueError("a run has at least two words and two periods")

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _blocks(batch):
                texts, runs = _runs_of_block(part.column("text").to_pylist(), min_length, min_repeats)
                yield pa.record_batch([part.column("doc_id"), pa.array(texts, pa.binary()), pa.array(runs, _RESULT.field("runs").type)], schema=_RESULT)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = rows.mapInArrow(collapsed, "doc_id bigint, text binary, runs array<struct<start: bigint, length: bigint, period: bigint>>")
    return found.select("doc_id", F.col("text").cast("string").alias("text"), "runs")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row the number of runs, the longest one (ties: first, then shortest period) and its exponent in
    thousandths, and SHA-256 digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    found = collapse_runs(docs).select("doc_id", "text", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("top"), F.concat_ws("", lines).alias("lines"))
    length = -F.col("top.order")
    return found.select(
        "doc_id", "n_runs", F.col("top.start").alias("start"), length.alias("length"), F.col("top.period").alias("period"),
        F.expr("-1000 * top.order div top.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
