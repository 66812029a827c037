"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find assignments to tell-tale names, access keys and long hexadecimal strings. The
field then tags every token as beginning, continuing or not being a secret. It looks at the shape
of the token and its neighbours and at how much the whole text looks like configuration, and
finds the best tags of the text by Viterbi's algorithm. It learns from the patterns' own finds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_STRING = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE = 12
KINDS = ("assign", "access", "hex", "model")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

TOKEN = re.compile(r"[\w+/.\-]+|[^\w\s]")
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
WINDOW = 12
TRAINING_TEXTS = 2000
Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of what the patterns find; kinds are numbers in ``KINDS``."""
    spans = [(*m.span(), 1) for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    spans += [(*m.span(), 2) for m in HEX_STRING.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(*m.span(), 0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def token_shape(token: str) -> str:
    """What the field sees of a token: its name if it is telling, its characters' kinds and its length."""
    if len(token) == 1 and not token.isalnum():
        return token if token in "=:\"'" else "."
    if token.isalpha() and len(token) < 24:
        return "name" if any(n in token.lower() for n in NAMES) else "word"
    kinds = "".join(k for k, found in (("a", re.search("[a-z]", token)), ("A", re.search("[A-Z]", token)),
                                       ("9", re.search("[0-9]", token)), ("/", re.search("[^A-Za-z0-9]", token))) if found)
    return f"{kinds}{min(len(token) // 6, 6)}{'x' * bool(re.fullmatch('[0-9a-fA-F]+', token))}"


def text_kind(text: str) -> int:
    """0 for prose, 1 for a text with some assignments, 2 for configuration."""
    share = (text.count("=") + text.count(": ")) / (text.count("\n") + 1)
    return 0 if share < 0.2 else 1 if share < 0.7 else 2


@dataclass(frozen=True)
class SecretTagger:
    """Scores of the field: ``near[offset, shape, tag]``, ``kind[text kind, tag]`` and ``step[tag, next tag]``."""

    shapes: dict[str, int]
    near: np.ndarray
    kind: np.ndarray
    step: np.ndarray

    def tags(self, shapes: np.ndarray, text_kind: int) -> np.ndarray:
        """Best tag of each token.

        Where a token outside a secret beats the other tags by more than its two transitions can
        make up for, the best path is certainly outside, so only the stretches between such
        tokens need the search.
        """
        n, pad = len(shapes), max(map(abs, OFFSETS))
        padded = np.concatenate((np.zeros(pad, int), shapes, np.zeros(pad, int)))
        scores = np.tile(self.kind[text_kind], (n, 1))
        for i, offset in enumerate(OFFSETS):
            scores += self.near[i].take(padded[pad + offset:pad + offset + n], axis=0)
        gain = [max(0.0, (self.step[:, s] - self.step[:, OUTSIDE]).max()) + max(0.0, (self.step[s] - self.step[OUTSIDE]).max())
                for s in (BEGIN, INSIDE)]
        open_at = np.flatnonzero((scores[:, OUTSIDE, None] - scores[:, 1:] <= gain).any(axis=1))
        tags = np.zeros(n, np.int8)
        for run in np.split(open_at, np.flatnonzero(np.diff(open_at) > 1) + 1) if len(open_at) else []:
            first, end = run[0], run[-1] + 1
            best = scores[first] + (self.step[OUTSIDE] if first else 0)
            back = []
            for score in scores[first + 1:end]:
                ways = best[:, None] + self.step
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + score
            tag = int((best + (self.step[:, OUTSIDE] if end < n else 0)).argmax())
            for at in range(end - 1, first - 1, -1):
                tags[at] = tag
                tag = back[at - first - 1][tag] if at > first else tag
        return tags

    def spans(self, text: str) -> list[Span]:
        find = self.shapes
        tokens = map(_shape_of.__getitem__, TOKEN.findall(text))
        shapes = np.array([find.get(s, 0) for s in tokens], int)
        tags = self.tags(shapes, text_kind(text)) if len(shapes) else shapes
        if not tags.any():
            return []
        spans, inside = [], False
        for tag, match in zip(tags, TOKEN.finditer(text)):
            if tag == INSIDE and inside:
                spans[-1][1] = match.end()
            elif tag != OUTSIDE:
                spans.append([*match.span()])
            inside = tag != OUTSIDE
        return [(a, b, 3) for a, b in spans]


class _Shapes(dict):
    """Shapes by token; forgets all when full, since new words never end."""

    def __missing__(self, token: str) -> str:
        if len(self) > 200_000:
            self.clear()
        shape = self[token] = token_shape(token)
        return shape


_shape_of = _Shapes()


def training_windows(text: str) -> list[tuple[list[str], list[int], int]]:
    """Shapes and tags of the tokens around each find of the patterns, and around some other odd tokens."""
    found = pattern_spans(text)
    # The value of an assignment is the secret, not its name.
    secrets = [(e - len(ASSIGNMENT.match(text, s)[2]) if k == 0 else s, e) for s, e, k in found]
    tokens = list(TOKEN.finditer(text))
    tags = [OUTSIDE] * len(tokens)
    for start, end in secrets:
        inside = [i for i, t in enumerate(tokens) if t.start() < end and t.end() > start]
        for i in inside:
            tags[i] = INSIDE if i > inside[0] else BEGIN
    shapes = [_shape_of[t[0]] for t in tokens]
    centres = [i for i, t in enumerate(tags) if t == BEGIN] or [i for i, s in enumerate(shapes) if s not in ("word", ".")][:1] or [0]
    kind = text_kind(text)
    return [(shapes[max(0, i - WINDOW):i + WINDOW], tags[max(0, i - WINDOW):i + WINDOW], kind) for i in centres if tokens]


def fit_tagger(windows: list[tuple[list[str], list[int], int]], steps: int = 80, rate: float = 0.3, decay: float = 1e-3) -> SecretTagger:
    """Maximum likelihood of the windows' tags, by gradient steps over all windows at once.

    Without any secret in the windows, the field tags every token as outside.
    """
    shapes = {s: i + 1 for i, s in enumerate(sorted({s for w in windows for s in w[0]}))}
    near, kind, step = np.zeros((len(OFFSETS), len(shapes) + 1, 3)), np.zeros((3, 3)), np.zeros((3, 3))
    near[OFFSETS.index(0), 0] = kind[:, OUTSIDE] = 1.0
    near[OFFSETS.index(0), 0, 1:] = 0.0
    if not any(BEGIN in w[1] for w in windows):
        kind[:, OUTSIDE] = 100.0
        return SecretTagger(shapes, near, kind, step)
    pad, longest = max(map(abs, OFFSETS)), 2 * WINDOW
    seen = np.zeros((len(windows), longest + 2 * pad), int)
    tags, real = np.zeros((len(windows), longest), int), np.zeros((len(windows), longest), bool)
    for i, (s, t, _) in enumerate(windows):
        seen[i, pad:pad + len(s)] = [shapes[x] for x in s]
        tags[i, :len(t)], real[i, :len(t)] = t, True
    kinds = np.array([w[2] for w in windows])
    truth = np.eye(3)[tags] * real[:, :, None]
    steps_taken = np.einsum("ntj,ntk->jk", truth[:, :-1], truth[:, 1:])
    outside = np.where(real[:, :, None], 0.0, [1.0, 0.0, 0.0])  # after the end of a short window
    weights = [near, kind, step]
    squares = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(steps):
        scores = kind[kinds][:, None, :] + sum(near[i][seen[:, pad + o:pad + o + longest]] for i, o in enumerate(OFFSETS))
        scores = np.exp(scores - scores.max(axis=2, keepdims=True)) * real[:, :, None] + outside
        follow, forward, backward, scale = np.exp(step), scores.copy(), np.ones_like(scores), np.ones((longest, len(windows), 1))
        for t in range(longest):
            if t:
                forward[:, t] *= forward[:, t - 1] @ follow
            scale[t] = forward[:, t].sum(axis=1, keepdims=True)
            forward[:, t] /= scale[t]
        for t in range(longest - 2, -1, -1):
            backward[:, t] = (scores[:, t + 1] * backward[:, t + 1]) @ follow.T / scale[t + 1]
        wrong = (forward * backward - truth) * real[:, :, None]
        ahead = (scores * backward / scale.transpose(1, 0, 2))[:, 1:] * real[:, 1:, None]
        pairs = np.einsum("ntj,ntk->jk", forward[:, :-1], ahead) * follow - steps_taken
        slopes = [np.zeros_like(near), np.zeros_like(kind), pairs]
        for i, o in enumerate(OFFSETS):
            np.add.at(slopes[0][i], seen[:, pad + o:pad + o + longest].ravel(), wrong.reshape(-1, 3))
        np.add.at(slopes[1], kinds, wrong.sum(axis=1))
        for w, s, g in zip(weights, squares, slopes):
            g = g / len(windows) + decay * w
            s += g * g
            w -= rate * g / np.sqrt(s)
    return SecretTagger(shapes, near, kind, step)


def train_tagger(docs: DataFrame, texts: int = TRAINING_TEXTS) -> SecretTagger:
    """Fit on the documents with the ``texts`` smallest hashes of their ids, all of them in a smaller table."""
    sample = docs.select(F.col("doc_id").alias("_sampled")).where("_sampled IS NOT NULL").distinct().orderBy(F.xxhash64("_sampled"), "_sampled").limit(texts)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([w for t in batch["text"] if t for w in training_windows(t)], columns=["shapes", "tags", "kind"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_sampled")).select("text")
            .mapInPandas(windows, "shapes array<string>, tags array<int>, kind int")).collect()
    return fit_tagger(sorted((list(r["shapes"]), list(r["tags"]), r["kind"]) for r in rows))


def find_secrets(text: str | None, tagger: SecretTagger) -> list[Span]:
    """All spans of a text; the field's are added where they don't overlap the patterns'."""
    text = text or ""
    spans = pattern_spans(text)
    more = [s for s in tagger.spans(text) if all(s[1] <= a or s[0] >= b for a, b, _ in spans)]
    return sorted(spans + more, key=lambda s: (s[0], s[2]))


def scan_secrets(docs: DataFrame, tagger: SecretTagger | None = None) -> DataFrame:
    """Return ``doc_id, spans`` for every row of ``docs``.

    ``spans`` is an array of ``start, end, kind`` in code points, the end exclusive, by start and
    then in the order of ``KINDS``. A null text counts as empty and has no spans. Other columns
    than ``doc_id`` and ``text`` are ignored; repeated rows repeat in the result.
    """
    tagger = tagger or train_tagger(docs)

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in find_secrets(t, tagger)] for t in texts], dtype=object)

    return docs.select("doc_id", spans(F.coalesce("text", F.lit(""))).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
