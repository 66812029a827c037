"""Packing: ids round trip, and every sequence is filled without gaps or overlaps."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from bulkframe.llm.packing import default_tokenizer, load_tokenizer, pack_documents, plan_sequences, tokenized_pieces

from .rows import ODD_TEXTS, documents, with_clashing_names


def test_pieces_round_trip_and_fit(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = ODD_TEXTS + [(100 + i, "Some words, 12 of them's " * (i * i % 97)) for i in range(200)]
    got = pack_documents(with_clashing_names(documents(spark, texts))).collect()
    ids = {(i, t): [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}
    pieces, used = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        used[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for i, t in texts:
        whole = ids[i, t]
        first = (len(whole) - 1) % 1024 + 1
        for piece, start in enumerate([0, *range(first, len(whole), 1024)]):
            part = whole[start:first if not piece else start + 1024]
            want[i].append((piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in want.items()}
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(used) <= 1.03 * sum(r.length for r in got) / 1024 + 1


def test_tokenizer_agrees_on_many_kinds_of_text():
    plain, fast = Tokenizer.from_file(default_tokenizer()), load_tokenizer(default_tokenizer())
    for text in ["", " ", "\n\n  x", "it's  we'LL\t'S", "Ünïcödé ñandú ß", "日本語 123४५", "a" * 3000, "\x00\x7f~ £­", "💡💡    end "]:
        assert fast.encode_ordinary(text) == plain.encode(text, add_special_tokens=False).ids


def check_ids(spark, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    got = tokenized_pieces(documents(spark, list(enumerate(texts))), default_tokenizer(), 1 << 30).collect()
    ids = [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert sorted((r.doc_id, r.length, r.ids_crc32) for r in got) == [(i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)]


def test_very_long_white_space(spark):
    check_ids(spark, ["a" + " " * 1_500_000 + "b", "\n" * 1_500_000, "word " * 200_000])


def test_special_tokens_in_texts(spark):
    check_ids(spark, ["one <|endoftext|> two", "<|endoftext|><|endoftext|>", "\n<|endoftext|", "<|endoftext|>" + " it's" * 3000])


def test_plans_place_every_piece_once():
    rng = random.Random(3)
    for capacity, most in ((10, 10), (64, 40), (1024, 1024)):
        for _ in range(60):
            counts = {rng.randint(1, most): rng.randint(1, 40) for _ in range(rng.randint(1, 60))}
            used, placed = defaultdict(list), defaultdict(int)
            for length, first, end, sequence, per_sequence, at in plan_sequences(counts, capacity):
                assert first == placed[length]
                placed[length] = end
                for k in range(end - first):
                    used[sequence + k // per_sequence].append((at + k % per_sequence * length, length))
            assert placed == counts
            for places in used.values():
                end = 0
                for offset, length in sorted(places):
                    assert offset == end
                    end += length
                assert end <= capacity


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).count() == 0
