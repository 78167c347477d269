"""Tight packing against its token ids and against plain ways to fill sequences."""

import os
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from greenmiles.llm import bestfit, tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS)
# Columns beside doc_id and text carry names that the operator uses itself.
SCHEMA = "doc_id long, text string, row long, length int, ids string, nth string, pieces string"


def test_fullest_combination_equals_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        available = {length: rng.randint(1, 3) for length in sorted(rng.sample(range(1, 30), rng.randint(1, 5)), reverse=True)}
        room = rng.randint(0, 50)
        best = max(s for s in (sum(n * length for n, length in zip(c, available, strict=True))
                               for c in product(*[range(n + 1) for n in available.values()])) if s <= room)
        chosen = bestfit.fullest(available, room)
        assert sum(length * n for length, n in chosen.items()) == best
        assert all(0 < n <= available[length] for length, n in chosen.items())


def test_plan_places_every_piece_once_and_fills_sequences():
    rng = random.Random(4)
    lengths = [min(2048, max(1, int(rng.lognormvariate(6, 1)))) for _ in range(5000)] + [7] * 3000
    count = {length: lengths.count(length) for length in set(lengths)}
    plan = bestfit.plan_sequences(count)
    length = np.array([l for l, n in count.items() for _ in range(n)])
    nth = np.array([i for n in count.values() for i in range(n)])
    held = defaultdict(list)
    for size, sequence, offset in zip(length.tolist(), *(p.tolist() for p in bestfit.places(plan, length, nth)), strict=True):
        held[sequence].append((offset, size))
    for pieces in held.values():
        ends = np.cumsum([0, *(size for _, size in sorted(pieces))]).tolist()
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert len(held) <= -(-sum(lengths) // 2048) + 1
    # Ten thousand times as many pieces take no longer a plan.
    assert len(bestfit.plan_sequences({l: n * 10_000 for l, n in count.items()})) < 20_000
    assert bestfit.plan_sequences({}).shape == (0, 5)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["tree", "house", "Straße", "über", "água", "x1", "\n", "<|endoftext|>"])
    texts = [" ".join(word() for _ in range(rng.choice([1, 20, 300, 900, 5000]))) for _ in range(80)]
    texts += [None, "", " \n", "a" * 9000, " " * 700_000, " x" * 2047, " x" * 2048, " x" * 4095]
    rows = [(i, t, 1, 2, "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "no id", None, None, None, None, None)], SCHEMA)


def test_pieces_are_the_ids_of_their_documents(docs):
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    held, of_doc = defaultdict(list), defaultdict(list)
    for r in bestfit.pack_tightly(docs, RANKS).collect():
        ids = np.frombuffer(r.ids, np.uint16)
        assert (len(ids), zlib.crc32(ids.astype("<u4").tobytes())) == (r.length, r.ids_crc32)
        held[r.sequence_id].append((r.offset, r.length))
        of_doc[r.doc_id].append((r.piece, r.start, ids.tolist()))
    for pieces in held.values():
        ends = np.cumsum([0, *(size for _, size in sorted(pieces))]).tolist()
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    for row in docs.select("doc_id", "text").distinct().collect():
        want = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        copies = 3 if row.doc_id == 3 else 1
        pieces = sorted(of_doc.pop(row.doc_id))
        assert len(pieces) == copies * -(-len(want) // 2048)
        pieces = pieces[::copies]
        assert sum((ids for _, _, ids in pieces), []) == want
        assert [n for n, _, _ in pieces] == list(range(len(pieces)))
        assert all(start == (n and len(want) - 2048 * (len(pieces) - n)) for n, start, _ in pieces)
    assert not of_doc


def test_nothing_to_pack(spark):
    assert bestfit.pack_tightly(spark.createDataFrame([], SCHEMA), RANKS).count() == 0
