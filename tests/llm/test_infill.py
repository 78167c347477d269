"""Fill-in-the-middle texts against a plain cut of each text."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from greenmiles.llm import infill

SCHEMA = "doc_id long, text string, n string, form string, output int, draw0 string"


def plainly(doc_id, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return doc_id, n, "plain", None, None, text, text
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < suffix_first else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, n, form, len(prefix), len(middle), output, text


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "é", "𝛼", "\n", " ", "\r", "<", "P>", "<S"]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n\n", "one line", "ends\n", "has <M> in it\nand more", "<P>", "line\n" * 200_000, "x" * 3_000_000, "\n" * 500_000]
    made = list(enumerate(texts))
    return [*made, made[4], made[4], (None, "no\nid\n")]


@pytest.mark.parametrize("percent, suffix_first, group", [(100, 50, 1 << 24), (60, 10, 1000)])
def test_texts_equal_a_plain_cut_and_come_back(spark, rows, percent, suffix_first, group, monkeypatch):
    monkeypatch.setattr(infill, "GROUP_BYTES", group)
    docs = spark.createDataFrame([(i, t, "a", "b", 3, "c") for i, t in rows], SCHEMA)
    got = infill.infilled(docs, percent=percent, suffix_first=suffix_first).withColumn("back", infill.restored())
    want = sorted((plainly(i, t, percent, suffix_first) for i, t in rows), key=repr)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert got.filter(F.col("back").isNull()).count() == 0


def test_no_texts(spark):
    assert infill.infilled(spark.createDataFrame([], SCHEMA)).count() == 0
