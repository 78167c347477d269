"""Operators on small made-up tables, each against a plain calculation."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from greenmiles.llm import embeddings, fingerprints, html, licenses, minhash, packing, pii, shards, toxicity
from greenmiles.llm import queries as corpus
from greenmiles.llm.components import connected_components
from greenmiles.llm.shared import numbered
from greenmiles.llm.shingles import shingle_set

# Columns beside doc_id and text carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, n_chars long, key string, size int, shard string, position int, label int"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS)


def words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnop") + rng.choice("aeiou") + rng.choice("rstvwxyz") for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies of a base, equal texts, odd ones and a long one."""
    rng = random.Random(5)
    base = words(rng, 120)
    found = []
    for changes in (0, 1, 2, 3, 6, 9, 30):
        for _ in range(6):
            w = list(base)
            for at in rng.sample(range(120), changes):
                w[at] = "changed" + str(rng.random())
            found.append(" ".join(w))
    found += [" ".join(words(rng, rng.randint(1, 60))) for _ in range(40)]
    return [*found, None, None, "", " \t\n", "one", "One", "two words", "É é", "end<|endoftext|> of  <|endoftext|>\n text", " " * 600_000, " ".join(words(rng, 30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, len(t or ""), "k", 1, "s", 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "lost id", "s1", 7, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_join_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(200, 201), (201, 202), (202, 200), (5, 5), (300, 300)]
    roots = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert 300 not in roots
    assert len({roots[i] for i in range(100, 161)}) == len({roots[i] for i in range(50)}) == 1
    assert len(set(roots.values())) == 3


def test_positions_are_gapless_whatever_the_ranges(spark):
    rows = spark.createDataFrame([("a" if i % 3 else "b", i * i) for i in range(500)], "k string, v long")
    for keys in ([], ["k"]):
        got = numbered(rows, ["v"], keys, rows_per_range=40).collect()
        by = defaultdict(list)
        for r in sorted(got, key=lambda r: r.v):
            by[r.k if keys else 0].append(r.position)
        assert all(p == list(range(len(p))) for p in by.values())


def test_near_duplicates_equal_brute_force(docs, nothing):
    rows = docs.select("doc_id", "text").collect()
    sets = [set(shingle_set(r.text).tolist()) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = sorted((r.doc_id if r.doc_id is not None else -1, len(sets[i]), min(
        (rows[j].doc_id for j in range(len(rows)) if group[j] == group[i] and rows[j].doc_id is not None), default=-1))
        for i, r in enumerate(rows))
    got = minhash.near_duplicates(docs).collect()
    none = lambda x: -1 if x is None else x
    assert sorted((none(r.doc_id), r.n_shingles, none(r.component_id)) for r in got) == want
    kept = minhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    wordless = sum(not s for s in sets)
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + wordless
    assert minhash.near_duplicates(nothing).count() == 0


def test_least_matches_follows_the_posterior():
    assert minhash.least_matches(100, 0.75, 1e-4) < 75 < 100
    assert minhash.least_matches(20, 0.75, 1e-4) <= minhash.least_matches(20, 0.75, 1e-2)


def test_shards_keep_equal_texts_together_and_balance(docs, nothing, monkeypatch):
    for pieces in (4096, 12):
        monkeypatch.setattr(shards, "PIECES", pieces)
        got = shards.balanced_shards(docs.filter("length(text) < 1000 OR text IS NULL"), 4).collect()
        sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
        for r in got:
            sizes[r.shard] += r.size
            slots[r.shard].append(r.slot)
            homes[r.text_crc32].add(r.shard)
        assert max(sizes.values()) - min(sizes.values()) <= 0.02 * sum(sizes.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert all(len(h) == 1 for h in homes.values())
    assert shards.balanced_shards(nothing).count() == 0


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(6, 8))
    rows = [(i, (base[i % 6] + rng.normal(size=8) * rng.choice([0.02, 0.08, 0.2])).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, [2 * x for x in rows[0][1]], 0), rows[5], (202, rows[0][1], None), (203, None, 0), (204, [0.0] * 8, 0)]
    rows += [(205, [float("nan")] * 8, 0), (206, [None] + [1.0] * 7, 0), (207, [], 0), (208, [1.0, 2.0], 0), (209, [1.0, 2.0], 0)]
    good = [l is not None and bool(v) and None not in v and all(np.isfinite(v)) and any(v) for _, v, l in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, (_, v, l) in enumerate(rows):
        for j, (_, w, m) in enumerate(rows[:i]):
            if good[i] and good[j] and l == m and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    want = sorted((r[0], links[i], min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i, r in enumerate(rows))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in embeddings.similar_vectors(frame).collect()) == want
    assert sum(links) > 500
    assert embeddings.similar_vectors(frame.limit(0)).count() == 0


def test_personal_data_equals_whole_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    checks = {"email": lambda m, d: True, "ip": lambda m, d: all(int(x) <= 255 for x in m.split(".")),
              "card": lambda m, d: 16 <= len(d) <= 19 and luhn(d), "phone": lambda m, d: 8 <= len(d) <= 15}
    rng = random.Random(1)
    # Made-up fragments of addresses and numbers, joined at random.
    pieces = ["1", "4", "0", "255", ".", ".", "-", " ", "+", "(", ")", "@", "a", "é", "4111111111111111", "x.y", "\n", "%", "+49 170 5550123", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text)
                if checks[k](m[0], re.sub("[^0-9]", "", m[0]))]
        assert [s for s in pii.find_personal_data(text) if s[0] in patterns] == want, text


def test_cued_personal_data_and_redaction():
    # An account number and a login from public documentation examples.
    text = "IBAN: GB82 WEST 1234 5698 7654 32, see https://me:secret@host.example/ or mail a.b@c.example now"
    assert [text[a:b] for k, a, b in pii.find_personal_data(text) if k == "account"] == ["GB82 WEST 1234 5698 7654 32"]
    assert "me:secret" in [text[a:b] for k, a, b in pii.find_personal_data(text) if k == "login"]
    assert pii.redact(text).startswith("IBAN: <account>, see https://<login>")
    assert pii.redact(text).endswith("mail <email> now")
    assert (pii.redact(None), pii.redact(""), pii.find_personal_data(None)) == (None, "", [])


def test_account_numbers_end_where_they_should():
    # IBANs from public documentation examples; the other numbers are made up for the test.
    cases = {
        "IBAN DE89370400440532013000 BIC COBADEFFXXX": "DE89370400440532013000",
        "IBAN DE89 3704 0044 0532 0130 00 100 EUR": "DE89 3704 0044 0532 0130 00",
        "account number: 12345678 100 EUR": "12345678",
        "Kontonummer 0532013000, BLZ": "0532013000",
        "acct #12-34-56 12345678.": "12-34-56 12345678",
        "compte n° 20041 01005 0500013M026 06": "20041 01005 0500013M026 06",
        "cuenta: 2100 0418 45 0200051332": "2100 0418 45 0200051332",
    }
    for text, want in cases.items():
        assert [text[a:b] for k, a, b in pii.find_personal_data(text) if k == "account"] == [want], text
        assert want not in pii.redact(text)
    for text in ("account 2024-01-05", "account 12 of 30", "account 123456.78 EUR", "IBAN DE88370400440532013000", "account 4111 1111 1111 1111"):
        assert "account" not in [k for k, _, _ in pii.find_personal_data(text)], text


def test_licenses_equal_plain_search(spark, nothing):
    notice = next(n for n, label in licenses.NOTICES.items() if label == "bsd")
    texts = ["Released under the MIT License. mit  LICENSE", "The GNU General Public\nLicense, general public", None, "", "license mit",
             "x " + notice.upper(), "y " + notice.replace("source", "raw source code"), "É general public license " * 70, "Apache-License apache license"]
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.scan_licenses(rows).collect())
    assert got[:2] == [(0, 7, 2, 3, 5, "mit", "mit")] * 2
    assert got[2:6] == [(1, 7, 1, 2, 2, "gpl", "gpl"), (2, 0, 0, None, None, "", ""), (3, 0, 0, None, None, "", ""), (4, 2, 0, None, None, "", "")]
    assert [g[5:] for g in got[6:8]] == [("", "bsd")] * 2
    assert got[8][2:] == (70, 1, 277, "gpl", "gpl")
    assert got[9][1:5] == (4, 2, 0, 2)
    assert licenses.scan_licenses(nothing).count() == 0


def test_packing_is_a_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.path.dirname(RANKS), "byte_bpe_50k.json"))
    pieces = packing.pack(docs.filter("doc_id <> 3"), RANKS).collect()
    by, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u2")
        assert p.ids_crc32 == zlib.crc32(ids.astype("<u4").tobytes()) and len(ids) == p.length
        by[p.doc_id].append((p.start, ids.tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        if i != 3:
            want = [*model.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
            assert sum((ids for _, ids in sorted(by[i])), []) == want
    for number, parts in sequences.items():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == packing.SEQUENCE_TOKENS or number == max(sequences)
    assert packing.pack(nothing, RANKS).count() == 0


def test_hilbert_keys_visit_every_point_by_single_steps():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_main_text_of_pages():
    body = "<p>First &amp; long   paragraph of the article, with <b>bold</b> words.<p>Second<br>line.<ul><li>An item</ul>"
    menu = "<nav><a href=/>Home</a></nav><div class='side-bar adverts'>Buy now, a very long advert text here</div>"
    want = "First & long paragraph of the article, with bold words. Second line. An item"
    page = "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body>{}<!-- c -->{}<div id=comments>I agree with it all, friend</div><footer>foot"
    assert html.main_text(page.format(menu, f"<article>{body}</article>")) == want
    assert html.main_text(page.format(menu, f"<div>{body}</div>")) == want
    assert [html.main_text(x) for x in (None, "", "<br>", "plain  text")] == ["", "", "", "plain text"]


def test_main_text_keeps_every_part_of_an_article():
    a, b = "<p>First part of the article.</p>", "<p>Second part, which is longer than the first.</p>"
    want = "First part of the article. Second part, which is longer than the first."
    advert = "<div class=ad><p>Buy</p><p>this</p><p>now</p></div>"
    for page in (f"<div><div>{a}</div></div><div><div>{b}</div></div>", f"<div>{a}{advert}{b}</div>",
                 f"<div class='page has-sidebar'><div class=sidebar>Menu</div><article>{a}{b}</article></div>",
                 f"<div class='content ad-free'>{a}</div><div class='content ad-free'>{b}</div>",
                 f"<div class=share-page><main>{a}{b}</main></div>", f"<form><nav>Home</nav>{a}{b}</form>",
                 f"<main><article>{a}{b}</article><div id=comments><article class=comment>{b * 4}</article></div></main>"):
        assert html.main_text(page) == want, page
    table = "<table><tr><td>one</td></tr><tr><td>two</td></tr></table>"
    for page in ("<article>{}<figure>{}<figcaption>Caption</figcaption></figure>{}</article>", "<div>{}{}<p>Caption</p></div><div>{}</div>"):
        assert html.main_text(page.format(a, table, b)) == want.replace(". S", ". one two Caption S")


def test_main_text_of_careless_pages():
    text = "<p>First part of the article, which is long enough.</p><p>It's the second part.</p><p>End.</p>"
    want = "First part of the article, which is long enough. It's the second part. End."
    assert html.main_text(f"<html><head><title>t</title><meta charset=utf-8><body>{text}") == want
    assert html.main_text(f"<head><link rel=x><div>{text}</div>") == want
    assert html.main_text("<p title=it's>One</p><p class='a>b'>it's two</p><p>three</p>") == "One it's two three"
    menu = "".join(f"<li><a href=/{i}>Item {i}</a></li>" for i in range(9))
    long = "<p>" + "A sentence of the article that goes on for a while. " * 9 + "</p>"
    page = f"<body><ul>{menu}</ul><div><h1>Title</h1>{long}<div>{long}</div><p>Done.</p></div><div>Terms</div><div>© Firm</div></body>"
    assert html.main_text(page) == "Title " + ("A sentence of the article that goes on for a while. " * 18) + "Done."


@pytest.mark.parametrize("part", ["<b ", "<p>x", "<div class=ad>x", "<!", "<p title=\"x>y", "</p><article>x", "<title"])
def test_long_careless_pages_take_seconds(part):
    start = time.monotonic()
    html.main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("part", ["7", "iban ", "1.", "+1", "a@", "://a:b", "7 "])
def test_personal_data_in_long_runs_takes_seconds(part):
    start = time.monotonic()
    pii.find_personal_data(part * (400_000 // len(part)))
    assert time.monotonic() - start < 20


def test_rows_sent_to_compare_components_grow_with_their_number(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_NODES", 32)
    sent = {}
    seen = minhash._link_blocks
    for size in (400, 800):
        rows = [(0, 1, i, 0 if i < size else i) for i in range(size + 20)]
        open_rows = spark.createDataFrame(rows, "band int, bucket long, node long, root long")
        signed = open_rows.select("node", F.lit(bytes(400)).alias("signature"))
        texts = open_rows.select(F.col("node").alias("key"), F.lit("a b c d e").alias("text"))
        count = lambda key, table: pa.table({"a": [table.num_rows], "b": [0]})
        monkeypatch.setattr(minhash, "_link_blocks", count)
        sent[size] = minhash._remaining_links(open_rows, signed, texts).agg(F.sum("a")).first()[0]
        monkeypatch.setattr(minhash, "_link_blocks", seen)
    assert sent[800] < 2.5 * sent[400] < 2.5 * 1500


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    # Made-up insults, so that no real ones stand here.
    insults = ["blorfing", "gnarpish", "zwickel"]
    rows = []
    for i in range(600):
        w = words(rng, rng.randint(20, 200))
        if i % 5 == 0:
            for _ in range(2):
                w[rng.randrange(len(w))] = rng.choice(insults)
        rows.append((i, " ".join(w), int(i % 5 == 0)))
    frame = spark.createDataFrame([*rows, (None, None, None), (900, None, 0), (901, "", 1)], "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.filter("doc_id % 2 = 0").select("doc_id", "toxic"))
    got = frame.select("toxic", model.score("text").alias("score"), "doc_id").filter("doc_id % 2 = 1 AND doc_id < 900").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in got)
    assert 0 <= model.probability(None) == model.probability("") < 0.3
    unlabelled = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic").limit(0))
    assert unlabelled.probability("blorfing") < 0.01


def test_every_telling_word_counts(spark):
    rng = random.Random(4)
    # Made-up insults, each in twenty toxic texts.
    insults = [f"zz{a}{b}{c}" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop" for c in "abcdefgh"]
    rows = [(i, " ".join(words(rng, 40) + [insults[(i * 16 + k) % len(insults)] for k in range(32)] * (i < 1280)), int(i < 1280)) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    plain = words(rng, 20)
    assert model.probability(" ".join(plain)) < 0.3
    assert all(model.features(" ".join([*plain, word]))[0] > 0 for word in insults)
    assert all(model.probability(" ".join([*plain, *insults[at:at + 16]])) >= 0.3 for at in range(0, len(insults), 16))


def test_fingerprints_of_edited_texts(spark, docs, tmp_path):
    docs.filter("doc_id IS NULL OR doc_id <> 3").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in corpus.fingerprint_stability(spark, str(tmp_path)).collect()}
    rows = sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect() if r.doc_id != 3)
    for i, (doc_id, text) in enumerate(rows):
        after = rows[(i + 1) % len(rows)][1]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        r = got[None if doc_id < 0 else doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert edited != text or r.near_edited == 1
    assert got[0].fingerprint == got[1].fingerprint != got[40].fingerprint and got[0].near_next == 1


@pytest.mark.parametrize("telling", [0, 1, 7, 8, 9, 40])
def test_losing_one_telling_term_changes_little(spark, telling):
    told, other = [f"told{i}" for i in range(telling)], [f"word{i}" for i in range(60)]
    texts = spark.createDataFrame([(1, " ".join(told + other), " ".join(told[1:] + other[:-1]), " ".join(f"else{i}" for i in range(60)))],
                                  "id int, text string, edited string, foreign string")
    lexicon = spark.createDataFrame([(t,) for t in told], "term string").select(F.xxhash64("term").alias("term"))
    prints = fingerprints.fingerprints(texts, lexicon, ["id"], ["text", "edited", "foreign"])
    near, far = prints.select(*[fingerprints.likeness("text_fingerprint", f"{c}_fingerprint") for c in ("edited", "foreign")]).first()
    assert near > 0.7 and far == 0


def test_pipeline_stages_keep_columns(spark, docs, nothing, tmp_path):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for table in (docs, nothing):
        now = table
        for name, stage in corpus_pipeline.STAGES:
            before, now = now, corpus_pipeline.staged(stage(spark, now, str(tmp_path)))
            assert name == "packing" or now.columns == before.columns
        assert (now.count() > 0) == (table is docs)
