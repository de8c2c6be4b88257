"""MinHash groups against a comparison of all pairs, on made-up texts."""

import random

from ledgerlens.llm import minhash

DOCUMENTS = "doc_id long, text string, source string, item string, signature long"


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[n:n + width]) for n in range(max(len(words) - width, 0) + 1)} if words else set()


def plain_groups(texts, percent):
    sets, groups = {n: shingles(text) for n, text in texts.items()}, {n: n for n in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = dict(groups)
        for a, b in links:
            groups[a] = groups[b] = min(groups[a], groups[b])
        if groups == before:
            return groups


def test_groups_match_all_pairs(spark):
    """Copies with ever more changes, a passage that half of the texts share, and odd texts."""
    choose = random.Random(7)
    words = lambda count: [f"w{choose.randrange(5000)}" for _ in range(count)]
    passage, texts = words(60), {}
    for n in range(0, 300, 5):
        base = words(choose.randint(5, 300)) + passage * (n % 2)
        for copy in range(5):
            changed = list(base)
            for _ in range(copy * len(base) // 150):
                changed[choose.randrange(len(changed))] = "new"
            texts[n + copy] = " ".join(changed)
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: "Two words", 1004: "two\nWORDS", 1005: "two words more", 1006: " ".join(words(30_000))}
    rows = [(n, text, "s", "clash", 1) for n, text in texts.items()]
    documents = spark.createDataFrame([*rows, rows[7], (None, "no number", None, None, None), (None, texts[20], "s", None, None)], DOCUMENTS)
    found = minhash.near_duplicates(documents, percent=85).collect()
    assert len(found) == len(rows) + 3
    named = {r.doc_id: r for r in found if r.doc_id is not None}
    plain = plain_groups(texts, 85)
    assert {n: r.component_id for n, r in named.items()} == plain and 60 < len(set(plain.values())) < 250
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[n])) for n, r in named.items())
    assert sorted((r.component_id or -1, r.kept) for r in found if r.doc_id is None) == [(-1, True), (plain[20], False)]
    assert minhash.near_duplicates(documents.limit(0)).count() == 0


def test_unlike_copies_do_not_meet(spark):
    """Made-up sets that share over half of their shingles, and two that are linked."""
    choose = random.Random(3)
    pool = [choose.randrange(-2**63, 2**63) for _ in range(121)]
    sets = {n: sorted(choose.sample(pool[:120], 85)) for n in range(100)}
    sets[100] = sorted({*sets[99][1:], pool[120]})
    rows = spark.createDataFrame(list(sets.items()), "item long, shingles array<long>")
    postings = spark.createDataFrame([(1, n) for n in sets], "bucket long, item long")
    roots = spark.createDataFrame([], "item long, root long")
    found = {tuple(sorted(row)) for row in minhash.remaining_pairs(postings, roots, rows, 85).collect()}
    assert (99, 100) in found and len(found) < 10


def test_overlooked_pairs_stay_rare():
    assert minhash.least_matches(0.85) == 21 and minhash.least_matches(0.2) == 1 and minhash.least_matches(1.0) == minhash.PLACES
