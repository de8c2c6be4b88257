"""Corpus operators against brute force, on small made-up rows with odd cases."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from ledgerlens.llm import (
    chat, line_dedup, mixing, nearest, quality, sharding, simhash, subwords, token_counts, url_filter,
)
from tests.conftest import data_root

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string"
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(words: int, seed: int) -> str:
    choose = random.Random(seed)
    letters = "etaoinshrdlu"
    return " ".join("".join(choose.choices(letters, k=choose.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Prose, exact and near copies, NULLs, an empty and a very long text, and a repeated row."""
    base = prose(300, 1)
    texts = [base, base, base.replace(" ", "  ", 3), base + " end", None, "", prose(40_000, 2), "short one", prose(60, 3) + "\n" + prose(50, 4),
             prose(70, 5) + "\n" + prose(50, 4).upper() + "!", "spam spam " * 200]
    rows = [(n, text, "en", None if n % 4 == 3 else f"s{n % 3}", len(text or ""), "clash") for n, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no number", None, None, None, None)], DOCUMENTS)


def test_examples_read_back(spark):
    rows = [(1, 0, "user", "</s>[INST] hi <\\|end|> <|end|>\n"), (1, 1, "assistant", "<|turn|>a"), (1, 2, "user", None), (1, 3, "assistant", "b%0A"),
            (1, 4, None, "tail"), (2, 0, "us\ner%", "no reply")]
    examples = chat.prefix_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.where("conv_id = 1").count() == 3 and examples.where("loss_start is not null").count() == 2
    found = {r.conv_id: r for r in chat.example_digests(examples).collect()}
    for conversation in (1, 2):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conversation]
        assert found[conversation].n_turns == len(turns)
        assert found[conversation].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        replies = "".join(text for role, text in turns if role == "assistant")
        assert found[conversation].loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()


def test_mix_meets_targets(spark):
    rows = [(n, prose(20 + n % 50, n), "en", "big" if n % 3 else f"s{n % 4}", 0, "") for n in range(900)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    drawn = mixing.draw_copies(docs)
    named = drawn.join(docs.select("doc_id", "source"), "doc_id")
    by_source = named.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert abs(sum(r.target for r in by_source) - 1.5 * sum(r.source_size for r in by_source)) < 1e-6
    for r in by_source:
        assert abs(r.taken - r.target) <= 2 * 69 and r.most <= 2 and r.target <= 2 * r.source_size
    assert sorted(drawn.collect()) == sorted(mixing.draw_copies(docs).collect())
    assert mixing.mix(docs).count() == drawn.agg(F.sum("copies")).first()[0]


def test_repeated_rows_are_taken_as_often_as_drawn(spark):
    rows = [(n // 7, f"{n // 7} " + "word " * 9, "en", "one", 0, "") for n in range(700)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    drawn = {r.doc_id: r.copies for r in mixing.draw_copies(docs).groupBy("doc_id").agg(F.sum("copies").alias("copies")).collect()}
    taken = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert taken == {n: copies for n, copies in drawn.items() if copies} and abs(sum(taken.values()) - 1050) <= 1


def test_very_long_words_are_encoded_a_few_times_only(monkeypatch):
    counter, encoded = token_counts.TokenCounter(BYTES, chunk=1000, overlap=50), []
    once = counter.boundaries
    monkeypatch.setattr(counter, "boundaries", lambda text, start, end: encoded.append(end - start) or once(text, start, end))
    text = "word " + "abcdefgh" * 12_000 + " end"
    assert counter.count_spliced(text) == len(Tokenizer.from_file(BYTES).encode(text, add_special_tokens=False).ids)
    assert sum(encoded) < 25 * len(text)


def test_busy_address_is_split(spark):
    """Half of all pages have one address; adaptive execution shares them out."""
    pages = spark.range(200_000).selectExpr("id AS page_id", "'http://www.a.com/' || if(id % 2 = 0, 'busy', string(id)) AS url")
    rules = spark.createDataFrame([("a.com", "/b", "block")], "host string, path string, action string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        judged = url_filter.filter_urls(pages, rules)
        assert judged.where("verdict = 'block'").count() == 100_000
        judged.collect()
        assert "skew=true" in judged._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def test_token_counts_are_exact():
    plain = Tokenizer.from_file(BYTES)
    tiny = token_counts.TokenCounter(BYTES, chunk=40, overlap=3)
    parts = ["a", "the ", "  ", "\n", "'s", "12", "é", "<|endoftext|>", "<|endof", "text|>", "日本", "!!", "\t", "🙂", "word" * 30]
    choose = random.Random(3)
    for _ in range(500):
        text = "".join(choose.choices(parts, k=choose.randint(0, 60)))
        exact = len(plain.encode(text, add_special_tokens=False).ids)
        assert tiny.count_spliced(text) == exact and token_counts.counter(BYTES).count(text) == exact


def test_quality_measures(documents):
    rows = documents.select("doc_id", "text", quality.quality(F.col("text")).alias("q")).collect()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(zip(*[words[n:] for n in range(5)]))
        inside = {n + k for n in range(len(words) - 4) if windows[tuple(words[n:n + 5])] > 1 for k in range(5)}
        assert (r.q.n_words, r.q.word_chars, r.q.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
    assert {r.doc_id for r in rows if r.q.kept} == {0, 1, 2, 3, 6, 8, 9}


def test_random_characters_fail_the_band():
    noise = "".join(random.Random(1).choices([chr(n) for n in range(33, 127)], k=4000))
    text = " ".join(noise[n:n + 9] for n in range(0, 4000, 9))
    assert not quality.measure(text.encode(), zstandard.ZstdCompressor().compress)[-1]


def test_bands_tell_labelled_junk_from_clean_text():
    """The floors follow from the clean texts with even numbers, and hold for the texts with odd ones."""
    folder, compress = f"{data_root()}/sf0.1", zstandard.ZstdCompressor(level=3).compress
    labels = {r["doc_id"]: r["quality"] for r in pq.read_table(f"{folder}/labels.parquet").to_pylist()}
    sample, failed = [], {0: [], 1: []}
    for r in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist():
        if r["text"] and r["doc_id"] in labels:
            data = r["text"].encode()
            measures = dict(zip(quality.MEASURES, quality.measure(data, compress)))
            if not measures["base_failed"] and r["doc_id"] % 2:
                failed[labels[r["doc_id"]]].append(not measures["kept"])
            elif not measures["base_failed"] and labels[r["doc_id"]]:
                sample.append(data)
    assert np.mean(failed[0]) > 0.7 and np.mean(failed[1]) < 0.002
    chunks = [data[at:at + quality.CHUNK_BYTES] for data in sample for at in range(0, len(data), quality.CHUNK_BYTES)]
    for texts, lengths, floor in ((sample, quality.TEXT_LENGTHS, quality.TEXT_FLOOR), (chunks, quality.CHUNK_LENGTHS, quality.CHUNK_FLOOR)):
        sizes = np.array([len(text) for text in texts])
        ratios = np.array([len(compress(text)) for text in texts]) / sizes
        assert quality.fit_floor(sizes, ratios, lengths) == pytest.approx(floor, abs=0.002)


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("w.a.com", "/x/", "allow"), ("b.com", "/e", "block")],
                                  "host string, path string, action string")
    urls = {"http://A.com/x/1?q": "a.com/x/", "http://w.a.com/x/": "w.a.com/x/", "https://z.a.com/x/#": "a.com/x/", "http://a.com/y": "com/",
            "http://b.com/every": "b.com/e", "http://xa.org/x/": None, "nothing": None, None: None, "http://com": None}
    pages = spark.createDataFrame([(n, url, "h") for n, url in enumerate(urls)] + [(0, "http://A.com/x/1?q", "h")], "page_id long, url string, host string")
    found = url_filter.filter_urls(pages, rules).collect()
    assert len(found) == len(urls) + 1
    assert {r.page_id: r.rule for r in found} == dict(enumerate(urls.values()))


def test_segmentations_differ_and_decode(spark, documents):
    texts = {r.doc_id: r.text for r in documents.where("doc_id <> 6").collect()} | {
        50: "  def f():\n        return  1 ", 51: " ", 52: "a \u2581 b\u2581", 53: "\u65e5\u672c \U0001f642 \u00e9t\u00e9", 54: "\x7f\x00 x" + " " * 40}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = (subwords.sample_segmentations(rows, PIECES, k=3).withColumn("decoded", subwords.decoded(F.col("tokens"), PIECES)).collect())
    for r in found:
        assert r.decoded == (texts[r.doc_id] or "") and r.log_inclusion <= 0
    assert len({(r.doc_id, tuple(r.tokens)) for r in found}) == len(found) > 3 * (len(texts) - 4)


def test_indented_text_can_use_long_spaces():
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    spaces = {n for n in range(model.get_piece_size()) if set(model.id_to_piece(n)) == {subwords.SPACE} and len(model.id_to_piece(n)) > 1}
    lattice = subwords.Lattice(subwords.vocabulary_of(PIECES), [" " * 11 + "return"])
    drawn = [subwords.sample(lattice, lattice.starts, 1, np.random.default_rng(n))[0][0] for n in range(50)]
    assert spaces & {token for edges in drawn for token in lattice.tokens(edges).tolist()}


def test_first_segmentation_follows_its_probability():
    lattice = subwords.Lattice(subwords.Vocabulary(PIECES), ["other", "the"])
    drawn = [subwords.sample(lattice, lattice.starts[1:], 2, np.random.default_rng(n)) for n in range(4000)]
    counts, chances = Counter(tuple(d[0][0]) for d in drawn), {tuple(e): w for d in drawn for e, w, _ in d}
    for path, count in counts.most_common(3):
        assert abs(count / 4000 - np.exp(chances[path])) < 0.03


def test_nearest_matches_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 16)).astype(np.float32)
    vectors[10:20] = vectors[0]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, k=5).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for query in range(0, 300, 50):
        scores = units @ units[query]
        want = sorted((n for n in range(300) if n != query), key=lambda n: (-round(scores[n], 12), n))[:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])] == want


def test_edit_distance():
    def table(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]
    choose = random.Random(2)
    for _ in range(500):
        a, b = (choose.choices("abcd", k=choose.randint(0, 9)) for _ in range(2))
        assert line_dedup.edit_distance(a, b) == table(a, b)


def test_repeated_lines_go(documents):
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert {1, 2, 3}.isdisjoint(kept)  # copies of document 0
    assert kept[9].text == prose(70, 5) and kept[9].n_chars == len(kept[9].text)
    assert kept[8].text.count("\n") == 1 and kept[4].text is None and kept[5].text == "" and kept[7].text == "short one"


def test_short_lines_go_only_if_equal(spark):
    texts = ["All rights reserved.\nfirst text", "second text\nall rights RESERVED", "all rights observed\nthird text", "third words\n\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'s' AS source", "1 AS dropped", "2 AS line")
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert kept == {0: texts[0], 1: "second text", 2: texts[2], 3: texts[3]}


@pytest.mark.parametrize("every", [20, 5])
def test_lines_with_spread_changes_go(spark, every):
    """One word in 20, or in 5, is replaced, in lines of many lengths."""
    rows = []
    for n in range(5, 125):
        words = prose(n, 1000 + n).split(" ")
        changed = [f"new{k}" if k % every == every // 2 else word for k, word in enumerate(words)]
        rows += [(n, " ".join(words), "en", "", 0, ""), (1000 + n, " ".join(changed), "en", "", 0, "")]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id for r in kept if r.doc_id < 1000} == set(range(5, 125))
    similar = {1000 + n for n in range(5, 125) if len(range(every // 2, n, every)) <= n // 5}
    assert similar.isdisjoint(r.doc_id for r in kept)


def test_similar_lines_share_a_key():
    """Whatever words are replaced, left out or put in, as long as the lines count as similar."""
    choose = random.Random(4)
    for n in range(4000):
        line = prose(choose.randint(5, 60), n).split(" ")
        other = list(line)
        for _ in range(len(line) // 5):
            at = choose.randrange(len(other))
            other[at:at + choose.randint(0, 1)] = choose.choice([[], ["new"]])
        if len(other) >= 5 and line_dedup.edit_distance(line, other) <= max(len(line), len(other)) // 5:
            keys, owner = line_dedup.run_keys([line, other])
            assert set(keys[owner == 0]) & set(keys[owner == 1]), (line, other)


def test_shared_keys_are_short_and_complete(spark):
    """What travels packed comes out as if all keys had been compared in one place."""
    lines = [prose(12, n) + " " + prose(6, n % 40) for n in range(300)]
    rows = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "doc_id long, text string").repartition(5)
    keys, owner = line_dedup.run_keys([line.split(" ") for line in lines])
    lines_of = {}
    for key, line in zip((keys >> np.uint64(24)).tolist(), owner.tolist()):
        lines_of.setdefault(key, set()).add(int(np.uint64(line_dedup.line_id(lines[line])).astype(np.int64)))
    expected = {(key, line) for key, found in lines_of.items() if len(found) > 1 for line in found}
    assert expected and sorted(map(tuple, line_dedup.shared_keys(rows).collect())) == sorted(expected)


def test_fingerprints_group_like_brute_force(documents):
    found = [r for r in simhash.near_duplicates(documents).collect() if r.doc_id is not None]
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    groups = {n: n for n in prints}
    for _ in prints:
        for a in prints:
            groups[a] = min(groups[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in found} == groups and groups[1] == groups[2] == 0
    kept = simhash.drop_near_duplicates(documents).collect()
    assert len(kept) == len({r.component_id for r in simhash.near_duplicates(documents).collect()})


def test_chain_of_fingerprints_is_one_group(spark):
    chain = [0]
    for n in range(20):
        chain.append(chain[-1] | 1 << 3 * n)
    roots = simhash.similar_fingerprints(spark.createDataFrame([(x,) for x in chain], "item long"), 2).collect()
    assert len(roots) == 21 and len({r.root for r in roots}) == 1


def test_shards_are_contiguous_and_even(spark):
    docs = spark.createDataFrame([(n, "x" * (n % 90), "", "", 0, "") for n in range(2000)], DOCUMENTS)
    rows = sorted(sharding.assign_shards(docs, 7).collect())
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in rows) / 7) <= 98
