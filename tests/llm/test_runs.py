"""Periodic runs against a plain search of every period."""

import random

import pytest

from ledgerlens.llm import runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def repeating_words(choose):
    words = []
    for _ in range(choose.randint(0, 5)):
        period = choose.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 30, 33, 64, 130])
        base = [choose.choice(["a", "b", "é", str(choose.randint(0, 40))]) for _ in range(period)]
        words += (base * 8)[:int(period * choose.uniform(1, 7))]
    return words


@pytest.mark.parametrize("held", [50, 1 << 20])
def test_runs_match_a_plain_search(spark, monkeypatch, held):
    monkeypatch.setattr(runs, "WORDS_HELD", held)
    choose = random.Random(held)
    texts = [repeating_words(choose) for _ in range(800)]
    found, shorter = runs.described([[word.encode() for word in text] for text in texts])
    for words, own, short in zip(texts, found, shorter):
        plain = plain_runs(words)
        assert [tuple(run) for run in own.tolist()] == plain
        gone = {n for start, length, period in plain for n in range(start + period, start + length)}
        assert short.decode() == " ".join(word for n, word in enumerate(words) if n not in gone)


def test_report_on_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, " \n\t", 5), (4, "no no\nno no  no no", 5), (4, "no no\nno no  no no", 5), (None, "a b " * 50_000, 5),
            (6, "x\u00a0x x x x x", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(runs.run_report(documents).collect(), key=str)
    kept = {r.doc_id: r for r in found}
    assert len(found) == len(rows) and all(kept[n].n_runs == 0 and kept[n].start is None for n in (1, 2, 3, 6))
    assert kept[4][1:6] == (1, 0, 6, 1, 6000) and kept[None][1:6] == (1, 0, 100_000, 2, 50_000_000)
    assert runs.run_report(documents.limit(0)).count() == 0
