"""Shared lines, phrases and ranked search on small made-up rows, against plain Python versions."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from siteledger.llm import phrases, ranked_search, shared_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NOTICE = "All rights reserved by the owners of this page."
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def frame(spark, rows, columns):
    """The rows with further columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, "x", 0.5, None) for r in rows], f"{columns}, line string, n double, rank string").repartition(3)


def lines_left(rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    count, last = Counter(), {}
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= 40:
                count[k] += 1
                last[k] = max((x for x in (last.get(k), i) if x is not None), default=None)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if count[key(line)] < 5 or last[key(line)] == i]
        yield i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest(), "\n".join(kept)


def test_shared_lines_stay_in_the_last_document_only(spark):
    # Made up for the test: a notice in many spellings, one line of 39 characters, one of 40 two-byte ones.
    rows = [(i, f"Text {i}\n{NOTICE}\n \t{NOTICE.upper()}\r\n{'x' * 39}\n{'é' * 40}") for i in range(7)]
    rows += [(None, NOTICE), (None, "only without id, but long enough to count"), (3, NOTICE), (6, NOTICE), (20, None), (21, ""), (22, "\n\n")]
    rows += [(None, "only without id, but long enough to count")] * 5
    rows += [(30 + i, "four documents share this line, one too few") for i in range(4)] + [(40, "word " * 50_000)] * 6
    got = shared_lines.drop_shared_lines(frame(spark, rows, "doc_id long, text string"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(lines_left(rows))


def test_line_runs_merge_by_level(spark):
    index = shared_lines.LineRuns()
    for batch in range(7):
        index.add(spark.createDataFrame([(batch, bytes([i])) for i in range(batch + 1)], "doc_id long, line binary"))
    assert [len(level) for level in index.levels] == [1, 1, 1]
    assert {(r.line[0], r.docs, r.last) for r in index.lines().collect()} == {(i, 7 - i, 6) for i in range(7)}


def best_phrases(rows, least, top):
    count, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            count.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {k: a for k, a in count.items() if a >= least and len(k[1]) > 1}
    inner = {(lang, w[i:j]) for (lang, w), a in frequent.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
             if j - i < len(w) and a >= count[lang, w[i:j]]}
    found = defaultdict(list)
    for (lang, w), a in frequent.items():
        if (lang, w) not in inner:
            score, k = min((1000 * a * n[lang] // (count[lang, w[:k]] * count[lang, w[k:]]), k) for k in range(1, len(w)))
            found[lang].append((-score, -a, " ".join(w).encode(), count[lang, w[:k]], count[lang, w[k:]]))
    for lang, ranked in found.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


def test_phrases_equal_counting_every_run_of_words(spark):
    rng = np.random.default_rng(1)
    words = ["New", "york", "city", "a", "the", "Été", "x\x00y", "of"]
    rows = [(("en", "fr", None)[i % 3], "".join(w + rng.choice([" ", " ", " \t", ", ", "\n"]) for w in rng.choice(words, 60))) for i in range(300)]
    rows += [("en", "new york stock exchange today. one two three four five six seven")] * 120 + [("en", None), ("de", ""), ("de", " ,. "), ("de", "long " * 50_000)]
    got = phrases.mine_phrases(frame(spark, rows, "lang string, text string").drop("n").withColumnRenamed("line", "phrase"), top=150)
    assert sorted(tuple(r) for r in got.collect()) == sorted(best_phrases(rows, 100, 150))


def test_phrase_scores_beyond_64_bits(spark):
    exact = spark.sql("SELECT 1000 * CAST(a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0)) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0))) AS s "
                      "FROM VALUES (987654321987L, 123456789123456L, 987654321988L, 999999999999L) AS t(a, n, l, r)").first().s
    assert exact == 1000 * 987654321987 * 123456789123456 // (987654321988 * 999999999999)


def best_documents(docs, items, top):
    docs = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    docs = [(i, c) for i, c in docs if c]
    total, df = sum(c.total() for _, c in docs), Counter(w for _, c in docs for w in c)
    for item, text in set(items):
        scores = []
        for i, c in docs:
            m = 75 + 25 * c.total() * len(docs) // total
            weight = {w: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[w] + 1))) for w in c}
            scores.append((-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in TERM.findall((text or "").translate(LOWER)) if w in c), i))
        for rank, (score, i) in enumerate(sorted((s for s in scores if s[0]), key=lambda s: (s[0], s[1] is None, s[1] or 0))[:top], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize("shard", [40, 32_768])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)
    rng = np.random.default_rng(2)
    words = [f"w{int(i)}" for i in range(200)] + ["Été", "THE"]
    odds = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " - ".join(rng.choice(words, rng.integers(1, 80), p=odds / odds.sum()))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)] + [(None, docs[7][1]), (5, docs[5][1]), (2000, None), (2001, ""), (2002, "?!"), (2003, "w3 " * 50_000)]
    items = [(i, " ".join(rng.choice(words, 25))) for i in range(12)] + [(20, docs[7][1]), (20, docs[7][1]), (21, None), (22, ""), (23, "unheard"), (24, "w1 w1 w9 w9 w9")]
    got = ranked_search.rank_documents(frame(spark, docs, "doc_id long, text string"), frame(spark, items, "item_id long, text string"))
    assert Counter(tuple(r) for r in got.collect()) == Counter(best_documents(docs, items, 20))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert shared_lines.drop_shared_lines(docs).count() == 0
    assert phrases.mine_phrases(docs).count() == 0
    assert ranked_search.rank_documents(docs, items).count() == 0
    assert ranked_search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
