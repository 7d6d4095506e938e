"""Exact copies, collocations and lexical search against plain versions of themselves, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from termwatch.llm import exact_copies, lexical_search, phrases

DOCS = "doc_id bigint, text string, lang string, phrase string, open boolean, part int"


def table(spark, rows, partitions=3):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "clash", True, 7) for i, t, lang in rows], DOCS).repartition(partitions)


def test_of_equal_texts_the_smallest_id_stays(spark):
    texts = ["a b", "a  b", "a\t\n b", " a b", "a b ", None, "", "x" * 70_000, "x" * 70_000 + "y", "a b", "ab", "\x1c", " ", "\r\n"]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    rows += [(100 + i, "many  copies", None) for i in range(300)] + [(100, "many copies", None), (None, "many copies", None), (None, "alone", None)]
    random.Random(1).shuffle(rows)
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = Counter()
    for text, ids in groups.items():
        known, sha = sorted(i for i in ids if i is not None), hashlib.sha256(text.encode()).hexdigest()
        ordered = known + [None] * (len(ids) - len(known))
        expected.update((i, known[0] if known else None, len(ids), at == 0, sha) for at, i in enumerate(ordered))
    # Many small ranges, so that the copies fill several of them.
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 40)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        found = exact_copies.exact_copies(table(spark, rows)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert Counter(map(tuple, found)) == expected
    assert exact_copies.exact_copies(table(spark, [])).count() == 0


def plain_collocations(rows, support, top):
    uses, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for n in range(1, 6):
                uses[lang or "und"].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    result = set()
    for lang, f in uses.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = {p[i : i + n] for p in often for n in range(1, len(p)) for i in range(len(p) - n + 1) if f[p[i : i + n]] <= often[p]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                cuts = [(1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return result


@pytest.mark.parametrize("support, top", [(6, 2000), (20, 5)])
def test_collocations_are_counted_exactly(spark, support, top):
    rng = random.Random(2)
    vocabulary = ["new", "York", "the", "of", "é", "ß", "a b", "x\x00", "city", "In", "fact"]

    def text() -> str:
        chosen = rng.choices(vocabulary, k=rng.randint(0, 40))
        return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " \r\n"]) for w in chosen)

    rows = [(i, text(), rng.choice(["xx", "yy", None, "und"])) for i in range(150)]
    rows += [(200 + i, "Very often the same words. ", "xx") for i in range(50)] + [(300, None, "xx"), (301, "", None), (302, ".. ,", "zz")]
    rows += [(303, "go go go go go go go go " * 20, "yy"), (304, "w" * 3_000_000 + " end", "yy")]
    found = phrases.collocations(table(spark, rows), support, top).collect()
    assert len(found) >= min(top, 10) and {tuple(r) for r in found} == plain_collocations(rows, support, top)
    assert phrases.collocations(table(spark, [])).count() == 0


def test_a_phrase_is_spelled_once_however_many_tasks_meet_it(spark):
    rows = [(i, "one common phrase and another one", "xx") for i in range(400)]
    docs = table(spark, rows, partitions=20).selectExpr("text", "lang", "xxhash64(lang) salt", "cast(doc_id as int) place")
    counts = phrases._candidates(docs, 100, 5)
    assert {r.uses for r in counts.collect()} == {400, 800}
    read = phrases.spelled(docs, counts, 5).where("id is not null").collect()
    assert len(read) == len({r.phrase for r in read}) == counts.count() == 5 + 5 + 4 + 3 + 2


def plain_ranking(docs, items, top):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = [(i, Counter(split(t))) for i, t, _ in docs]
    counts = [(i, c, sum(c.values())) for i, c in found if c]
    documents, length, df = len(counts), sum(n for _, _, n in counts), Counter(t for _, c, _ in counts for t in c)
    result = set()
    for item, text in items:
        scores = []
        for doc, c, n in counts:
            m = 50 + 50 * n * documents // length
            score = 0
            for t in set(split(text)):
                score += math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        result |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return result


def test_documents_are_ranked_by_the_terms_of_each_item(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["alpha", "Beta", "gamma7", "été", "naïve", "x", "xx", "日本", "7"]
    text = lambda: "".join(w + rng.choice([" ", "-", ", ", "_", "\n", "\x00"]) for w in rng.choices(vocabulary, k=rng.randint(1, 30)))
    docs = [(i, text(), None) for i in range(200)] + [(300 + i, "alpha beta", None) for i in range(9)]
    docs += [(400, None, None), (401, "", None), (402, "--", None), (None, "alpha", None), (403, "x " * 100_000, None)]
    items = [(1, "Alpha, alpha beta!"), (2, "xx été nowhere"), (3, "nowhere"), (4, None), (5, ""), (6, " ".join(vocabulary)), (7, "日本 7")]
    asked = spark.createDataFrame([(*i, "clash") for i in [*items, (None, "alpha")]], "item_id bigint, text string, score string")
    for at_once in (1000, 2):
        monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
        monkeypatch.setattr(lexical_search, "_HELD", 300)
        found = lexical_search.rank_documents(table(spark, docs), asked, 20).collect()
        assert {tuple(r) for r in found} == plain_ranking(docs, items, 20) and len(found) > 50
    assert lexical_search.rank_documents(table(spark, []), asked).count() == 0
    assert lexical_search.rank_documents(table(spark, docs), asked.where("false")).count() == 0
