"""Each corpus operator against a plain version of itself, on small rows with odd cases."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from termwatch.llm import chat, language, packing, pages, repeats, segmentation, sharding, similar, sketches, vector_search
from termwatch.llm.shingles import shingle_set

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id bigint, text string, lang string, shard string, kept string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: equal, nearly equal and unlike ones, empty, without spaces, and very long."""
    base = words(1, 200)
    near = base.split()
    near[100] = "changed"
    far = near[:60] + words(2, 200).split()
    return [base, base, " ".join(near), " ".join(far), None, "", "  \n", "one two", "one TWO", "a" * 3000, words(3, 4000), "x " + base[:900], "Ünïcode\t😀\n end"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash", "clash") for i, t in enumerate(texts)], DOCS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_are_a_balanced_permutation(docs, nothing, texts):
    size = sharding.text_bytes(F.col("text")) + 16
    rows = sharding.shuffle_into_shards(docs, 5, size, bucket_bytes=4000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))
    assert sharding.shuffle_into_shards(nothing, 5, size).count() == 0


def test_records_are_shuffled_once_into_shards(docs, capsys):
    sharding.shuffle_into_shards(docs, 5, sharding.text_bytes(F.col("text")), bucket_bytes=4000).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_chat_survives_the_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    said = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<\\|x<|\\\\|"), ("a%0A\nb", None), (None, ""), ("assistant", "<")]
    rows = [(7, at, role, text, 1) for at, (role, text) in enumerate(said)] + [(None, 0, "user", "x", 1), (7, 1, *said[1], 1)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, extra int")
    turns = chat.canonical_turns(table)
    formatted = chat.format_chat(turns).select(
        "key", chat.parsed_turns(chat.formatted_text(F.col("segments"))).alias("turns"), chat.loss_texts(F.col("segments")).alias("loss")
    )
    expected = {r.key: r.turns for r in turns.collect()}
    found = {r.key: r for r in formatted.collect()}
    assert {k: r.turns for k, r in found.items()} == expected and len(expected[7]) == 6
    assert found[7].loss == [t.text for t in expected[7] if t.role == "assistant"]


def test_layouts_are_told_apart_by_their_fields(spark):
    messages = spark.sql("select 1 id, array(named_struct('from', 'human', 'value', 'q'), named_struct('from', 'gpt', 'value', 'a')) conversations")
    instruction = spark.sql("select 'do' instruction, '' input, 'done' output, 3 score")
    assert [tuple(t) for t in chat.canonical_turns(messages, "id").first().turns] == [("user", "q"), ("assistant", "a")]
    assert [tuple(t) for t in chat.canonical_turns(instruction).first().turns] == [("user", "do"), ("assistant", "done")]
    with pytest.raises(chat.UnknownLayout):
        chat.canonical_turns(spark.sql("select 1 as unknown"))


def repeats_of(texts: list[str | None], length: int) -> list[tuple[bytes, int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = np.zeros(len(d) + 2, dtype=int)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = 1
        result.append((bytes(b for b, g in zip(d, gone[1:]) if not g), int((np.diff(gone) == 1).sum())))
    return result


def test_repeated_passages_are_cut_exactly(docs, nothing, texts):
    found = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in repeats.without_repeats(docs).collect()}
    assert found == dict(enumerate(repeats_of(texts, 400)))
    for length in (225, 20):
        found = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in repeats.without_repeats(docs, length).collect()}
        assert found == dict(enumerate(repeats_of(texts, length)))
    assert repeats.without_repeats(nothing).count() == 0


def test_texts_without_repeats_are_not_shuffled(spark, scratch, capsys):
    rows = [(i, words(100 + i, 300), "en", "", "") for i in range(40)]
    spark.createDataFrame([*rows, (40, *rows[0][1:])], DOCS).write.parquet(f"{scratch}/docs")
    cut = repeats.without_repeats(spark.read.parquet(f"{scratch}/docs"))
    assert {r.doc_id for r in cut.collect() if r.removed} == {0, 40}
    capsys.readouterr()
    cut.explain()
    assert "Union" in capsys.readouterr().out.split("Initial Plan")[0]


def test_languages_are_learned_and_held_out_texts_recognised(spark, nothing):
    syllables = {"xx": ["the", "ing", "and", "tion"], "yy": ["que", "eau", "les", "oir"]}
    rng = random.Random(5)
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(make(lang), lang) for lang in syllables for _ in range(40)]
    vocabulary = language.word_pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    model = language.learn_languages(spark.createDataFrame([*rows, (None, "xx"), ("x", None)], "text string, lang string"), vocabulary)
    assert model.languages == ("xx", "yy")
    tests = spark.createDataFrame([(make(lang), lang) for lang in syllables for _ in range(20)], "text string, score string")
    assert language.with_language(tests, model).where("lang_pred <> 'xx' and lang_pred <> 'yy'").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {tuple(r)[1:3] for r in language.with_language(odd, model).collect()} == {("und", 0.0)}
    assert language.learn_languages(nothing, vocabulary).languages == ()


def test_forward_sums_over_all_segmentations():
    pieces = {"a": 0, "b": 1, "ab": 2, "ba": 3, "aba": 4}
    weight = np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.0]])
    (_, edges), = language.Pieces(pieces).edges(["abab"])
    total = 0.0
    for cuts in itertools.product([0, 1], repeat=3):
        parts = re.findall(r"\w+", "".join(c + " " * cut for c, cut in zip("abab", [*cuts, 0])))
        total += np.prod([weight[pieces.get(p, 5), 0] for p in parts])
    assert language.forward(edges, weight)[-1][0, 0] / language._SCALE**4 == pytest.approx(total, rel=1e-4)


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-200, 200, (300, 24)).astype(float)
    vectors[50] = vectors[51] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [None] * 24), (402, [float("nan")] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id bigint, v array<double>")
    found = vector_search.top_inner_products(table, "vec_id", F.col("v"), F.col("vec_id") % 50 == 0, 5).collect()
    scores = vectors @ vectors.T
    expected = {
        (q, rank, int(c), scores[q, c])
        for q in range(0, 300, 50)
        for rank, c in enumerate(sorted((c for c in range(300) if c != q), key=lambda c: (-scores[q, c], c))[:5], 1)
    }
    assert {tuple(r) for r in found} == expected


def test_copies_of_query_vectors_are_not_broadcast(spark, capsys):
    rows = [(i, [float(i % 7), 1.0]) for i in range(100)]
    table = spark.createDataFrame(rows, "vec_id bigint, v array<double>")
    found = vector_search.top_inner_products(table, "vec_id", F.col("v"), F.col("vec_id") % 50 == 0, 5)
    assert len(found.collect()) == 10
    capsys.readouterr()
    found.explain()  # after the run this is the plan that ran
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_main_text_comes_from_the_host_s_usual_container(spark):
    # Invented pages of one host; the second has a side box longer than its text.
    page = '<html><head><title>t</title></head><body><nav>menu</nav><div class="box12"><h1>A &amp; B</h1><p>one<br>two <b>bold</b></p>{}</div><div class="other">{}</div><div class="comments">said</div><footer>f</footer><script>var p="</p>"</script>'
    rows = [(i, "https://h.example/x", page.format("<p>long enough text</p>" * 5, "short"), "clash") for i in range(4)]
    rows += [(9, "https://h.example/y", page.format("", "much longer than the text " * 5), ""), (10, None, None, ""), (11, "", "", "")]
    found = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()}
    assert found[9] == "A & B one two bold"
    assert found[0].startswith("A & B one two bold long enough text") and "short" not in found[0]
    assert found[10] == found[11] == ""


@pytest.mark.parametrize("rows, texts", [
    # Invented layouts without <article>: headline and lead outside the body's box, and boxes whose names only sound like asides.
    ('<div class="post"><h1>Head</h1><p>Lead.</p><div class="body">{}</div></div><div class="share-buttons">x</div>', "Head Lead. {}"),
    ('<div class="text"><div class="share-price-table"><p>Prices</p></div><div class="side-by-side related-work"><p>Work</p></div><p>{}</p></div><div class="comment-list"><p>said</p></div>', "Prices Work {}"),
    ('<div class="notice-period"><p>{}</p></div><div class="cookie-notice"><p>cookies</p></div><div id="nav_menu">menu</div>', "{}"),
])
def test_whole_articles_are_kept(spark, monkeypatch, rows, texts):
    long = [f"Long text {i} " + "of many words " * 30 + "end." for i in range(40)]
    table = spark.createDataFrame([(i, "https://h.example/x", rows.format(t)) for i, t in enumerate(long)], "page_id int, url string, html string")
    for hosts in (10, 0):
        monkeypatch.setattr(pages, "_BROADCAST_HOSTS", hosts)
        found = {r.page_id: r.text for r in pages.extract_main_text(table).collect()}
        assert found == {i: texts.format(t) for i, t in enumerate(long)}


def test_fractions_and_numerals_are_no_letters(spark):
    model = language.LanguageModel(("▁a",), ("xx",), np.array([[1.0], [0.0]]))
    odd = spark.createDataFrame([("½ ² Ⅷ 7", "x"), ("ª", "x")], "text string, _language string")
    assert [r.lang_pred for r in language.with_language(odd, model).collect()] == ["und", "xx"]


def test_likely_pieces_are_learned_from_text(spark, nothing):
    """The search with learned scores equals a plain one over every segmentation, and common words are one piece."""
    model = open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb").read()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["the cat and the dog"] * 30 + ["then there is a theory", None, ""])], "doc_id int, text string")
    scores = segmentation.learn_scores(docs, model)
    assert np.exp(scores).sum() == pytest.approx(1)
    vocabulary = segmentation.Vocabulary(model, scores)
    rows = {(r.doc_id, r.rank): r for r in segmentation.segment_documents(docs, model, 2, scores).collect()}
    ids = np.frombuffer(bytes(rows[0, 1].ids), "<u4").tolist()
    assert ids == [vocabulary.id[p] for p in ("▁the", "▁cat", "▁and", "▁the", "▁dog")] and all(r.decodes for r in rows.values())
    check_order(segmentation.Encoder(model, 4, scores))
    assert np.isfinite(segmentation.learn_scores(nothing, model)).all()


def test_best_segmentations_come_in_order():
    model = open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb").read()
    check_order(segmentation.Encoder(model, 4))


def check_order(encoder):
    vocabulary = encoder.vocabulary

    def all_scores(word: str) -> list[float]:
        paths = [[0.0]]
        for end in range(1, len(word) + 1):
            paths.append([p + score for start, score, _ in vocabulary.edges_to(word, end) for p in paths[start]])
        return sorted(paths[-1], reverse=True)

    for text in ["the cat", "  two  spaces ", "naïve\n😀", "a"]:
        found = encoder.encode([text])[0]
        assert [s for s, _ in found] == pytest.approx(all_scores("▁" + text.replace(" ", "▁"))[:4])
        assert len({ids for _, ids in found}) == len(found)
        assert all(vocabulary.decode(np.frombuffer(ids, "<u4").tolist()) == text for _, ids in found)
    assert encoder.encode([""]) == [[(0.0, b"")]]


def test_characters_without_a_piece_need_no_search_of_their_own():
    """Their words are segmented together with all others; only the words left open are searched one by one."""
    model = open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb").read()
    encoder = segmentation.Encoder(model, 2, np.random.default_rng(1).normal(-10, 1, 32_000))
    searched, search = [], encoder.n_best
    encoder.n_best = lambda word, n: searched.append(word) or search(word, n)
    text = " ".join(f"line{i}\nand\U0001f600{i}" for i in range(50)) + "  \x00 "
    found = encoder.encode([text, ""])
    assert len(searched) <= 2 and found[1] == [(0.0, b"")]
    assert len(found[0]) == 2 and all(encoder.vocabulary.spells(ids, text) for _, ids in found[0])
    assert not encoder.vocabulary.spells(found[0][0][1], text + "x") and not encoder.vocabulary.spells(b"", text)


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_sketches_estimate_likeness(docs, texts):
    sketched = docs.withColumn("s", sketches.sketch(F.col("text")))
    pairs = sketched.select(F.col("doc_id").alias("a"), F.col("s").alias("sa")).join(sketched.select(F.col("doc_id").alias("b"), F.col("s").alias("sb")), F.expr("a <= b"))
    measured = pairs.select("a", "b", sketches.resemblance(F.col("sa"), F.col("sb")), sketches.containment(F.col("sa"), F.col("sb")), sketches.distinct_shingles(F.col("sa")))
    for a, b, alike, inside, n in measured.collect():
        x, y = plain_shingles(texts[a]), plain_shingles(texts[b])
        assert alike == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0, abs=0.15)
        assert inside == pytest.approx(len(x & y) / len(x) if x else 1.0, abs=0.3)
        assert n == pytest.approx(len(x), rel=0.3)


def test_near_copies_share_the_smallest_id(docs, nothing, texts):
    sets = [plain_shingles(t) for t in texts]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs).collect()}
    label = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.product(range(len(texts)), repeat=2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert similar.similar_documents(nothing).count() == 0


def test_a_copy_that_no_other_chooses_is_still_linked(spark):
    """A text and two excerpts, each like the text and unlike the other, in many triples of every order of nodes."""
    n, ids = 60, itertools.count()
    rows, expected, orders = [], {}, set()
    for seed in range(n):
        tokens = words(1000 + seed, 404).split()
        texts = [" ".join(tokens), " ".join(tokens[:304]), " ".join(tokens[100:])]
        triple = [next(ids) for _ in texts]
        rows += zip(triple, texts)
        expected |= dict.fromkeys(triple, triple[0])
        nodes = [xxhash.xxh3_128_digest(shingle_set(t).tobytes()) for t in texts]
        orders.add(nodes.index(max(nodes)))
    assert orders == {0, 1, 2}
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_packed_pieces_are_the_documents_tokens(docs, nothing, texts):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer, content = Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    pieces = packing.pack_documents(docs, content, 2, longest=1024).orderBy("doc_id", "start").collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 1024 and len(p.ids) == 4 * p.length for p in pieces)
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in pieces if p.doc_id == doc) == ids
    assert packing.pack_documents(nothing, content, 2).count() == 0


def test_a_batch_of_texts_is_encoded_like_each_of_them():
    import pyarrow as pa

    encoder = packing.WordEncoder(open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8").read())
    texts = [None, "", "New york, new\nYORK's", "  \n ", "é\tb new ", None, "york", "İx straße. İ, ﬁn ǅ! don't a1 x,, ."]
    plain = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    for some in (slice(None), slice(0, 2), slice(2, 5), slice(0, 0)):
        found = encoder.encode(pa.array(texts, pa.string())[some])
        assert [np.frombuffer(ids, dtype="<u4").tolist() if ids else [] for ids in found] == plain[some]
