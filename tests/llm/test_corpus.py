"""Each corpus operator against a plain version of it, on small rows with odd ones among them.

The texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import collections
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm import hash_tree, jaccard, languages, mixing, outliers, personal_data, tiling, token_counts, token_files, url_templates
from salescope.session import cut_lineage, run_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, shard string, size string, tokens string"


def prose(seed: int, n: int, vocabulary: int = 300) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, vocabulary, n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [" ".join(prose(i, 60 + i)) for i in range(40)]
    near = prose(3, 400, 10**6)
    texts += [" ".join([*near[:i], "changed", *near[i + 1 :]]) for i in range(0, 400, 20)]
    texts += [texts[0]] * 30 + [" ".join(prose(99, 50_000)), "", " \n\t", None, "one", "One", "two words", "a\n\nb\n\na\na b a b a b", "€ ümlaut 😀 ÀÉ"]
    out = [(i, t, ["en", "fr", None][i % 3], ["hot", "hot", "b", None][i % 4], "x", "y", "z") for i, t in enumerate(texts)]
    return [*out, out[1], out[1], (500, "no language", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_shards(spark, docs, rows):
    got = hash_tree.assign_shards(docs, hash_tree.even_tree()).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == sorted(
        (r[0], 8 + len((r[1] or "").encode()), zlib.crc32((r[1] or "").encode())) for r in rows
    )
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_move_documents_only_where_they_change(spark):
    tree = hash_tree.even_tree(3, 2, 2)
    heavier = {**tree, "region1": {**tree["region1"], "rack0": {4: 3.0, 5: 1.0}}}
    ids = spark.range(20_000)
    before, after = hash_tree.shard_of(F.col("id"), tree), hash_tree.shard_of(F.col("id"), heavier)
    moved = ids.select(before.alias("a"), after.alias("b")).where("a != b").groupBy("a", "b").count().collect()
    assert moved and all(r.b in (4, 5, 6, 7) for r in moved)
    share = ids.where(after == 4).count() / 20_000
    assert abs(share - 3 / 14) < 0.02


def brute_groups(rows, width, percent):
    sets, root = {}, {}
    for i, t, *_ in rows:
        w = WORDS.findall((t or "").lower())
        sets[i], root[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set(), i
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and root[b] != root[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return sets, root


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_groups(docs, rows, width, percent):
    sets, root = brute_groups(rows, width, percent)
    got = jaccard.similar_groups(docs, width, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_groups_in_several_blocks(docs, rows, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 4)
    _, root = brute_groups(rows, 3, 90)
    assert {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, 3, 90).collect()} == root


def test_near_copies_leave_one(docs, rows):
    _, root = brute_groups(rows, 5, 80)
    kept = jaccard.one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))
    assert kept.columns == docs.columns


def test_near_copies_with_missing_and_shared_ids(spark):
    a, b, c, d = (" ".join(prose(seed, 80, 10**6)) for seed in range(4))
    rows = [(7, a), (5, a + " end"), (5, b), (5, b), (None, b + " end"), (None, c), (None, c), (None, d), (9, d), (None, None), (3, ""), (4, "")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, key int, root string").repartition(3)
    groups = collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect())
    assert groups == collections.Counter([
        (7, 76, 5), (5, 77, 5), (5, 76, 5), (5, 76, 5), (None, 77, 5), (None, 76, None), (None, 76, None), (None, 76, 9), (9, 76, 9),
        (None, 0, None), (3, 0, 3), (4, 0, 4),
    ])
    kept = jaccard.one_per_group(docs)
    assert kept.columns == docs.columns
    texts = collections.Counter((r.text or "").removesuffix(" end") for r in kept.collect())
    assert texts == {a: 1, b: 1, c: 1, d: 1, "": 3}


def test_benchmark_leaks(spark):
    item = prose(1, 40, 10**6)
    other = prose(2, 300, 10**6)
    texts = [
        " ".join(other[:100] + item + other[100:]),
        " ".join([*other[:50], *item[25:], *other[50:90], *item[:25]]).upper(),
        " ".join(other[:100] + item[:12] + other[100:]),
        " ".join(other), "", None, ", ".join(item),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.covered_words) for r in tiling.benchmark_leaks(docs, items).collect()}
    assert found == {(0, 7, 40), (1, 7, 40), (6, 7, 40)}
    assert tiling.without_leaks(docs, items).count() == 4
    assert tiling.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_benchmark_items(spark):
    texts = ["Why, Three Words?", "so why three words here and why three words there", "why three other words", "three", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "why three words"), (2, "Why three words?"), (3, "three"), (4, "?!"), (5, "")], "item_id long, text string")
    found = [(r.doc_id, r.item_id, r.item_words, r.covered_words) for r in tiling.benchmark_leaks(docs, items).collect()]
    assert sorted(found) == [(0, 1, 3, 3), (0, 2, 3, 3), (0, 3, 1, 1), (1, 1, 3, 3), (1, 2, 3, 3), (1, 3, 1, 1), (2, 3, 1, 1), (3, 3, 1, 1)]


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in outliers.judge_quality(docs).collect()}
    for i, t, *_ in rows:
        t = t or ""
        w = WORDS.findall(t)
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in t.split("\n") if WORDS.search(line)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.base_failed and r.kept)


def test_quality_rejects_what_is_unlike_its_group(spark):
    texts = [" ".join(prose(i, 100 + i)) for i in range(300)] + [" ".join(f"{w}$$$" for w in prose(i, 150)) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in outliers.judge_quality(docs).where("NOT kept").collect()} == set(range(300, 320))


def test_quality_rejects_moderately_odd_texts(spark):
    texts = [" ".join(prose(i, 100 + i)) for i in range(300)]
    texts += [" ".join(f"{w} |" if k % 2 else w for k, w in enumerate(prose(i, 150))) for i in range(20)]  # like menus
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    judged = outliers.judge_quality(docs).cache()
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == set(range(300, 320))
    assert judged.where("doc_id >= 300").agg(F.max("distance")).first()[0] < 7


def test_quality_of_small_groups(spark):
    plain = [" ".join(prose(i, 100 + i)) for i in range(300)]
    long_words = [" ".join(w * 4 for w in prose(i, 100 + i)) for i in range(300)]
    rows = [(t, "en", "s") for t in plain] + [(t, "de", "s") for t in long_words]
    rows += [(plain[0], "en", "few"), (long_words[0], "en", "few"), (long_words[0], "de", "few"), (plain[0], "de", "few")]
    rows += [(plain[0], "fr", "few"), (" ".join(f"{w}$$$" for w in prose(1, 150)), "fr", "few")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    judged = outliers.judge_quality(docs).cache()
    assert judged.count() == len(rows) and judged.where("distance IS NULL").count() == 0
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {601, 603, 605}
    assert outliers.judge_quality(docs.where("doc_id < 50 OR doc_id = 605")).where("NOT kept").first().doc_id == 605


def test_url_verdicts(spark):
    urls = [f"https://A.shop.example/{part}/{i}" for part in ("bad", "good") for i in range(60)]
    urls += ["no scheme", None, "http://", "http://x.net", "http://x.net/a?b", "http://internet/a", "http://a.shop.example#x"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_templates.judge_urls(pages, block=["net/", "shop.example/bad/"], allow=["shop.example/bad/5"]).collect()}
    assert len(got) == len(urls)
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.shop.example", "/bad/0", "shop.example/bad/", "block")
    assert (got[5].rule, got[5].verdict, got[70].rule, got[70].verdict) == ("shop.example/bad/5", "allow", None, "allow")
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(120, 127)] == [
        ("", "", None), ("", "", None), ("", "", None), ("x.net", "", None), ("x.net", "/a", "net/"), ("internet", "/a", None), ("a.shop.example", "", None),
    ]


def test_url_templates_carry_labels_to_similar_pages(spark):
    rows = [("h", ["ads", "*"], 40, 40, 40), ("h", ["news", "*"], 40, 40, 0), ("h", [f"p{i}" for i in range(2)], 3, 0, 0)]
    tree = url_templates.path_templates(spark.createDataFrame(rows, "host string, key array<string>, pages long, labelled long, blocked long"))
    assert {r.key[0]: r.template[0] for r in tree.collect()} == {"ads": "ads", "news": "news", "p0": "p0"}


def test_similar_paths_without_labels_merge(spark):
    rows = [("h", ["a"], 40, 40, 40), ("h", ["b"], 40, 40, 40), ("h", ["c"], 9, 0, 0), ("i", ["a"], 40, 40, 40), ("i", ["c"], 9, 0, 0)]
    tree = url_templates.path_templates(spark.createDataFrame(rows, "host string, key array<string>, pages long, labelled long, blocked long"))
    assert {(r.host, r.key[0]): r.template[0] for r in tree.collect()} == {
        ("h", "a"): "*", ("h", "b"): "*", ("h", "c"): "*", ("i", "a"): "*", ("i", "c"): "c",
    }


def test_url_templates_reach_deep_branches(spark):
    # Labels are made up for the test.
    deep = "http://h.example/a/b/c/d/e"
    urls = [f"{deep}/{'bad' if i < 60 else 'good'}/{i}" for i in range(120)]
    urls += [f"{deep}/bad/x9", f"{deep}/good/x9", f"{deep}/bad/x9/more/below", "http://h.example/" + "x/" * 300, "http://h.example/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, i < 60) for i in range(120)], "page_id long, bad boolean")
    got = {r.page_id: r for r in url_templates.judge_urls(pages, labels=labels).collect()}
    assert len(got) == len(urls)
    assert {got[i].verdict for i in range(60)} == {"block"} and {got[i].verdict for i in range(60, 120)} == {"allow"}
    assert (got[120].verdict, got[121].verdict) == ("block", "allow") and got[123].template == "/" + "/".join("x" * 300)


def test_urls_are_judged_by_the_texts_of_their_pages(spark):
    # Pages and labels are made up for the test.
    texts = [" ".join(prose(i, 30)) for i in range(120)]
    docs = spark.createDataFrame([(i, f"Title\n{t}") for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)], "doc_id long, quality int")
    pages = [(i, f"http://h.example/{'junk' if i < 60 else 'news'}/{i}", f"<h1>Title</h1><p><b>{t[:9]}</b>{t[9:]}</p>") for i, t in enumerate(texts)]
    pages += [(200, "http://h.example/junk/x1", "<p>new"), (201, "http://h.example/news/x1", None), (202, "http://other.example/a", "<p>new")]
    pages += [(300 + i, f"http://ruled.example/{i}", None) for i in range(2000)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    known = url_templates.labels_by_text(pages, docs, labels)
    got = {r.page_id: r.verdict for r in url_templates.judge_urls(pages, ["ruled.example/"], labels=known).collect()}
    assert (got[0], got[60], got[200], got[201], got[202]) == ("block", "allow", "block", "allow", "allow")


def test_languages(spark, data_dir, docs):
    labelled = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    profiles = languages.learn_profiles(labelled.where(~languages.held_out()), sample=200)
    found = languages.identify_languages(labelled, profiles).where("held_out").join(labelled, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify_languages(docs, profiles).collect()}
    assert odd[91] == odd[92] == odd[93] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in odd.values())
    nothing = languages.learn_profiles(labelled.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(docs, nothing).collect()} == {"und"}


def test_unlearned_languages_are_unknown(spark, data_dir):
    labelled = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = [
        "The cat is on the table.", "Thank you", "Yes",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "xqz vkjw pzzt qhgf wxcv bnmk jjqp zxtr kqwv ghfd",  # random letters, made up for the test
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    profiles = languages.learn_profiles(labelled)
    assert {r.doc_id for r in languages.with_known_language(docs, profiles).collect()} == {0, 1, 2}
    assert languages.with_known_language(labelled, profiles).count() == labelled.count()


TOKEN_TEXTS = ["a  b", "a \n b", " \n \n x", "it's  <|endoftext|> fine<|endoftext|>", "tab\tand space ", "  x  y", "aaaa" * 500, "日本語 テスト", "\x1c x \x85 y"]


def test_tokens_equal_the_library(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(TOKEN_TEXTS)], "doc_id long, text string")
    all_docs = docs.select("doc_id", "text").union(more)
    ids = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in all_docs.collect()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(all_docs, path).collect()} == {i: len(x) for i, x in ids.items()}

    folder = run_dir(spark, "test_tokens")
    token_files.write_token_ids(all_docs, path, folder)
    stored = token_files.read_token_ids(spark, folder)
    assert {r.doc_id: r.tokens for r in stored.collect()} == {i: [*x, 0] for i, x in ids.items()}
    assert stored.where("doc_id = 1003").count() == 1
    index = sorted(token_files.token_index(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in index] == sorted(r.doc_id for r in index)
    start = 0
    for r in index:
        assert (r.start, r.ids_crc32) == (start, zlib.crc32(np.array([*ids[r.doc_id], 0], "<u4").tobytes()))
        start += r.n_tokens


def test_encoder_forgets_words_beyond_its_bound(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), token_files.Encoder(path)
    monkeypatch.setattr(token_files, "KEPT_BYTES", 20_000)
    for start in range(0, 20_000, 500):
        texts = [" ".join(f"made{i}up, w{i % 7}." for i in range(start, start + 500)), *TOKEN_TEXTS, ""]  # made up for the test
        assert encoder.encode(pa.array(texts)).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert encoder.words.nbytes + encoder.ids.nbytes < 50_000


def test_documents_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    got = cut_lineage(spark.range(0, 9000, 1, 1).mapInArrow(sizes, "n long"), "test_batches").collect()
    assert sum(r.n for r in got) == 9000 and max(r.n for r in got) <= 2000
    assert spark.conf.get(name) == before


def test_personal_data(spark):
    texts = {
        1: "é write to a.b+c@mail.example.com_d@x.org or call +1 (017) 555-7713.",
        2: "card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5",
        3: "bank account GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32",
        4: "phone: 555-123-4567", 5: "part 555-123-4567", 6: None, 7: "1 " * 3000 + "@" * 50, 8: "x1@a.b " * 1500,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}

    def found(i):
        return [(k, texts[i][int(a) : int(b)]) for k, a, b in (s.split(":") for s in got[i].spans.split(","))]

    assert found(1) == [("email", "a.b+c@mail.example.com"), ("email", "_d@x.org"), ("phone", "+1 (017) 555-7713")]
    assert found(2) == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"), ("ip", "1.2.3.4")]
    assert found(3) == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found(4) == [("local_phone", "555-123-4567")]
    assert got[5].spans == got[6].spans == got[7].spans == ""
    assert got[8].n_email == 1500 and got[8].spans.endswith("email:10493:10499")


def test_mix(docs, rows):
    got = mixing.mix_shares(docs).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((r[0], len(WORDS.findall(r[1] or ""))) for r in rows)
    words = collections.Counter()
    for r in rows:
        words[r[3]] += len(WORDS.findall(r[1] or ""))
    names = sorted(words, key=lambda s: (s is None, s))
    weight = dict(zip(names, (5, 2, 1)))
    target, open_, total = {}, set(names), sum(words.values())
    while open_:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 3 * words[s]}
        target |= {s: 3 * words[s] for s in full} if full else {s: weight[s] * level for s in open_}
        open_ = open_ - full if full else set()
    source = {r[0]: r[3] for r in rows}
    taken = collections.Counter()
    for r in got:
        assert r.taken <= 3 * r.size and r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    largest = {s: max(r.size for r in got if source[r.doc_id] == s) for s in names}
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in names)
    assert sum(r.taken for r in got) == sum(len(WORDS.findall(r.text or "")) for r in mixing.mixed(docs).collect())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pages = spark.createDataFrame([], "page_id long, url string")
    for result in (
        hash_tree.assign_shards(none, hash_tree.even_tree()), jaccard.similar_groups(none), tiling.benchmark_leaks(none, none.select(F.col("doc_id").alias("item_id"), "text")),
        outliers.judge_quality(none), url_templates.judge_urls(pages, ["net/"]), token_counts.count_tokens(none, path),
        personal_data.find_personal_data(none), mixing.mix_shares(none), mixing.mixed(none),
    ):
        assert result.count() == 0
    folder = run_dir(spark, "test_tokens")
    token_files.write_token_ids(none, path, folder)
    assert token_files.token_index(spark, folder).count() == 0
