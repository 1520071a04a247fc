"""Every operator against a plain version of itself, on small made-up texts with odd rows among them."""

from __future__ import annotations

import collections
import html
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.llm import decontamination, html_extract, line_dedup, minhash, ngram_lm, outliers, packing, quality_classifier, substring_dedup, token_files

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, bands string"


def words_of(text, lower=False):
    text = text or ""
    return re.findall("[^\x20\x09-\x0d]+", text.translate(LOWER) if lower else text)


def made_up_texts(seed=1, n=60):
    """Random sentences, copies and near copies of them, and odd rows: null, empty, blank, one word, very long."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(["ka", "Lo", "mi", "né", "sur", "t"], k=rng.randint(1, 4))) for _ in range(400)]
    texts = []
    for i in range(n):
        if texts and i % 3 == 0:
            words = rng.choice(texts).split(" ")
            words[rng.randrange(len(words))] = "changed"
        else:
            words = rng.choices(vocabulary, k=rng.randint(5, 200))
        texts.append(" ".join(words))
    return [*texts, texts[1], texts[1].upper(), None, "", " \n\t ", "One", "one two", " ".join(vocabulary * 20), "a\x0bb\x0cc\r\nd", "one <|endoftext|>two  <|endoftext|>\n three", "<|endoftext|>", "naïve — “quoted” 日本語"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", "x") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_near_duplicates_equal_all_pairs(docs, texts, nothing):
    sets = {}
    for i, text in texts.items():
        words = words_of(text, lower=True)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted([find(a), find(b)])
            root[y] = x
    found = by_id(minhash.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (len(sets[i]), find(i), find(i) == i) for i in texts}
    assert minhash.near_duplicates(nothing).count() == 0


def test_contamination_equals_a_plain_scan(spark, docs, texts, nothing):
    def plain(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))

    items = {1: texts[1][:150], 2: texts[4], 3: "one, TWO", 4: None, 5: "", 6: "not in any text at all"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items.items():
        words = plain(text)
        k = min(10, len(words))
        for i in range(len(words) - k + 1 if k else 0):
            windows[tuple(words[i : i + k])].add(str(item))
    expected = {}
    for i, text in texts.items():
        words, hit, found = plain(text), set(), set()
        for k in {len(w) for w in windows}:
            for j in range(len(words) - k + 1):
                if match := windows.get(tuple(words[j : j + k])):
                    hit |= set(range(j, j + k))
                    found |= match
        if hit:
            expected[i] = (len(hit), sorted(found))
    found = by_id(decontamination.find_contamination(docs, benchmark), "id")
    assert expected and {i: (r["n_hit"], r["items"]) for i, r in found.items()} == expected
    assert set(by_id(decontamination.remove_contaminated(docs, benchmark))) == set(texts) - set(expected)
    spared = decontamination.remove_contaminated(docs, benchmark, spans_only=True)
    assert spared.count() == len(texts) and spared.columns == docs.columns
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0 == decontamination.find_contamination(nothing, benchmark).count()
    counted = docs.select("doc_id", decontamination.count_words(F.col("text")).alias("n"))
    assert {r["doc_id"]: r["n"] for r in counted.collect()} == {i: len(plain(t)) for i, t in texts.items()}


def test_outliers_have_exact_statistics_and_stand_out(spark, docs, texts, nothing):
    def plain(text):
        words, lines, seen, repeats = words_of(text), (text or "").split("\n"), set(), 0
        for line in lines:
            if words_of(line):
                repeats += line in seen
                seen.add(line)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + d for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for d in range(3)}
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)]

    found = by_id(outliers.flag_outliers(docs))
    assert {i: [r[c] for c in outliers.STATISTICS] for i, r in found.items()} == {i: plain(t) for i, t in texts.items()}
    good = [(i, " ".join(random.Random(i).choices(["river", "stone", "of", "light", "and", "seven"], k=9) + [f"word{(i + 1) * k}" for k in range(90)]), "en", "s", "") for i in range(300)]
    bad = [(1000 + i, " ".join(f"w{(i + 1) * k}***" for k in range(99)), "en", "s", "") for i in range(40)]
    kept = {i: r["kept"] for i, r in by_id(outliers.flag_outliers(spark.createDataFrame(good + bad, SCHEMA))).items()}
    assert all(kept[i] == (i < 1000) for i in kept)
    assert outliers.flag_outliers(nothing).count() == 0


def test_small_groups_are_judged_by_their_own_texts(spark):
    rows = [(i, " ".join(f"w{100000 + (i + 1) * k}" for k in range(1, 99)), "en", "s", "") for i in range(400)]
    rows += [(1000 + i, " ".join(f"verylongcompound{100000 + (i + 1) * k}" for k in range(1, 99)), "de", "s", "") for i in range(60)]
    found = by_id(outliers.flag_outliers(spark.createDataFrame(rows, SCHEMA)))
    assert all(r["kept"] for r in found.values())


def test_many_repeated_words_stand_out_where_others_have_none(spark):
    texts = [[f"w{100000 + (i + 1) * k}" for k in range(1, 101)] for i in range(300)]
    texts[7][:40] = texts[7][:20] * 2
    texts[8][:6] = texts[8][:3] * 2
    found = by_id(outliers.flag_outliers(spark.createDataFrame([(i, " ".join(t), "en", "s", "") for i, t in enumerate(texts)], SCHEMA)))
    assert found[7]["n_repeat_words"] == 40 and {i for i, r in found.items() if not r["kept"]} == {7}


def test_language_model_equals_plain_counts(docs, texts, nothing, monkeypatch):
    monkeypatch.setattr(ngram_lm, "BLOCK_BYTES", 5000)  # several blocks and shards
    tokens = {i: [*words_of(t, lower=True), None] for i, t in texts.items()}
    counts = collections.Counter()
    for i, words in tokens.items():
        if i % 4:
            counts.update(tuple(words[at : at + n]) for n in (1, 2, 3) for at in range(len(words) - n + 1))
    ones = [c for gram, c in counts.items() if len(gram) == 1]
    size = sum(ones) + len(ones) + 1
    for i, row in by_id(ngram_lm.score_texts(docs, train=F.col("doc_id") % 4 != 0)).items():
        base = score = 0
        for at, word in enumerate(tokens[i]):
            p = (counts[word,] + 1) / size
            base += math.log10(p)
            for n in range(1, min(at, 2) + 1):
                history = tuple(tokens[i][at - n : at])
                p = (counts[*history, word] + 20 * p) / (counts[history] + 20)
            score += math.log10(p)
        assert (row["n_tokens"], row["n_known"]) == (len(tokens[i]), sum(counts[w,] > 0 for w in tokens[i]))
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score)
    assert ngram_lm.score_texts(nothing, train=F.lit(True)).count() == 0


def test_language_model_learns_word_order(spark):
    # Made up for the test: one text repeated, its held-out copy, and the same words in another order.
    words = [f"w{i * i % 211}" for i in range(300)]
    rows = [(i, " ".join(words)) for i in range(41)] + [(41, " ".join(sorted(words)))]
    got = by_id(ngram_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), train=F.col("doc_id") < 40))
    assert got[40]["score"] / got[40]["n_tokens"] > -0.2
    assert got[41]["score"] < 5 * got[40]["score"]


def reference_ids(tokenizer_json, text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_str(tokenizer_json).encode(text or "", add_special_tokens=False).ids, end]


def test_packing_places_each_token_once_without_padding(docs, texts, nothing, tokenizer_json):
    rows = packing.pack(docs, tokenizer_json, size=256).collect()
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: [t for _, ids in sorted(p) for t in ids] for i, p in documents.items()} == {i: reference_ids(tokenizer_json, t, 1) for i, t in texts.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack(nothing, tokenizer_json).count() == 0


def test_token_files_round_trip_and_random_access(spark, docs, texts, nothing, tokenizer_json, scratch):
    token_files.write_token_files(docs, f"{scratch}/files", tokenizer_json, file_tokens=2000)
    files = spark.read.parquet(f"{scratch}/files")
    start = 0
    for row in token_files.read_token_files(files).orderBy("start").collect():
        assert row["start"] == start and np.frombuffer(row["ids"], "<u4").tolist() == reference_ids(tokenizer_json, texts[row["id"]], 0)
        start += len(row["ids"]) // 4
    file = files.orderBy(F.desc("n_tokens")).first().asDict()
    whole = token_files.decode_span(file, 0, file["n_tokens"])
    assert np.array_equal(token_files.decode_span(file, 101, 999), whole[101:999])
    token_files.write_token_files(nothing, f"{scratch}/none", tokenizer_json)
    assert spark.read.schema(files.schema).parquet(f"{scratch}/none").count() == 0


def test_large_token_ids_survive_compression():
    rng = np.random.default_rng(3)
    for first_symbol in (50_257, 65_536, 200_000):
        ids = rng.choice(np.append(rng.integers(0, first_symbol, 5), first_symbol - 1), 5000)
        symbols, rules = token_files.compress(ids, first_symbol)
        assert np.array_equal(token_files.expand(symbols, rules, first_symbol), ids)
        # With 65,536 ids, 16 bits leave no symbol for a pair.
        assert len(symbols) == 5000 if first_symbol == 65_536 else len(symbols) < 4000


def test_repeated_lines_leave_one_occurrence(spark, nothing):
    long = "the committee published its second annual report about river pollution in northern regions on"
    rows = [(1, f"{long} monday\nshort\nshort"), (2, f"{long.upper()}, Monday!\nshort"), (3, None), (4, ""), (5, "something else was written in this one line")]
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["text"] for i, r in found.items()} == {1: f"{long} monday\nshort", 2: "", 3: None, 4: "", 5: rows[4][1]}
    assert line_dedup.remove_repeated_lines(nothing).count() == 0
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randint(0, 3) for _ in range(rng.randint(0, 8))] for _ in range(2))
        costs = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            diagonal, costs[0] = costs[0], i
            for j, y in enumerate(b, 1):
                diagonal, costs[j] = costs[j], min(costs[j] + 1, costs[j - 1] + 1, diagonal + (x != y))
        assert line_dedup.edit_distance(a, b) == costs[-1]


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    rows = [(1, "All rights reserved.\nChapter 1\n* * *\n本网站的所有内容均受版权保护。"), (2, "All rights reserved. \nChapter 2\n* * *\n本网站的所有内容都受版权保护。\n他昨天去了北京看朋友。")]
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["text"] for i, r in found.items()} == {1: rows[0][1], 2: "Chapter 2\n* * *\n他昨天去了北京看朋友。"}


def test_similar_lines_are_found_as_by_comparing_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(300)]
    lines = []
    for i in range(240):
        words = rng.choices(vocabulary, k=rng.randint(5, 40)) if i % 3 == 0 else rng.choice(lines[-6:]).split()
        for _ in range(rng.randint(0, len(words) // 5 + 1) if i % 3 else 0):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
        lines.append(" ".join(words))
    for percent in (80, 60):
        first = list(range(len(lines)))
        for a, b in itertools.combinations(range(len(lines)), 2):
            x, y = lines[a].split(), lines[b].split()
            if min(len(x), len(y)) >= 5 and 100 * line_dedup.edit_distance(x, y) <= (100 - percent) * max(len(x), len(y)):
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
        docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
        found = by_id(line_dedup.remove_repeated_lines(docs, percent=percent))
        assert {i for i, r in found.items() if r["n_removed"]} == {i for i, f in enumerate(first) if f != i}


def test_unrelated_long_lines_are_told_apart_before_their_words_are_compared(monkeypatch):
    rng = np.random.default_rng(4)
    # Made-up lines of 60 words out of 2,000; each of the last ten has 12 words of an earlier one replaced.
    lines = rng.permuted(np.tile(np.arange(2000, dtype="<u2"), (200, 1)), axis=1)[:, :60]
    lines = np.concatenate([lines, lines[:10]])
    lines[200:, ::5] = 5000 + np.arange(12)
    compared, few_replaced = [], line_dedup._few_replaced
    monkeypatch.setattr(line_dedup, "_few_replaced", lambda flat, first, a, b, most: compared.extend(a) or few_replaced(flat, first, a, b, most))
    a, b = line_dedup.link_similar(np.zeros(210, np.int64), lines.reshape(-1), np.arange(211) * 60, 80)
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == [(i, 200 + i) for i in range(10)]
    assert len(compared) < 50


def test_blocks_find_similar_long_lines(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(2000)]
    originals = [rng.choices(vocabulary, k=rng.randint(15, 80)) for _ in range(500)]
    copies = []
    for words in originals:
        copy = words[:]
        for at in rng.sample(range(len(copy)), rng.randint(1, len(copy) // 5)):
            copy[at] = rng.choice(vocabulary)
        copies.append(copy)
    assert all(100 * line_dedup.edit_distance(a, b) <= 20 * max(len(a), len(b)) for a, b in zip(originals, copies, strict=True))
    docs = spark.createDataFrame(list(enumerate(" ".join(w) for w in originals + copies)), "doc_id long, text string")
    found = by_id(line_dedup.remove_repeated_lines(docs))
    assert not any(found[i]["n_removed"] for i in range(500))
    assert sum(found[500 + i]["n_removed"] for i in range(500)) >= 475


def test_pages_give_their_article_only(spark):
    article = ["Headline & more", "A first paragraph that says quite a lot about the matter at hand, in several words.", "Short.", "A last paragraph, long enough to be seen as text as well, and then some."]
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><header>Site</header><nav><a href=x>Menu</a></nav><div class='ad'>Buy now</div>"
        + "<article>" + "".join(f"<p>{html.escape(x)}</p>" for x in article) + "<form>Name <input></form><div class='comments'><p>I disagree strongly.</p></div></article>"
        + "<aside>Related</aside><footer>&copy; us</footer></body></html>"
    )
    rows = [(1, page, "u"), (2, None, "u"), (3, "", None), (4, "plain <b>text</b>", "u"), (5, "<p>unclosed &lt;tag", "u")]
    found = by_id(html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, url string")), "page_id")
    assert {i: r["text"] for i, r in found.items()} == {1: "\n".join(article), 2: "", 3: "", 4: "plain text", 5: "unclosed <tag"}


LONG = "A paragraph that says quite a lot about the matter at hand, in several words and two clauses."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<div class='has-sidebar'><article><p>{LONG}</p></article><div class='sidebar'>More</div></div>", LONG),
        (f"<div class='sidebar'><article><p>{LONG}</p></article></div><p>Short.</p>", LONG),
        (f"<div><div>{LONG} {LONG}</div><div>{LONG}</div></div>", f"{LONG} {LONG}\n{LONG}"),
        (f"<article><p>{LONG}</p><section id='social-impact'><p>{LONG}</p></section><div class='social-links'>Like us</div></article>", f"{LONG}\n{LONG}"),
        (f"<form action='/page'><nav>Menu</nav><div><p>{LONG}</p><p>{LONG}</p></div></form>", f"{LONG}\n{LONG}"),
        (f"<article><p>{LONG}</p><div id='comments'><article class='comment'>{LONG} {LONG} {LONG}</article></div></article>", LONG),
        (f"<div><p>{LONG}</p></div><div class='cookie-notice'>We use cookies.</div>", LONG),
        ("<div>" * 20_000 + LONG + "</p>" * 20_000, LONG),
    ],
)
def test_articles_are_found_in_pages_of_many_shapes(page, text):
    assert html_extract.main_text(page) == text


def test_pages_may_lie_in_another_column(spark):
    pages = spark.createDataFrame([(f"<p>{LONG}</p>", "kept", 1)] * 2, "body string, html string, other_0 int")
    assert [tuple(r) for r in html_extract.extract_main_text(pages, "body").collect()] == [("kept", 1, LONG)] * 2


def test_repeated_passages_equal_a_plain_scan(docs, texts, nothing):
    words, first = {i: words_of(t) for i, t in texts.items()}, {}
    for i in sorted(words):
        for j in range(len(words[i]) - 19):
            first.setdefault(tuple(words[i][j : j + 20]), i)
    found, removed = by_id(substring_dedup.remove_repeated_passages(docs, width=20)), 0
    for i, own in words.items():
        gone = {k for j in range(len(own) - 19) if first[tuple(own[j : j + 20])] < i for k in range(j, j + 20)}
        removed += len(gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(own), len(gone))
        assert found[i]["text"] == " ".join(w for k, w in enumerate(own) if k not in gone)
    assert removed and substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_quality_classifier_is_right_on_held_out_texts(spark, docs, nothing):
    rng = random.Random(5)
    rows = [(i, " ".join(("xq" if i % 3 == 0 else "lo") + rng.choice("abcdefgh") + rng.choice("mnop") for _ in range(30)), int(i % 3 > 0)) for i in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.fit_quality(made.select("doc_id", "text"), made.where("doc_id < 300").select("doc_id", "quality"))
    scores = {i: r["score"] for i, r in by_id(quality_classifier.score_quality(made.where("doc_id >= 300"), model)).items()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in scores]) > 0.97
    odd = by_id(quality_classifier.score_quality(docs, model))
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd.values())
    assert quality_classifier.score_quality(nothing, model).count() == 0
    unlabelled = quality_classifier.fit_quality(made.select("doc_id", "text"), made.select("doc_id", "quality").limit(0))
    assert by_id(quality_classifier.score_quality(made, unlabelled))[0]["score"] == pytest.approx(0.5)


def test_repeated_lines_need_less_disk_than_the_texts(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(5)
    names = np.array(["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(5000)])
    rows = [(i, "\n".join(" ".join(rng.choice(names, 30)) for _ in range(5))) for i in range(3000)]
    # A quarter of the texts has a line of an earlier one.
    rows += [(3000 + i, rows[i][1].split("\n")[2] + "\n" + " ".join(rng.choice(names, 30))) for i in range(1000)]
    number = itertools.count()
    monkeypatch.setattr("huddle.llm.storage.run_folder", lambda _, name: f"{tmp_path}/{name}-{next(number)}")
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [i for i, r in found.items() if r["n_removed"]] == list(range(3000, 4000))
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(len(text) for _, text in rows)


def test_keys_of_lines_are_deleted_before_the_texts_move(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(6)
    names = np.array(["".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(5000)])
    texts = ["\n".join(" ".join(rng.choice(names, 30)) for _ in range(5)) for _ in range(1000)]
    # The last texts are null, empty, of one letter, and such that they pack well.
    texts += [texts[0].split("\n")[2] + "\nnew", None, "", "x", "lorem ipsum " * 50_000]
    number = itertools.count()
    monkeypatch.setattr("huddle.llm.storage.run_folder", lambda _, name: f"{tmp_path}/{name}-{next(number)}")
    found = by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["text"] for i in range(len(texts))] == [*texts[:1000], "new", *texts[1001:]]
    left = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert left < sum(len(text) for text in texts[:1000]) / 5
