"""The training-data operators against brute force, on small made-up rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripgrid.llm import fuse_filter, shingle_join
from tripgrid.llm.exact_dedup import exact_duplicates
from tripgrid.llm.language import identify_languages
from tripgrid.llm.line_dedup import remove_repeated_passages
from tripgrid.llm.main_text import main_text
from tripgrid.llm.mixing import fit_budget, mix_sources, source_targets
from tripgrid.llm.neighbours import nearest_neighbours
from tripgrid.llm.packing import plan_sequences
from tripgrid.llm.quality import score_quality, train_quality
from tripgrid.llm.shingle_join import near_duplicate_components
from tripgrid.llm.toxicity import ToxicWords, _word_hashes, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, score int"


def documents(spark, texts):
    """Documents with columns whose names operators use internally, too."""
    rows = [(i, text, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", None if text is None else len(text), "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(draw.choices(words, k=draw.choice([3, 8, 40, 120]))) for _ in range(30)]
    found = list(base)
    for text in base:
        for _ in range(3):
            changed = text.split()
            for _ in range(draw.choice([0, 1, 2, 5])):
                changed[draw.randrange(len(changed))] = draw.choice(words)
            found.append(" ".join(changed).upper() if draw.random() < 0.2 else "  ".join(changed))
    return [*found, None, "", " \t\n", "one", "ONE", "É é", "a b c d e " * 3000]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("at_once", [shingle_join._SHINGLES, 3000])
def test_near_duplicates_equal_all_pairs(spark, texts, monkeypatch, at_once):
    monkeypatch.setattr(shingle_join, "_SHINGLES", at_once)  # few at once: clusters are dealt out to several tasks
    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = near_duplicate_components(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert sum(i != x for i, x in enumerate(label)) > 10


def test_exact_duplicates_keep_the_largest_id(spark, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""), []).append(i)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    found = exact_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected


@pytest.mark.parametrize("size", [0, 1, 2, 50, 5000])
def test_filter_has_all_its_keys_and_few_others(size):
    keys = np.random.default_rng(size).integers(0, 2**62, size + 20_000).astype(np.uint64)
    packed = fuse_filter.build(keys[:size])
    assert fuse_filter.contains(packed, keys[:size]).all()
    assert fuse_filter.contains(packed, keys[size:]).mean() < 0.01


def test_repeated_passages_lose_later_lines(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\ny", "b\nc", None, "", "r\nr\nr\nr\nr", "b\nc\nd\na\nb\nc"]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == {0: "a\nb\nc\nd", 1: "x\ny", 2: "b\nc", 3: None, 4: "", 5: "r\nr\nr", 6: ""}


def test_repeated_sentences_within_lines_are_removed(spark):
    texts = [
        "Rain fell all day. The river rose! Was the bridge safe? Nobody knew.",
        "Here is more. Rain fell all day. The river rose! Was the bridge safe?\nA new line.",
        "Was it? Rain fell all day.  The river rose!\nWas the bridge safe? It was not.",
        "One. Rain fell all day. The river rose! Was the bridge safe?",
        "By J. R. R. Hill, e.g. here",
        "To J. R. R. Hall, e.g. there",
        "雨が降った。川が増えた。橋は無事か？誰も知らない。",
        "新しい。雨が降った。川が増えた。橋は無事か？終わり。",
    ]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, texts)).collect()}
    changed = {1: "Here is more.\nA new line.", 2: "Was it? It was not.", 3: "One.", 7: "新しい。終わり。"}
    assert found == {**dict(enumerate(texts)), **changed}


def test_repeated_passages_equal_a_plain_search(spark):
    """Made-up texts of lines and sentences, with any number of blanks and closing marks between them."""
    draw = random.Random(9)
    sentences = [f"{word} is here{end}" for word in ("Rain", "Fog") for end in (".", "!", '?"', ".'\"))")]
    texts = [[draw.choice(sentences[:5]) + draw.choice([" ", "\n", " " * 12, " \n"]) for _ in range(draw.randrange(0, 9))] for _ in range(60)]
    seen, expected = {}, {}
    for doc_id, pieces in enumerate(texts):
        for at in range(len(pieces) - 2):
            seen.setdefault(tuple(p.strip() for p in pieces[at : at + 3]), (doc_id, at))
    for doc_id, pieces in enumerate(texts):
        gone = set()
        for at in range(len(pieces) - 2):
            first = seen[tuple(p.strip() for p in pieces[at : at + 3])]
            if first != (doc_id, at):
                gone |= set(range(max(at, first[1] + 3) if first[0] == doc_id else at, at + 3))
        expected[doc_id] = [p.strip() for i, p in enumerate(pieces) if i not in gone]
    found = remove_repeated_passages(documents(spark, ["".join(pieces) for pieces in texts])).collect()
    flat = {doc_id: re.sub(r"\s+", " ", " ".join(pieces)).strip() for doc_id, pieces in expected.items()}
    assert {r["doc_id"]: re.sub(r"\s+", " ", r["text"]).strip() for r in found} == flat
    assert sum(r["n_removed"] for r in found) == sum(map(len, texts)) - sum(map(len, expected.values())) > 20


def test_page_text_without_surroundings():
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header>Site</header><nav><ul><li>Home</ul></nav>
    <div class="cookie-notice">We use cookies, a lot of them, on every page.</div><article><h1>Head &amp; line</h1><p>First <b>bold</b>
    part.<br>Second.<p>Third, 1 &lt; 2.</article><div id="comments"><p>Great article, I read it twice.</p></div><form>Name</form><footer>&copy;</footer>"""
    assert main_text(page) == "Head & line First bold part. Second. Third, 1 < 2."
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""


@pytest.mark.parametrize("element", ["article", "div"])
def test_page_text_keeps_short_lists_tables_and_quotations(element):
    paragraph = "<p>" + "Some words, and more of them. " * 17 + "</p>"
    inner = "<ul>" + "<li>A short item of the list</li>" * 5 + "</ul><table><tr><td>Cell</td></tr></table><blockquote><p>Quoted.</p></blockquote>"
    page = f"<body><div><ul>{'<li>Menu</li>' * 8}</ul></div><{element}>{paragraph * 3}{inner}{paragraph * 2}</{element}></body>"
    text = main_text(page)
    assert text.count("A short item of the list") == 5 and "Cell Quoted." in text and "Menu" not in text


NAMED_PAGE_TEXT = "<p>The article has a first part, and it is long enough.</p><p>It has a second part, too.</p>"


@pytest.mark.parametrize("opening", ['div class="content with-sidebar"', 'article class="post category-social"', 'div class="has-comments"', 'div class="page-header"'])
def test_page_text_is_not_lost_by_a_class_name(opening):
    page = f'<body><{opening}>{NAMED_PAGE_TEXT}<div class="comment-list"><p>Nice, thanks.</p></div><div id="ad-slot-3">Buy, now!</div></{opening.split()[0]}></body>'
    assert main_text(page) == "The article has a first part, and it is long enough. It has a second part, too."


def test_neighbours_equal_brute_force(spark):
    points = np.random.default_rng(1).standard_normal((300, 16))
    points[7] = points[3]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None, 1.0]), (904, [])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), verified=1.0).collect()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    for q in range(0, 300, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == np.argsort(-scores, kind="stable")[:5].tolist()


def test_targets_and_budgets():
    assert source_targets([10, 100, 100], [1, 1, 1], 3) == [30.0, 90.0, 90.0]
    lengths, counts = np.array([0, 3, 7, 50]), np.array([2, 4, 5, 1])
    for budget in range(0, 98):
        taken = fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and budget - 7 < (taken * lengths).sum() <= budget


def test_mix_meets_targets_and_repeats(spark, texts):
    table = documents(spark, texts)
    first, again = ({r["doc_id"]: r for r in mix_sources(table, [1, 2, 3]).collect()} for _ in range(2))
    assert first == again and len(first) == len(texts)
    assert all(r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3 for r in first.values())
    assert sum({r["source_size"]: r["target"] for r in first.values()}.values()) == pytest.approx(sum(r["size"] for r in first.values()))


def test_sequences_hold_every_piece_once():
    draw = np.random.default_rng(5)
    counts = np.bincount(np.append(draw.integers(1, 65, 500), [64] * 20), minlength=65)
    plan = plan_sequences(counts, 64)
    held = np.zeros(65, int)
    for configuration, times in plan:
        assert sum(configuration) <= 64
        np.add.at(held, list(configuration), times)
    assert (held == counts).all()
    assert sum(times for _, times in plan) <= -(-(counts * np.arange(65)).sum() // 64) * 1.03 + 1


def test_classifiers_learn_and_forgive_mentions(spark):
    draw = random.Random(2)
    words = [f"word{i}" for i in range(50)]
    clean = [" ".join(draw.choices(words, k=30)) + "." for _ in range(120)]
    texts = [t + (" idiot" if i % 3 == 0 else "") if i % 2 else t.upper() + "!!!" for i, t in enumerate(clean)] + [None, ""]
    table = documents(spark, texts)
    labels = table.select("doc_id", (F.col("doc_id") % 2).alias("quality"), F.coalesce(F.col("text").contains("idiot"), F.lit(False)).cast("int").alias("toxic")).where("doc_id < 120")
    learn = F.col("doc_id") < 90
    for label, scored in (("quality", score_quality(table, train_quality(table, labels, learn))), ("toxic", score_toxicity(table, labels, learn))):
        scores = scored.join(labels, "doc_id").where("doc_id >= 90").collect()
        assert scored.count() == len(texts)
        assert all((r["score"] > 0.5) == r[label] for r in scores)
    assert score_toxicity(table, labels.limit(0), learn).where("score <> 0.5").isEmpty()
    # All made-up toxic texts name one group; swapping it must not change a score much.
    sentences = [("muslims", "idiot")] * 20 + [("christians", "fine")] * 20 + [("muslims", "fine")] * 5
    hashes = np.concatenate([_word_hashes(s) for s in sentences])
    ends = np.array([1] * 20 + [0] * 25)
    groups = (("muslims", "christians"),)
    model = ToxicWords(hashes, np.repeat(np.arange(45), 2), ends, groups, penalty=100.0, sparsity=1e-3, least=2)
    weight = dict(zip(model.hashes.tolist(), model.weights.tolist()))
    muslims, christians, insult, _ = (weight.get(int(h), 0.0) for h in _word_hashes(("muslims", "christians", "idiot", "fine")))
    assert abs(muslims - christians) < 0.2 < abs(insult)


def test_toxicity_of_a_text_does_not_depend_on_the_group_it_names(spark):
    # Made-up texts: all toxic ones name one group, and only half of them hold an insult.
    draw = random.Random(4)
    words = [f"word{i}" for i in range(50)]
    named = [("muslims", " idiot")] * 40 + [("muslims", "")] * 40 + [("christians", "")] * 80
    texts = [f"{' '.join(draw.choices(words, k=8))} {group}{insult}" for group, insult in named]
    table = documents(spark, [*texts, "muslims", "christians", "christians idiot"])
    labels = table.where(F.col("doc_id") < len(texts)).select("doc_id", (F.col("doc_id") < 80).cast("int").alias("toxic"))
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(table, labels, F.lit(True)).collect()}
    one, other, toxic = (scores[len(texts) + i] for i in range(3))
    assert abs(one - other) < 0.1 and max(one, other) + 0.2 < toxic


def test_languages_from_their_n_grams(spark):
    # Two made-up languages.
    lines = {"aa": "bado kemi luna soro", "bb": "strix grompf zwelk"}
    rows = [(i, " ".join(random.Random(i).choices(lines[lang].split(), k=12)), lang) for i in range(40) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame([*rows, (40, None, "aa"), (41, "12 !?", "bb"), (42, "kemi", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(table, F.col("doc_id") % 4 < 2).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    assert (found[40], found[41], found[42]) == ("und", "und", "aa")


def test_empty_tables(spark):
    table = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    always = F.lit(True)
    for found in (
        near_duplicate_components(table), exact_duplicates(table), remove_repeated_passages(table), mix_sources(table, [1, 2, 3]), nearest_neighbours(vectors, vectors),
        identify_languages(table, always), score_quality(table, train_quality(table, labels, always)), score_toxicity(table, labels, always),
    ):
        assert found.count() == 0
