"""Operators that arrange, rewrite or choose documents, and the pipeline. All texts are made up."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from specklepair.llm import decontamination, extraction, mixing, quality, sharding
from specklepair.llm.chat import chat_digests, format_conversations, parse_chat
from specklepair.llm.fingerprints import likeness, links, sketch, with_fingerprint


def corpus(spark, n=300, seed=1):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randrange(2, 8))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randrange(5, 90))) for _ in range(n)]
    texts[0], texts[1], texts[2] = None, "", " \n"
    rows = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 3 else f"s{i % 7}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, lang string, source string, n_chars long")


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_are_even_and_slots_gapless(spark, shards):
    docs = corpus(spark)
    got = sharding.shard_documents(docs, shards).collect()
    assert len(got) == docs.count()
    size, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[r["text_crc32"]].add(r["shard"])
    assert sorted(size) == list(range(shards))
    assert max(size.values()) - min(size.values()) <= 1500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs.limit(0), shards).count() == 0


def test_large_group_of_copies_is_spread(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(
        F.concat(F.lit("text "), "id")).alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"))
    size = Counter()
    for r in sharding.shard_documents(docs, 8).collect():
        size[r["shard"]] += r["size"]
    assert max(size.values()) < 1.05 * min(size.values())


def test_mix_meets_targets(spark):
    docs = corpus(spark, 600)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == docs.count()
    taken, target, whole, largest = Counter(), {}, Counter(), Counter()
    for r in got:
        taken[r["source"]] += r["size"] * r["copies"]
        whole[r["source"]] += r["size"]
        target[r["source"]], largest[r["source"]] = r["target"], max(largest[r["source"]], r["size"])
        assert 0 <= r["copies"] <= 3
    assert sum(target.values()) == pytest.approx(sum(whole.values()))
    order = sorted(whole, key=lambda s: (s is None, s or ""))
    assert [round(target[s] / target[order[0]], 6) for s in order] == [1, 2, 3, 1, 2, 3, 1]
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in order)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_source_of_markup_meets_its_target(spark):
    rows = [(i, f"<a> = {{{i}}} & <b> | #{i} " + "<i> " * (i % 5), "ab"[i % 2]) for i in range(2000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "ab":
        mine = [r for r in got if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in mine) - mine[0]["target"]) <= max(r["size"] for r in mine) / 2


def test_excess_of_capped_sources_is_reshared(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 2), (None, 50)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 72.0, "b": 3.0, "c": 6.0, None: 72.0}


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", r"<\/s> [\INST] [\\/INST]", "", None, "plain é", "<</s", "[/INST", "</s>" * 3]
    rows = [(c, i, ["system", "user", "assistant", None, "[/INST]"][(i + c) % 5], t, "x")
            for c in range(5) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, start string")
    chats = format_conversations(turns)
    for r in chats.select("conv_id", "formatted", "loss", parse_chat(F.col("formatted")).alias("turns")).collect():
        source = [(x[2] or "", x[3] or "") for x in rows if x[0] == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == source
        masked = [r["formatted"][m["start"]:m["start"] + m["length"]] for m in r["loss"]]
        assert len(masked) == sum(role == "assistant" for role, _ in source)
    assert {r["n_turns"] for r in chat_digests(chats).collect()} == {len(texts)}
    assert format_conversations(turns.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a>menu</a></nav>
<div class="content"><h1>Head {n}</h1><div class="tag-line">Same on all pages</div><p>First &amp; {n}
 second<br>third<p>Open <b>bold</b>{n}</p><!-- no --><aside>side</aside><ul><li>one<li>two {n}</ul></div>
<div class="comments"><p>reader {n}</p></div><form>ask</form><footer>foot {n}</footer></body></html>"""


def test_page_text(spark):
    pages = [(i, "http://h.example/a", PAGE.format(n=i), 1) for i in range(5)]
    pages += [(5, None, None, 1), (6, "x", "", 1), (7, "http://one.example", "<p>a < b<p>c<div class=\"x", 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, host int")
    got = {r["page_id"]: r["text"] for r in extraction.extract_pages(table).collect()}
    for i in range(5):
        assert got[i] == f"Head {i}\nFirst & {i} second third\nOpen bold{i}\none\ntwo {i}"
    assert got[5] == got[6] == "" and got[7] == "a < b\nc"


def host_texts(*pages):
    """Texts of the pages of one host."""
    tree = extraction.page_tree(pages[0])
    for page in pages[1:]:
        extraction.fold(tree, extraction.page_tree(page))
    wrapper = extraction.induce_wrapper(tree)
    return [extraction.page_text(page, wrapper) for page in pages]


@pytest.mark.parametrize("attributes", [
    'style="overflow:hidden"', 'class="overflow-hidden"', 'title="a hidden gem"', 'aria-hidden="false"',
    'class="has-sidebar"', 'class="no-sidebar"', 'class="sidebar-right"', 'id="header-fixed"'])
def test_layout_attributes_do_not_hide_the_article(attributes):
    page = '<body><div class="menu">m{n}</div><div %s><h2>Head {n}</h2><p>Text of page {n}</div></body>' % attributes
    assert host_texts(*[page.format(n=n) for n in range(4)]) == [f"Head {n}\nText of page {n}" for n in range(4)]


@pytest.mark.parametrize("attributes", ["hidden", 'style="color:red; display: none"', 'aria-hidden="true"',
                                        'class="sidebar"', 'style="visibility:hidden"'])
def test_unseen_elements_and_side_bars_are_left_out(attributes):
    page = "<body><div><p>Text of page {n}</div><div %s>x{n}</div></body>" % attributes
    assert host_texts(*[page.format(n=n) for n in range(4)]) == [f"Text of page {n}" for n in range(4)]


def test_only_the_unchanged_text_is_template():
    page = "<body><article><div>Same line</div><p>P {n}</p><div>Own words of {n}</div></article></body>"
    assert host_texts(*[page.format(n=n) for n in range(4)]) == [f"P {n}\nOwn words of {n}" for n in range(4)]


def test_block_that_one_page_has_beside_the_others_content_is_kept():
    page = "<body><div class='a'><p>Text {n}</p></div>{more}</body>"
    pages = [page.format(n=n, more="<div class='b'>Only here</div>" * (n == 2)) for n in range(5)]
    assert host_texts(*pages) == [f"Text {n}" + "\nOnly here" * (n == 2) for n in range(5)]


def test_copies_of_a_page_do_not_make_its_text_template():
    pages = ["<body><h1>First</h1><div>All of its text</div></body>"] * 5 + ["<body><h1>Other</h1></body>"]
    assert host_texts(*pages) == ["First\nAll of its text"] * 5 + ["Other"]


def test_tree_matching_aligns_siblings():
    a = extraction.page_tree("<div><h1>x</h1><p>1</p><table><tr><td>q</table></div>")
    b = extraction.page_tree("<div><p>2</p><table><tr><td>q</table></div>")
    assert extraction.matching(a, b) == 6
    div = extraction.fold(a, b).children[0]
    assert [(c.key, c.text == extraction.VARIES) for c in div.children] == [("h1", False), ("p", True), ("table", False)]


def test_fingerprints_follow_overlap(spark):
    draw = random.Random(4)
    words = [str(draw.randrange(10 ** 6)) for _ in range(1000)]
    texts = [" ".join(words), " ".join(words), " ".join(words[500:]), " ".join(words[::-1]), "one two", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = with_fingerprint(table, "text", "p").select("doc_id", "p", sketch(F.col("p")).alias("short")).collect()
    prints = {r["doc_id"]: r["p"] for r in rows}
    short = {r["doc_id"]: r["short"] for r in rows}
    assert prints[0] == prints[1] and len(short[0]) == 64 and len(prints[4]) == 1 and prints[5] == prints[6] == []
    like = lambda a, b: spark.createDataFrame([(prints[a], prints[b])], "a array<long>, b array<long>").select(
        likeness(links(F.col("a")), links(F.col("b")))).first()[0]
    assert like(0, 1) == 1.0 and 0.3 < like(0, 2) < 0.7 and like(0, 3) < 0.1 and like(5, 6) == 1.0


def test_short_passage_of_long_texts_is_found(spark):
    draw = random.Random(6)
    passage, *texts = ([str(draw.randrange(10 ** 9)) for _ in range(n)] for n in (60, 20_000, 20_000, 20_000))
    first, second, other = texts[0] + passage, passage + texts[1], texts[2]
    table = spark.createDataFrame([(" ".join(first), " ".join(second), " ".join(other))], "a string, b string, c string")
    for name in "abc":
        table = with_fingerprint(table, name, f"p{name}").withColumn(f"l{name}", links(F.col(f"p{name}")))
    shared, none = table.select(likeness(F.col("la"), F.col("lb")), likeness(F.col("la"), F.col("lc"))).first()
    assert 0.0005 < shared < 0.003 and none == 0


def labeled(spark):
    docs = corpus(spark, 1500, 9)
    bad = F.col("doc_id") % 5 == 4
    docs = docs.withColumn("text", F.when(bad, F.concat("text", F.lit(" vile wretch scoundrel"))).otherwise(F.col("text")))
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.lit(1).alias("quality"), bad.cast("int").alias("toxic"))
    return docs, labels


def test_quality_on_held_out_documents(spark):
    docs, labels = labeled(spark)
    kept = {r["doc_id"] for r in quality.resample(docs, labels).where("kept").collect()}
    held_out = [i for i in range(3, 1500) if i % 2]
    assert sum((i in kept) == (i % 5 != 4) for i in held_out) >= 0.98 * len(held_out)
    assert quality.resample(docs, labels.limit(0)).where("kept").count() == docs.count()
    assert quality.resample(docs.limit(0), labels).count() == 0


def test_telling_ngrams_do_not_depend_on_corpus_size(spark):
    counts = "gram long, raw double, target double"
    rows = [(1, 0.01, 0.0), (2, 0.01, 0.01), (3, 0.0001, 0.004), (4, 0.0001, 0.0), (5, 0.5, 0.45)]
    for size in (10 ** 5, 10 ** 9, 10 ** 12):
        table = spark.createDataFrame([(g, r * size, t * 20_000) for g, r, t in rows], counts)
        found = {r["gram"]: r["ratio"] for r in quality.telling_ngrams(table, float(size), 20_000.0).collect()}
        assert found == {1: pytest.approx(math.log(0.5 / 200.5)), 3: pytest.approx(math.log(80.5 / 2.5))}


def test_only_copies_share_a_group(spark):
    docs = corpus(spark, 3000, seed=4)
    texts = [r["text"] for r in docs.where("length(text) > 60").dropDuplicates(["text"]).collect()]
    numbers = Counter(quality.group_number(*quality.ngrams(t)) for t in texts)
    assert max(numbers.values()) <= 0.01 * len(texts)
    copies = spark.createDataFrame([(quality.group_number(*quality.ngrams(t)), i < 10)
                                    for i, t in enumerate(texts[:20] + texts[:1] * 79)], "number long, good boolean")
    shares, raw, target = quality.group_shares(copies)
    assert shares[quality.group_number(*quality.ngrams(texts[0]))] == 1 / 80
    assert raw == pytest.approx(20, abs=1) and target == pytest.approx(9 + 1 / 80, abs=1)


def test_partial_sums_of_ngrams_add_up(spark, monkeypatch):
    texts = [r["text"] for r in corpus(spark, 200, seed=6).collect()]
    rows = pd.DataFrame({"text": texts, "good": [i % 3 == 0 for i in range(len(texts))]})
    want = Counter(g for t in texts for g in set(np.concatenate(quality.ngrams(t)).view(np.int64).tolist()))

    class Known:
        value = {}, np.ones(2 ** quality.CELL_BITS, bool)

    for held in (64, 2 ** 22):
        monkeypatch.setattr(quality, "HELD", held)
        found = pd.concat(quality._counts(Known)(iter([rows[:90], rows[90:]]))).groupby("gram").sum()
        assert found["raw"].to_dict() == want


def test_sums_of_ngrams_leave_a_task_in_small_pieces():
    sums = np.arange(300_000, dtype=np.uint64), np.ones(300_000), np.zeros(300_000)
    pieces = list(quality._count_rows(sums))
    assert max(len(p) for p in pieces) <= 2 ** 17
    assert pd.concat(pieces)["gram"].tolist() == list(range(300_000))


def test_thin_cells_hold_no_telling_ngram(spark, monkeypatch):
    docs, labels = labeled(spark)
    good = quality.good_documents(labels)
    grams, ratios = quality.fit_ratios(docs, good)
    everything = quality._full_cells
    monkeypatch.setattr(quality, "_full_cells", lambda least: everything(0))
    all_grams, all_ratios = quality.fit_ratios(docs, good)
    assert len(grams) and dict(zip(grams, ratios)) == pytest.approx(dict(zip(all_grams, all_ratios)))


def test_pipeline_takes_documents_with_clashing_columns(spark, tmp_path):
    docs, labels = labeled(spark)
    for name in ("_id", "_hash", "text_hash", "size", "words", "fingerprint", "copies"):
        docs = docs.withColumn(name, F.lit("x"))
    bench = spark.createDataFrame([(1, docs.where("doc_id = 7").first()["text"])], "item_id long, text string")
    kept = quality.drop_rejected(docs, labels)
    clean = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == clean.columns == docs.columns
    assert clean.where("doc_id = 7").isEmpty() and 0 < kept.count() < docs.count()


def test_pipeline_keeps_columns(spark, tmp_path):
    docs, labels = labeled(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    first = docs.where("doc_id = 7").first()["text"]
    spark.createDataFrame([(1, first)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
    left = {r["doc_id"] for r in docs.collect()}
    assert 7 not in left and not any(i % 5 == 4 for i in left) and len(left) > 500
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == docs.count()
