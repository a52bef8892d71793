"""Operators on single texts against small expected results; all inputs are
made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os
from bisect import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import html_text, packing, personal_data, quality_classifier, quality_rules, repeated_passages, source_mixing, url_filter
from shelfwise.llm.jobs import packed_pieces, tokenizer_definition

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, spans string"
ODD = ["", None, " ", "one", "a  b\n\tc", "é 😀 x", "word " * 3000]


def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), 0.5, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_personal_data_positions_and_validity(spark):
    text = "é a@b.c_d@e.f 1.2.3.4 999.1.1.1, 4111 1111 1111 1111, +1 (234) 567-8901, 4111111111111112"
    spans = {r.doc_id: r.s for r in personal_data.personal_data(documents(spark, [text, *ODD])).select("doc_id", personal_data.written_spans(F.col("spans")).alias("s")).collect()}
    expected = [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 567-8901")]
    assert spans[0] == ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in expected)
    assert not any(spans[i] for i in range(1, len(ODD) + 1))


def test_words_that_disclose_an_address_are_taken_out(spark):
    texts = [f"Note {i} from Quirinus at q@example.org about item{'abcd'[i]} today" for i in range(4)]
    texts += [f"Some other note from nobody about item {i} today" for i in range(60)]
    redacted = {r.doc_id: r for r in personal_data.redact(documents(spark, texts)).collect()}
    assert redacted[0].text == "Note 0 from  at [EMAIL] about itema today"
    assert redacted[0].n_chars == len(redacted[0].text) and redacted[0].spans == "own"
    assert redacted[30].text == texts[30]


def test_disclosing_words_are_taken_out_of_the_whole_text(spark):
    far = "é and so on " * 20
    texts = [f"Quirinus wrote {far}note {i} from Quirinus at q@example.org about item{'abcd'[i]} today {far}QUIRINUS, Quirinuses" for i in range(4)]
    texts += [f"Some other note from nobody, wrote about item {i} today" for i in range(60)]
    rows = documents(spark, texts)
    redacted = {r.doc_id: r.text for r in personal_data.redact(rows.union(rows.limit(1))).collect()}
    assert not any("quirinus " in redacted[i].lower() or "quirinus," in redacted[i].lower() for i in range(4))
    assert redacted[0].startswith(" wrote é and") and " from  at [EMAIL] about itema today" in redacted[0]
    assert redacted[30] == texts[30]


def test_quality_is_learned_and_odd_texts_get_a_score(spark):
    good = [f"The {a} house near the {b} river was sold last week to a friend." for a in ("old", "red", "big") for b in ("wide", "cold", "far")]
    bad = ["$$$ " * n + "### win | win | win" for n in range(5, 14)]
    rows = documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 9)) for i in range(18)] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = [r.score for r in quality_classifier.quality_scores(rows, labels).orderBy("doc_id").collect()]
    assert min(scores[:9]) > 0.5 > max(scores[9:18]) and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in quality_classifier.quality_scores(rows, labels.limit(0)).collect()} == {0.5}
    assert quality_classifier.quality_scores(rows.limit(0), labels).count() == 0


def test_poisson_counts_follow_the_distribution(spark):
    rows = spark.range(20_000).withColumn("u", (F.col("id") + 0.5) / 20_000)
    for rate in (0.0, 0.3, 2.5, 900.0):
        mean, variance = rows.select(source_mixing.poisson_count(F.lit(rate), F.col("u")).alias("n")).agg(F.avg("n"), F.var_pop("n")).first()
        assert mean == pytest.approx(rate, rel=0.01, abs=1e-3) and variance == pytest.approx(rate, rel=0.02, abs=1e-3)


def test_mixing_moves_sources_to_their_weights(spark):
    rows = documents(spark, ["x" * 99] * 2000).withColumn("source", F.when(F.col("doc_id") < 1500, "a"))
    rates = source_mixing.repetition_rates(rows, {"a": 1.0, None: 3.0})
    mixed = source_mixing.mix_sources(rows, rates)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == rows.columns
    assert sizes["a"] == pytest.approx(500, rel=0.15) and sizes[None] == pytest.approx(1500, rel=0.1)
    assert source_mixing.mix_sources(rows.limit(0), source_mixing.repetition_rates(rows.limit(0))).count() == 0


def test_packing_keeps_every_id_once_and_leaves_no_gaps(spark):
    texts = [*ODD, "<|endoftext|> it's \n 12 !!"]
    whole = Tokenizer.from_str(tokenizer_definition())
    pieces = packing.pack(packing.token_pieces(documents(spark, texts), tokenizer_definition())).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own.ids]).tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence.length.cumsum()
        assert list(sequence.offset) == [0, *ends[:-1]] and ends.iloc[-1] <= 2048
    assert packed_pieces(documents(spark, texts).limit(0)).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    opened = packing.OpenSequences(10)
    assert [opened.place(n) for n in (7, 6, 5, 4, 3, 5)] == [(0, 0), (1, 0), (2, 0), (1, 6), (0, 7), (2, 5)]


def test_rules_measure_whole_texts(spark):
    text = "a b c d e x a b c d e\n# $\na b\n# $\n \n"
    n_words, chars, symbols, lines, repeated, *_ = quality_rules.measure(text)
    assert (n_words, chars, symbols, lines, repeated) == (17, 17, 4, 1, 10)
    ledger = quality_rules.rule_ledger(documents(spark, ODD))
    assert [r.n_words for r in ledger.orderBy("doc_id").collect()] == [0, 0, 0, 1, 3, 3, 3000]
    counts = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_rules.ablation(ledger, "base-1").collect()}
    assert counts == {"few_words": (6, 6), "repeated_windows": (1, 1)}


def test_page_layout():
    html = "<p>a<p>b <b> c</b><ul><li>x<li hidden>no<li>y</ul><table><tr><td>a<td>bbb<tr><td>cccc<td>d</table><script>if(a<b){}</script>end"
    assert html_text.visible_text(html) == "a\n\nb c\n\n- x\n- y\n\na     bbb\ncccc  d\n\nend"
    assert html_text.visible_text(None) == "" and html_text.visible_text("<div>" * 5000 + "x") == "x"


def test_page_text_after_a_head_that_is_left_open():
    for body in ("<p>Hello", "Hello", "<body>Hello", "</head>Hello", "<img src=x>Hello"):
        html = f"<html><head> <meta charset=utf-8><title>T</title>\n<style>p {{}}</style><noscript><img></noscript>{body}"
        assert html_text.visible_text(html) == "Hello", body
    assert html_text.visible_text("<title>T</title><p>Hello") == "Hello"


def test_labels_of_drawings_and_formulas_are_text():
    drawing = "<svg><title>t</title><defs><text>no</text></defs><g><text x=1>Sales</text><text>2<tspan>0</tspan></text></g><path d=''/></svg>"
    assert html_text.visible_text(f"<p>a {drawing} b") == "a Sales 20 b"
    assert html_text.visible_text("<math><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>\\frac</annotation></math>") == "1 2"
    assert html_text.visible_text("<svg><foreignObject><div>in</div></foreignObject><path><p>after") == "in\n\nafter"


def test_link_graph_judges_hosts_without_a_rule(spark):
    pages = [
        (1, "http://good.org/fr/x", '<a href="http://fine.com/a">'), (2, "http://Fine.com/", ""), (3, "http://bad.com/?q", '<a href="https://spam.net/b">'),
        (4, "x://spam.net/b#/c", None), (5, None, None), (6, "none", "x"),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {
        1: ("good.org", "/fr/x", "org/fr/", "allow"), 2: ("fine.com", "/", None, "allow"), 3: ("bad.com", "/", None, "block"),
        4: ("spam.net", "/b", "net/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
    }


def test_cells_keep_their_columns_beside_and_below_wide_ones():
    table = "<table><tr><th colspan=2>both<th>c<tr><td rowspan=2>a<td>b<td>1<tr><td>bb<td>2<tr><td>a3<td>b3<td>3</table>"
    assert html_text.visible_text(table) == "both    c\na   b   1\n    bb  2\na3  b3  3"
    long = "word " * 30
    table = f"<table><tr><td><p>{long}<p>end<td>x<tr><td>a<td>b</table>"
    assert html_text.visible_text(table) == f"{long.strip()}  end  x\na  b"
    assert html_text.visible_text("<table><tr><td><p>one<p>two</table>") == "one\n\ntwo"
    assert html_text.visible_text("<table><tr><td colspan=x rowspan=0>a<td>b</table>") == "a  b"


def test_style_rules_hide_tags_classes_and_ids():
    style = "<style>/* .e{} */ .a, P.b , #c {color:red; display : none} @media print {.d{display:none}} div .e{display:none} aside{visibility:hidden}</style>"
    page = f"{style}<i class='x a'>1</i><i class=b>2</i><i id=c>3</i><p class=b>7</p><i class=d>4</i><i class=e>5</i><aside>6</aside>"
    assert html_text.visible_text(page) == "2\n\n45"


def test_a_block_ends_a_paragraph_left_open_far_above():
    assert html_text.visible_text("<p>a" + "<b>" * 20 + "b<div>c") == "ab\n\nc"


def test_scores_equal_a_dense_page_rank(spark):
    """Hosts 0 to 4, of which 3 and 4 link nowhere, and two seeds."""
    links = [(0, 1, 3), (0, 3, 1), (1, 2, 1), (2, 0, 2), (2, 4, 2)]
    restart = np.array([0.75, 0, 0, 0.25, 0])
    share = np.zeros((5, 5))
    for source, target, n in links:
        share[source, target] = n / sum(m for s, _, m in links if s == source)
    score = restart
    for _ in range(20):
        moved = 0.85 * score @ share
        score = moved + (1 - moved.sum()) * restart
    rows = spark.createDataFrame([("trust", str(s), str(t), n) for s, t, n in links], "kind string, source string, target string, n long")
    seeds = spark.createDataFrame([("trust", "0", 3), ("trust", "3", 1), ("distrust", "4", 2)], "kind string, host string, weight long")
    got = {(r.kind, r.host): r.score for r in url_filter.spread(rows, seeds).collect()}
    assert got.pop(("distrust", "4")) == 1
    assert [got["trust", str(host)] for host in range(5)] == pytest.approx(score.tolist())


def assert_removed_as_by_brute_force(spark, texts, **options):
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for b in raw:
        for s in range(len(b) - 399):
            seen[b[s : s + 400]] = seen.get(b[s : s + 400], 0) + 1
    got = {r.doc_id: r for r in repeated_passages.remove_repeated(documents(spark, texts), **options).collect()}
    for i, b in enumerate(raw):
        gone = {p for s in range(len(b) - 399) if seen[b[s : s + 400]] > 1 for p in range(s, s + 400)}
        kept = bytes(x for p, x in enumerate(b) if p not in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept_sha256) == (len(b), len(gone), hashlib.sha256(kept).hexdigest()), i


def test_a_passage_in_many_surroundings_is_divided_among_tasks(spark):
    random = np.random.default_rng(4)
    other = lambda n: "".join(map(chr, random.integers(97, 123, n)))
    passage, before, after = other(450), [other(150) for _ in range(9)], [other(150) for _ in range(9)]
    # Surroundings that agree near the passage make longer strings repeat.
    texts = [other(100) + before[i % 9][i % 7 * 20 :] + passage + after[i % 8][: i % 5 * 30] + other(200) for i in range(90)]
    assert_removed_as_by_brute_force(spark, texts, most=20)
    contexts = [(1, i, (i, 0)) for i in range(90)]
    contexts = spark.createDataFrame(contexts, "sure long, context long, example struct<key long, place long>")
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    ends = repeated_passages.range_ends(contexts, rows, 20)[1]
    sizes = np.bincount([bisect(ends, (t[:400].encode(), i)) for i, t in enumerate(texts)])
    assert len(sizes) > 2 and max(sizes) < 45


def test_repeated_strings_are_removed_as_by_brute_force(spark):
    random = np.random.default_rng(1)
    passage = "".join(map(chr, random.integers(97, 123, 900)))
    other = lambda n: "".join(map(chr, random.integers(97, 123, n)))
    texts = [other(300) + passage[:n] + other(50) for n in (399, 400, 401, 650, 900)] + [passage[200:] + "é", "a" * 1000, other(2000), *ODD]
    assert_removed_as_by_brute_force(spark, texts)


def test_what_is_left_of_each_text_is_returned(spark):
    random = np.random.default_rng(3)
    passage, start, end = ("".join(map(chr, random.integers(97, 123, n))) for n in (500, 60, 60))
    # The second bytes of é and è differ, so that their first byte repeats alone.
    texts = [start + passage + "é" + end, end + passage + "è" + start, start, None]
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeated(documents(spark, texts)).collect()}
    assert got == {0: start + end, 1: end + start, 2: start, 3: ""}


def test_merging_gives_sorted_strings_with_their_common_prefixes():
    random = np.random.default_rng(2)
    strings = [bytes(random.integers(97, 99, random.integers(1, 12))) for _ in range(300)]
    runs = [packing_run for i in range(5) if (packing_run := repeated_passages.front_coded(sorted(strings[i::5])))]
    merged = list(repeated_passages.merge_runs(runs))
    assert [s for *_, s in merged] == sorted(strings)
    for (*_, a), (_, _, shared, b) in zip(merged, merged[1:], strict=False):
        assert shared == len(os.path.commonprefix([a, b]))


def test_tokenizer_other_than_byte_level_is_refused():
    definition = json.loads(tokenizer_definition()) | {"pre_tokenizer": None}
    with pytest.raises(ValueError):
        packing.WordCachedTokenizer(json.dumps(definition))
