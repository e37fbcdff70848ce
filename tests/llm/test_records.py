"""Archives, searches, conversations and pages against brute force and round trips.

All pages, turns and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from wick.llm import chat, html_text, vector_search, warc


def test_archives_round_trip(spark, scratch):
    quoted = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    payloads = [None, "", "short", "short", "é" * 900, "é" * 900, quoted, "WARC/1.1\r\n", "a\r\n\r\n",
                quoted * 60, "long 😀 line\n" * 400, "b" * 1000 + "\r\n\r\nWARC/1."]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x.example/{i}\r\n", p)
                                   for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string")
    warc.write_archives(warc.plan_records(pages), f"{scratch}/warc", chunk_chars=500)
    archived = warc.read_archives(spark, f"{scratch}/warc")
    assert archived.agg(F.max(F.length("payload"))).first()[0] <= 500
    found = {r.record_id: r for r in warc.summarise(archived).collect()}
    assert len(found) == len(payloads)
    for i, payload in enumerate(payloads):
        data, record = (payload or "").encode(), found[f"<urn:page:{i}>"]
        assert (record.bytes, record.digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert record.refers_to == ("<urn:page:5>" if i == 4 else None)


def test_top_k_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = [(int(i), [float(x) for x in rng.normal(size=6)]) for i in range(400)]
    vectors[100:200] = [(i, vectors[0][1]) for i in range(100, 200)]  # ties
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 6), (1150, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "id long, raw array<double>").select(
        "id", vector_search.quantised(F.col("raw")).alias("vector")).where("vector is not null")
    found = vector_search.top_k(table, table.where("id % 50 = 0"), 5)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect())
    ids = np.arange(400)
    matrix = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    want = []
    for query in range(0, 400, 50):
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        want += [(query, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert got == want


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", 1, None, "user", "q", 1.0), ("t", 2, 1, "assistant", "bad", 0.0),
            ("t", 3, 1, "assistant", "good <|im_end|> <\\| \\", 5.0), ("t", 4, 3, "user", None, 4.0),
            ("t", 5, 2, "user", "x", 0.0), ("u", 1, 7, "user", "parent is missing", None),
            ("c", 1, 2, "user", "cycle", 1.0), ("c", 2, 1, "user", "cycle", 1.0),
            *[("deep", i, i - 1 or None, "user", str(i), 0.0) for i in range(1, 40)]]
    messages = spark.createDataFrame(rows, "tree string, id long, parent long, role string, "
                                           "text string, score double")
    found = {r.tree: r for r in chat.format_conversations(messages).collect()}
    assert found.keys() == {"t", "u", "deep"}
    assert chat.parse(found["t"].formatted) == [("user", "q"), ("assistant", rows[2][4]), ("user", "")]
    span, = found["t"].loss_spans
    text = found["t"].formatted[span.start:span.start + span.length]
    assert "<|" not in text and chat.unescape(text) == rows[2][4]
    assert [t for _, t in chat.parse(found["deep"].formatted)] == [str(i) for i in range(1, 40)]
    assert chat.format_conversations(messages.where("false")).count() == 0


def test_main_text_of_made_up_pages(spark):
    story = "<h1>Big&nbsp;News</h1><p>One <b>t</b>wo &amp; three<p>four\n five<ul><li>six</ul>"
    around = ("<head><title>T</title><script>var a='</p>';</script></head><nav><a>Menu</a></nav>"
              "<div class='cookie-notice'>We use cookies</div>{}<form>Name <input></form>"
              "<section id=comments><p>First!</p></section><footer>(c)</footer>")
    want = "Big News One two & three four five six"
    pages = [around.format(f"<article>{story}</article>"), around.format(f"<div id=x>{story}</div>"),
             None, "", "<", "plain text", "<!-- open", "<p " * 2000]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    texts = html_text.extract(table, html_text.learn_weights(table.select("html")))
    got = {r.doc.page_id: r.text for r in texts.collect()}
    assert [got[i] for i in range(7)] == [want, want, "", "", "<", "plain text", ""]


def test_long_unmarked_story_wins_over_a_marked_teaser():
    story = " ".join(f"word{i}" for i in range(300))
    teaser = "<article><p>Read our other story</p></article>"
    assert html_text.main_text(f"<body>{teaser}<div><p>{story}</p></div></body>") == story
    assert html_text.main_text(f"<body><div><p>{story}</p></div>{teaser}</body>") == story
    marked = f"<body><div>Some words before</div><article><p>{story}</p></article><p>and after</p></body>"
    assert html_text.main_text(marked) == story


def test_layout_wrappers_with_unwanted_names_keep_their_text():
    story = " ".join(f"word{i}" for i in range(60))
    widget = "<div class='sidebar'>Most read today</div>"
    for page in (f"<article><p>{story}</p></article>", f"<div><p>{story}</p></div>"):
        wrapped = f"<body><div class='page has-sidebar'>{widget}{page}{widget}</div></body>"
        assert html_text.main_text(wrapped) == story


def test_turns_without_a_conversation_are_left_out(spark):
    # All turns are made up for the test.
    turns = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi"), (None, 0, "user", "lost"),
             (None, 1, "assistant", "words")]
    found = chat.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in found] == [(1, 2, 2)]


def test_reader_comments_are_cut_at_any_length():
    story = " ".join(f"word{i}" for i in range(120))
    reply = " ".join(f"opinion{i}" for i in range(140))
    for comments in (f"<section id='comments'><p>{reply}</p></section>",
                     f"<ol class='comment-list'><li><article class='comment-body'>{reply}</article></ol>",
                     f"<div class='wide comments-area'><article><p>{reply}</p></article></div>"):
        assert html_text.main_text(f"<article><p>{story}</p></article>{comments}") == story
        assert html_text.main_text(f"<body class='comments-open'><main>{story}</main>{comments}</body>") == story
    unmarked = f"<div><p>{story}</p></div><section id='comments'><p>{reply}</p></section>"
    assert html_text.main_text(unmarked) == story
    assert html_text.main_text(f"<div class='page has-comments'>{unmarked}</div>") == story


def test_no_weights_without_pages(spark):
    assert html_text.learn_weights(spark.createDataFrame([], "html string"))["word"] > 0
