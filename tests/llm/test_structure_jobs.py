"""Word runs, conversation repair and page text against brute-force versions and hand-worked cases.

All texts, turns and pages are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random

from orderlens.llm import conversation_repair, page_text, word_runs


def _runs_by_definition(words):
    def smallest_period(a, b):
        return next(q for q in range(1, b - a + 1) if all(words[i] == words[i - q] for i in range(a + q, b)))

    found = set()
    for q in range(1, len(words) // 4 + 1):
        for matching, group in itertools.groupby(range(q, len(words)), lambda i: words[i] == words[i - q]):
            group = list(group)
            start, end = group[0] - q, group[-1] + 1
            if matching and end - start >= max(6, 4 * q) and smallest_period(start, end) == q:
                found.add((start, end - start, q))
    return sorted(found)


def test_word_runs_match_their_definition():
    draw = random.Random(1)
    for _ in range(800):
        letters = "abcd"[: draw.randint(1, 4)]
        piece = draw.choices(letters, k=draw.randint(1, 6))
        words = draw.choices(letters, k=draw.randint(0, 12)) + piece * draw.randint(0, 8) + draw.choices(letters, k=draw.randint(0, 9)) + piece * draw.randint(0, 5)
        assert word_runs.word_runs(words) == _runs_by_definition(words)
    assert word_runs.word_runs(["a"] * 5) == [] and word_runs.word_runs(["a"] * 6) == [(0, 6, 1)]


def test_word_run_table_has_a_row_per_document(spark):
    texts = [None, "", " \t\n", "one two " * 9, "x " + "ha " * 3000 + "y", "a b c", "a b c"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, runs string, collapsed string")
    rows = {r.doc_id: r for r in word_runs.summarize_word_runs(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for empty in (0, 1, 2):
        assert tuple(rows[empty])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert tuple(rows[3])[1:] == (1, 0, 18, 2, 9000, digest("0,18,2\n"), digest("one two"))
    assert tuple(rows[4])[1:] == (1, 1, 3000, 1, 3_000_000, digest("1,3000,1\n"), digest("x ha y"))
    assert rows[5].collapsed_sha256 == rows[6].collapsed_sha256 == digest("a b c")
    assert word_runs.summarize_word_runs(docs.limit(0)).count() == 0


def _cheapest_by_search(symbols):
    """All edit strings of bounded length, tried one after the other."""
    best = (3 * len(symbols), "D" * len(symbols))

    def go(at, state, cost, letters):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(symbols) and state in "-a":
            best = min(best, (cost, letters))
        other = "a" if state == "u" else "u"
        if len(letters) < 2 * len(symbols) + 3:
            go(at, other, cost + 2, letters + "I")
        if at < len(symbols):
            more, role = symbols[at].isupper(), symbols[at].lower()
            if role != "x":
                if role + state in ("s-", "u-", "us", "ua", "au"):
                    go(at + 1, role, cost + more, letters + "K")
                go(at + 1, other, cost + 2 + more, letters + "R")
            go(at + 1, state, cost + 3, letters + "D")

    go(0, "-", 0, "")
    return best


def test_edits_are_cheapest_and_least():
    draw = random.Random(2)
    for _ in range(500):
        symbols = "".join(draw.choices("suaUASxo", weights=[1, 4, 4, 1, 1, 1, 2, 1], k=draw.randint(0, 6)))
        runs = [(len(list(group)), symbol) for symbol, group in itertools.groupby(symbols)]
        assert conversation_repair.cheapest_edits(runs) == _cheapest_by_search(symbols)
    cost, edits = conversation_repair.cheapest_edits([(1_000_001, "u")])
    assert cost == 1_000_002 and len(edits) == 1_000_002


def _report_row(turns):
    """A conversation's report, straight from the rules."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", hashlib.md5((t[2] or " ").encode()).hexdigest()))
    turns = [(n, role or " ", " " if text is None else text) for n, role, text in turns]
    counts, seen, symbols = dict(blank=0, duplicate=0, truncated=0), set(), ""
    for _, role, text in turns:
        visible = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, audit = _cheapest_by_search(symbols)
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    lines, last, left = [], "", iter(turns)
    for edit in audit:
        role, text = next(left)[1:] if edit != "I" else ("", "")
        if edit in "IR":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            last = role[:1]
            lines.append(f"{role}:{text}")
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_conversation_report_follows_the_rules(spark):
    draw, rows = random.Random(3), []
    texts = ["Yes.", "Yes.", "No", "", None, " \n", "Why? \t", "ok", "é!", "long " * 4000 + "."]
    for conv_id in range(120):
        turn = 0
        for _ in range(draw.randint(1, 6)):
            turn += draw.choice([0, 1, 1, 1, 3])
            row = (conv_id, draw.choice([None, turn, turn, turn, turn]), draw.choice(["user", "assistant", "assistant", "system", "tool", None]), draw.choice(texts))
            rows += [row] * draw.choice([1, 1, 1, 1, 3])
    rows = [row for row in rows if sum(r[0] == row[0] for r in rows) <= 8]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*{r[0] for r in rows}, 999]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.conversation_report(turns, ids).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {i: _report_row([r[1:] for r in rows if r[0] == i]) for i in found}
    assert conversation_repair.conversation_report(turns.limit(0), ids.limit(0)).count() == 0


def test_repaired_turns_can_be_written_out(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."), (2, 0, "user", " ")],
                                  "conv_id long, turn long, role string, text string")
    audits = conversation_repair.audit_conversations(turns)
    assert {r.conv_id: r.audit for r in audits.collect()} == {1: "KIKK", 2: "D"}
    rows = conversation_repair.repair_conversations(turns, audits).orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in rows] == [(1, 0, "user", "Hi."), (1, 1, "assistant", ""), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Yes.")]


ARTICLE = """<!doctype html><html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/a>b">Menu</a></ul></nav><div class="ad">Buy</div>
<article class="post"><h1>A &amp; B</h1><p><b>One&nbsp;two
 three<br>four<p>Ti<i>n</i>y &lt;b&gt; 1 < 2</p><div class="share-box">Share</div><form>Name</form>
<section id="comments"><article>First!</article></section></article><footer>&copy; me</footer>"""


def test_article_elements_are_taken_without_what_is_around():
    assert page_text.main_text(ARTICLE) == "A & B\nOne two three four\nTiny <b> 1 < 2"
    assert page_text.main_text("") == page_text.main_text("<article></article><p>x") == ""
    assert page_text.main_text("plain <p>text") == "plain\ntext"


def test_templates_tell_articles_from_frames(spark):
    """Pages without an article element: the frame stands on each page, and the content fills one element."""
    def page(i):
        items = "".join(f"<li>Item {i} {k}" for k in range(i % 3 + 1))
        return (f"<body><div class=top>Welcome to us</div><div class=x><h2>Story {i}</h2><p>{f'Word{i} ' * 40}</p><p>Follow us</p></div>"
                f"<div class=y><ul>{items}</ul></div><div class=z>All rights</div>")

    rows = [(i, "http://A.example/x", page(i), "m") for i in range(9)] + [(9, None, None, "m"), (10, "http://one.example", "<p>Only page</p>", "m"), (11, "odd", "", "m")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main string")
    found = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert found == {i: f"Story {i}\n{' '.join([f'Word{i}'] * 40)}" for i in range(9)} | {9: "", 10: "Only page", 11: ""}
    assert page_text.extract_main_text(pages.limit(0)).count() == 0
