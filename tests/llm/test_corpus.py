"""Near duplicates, repeated passages, token counts, packing and HTML text against plain versions."""

import hashlib
import os
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from touchline.llm import html_extraction, near_duplicates, packing, repeated_passages, suffix_runs, token_counts


def edited(text: str, at: int) -> str:
    words = text.split()
    words[at] = "changed"
    return " ".join(words)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(0)
    for n in (3, 4, 7, 20, 63, 64, 65, 300, 1000):
        for _ in range(30):
            a = np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64))
            lost = int(rng.integers(0, n // 4 + 1))
            b = a[rng.permutation(len(a))[lost:]]
            if 4 * len(b) >= 3 * len(a) and lost:
                assert np.intersect1d(near_duplicates.signatures(a), near_duplicates.signatures(np.sort(b))).size


def test_texts_of_a_batch_are_encoded_one_at_a_time():
    batch = pd.DataFrame({"text": [f"{i} " * 100_000 for i in range(40)]})
    tracemalloc.start()
    found = [len(data) for _, new in repeated_passages._distinct(iter([batch, batch])) for _, _, data in new]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [len(t) for t in batch["text"]]
    assert most < 5 * max(found)


def test_wide_and_narrow_sketches_in_one_bucket():
    """A short text beside long ones leaves the sketches of these as wide as they were."""
    rng = np.random.default_rng(3)
    sizes = [100, 1900, 2000, 2100, 3000]
    sketches = [near_duplicates.coarse_sketch(near_duplicates.parity_sketch(rng.integers(0, 1 << 63, n).astype(np.uint64))) for n in sizes]
    width = np.array([len(s) for s in sketches])
    met = {}
    for least, i, sketch, rows in near_duplicates._by_width(pd.Series(sketches), width, 0, len(sizes)):
        for at in rows[:i]:
            if min(width[at], width[rows[i]]) == least:
                assert (at, rows[i]) not in met
                met[at, rows[i]] = sketch.shape[1] * 8
    assert met == {(1, 2): 256, (1, 3): 256, (1, 4): 256, (2, 3): 256, (2, 4): 256, (3, 4): 512}


def test_merged_runs_are_sorted():
    rng = np.random.default_rng(1)
    strings = [bytes(rng.integers(97, 99, rng.integers(0, 9)).astype(np.uint8)) for _ in range(200)]
    runs = [suffix_runs.read_run(*suffix_runs.write_run(sorted(strings[i::7]))) for i in range(7)]
    merged = [(n, s) for _, n, s in suffix_runs.merge_runs(runs)]
    assert [s for _, s in merged] == sorted(strings)
    assert all(n == len(os.path.commonprefix([a, b])) for (_, a), (n, b) in zip(merged, merged[1:]))


def test_token_counts_equal_the_best_of_all_segmentations():
    pieces = {"a": -2.0, "b": -2.5, "ab": -3.0, "aba": -6.0, "ba": -3.1, "bb": -9.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(s + pieces[word[-n:]], k - 1) for n in range(1, len(word) + 1) if word[-n:] in pieces for s, k in [best(word[:-n])]]
        s, k = best(word[:-1])
        return max(options or [(s - 19.0, k - 1)])

    words = ["", "a", "ab", "abab", "ababba", "bbb", "abc", "cc", "ba"]
    assert token_counts.count_tokens(words, pieces) == {w: -best(w)[1] for w in words}


def test_plan_without_waste():
    assert packing.plan_sequences({60: 2, 40: 1, 25: 1, 15: 1}, 100) == [([60, 40], 1), ([60, 25, 15], 1)]
    assert packing.plan_sequences({}) == []


def test_main_text():
    page = """<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>A  title</h1><p>First &amp; <b>bo</b>ld.<p>Second, longer paragraph.</article><div id=comments><p>Nice post!</p></div><footer>(c)</footer>"""
    assert html_extraction.main_text(page) == "A title First & bold. Second, longer paragraph."
    assert html_extraction.main_text(None) == html_extraction.main_text("<p></p>") == ""


def test_main_text_inside_wrappers():
    article = "<h1>A title</h1><p>First, and then some.</p><p>Second, longer paragraph.</p>"
    text = "A title First, and then some. Second, longer paragraph."
    comments = "<div id=comments><article><p>Nice post, I have read all of it, and twice!</p></article></div>"
    for page in (
        f'<div class="page has-sidebar"><article>{article}</article>{comments}</div>',
        f'<div class="layout sidebar-right"><main>{article}{comments}</main></div>',
        f'<a href="#a">Skip</a><div class="comments-open"><article>{article}</article></div>',
        f"<form action=x><nav>Home</nav><article>{article}</article><p>Log in</p></form>",
        f"<form action=x><nav>Home</nav><div>{article}</div></form>",
        f"<article>{article}<form>Your name, please: <input></form></article>{comments}",
    ):
        assert html_extraction.main_text(f"<html><body>{page}</body></html>") == text
    assert html_extraction.main_text(f"<nav><article>{article}</article></nav>") == ""


def test_main_text_keeps_lists_tables_and_captions():
    paragraph = "Some words, and more of them, that make a long paragraph. " * 7
    short = "<ul><li>Flour<li>Sugar</ul><table><tr><td>Oven<td>180</table><figure><img src=x><figcaption>The cake</figcaption></figure>"
    text = f"Cake {paragraph}Flour Sugar Oven 180 The cake {paragraph}".strip()
    article = f"<h1>Cake</h1><p>{paragraph}</p>{short}<p>{paragraph}</p>"
    menu = "<div><ul><li>Home<li>About</ul></div>"
    for page in (f"{menu}<article>{article}</article>", f"{menu}<main>{article}</main>", f"<div>{menu}<div>{article}</div>{menu}</div>", f"{menu}{article}{menu}"):
        assert html_extraction.main_text(f"<html><body>{page}</body></html>") == text


def test_main_text_of_broken_markup():
    article = "<article><p>First, and then some.</p></article>"
    for page, text in (
        (article + "<script>var x = 1", "First, and then some."),
        (article + "<!-- the rest > is hidden", "First, and then some."),
        (article + "<!-- and so is this", "First, and then some."),
        ('<article><p title="a > b">First<p title=">Second</article>', "First Second"),
        ("<p>1 < 2, and 3 < 4", "1 < 2, and 3 < 4"),
    ):
        assert html_extraction.main_text(page) == text, page


@pytest.mark.parametrize("part", ["x <y ", '<y a="b ', "<b>x</b>", "< ", "<!"])
def test_long_broken_pages_take_linear_time(part):
    begin = time.process_time()
    html_extraction.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - begin < 5


def fewest_sequences(pieces: tuple[int, ...], size: int) -> int:
    """By trying every place of every piece."""
    best = len(pieces)

    def place(at: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(pieces):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if pieces[at] <= room:
                place(at + 1, rooms[:i] + [room - pieces[at]] + rooms[i + 1 :])
        place(at + 1, [*rooms, size - pieces[at]])

    place(0, [])
    return best


def test_plans_take_the_fewest_sequences():
    rng = np.random.default_rng(5)
    cases = [(51, 46, 44, 36, 30, 29, 29, 14, 12)] + [tuple(rng.integers(8, 70, rng.integers(1, 10)).tolist()) for _ in range(300)]
    for pieces in cases:
        plan = packing.plan_sequences({n: pieces.count(n) for n in pieces}, 100)
        assert sorted(n for filling, k in plan for n in filling * k) == sorted(pieces)
        assert all(sum(filling) <= 100 for filling, _ in plan)
        assert sum(k for _, k in plan) == fewest_sequences(pieces, 100), pieces


def test_plans_of_many_pieces_end_soon():
    rng = np.random.default_rng(6)
    start = time.perf_counter()
    for low, high in ((1400, 2100), (2049, 4000), (1, 4096), (1000, 1100)):
        lengths, counts = np.unique(rng.integers(low, high, 20_000), return_counts=True)
        plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist())))
        assert sum(len(filling) * k for filling, k in plan) == 20_000
    assert time.perf_counter() - start < 60
