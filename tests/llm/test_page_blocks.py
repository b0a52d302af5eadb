"""Pages whose names mislead or say nothing, and broken pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from skyledger.llm import main_text

BODY = "<h1>Lime</h1><p>Lime mortar sets slowly and stays a little soft for years.</p><p>Walls may move.</p>"
TEXT = "Lime\nLime mortar sets slowly and stays a little soft for years.\nWalls may move."
MENU = "<nav><a href=/>Home</a></nav>"


@pytest.mark.parametrize(
    ("page", "more"),
    [
        (f'{MENU}<a name="top"><article>{BODY}</article><footer>All rights</footer>', ""),
        (f'<form id="aspnetForm"><div class="menu"><a href=/>Home</a></div><article>{BODY}</article><footer>All rights</footer></form>', ""),
        (f'{MENU}<article>{BODY}<form><p>Write a comment</p></form></article>', ""),
        (f"{MENU}<article>{BODY}<p><a href=x>The whole report on old walls</a></p></article>", "\nThe whole report on old walls"),
        (f'{MENU}<article>{BODY}<section class="discussion"><p>Both walls moved by an inch.</p></section></article>', "\nBoth walls moved by an inch."),
        (f"{MENU}<article>{BODY}</article><div>Copyright 2020 Lime Press</div>", ""),
        (f"<div><a href=/>Home</a></div><div><a href=/b>Books</a></div><div>{BODY}</div><div><a href=x>Next</a></div><div>Copyright 2020 Lime Press</div>", ""),
    ],
)
def test_articles_are_told_from_what_surrounds_them(page, more):
    assert main_text.main_text(f"<body>{page}</body>") == TEXT + more


def test_tree_asks_for_words_and_neighbours():
    asked, trees = set(), [main_text.block_tree()]
    while trees:
        split = trees.pop().split
        if split:
            asked.add(main_text.FEATURES[split[0]])
            trees += split[2:]
    assert {"words", "links", "words_after", "links_after"} <= asked


@pytest.mark.parametrize("part", ["<a ", "<a '", "<div>", "<div></x>", '<p class="', "<svg ", "<a href=x>y", "<b \"'>", "</"])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    start = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 10
