"""Links of items inside a container, with expected values written by hand."""

from __future__ import annotations

from shoplens.operators.links import links_of


def hrefs(html: str) -> list[str]:
    return [link["href"] for link in links_of(html, "nav", "li")]


def test_items_without_end_tags_keep_their_links():
    assert hrefs("<nav><ul><li><a href=1>a</a><li><a href=2>b</a><a href=x>c</a><li><a href=3>d</a></ul></nav>") == ["1", "2", "3"]


def test_nested_items_have_links_of_their_own():
    page = "<nav><ul><li><a href=1>a</a><ul><li><a href=2>b</a></li><li><a href=3>c</a></ul></li><li>none</li></ul></nav>"
    assert hrefs(page) == ["1", "2", "3"]


def test_a_link_after_a_nested_list_belongs_to_the_outer_item():
    assert hrefs("<nav><ul><li><ul><li><a href=1>a</a></ul><a href=2>b</a></li></ul></nav>") == ["1", "2"]
