"""The element tree used by page extraction, on made-up markup."""

from plantel.operators.dom import parse


def test_void_and_stray_end_tags():
    root = parse('<div class="a b"><br><img src=x><span>uno</span></p><span>dos</span></div>')
    div = root.find("div", ("a",))
    assert div.has_classes("a", "b") and not div.has_classes("c")
    assert [s.text() for s in div.find_all("span")] == ["uno", "dos"]


def test_unclosed_elements_close_at_parent_end():
    root = parse("<table><tr><td>1<td>2</tr><tr><td>3</table><p>after</p>")
    rows = list(root.find_all("tr"))
    assert len(rows) == 2
    assert root.find("p").text() == "after"


def test_text_joins_entities_and_skips_script():
    root = parse("<dd> Extremo&nbsp;derecho <br> Media&amp;punta <script>var x=1;</script></dd>")
    dd = root.find("dd")
    assert dd.stripped_strings() == ["Extremo\xa0derecho", "Media&punta"]
    assert dd.text(" ", strip=True) == "Extremo\xa0derecho Media&punta"
    assert "var" not in dd.text()


def test_next_sibling_skips_other_tags():
    root = parse('<div><span class="l">A:</span><b>x</b><span class="v">1</span></div>')
    label = root.find("span", ("l",))
    assert label.find_next_sibling("span", ("v",)).text() == "1"
    assert label.find_next_sibling("span", ("zz",)) is None


def test_broken_markup_never_raises():
    for html in ["<", "<<a", "</x></y>", "<a href='>", "&#99999999;", "<!-- open"]:
        parse(html)
