"""Page operators on small pages made up for the test."""
import base64
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stationlake.llm import html, queries, urls, warc


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("a &amp; <b>b</b>\n c", "a & b c"),
    ("<title>t</title><style>x</style><script>'</p>'</script><p>one<p>two<div>three</div>four<br>five", "one\n\ntwo\n\nthree\nfour\nfive"),
    ("<p hidden>no</p><p style='display: none'>no</p><template>no</template>yes<!-- no -->", "yes"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>e", "- a\n- b\n\n  3. c\n  4. d\n\ne"),
    ("<table><tr><th>k<th>value<tr><td>long key<td>1</table>", "k         value\nlong key  1"),
    ("<table><caption>c</caption><tr><td colspan=2>a<td>b<tr><td>1<td>2<td>3</table>", "c\na     b\n1  2  3"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("<div>" * 5000 + "deep", "deep"), ("<", "<"),
    ("<div>" * 1000 + "<script>secret()</script><p style='display:none'>hidden</p>ok", "ok"),
    ("<b>" * 20000 + "<p>a</p><p>b" + "</b>" * 20000, "a\n\nb"),
    ("<ul><li>" * 2000 + "x<table><tr><td>" * 2000 + "y", None),
    ("<table><tr><td rowspan=2>a<td>b<td rowspan=3>c<tr><td>d<tr><td>e<td>f<tr><td>g<td>h<td>i</table>",
     "a  b  c\n   d\ne  f\ng  h  i"),
    ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p><ul><li>no</ul></div>", "yes"),
    ("<div style='visibility:visible'>a<i style='visibility:collapse'>no<b>no</b></i></div>", "a"),
    ("<pre>a<div>b</div><div>c</div>d<span>e\n</span><p>f</pre>", "a\nb\nc\nde\nf"),
])
def test_visible_text(page, text):
    found = html.visible_text(page)
    assert found == text if text is not None else found.count("x") == 2000 and found.endswith("y")


@given(st.lists(st.sampled_from(["<p>", "</p>", "<table>", "</table>", "<tr>", "<td>", "</td>", "<li>", "<ul>", "</ul>", "<br>", "w ", "<![", "<!--", "&#0;"])))
def test_any_markup_keeps_its_words(parts):
    page = "".join(parts)
    if "<!" not in page:
        # A character reference to nothing is shown as a mark, which joins the word behind it.
        assert html.visible_text(page).replace("\ufffd", "").replace("- ", "").split().count("w") == parts.count("w ")
    else:
        html.visible_text(page)


def test_text_of_a_table_of_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (2, None, "old"), (2, "<b>b</b>", None)], "page_id long, html string, text string")
    found = html.extract_text(pages)
    assert found.columns == ["page_id", "html", "text"]
    assert [r["text"] for r in found.orderBy("page_id", "html").collect()] == ["a", "", "b"]
    assert html.extract_text(pages.limit(0)).count() == 0


def test_warc_round_trip(spark, scratch_dir):
    pages = [(3, "http://a/\r\nx: y", "same"), (1, "http://b/é", "same"), (2, None, None), (5, "u", ""), (4, "u", "é" * 100_000), (1, "again", "same")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    digest = {h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode() for _, _, h in pages}
    first = {"same": 1, None: 2, "": 2}
    want = sorted((i, len((h or "").encode()), digest[h], "revisit" if first.get(h, i) != i else "response",
                   first[h] if first.get(h, i) != i else -1) for i, _, h in pages)
    found = warc.read_records(index, f"{scratch_dir}/warc").na.fill(-1).collect()
    assert sorted(map(tuple, found)) == want
    some = warc.read_records(index.where("page_id = 4"), f"{scratch_dir}/warc").collect()
    assert [r["payload_bytes"] for r in some] == [200_000]


def test_url_rules_and_model(spark):
    known = [f"http://{'good' if i % 2 else 'spam'}{i}.{'org' if i % 2 else 'com'}/{'news' if i % 2 else 'pills'}/{i}" for i in range(200)]
    new = ["http://x.net/news/1", "http://x.net/pills/1", "HTTP://A.B.ORG/Q?x", "http://org", "http://aorg/", "none", None]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(new + known)], "page_id long, url string, rule string")
    found = urls.judge_urls(pages, ["org/"], ["com/", "b.org/"]).orderBy("page_id").limit(7).collect()
    assert [(r["host"], r["path"], r["rule"]) for r in found] == [
        ("x.net", "/news/1", None), ("x.net", "/pills/1", None), ("a.b.org", "/Q", "b.org/"), ("org", "", None), ("aorg", "/", None),
        ("", "", None), ("", "", None)]
    assert [r["verdict"] for r in found[:3]] == ["allow", "block", "block"]
    assert urls.judge_urls(pages.limit(0), ["org/"], ["com/"]).count() == 0


def test_rules_of_page_urls(spark, sf001):
    rules = ["org/", "com/fr/", "example.org/es/", "example.org/en/1", "com/de/"]

    def rule_of(host, path):
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        return max(fits, key=len, default=None)

    found = queries.url_verdicts(spark, sf001).collect()
    assert {r["rule"] for r in found} == {None, *rules}
    assert [r["rule"] for r in found] == [rule_of(r["host"], r["path"]) for r in found]


def test_url_model_tells_digits_after_a_path(spark):
    known = [f"http://{'good.org' if i % 2 else 'spam.com'}/en/{1 + i % 2}{i // 2 * 7919 % 1000:03}" for i in range(400)]
    new = [f"http://x.net/en/{d}{i:03}" for d in (1, 2) for i in (111, 222, 345, 907)]
    pages = spark.createDataFrame(list(enumerate(new + known)), "page_id long, url string")
    found = urls.judge_urls(pages, ["org/"], ["com/"]).where("page_id < 8").orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["block"] * 4 + ["allow"] * 4
