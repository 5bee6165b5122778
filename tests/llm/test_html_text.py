from lowrank.llm.html_text import page_text, visible_text


def test_blocks_lists_and_unclosed_tags():
    page = """<html><head><title>no</title></head><body><h1>Big &amp;  bold</h1><p>one<br>two<p>three <b>four
    <ul><li>a<li>b<ol><li>x<li>y</ol></ul><div hidden>no</div><span style="display: none">no</span>
    <script>var t = "</p>";</script><pre> keep
      this</pre>tail"""
    assert page_text(page) == "Big & bold\n\none\ntwo\n\nthree four\n\n- a\n- b\n  1. x\n  2. y\n\n keep\n      this\n\ntail"


def test_table_columns_line_up():
    page = "<table><caption>T</caption><tr><th>name<th>n<tr><td>long name<td>1<tr><td colspan=2>both<td>z</table>"
    assert page_text(page) == "T\nname       n\nlong name  1\nboth          z"


def test_blocks_inside_preformatted_text():
    page = "<div><pre>a  b<br>c\n<table><tr><td>x<td>y</table>  d\n<ul><li>one<li>two</ul><pre>  in</pre></pre></div>end"
    assert page_text(page) == "a  b\nc\n\nx  y\n\n  d\n\n- one\n- two\n\n  in\n\nend"
    assert page_text("<div><pre>open<ol><li>kept</ol></div><p>after") == "open\n\n1. kept\n\nafter"


def test_odd_pages():
    deep = "<div>" * 50_000 + "core" + "</div>" * 10
    assert [page_text(x) for x in (None, "", "plain < text", "</b>a</td>", "<a href='x", deep, "<td>lone")] == [
        "", "", "plain < text", "a", "<a href='x", "core", "lone"]


def test_every_row_returns(spark):
    pages = spark.createDataFrame([(1, None, "<p>a", 5), (1, "u", None, 6), (None, "u", "b", 7)],
                                  "page_id long, url string, html string, text int")
    assert sorted((r.text, r.n_chars) for r in visible_text(pages).collect()) == [("", 0), ("a", 1), ("b", 1)]
