"""Site boilerplate: ratios per host on small pages."""

from shoptide.llm import boilerplate as b


def page(*lines):
    return "<html><script>var p='<p>no</p>'</script><style>p{}</style>" + "".join(f"<p>{x}</p>" for x in lines) + "</html>"


def test_lines_repeated_over_a_site_go(spark, scratch_dir):
    rows = [(i, f"https://Shop.example/{i}", page("menu <b>home</b>", f"text {i}", "menu home"), "x") for i in range(10)]
    rows += [(10 + i, f"https://other.example/{i}", page("menu home" if i == 0 else f"own {i}", f"more {i}"), "x") for i in range(10)]
    rows += [(20, "https://tiny.example/", page("a", "b"), "x"), (21, "https://tiny.example/2", page("a", "c"), "x")]
    rows += [(22, None, page("menu home"), None), (23, "not a url %%", page("menu home"), None), (24, "https://shop.example/n", None, None), (25, "https://shop.example/e", "", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string, host string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = {r.page_id: r for r in b.page_text(spark, scratch_dir).collect()}
    assert len(got) == len(rows)
    assert all(got[i].text == f"text {i}" and got[i].n_dropped == 2 for i in range(10))
    assert got[10].text == "menu home\nmore 0"  # one page in ten of that host
    assert got[20].text == "a\nb" and got[22].text == got[23].text == "menu home"
    assert got[24].text == got[25].text == "" and got[24].n_lines == 0


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert b.page_text(spark, scratch_dir).count() == 0
