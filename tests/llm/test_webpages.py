"""Main texts of made-up web pages."""

from __future__ import annotations

from colloquy.llm import webpages


def page(title: str, lines: list[str], element: str = "article") -> str:
    body = "".join(f"<p>{line}</p>" for line in lines)
    return (
        '<html><head><title>x</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
        f'<div class="cookie-notice">We use cookies</div><p>Made with care</p><{element}><h1>{title}</h1>{body}</{element.split()[0]}>'
        '<section class="comments"><p>Nice!</p></section><aside>More</aside><footer>&copy; us</footer></body></html>'
    )


def test_articles_are_found_with_and_without_their_element(spark):
    names = "one two three four five six seven eight".split()
    marked = [(i, "https://a.example/x", page(n, [f"{n} &amp;  <b>more</b>\n text", f"last {n}"])) for i, n in enumerate(names)]
    plain = [(i + 10, "https://b.example/x", page(n, [f"{n} " * 40, f"last {n}"], 'div class="story"')) for i, n in enumerate(names)]
    odd = [(90, None, None), (91, "https://a.example/", ""), (92, "nonsense", "<article><p>cut <b>short")]
    rows = spark.createDataFrame([*marked, *plain, *odd], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in webpages.extract(rows).collect()}
    for i, n in enumerate(names):
        assert found[i] == f"{n}\n{n} & more text\nlast {n}"
        assert found[i + 10] == f"{n}\n{' '.join([n] * 40)}\nlast {n}"
    assert (found[90], found[91], found[92]) == ("", "", "cut short")


def test_texts_repeated_within_articles_stay(spark):
    names = "one two three four five six seven eight".split()
    recipes = [(i, f"https://{h}.example/{i}", page(n, ["Ingredients", f"{n} " * 40], e)) for h, e in (("a", "article"), ("b", 'div class="story"')) for i, n in enumerate(names)]
    copies = [(i, f"https://c.example/{i}", page("Same", ["story"]) + " " * i) for i in range(8)]
    rows = spark.createDataFrame([*recipes, *copies], "page_id long, url string, html string")
    for r in webpages.extract(rows).collect():
        n = names[r["page_id"]]
        assert r["text"] == ("Same\nstory" if "c.example" in r["url"] else f"{n}\nIngredients\n{' '.join([n] * 40)}")


def test_wrappers_have_slots_repeats_and_optional_parts():
    found = webpages.infer([page("a", ["b"] * 3), page("c", ["d"] * 5), page("e", ["f", "g"]).replace("<aside>More</aside>", "")])
    assert "(<p>#</p>)+" in found.expression
    assert "<aside>?" in found.expression
    assert "Home" in found.expression and "<h1>#</h1>" in found.expression


def test_headings_and_sections_keep_their_text_whatever_they_are_called():
    kept = '<h2 id="search">Search</h2><p id="comments">How it works.</p><div class="related-work"><h3 class="notice">Related work</h3><p>Trees.</p></div>'
    gone = '<div class="related-posts">More</div><div id="ad-slot-1">Buy</div><ul class="share">Share</ul><p class="advert">Buy more</p><div class="cookie_notice">OK?</div>'
    assert webpages.main_text(f"<nav>Home</nav><article>{kept}{gone}</article>") == "Search\nHow it works.\nRelated work\nTrees."


def test_the_wrapper_tells_articles_from_marked_links_to_other_stories(spark):
    names = "one two three four five six seven eight".split()
    # Made-up pages: only the links to other stories are marked as articles.
    cards = "".join(f"<article><a href='/{n}'>{n}</a></article>" for n in names)
    rows = [(i, f"https://a.example/{i}", page(n, [f"{n} " * 40], 'div class="story"').replace("<footer>", f"<div>{cards}</div><footer>")) for i, n in enumerate(names)]
    found = webpages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"{n}\n{' '.join([n] * 40)}" for i, n in enumerate(names)}
