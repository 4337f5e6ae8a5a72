"""Page and vector operators on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from closingbell.llm.page_template import extract, main_text, read_page
from closingbell.llm.projection_dedup import near_vectors
from closingbell.llm.projection_search import build, nearest, search


def test_main_text_without_what_surrounds_it(spark):
    page = (
        "<html><head><title>t</title></head><body class='has-sidebar'><nav><a>menu</a></nav><div id='cookie-notice'>cookies</div>"
        "<article><h1>A &amp; {n}</h1><p>Story&nbsp;{n}<br>goes  <b>o</b>n<p>End {n}</p><p>Read our other stories</p><div class='comments'><p>reader</p></div></article>"
        "<aside>more</aside><footer>foot</footer><script>if (a < b) '</p>'</script>"
    )
    rows = [(n, f"https://Site.example/{n}", page.replace("{n}", f"no{n}")) for n in range(12)]
    rows += [(20, None, None), (21, "https://other.example/", page.replace("{n}", "x")), (22, "bad", "plain &lt;text&gt;"), (23, None, "<p>open <!-- never closed")]
    got = {r.page_id: r for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # what every page of a host repeats is its template
    assert got[3].text == "A & no3\n\nStory no3 goes on\n\nEnd no3" and got[3].n_chars == len(got[3].text)
    assert got[21].text.endswith("End x\n\nRead our other stories")
    assert (got[20].text, got[22].text, got[23].text) == ("", "plain <text>", "open")


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><main><p>Story</p></main><div class='sidebar'>more</div></div>",
        "<div class='page-with-sidebar'><nav>menu</nav><article class='post tag-search'><p>Story</p></article></div>",
        "<form id='page'><article><p>Story</p><div class='comments'><article>reader</article></div></article></form>",
        "<main><p>Story</p><div class='comments'><article>reader</article></div></main>",
        "<nav>menu</nav><div class='page-with-sidebar'><p>Story</p></div>",
    ],
)
def test_elements_around_the_article_are_not_aside(page):
    assert main_text(read_page(page)) == "Story"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><p>Intro</p><svg/><p>Rest</p></article>", "Intro\n\nRest"),
        ("<article><p>Intro</p><svg class='a>b' /><p>Rest</p><svg><text>no</text></svg></article>", "Intro\n\nRest"),
        ("<article><title-bar>Hello</title-bar><p>B</p></article>", "Hello\n\nB"),
        ("<article><p>A</p><script src='x'/>no</script><p>B</p></article>", "A\n\nB"),
    ],
)
def test_article_text_that_looks_like_something_else(page, text):
    assert main_text(read_page(page)) == text


def test_odd_pages_leave_a_host_its_template(spark):
    page = "<html><body><div><p>Our menu</p></div><div><p>Story {n}</p></div><div><p>All rights reserved</p></div></body></html>"
    odd = [None, "", "<html><body><h1>Not found</h1></body></html>", "<p>All rights reserved</p><p>Our menu</p>"]
    rows = [(n, f"https://site.example/{n}", html) for n, html in enumerate([page.replace("{n}", str(n)) for n in range(20)] + odd)]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[n] for n in range(20)] == [f"Story {n}" for n in range(20)]
    assert (got[20], got[21], got[22]) == ("", "", "Not found")


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((40, 16))
    rows = [c + 0.05 * random.standard_normal(16) for c in centres for _ in range(10)] + [centres[0]] * 30
    data = [(i, [float(x) for x in np.float32(r)]) for i, r in enumerate(rows)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15]]
    data += [(len(data) + i, v) for i, v in enumerate(odd)]
    matrix = np.array([r for _, r in data[:-4]])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return spark.createDataFrame(data, "vec_id long, embedding array<float>"), matrix @ matrix.T


def test_links_between_vectors_match_brute_force(vectors):
    table, cosines = vectors
    got = {r.vec_id: r for r in near_vectors(table, block=64).collect()}
    linked = cosines >= 0.95
    component = np.arange(len(linked))
    for _ in range(20):
        component = np.array([component[row].min() for row in linked])
    for i, row in enumerate(linked):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (row.sum() - 1, component[i], component[i] == i)
    assert all((got[i].n_links, got[i].kept) == (0, True) for i in range(len(linked), len(linked) + 4))


def test_isolated_pairs_in_a_dense_group_are_linked(spark):
    random = np.random.default_rng(2)
    rows = np.sqrt(0.9) * np.eye(256)[0] + np.sqrt(0.1 / 256) * random.standard_normal((1500, 256))
    rows[1:200:2] = rows[0:200:2] + np.sqrt(0.08 / 256) * random.standard_normal((100, 256))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in near_vectors(table, passes=4, window=8).collect()}
    assert linked.sum() - len(rows) >= 150
    assert [got[i] for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()


def test_nearest_vectors_match_brute_force(vectors):
    table, cosines = vectors
    got = {(r.query_id, r.rank): r for r in nearest(table, table.where("vec_id % 7 = 0"), 5, block=100, batch=20).collect()}
    hits = total = 0
    for q in range(0, len(cosines), 7):
        others = [i for i in np.lexsort([np.arange(len(cosines)), -cosines[q].round(12)]) if i != q][:5]
        found = [got[q, k].vec_id for k in range(1, 6)]
        assert [got[q, k].score for k in range(1, 6)] == pytest.approx(sorted((cosines[q, i] for i in found), reverse=True))
        hits, total = hits + len(set(others) & set(found)), total + 5
    assert hits >= 0.9 * total and (len(cosines) // 7 + 1) * 5 >= len(got) >= total


def test_of_many_copies_the_smallest_ids_are_nearest(spark):
    random = np.random.default_rng(4)
    ids = random.permutation(1500)
    rows = np.where(ids[:, None] < 1000, random.standard_normal(16), random.standard_normal((1500, 16)))
    table = spark.createDataFrame([(int(i), r.tolist()) for i, r in zip(ids, rows, strict=True)], "vec_id long, embedding array<double>")
    got = sorted((r["rank"], r.vec_id) for r in nearest(table, table.where("vec_id = 2")).collect())
    assert got == [(1, 0), (2, 1), (3, 3), (4, 4), (5, 5)]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    query = unit[ids == 501][0]
    near, _ = search(build(unit, ids, 8), query, 501, 5, 26.0)
    assert near.tolist() == [0, 1, 2, 3, 4]
