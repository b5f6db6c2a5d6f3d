import itertools

import numpy as np
import pytest

from tradescope.llm import extraction


@pytest.mark.parametrize("page, text", [
    ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two&nbsp;<b>three</b><p>Four<br>five.</article><footer>© x</footer>",
     "A & B\nOne two three\nFour five."),
    ("<script>var a = '<p>no</p>'</script><!-- <p>no</p> --><article><style>p{}</style><p title='a > b'>Yes &lt;b&gt;.</p></article>",
     "Yes <b>."),
    ("<main><h1>Title</h1><p>Text of some length.</p><form><p>Name</p></form></main><aside><p>Other things here.</p></aside>",
     "Title\nText of some length."),
    ("<article><p>Text that goes on.</p></article><div id='comments'><p>I don't agree with this at all.</p></div>", "Text that goes on."),
    ("<nav><a href=/>Home</a></nav><article><h1>Plan</h1><p>The plan was shown to all members today.</p>"
     "<p><a href=/x>The minister said that the plan would start in March.</a></p><svg/><p>Nobody in the room had asked about it.</p>"
     "<ul><li><a href=/y>First report of the year</a></li><li><a href=/z>Second report of the year</a></li></ul></article>"
     "<aside><ul><li><a href=/>Other news</a></li></ul></aside>",
     "Plan\nThe plan was shown to all members today.\nThe minister said that the plan would start in March.\n"
     "Nobody in the room had asked about it.\nFirst report of the year\nSecond report of the year"),
    ("", ""), ("<nav>", ""),
])
def test_main_text(page, text):
    assert extraction.train().main_text(page) == text


def test_labelled_layouts_are_learned():
    model = extraction.train()
    right = [model._viterbi([sum(model.weights[f] for f in b.features) for b in blocks]) == labels
             for blocks, labels in extraction.labelled_pages()]
    assert np.mean(right) > 0.95


def test_inference_matches_enumeration():
    chance = np.random.default_rng(1)
    scores, pairs = chance.normal(size=6), chance.normal(size=(2, 2))
    value = {labels: sum(s for s, l in zip(scores, labels) if l) + sum(pairs[a, b] for a, b in itertools.pairwise(labels))
             for labels in itertools.product((0, 1), repeat=6)}
    assert tuple(extraction.Extractor({}, pairs)._viterbi(scores.tolist())) == max(value, key=value.get)
    total = sum(map(np.exp, value.values()))
    alone, _ = extraction._expected(scores[None], pairs, np.ones((1, 6), bool))
    assert np.allclose(alone[0], [sum(np.exp(v) for labels, v in value.items() if labels[t]) / total for t in range(6)])


def test_pages_with_missing_and_very_long_html(spark):
    long = "<article>" + "<p>Some words here.</p>" * 20_000 + "</article>"
    rows = [(1, "u", None, "t"), (2, None, "", "t"), (3, "u", long, "t"), (4, "u", "<a " * 50_000, "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in extraction.extract(pages).collect()}
    assert (found[1].text, found[1].n_chars, found[2].text, found[2].url) == ("", 0, "", None)
    assert found[3].text == "\n".join(["Some words here."] * 20_000) and found[3].n_chars == len(found[3].text)
    assert extraction.extract(pages.limit(0)).count() == 0
