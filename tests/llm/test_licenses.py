import re

from tests.llm.rows import documents, prose
from tradescope.llm import licenses

TEXTS = {
    1: "Released under the MIT License.", 2: None, 3: "", 4: "the apache\nLICENSE, not the MIT-License; summit license",
    5: "GNU General Public License, version 3. General-public license", 6: "licensed under the Apache License, Version 2.0",
    7: prose(1, 30_000) + " mit license", 8: "Émit license mité license", 9: "MİT license",
}


def test_names_match_a_plain_search(spark):
    rows = {r.doc_id: r for r in licenses.scan_documents(documents(spark, TEXTS)).collect()}
    for i, text in TEXTS.items():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        found = [(place, label) for name, label in licenses.NAMES.items() for place in range(len(words))
                 if words[place:place + len(name.split())] == name.split()]
        places = [place for place, _ in found]
        assert (rows[i].n_words, rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].base_labels) == (
            len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found}))), text
        assert set(rows[i].base_labels.split(",")) <= set(rows[i].labels.split(",")) | {""}
    assert (rows[6].labels, rows[6].score, rows[2].score) == ("apache,apache-2.0", 1.0, 0.0)
    assert licenses.scan_documents(documents(spark, {})).count() == 0


def test_regions_of_a_template():
    automaton = licenses.Automaton("x", "You may <<optional>> freely <<end>> use <<any 2>> here")
    accepted = ["you may use here", "You may freely use here!", "so you may use it, here", "you may use a b here and there"]
    refused = ["you may use a b c here", "you may not use here", "you may freely freely use here", "you may use"]
    assert [bool(automaton.places(licenses._words(text.lower().encode()))) for text in accepted + refused] == [True] * 4 + [False] * 4


def test_license_text_with_other_software_name(spark):
    text = ("Copyright me. Permission is hereby granted, free of charge, to any person obtaining a copy of THIS FONT (the "
            "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom "
            "the Software is furnished to do so, subject to the following conditions: The above copyright notice and this "
            "permission notice shall be included in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS "
            "PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES "
            "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
            "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
            "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
    templates = licenses.TEMPLATES.read_text(encoding="utf-8")
    assert licenses.scan(text, templates)[5] == "mit"
    assert licenses.scan(text.replace("without limitation", "with limitation"), templates)[5] == ""
    assert licenses.scan(text.replace("WITHOUT WARRANTY", "WITH FULL WARRANTY"), templates)[5] == ""
    assert licenses.scan(text[:text.index("THE SOFTWARE IS")], templates)[5] == ""
