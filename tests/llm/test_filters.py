"""URL rules, benchmark leaks, toxicity and quality on small made-up rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from labtrail.llm import automaton
from labtrail.llm.automaton import LexiconAutomaton, Term
from labtrail.llm.decontamination import MASKS, MAX_SUBSTITUTIONS, WINDOW, benchmark_overlaps
from labtrail.llm.quality import fit_quality, score_quality
from labtrail.llm.toxicity import fit_toxicity, score_toxicity
from labtrail.llm.url_filter import Rule, filter_urls, page_links

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "bad.net")]


def test_rules_and_aliases(spark):
    canonical = '<html><link href="http://bad.net/x" rel="canonical"></html>'
    pages = [
        (1, "http://Example.ORG/es/1?q#f", None),
        (2, "http://notexample.org/es/1", None),
        (3, "https://mirror.com/x", canonical),
        (4, "https://mirror.com/x#top", None),
        (5, None, None),
        (6, "no address", canonical),
        (7, "http://moved.com/a", ""),
    ]
    redirects = spark.createDataFrame([("http://moved.com/a", "http://a.org/"), ("http://moved.com/a", "http://bad.net/y")], "src string, dst string")
    got = {r["page_id"]: tuple(r)[1:5] for r in filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES, redirects).collect()}
    assert got == {
        1: ("example.org", "/es/1", "example.org/es/", "block"),
        2: ("notexample.org", "/es/1", "org/", "allow"),
        3: ("mirror.com", "/x", None, "block"),
        4: ("mirror.com", "/x", None, "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("moved.com", "/a", None, "allow"),
    }


def test_every_declared_link_is_resolved_against_its_page(spark):
    # Made-up links and the addresses that they mean on the page.
    meant = {
        "other.html": "//a.org/x/other.html",
        "../up?q=1": "//a.org/up?q=1",
        "../../../top/.": "//a.org/top/",
        "/root": "//a.org/root",
        "/go?to=http://c.org/": "//a.org/go?to=http://c.org/",
        "//B.net/p": "//b.net/p",
        "?page=2": "//a.org/x/y?page=2",
        "https://d.org/z": "//d.org/z",
        "mailto:me": None,
        "#part": None,
    }
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    html = "".join(canonical.format(t) + refresh.format("r/" + str(k)) for k, t in enumerate(meant))
    pages = spark.createDataFrame([("http://a.org/x/y?z", html), ("http://e.org", canonical.format("f"))], "url string, html string")
    got = sorted((r["src"], r["dst"]) for r in page_links(pages).collect())
    expected = [d for d in meant.values() if d] + [f"//a.org/x/r/{k}" for k in range(len(meant))]
    assert got == sorted([("//a.org/x/y?z", d) for d in expected] + [("//e.org", "//e.org/f")])


def test_masks_hit_every_window_with_replaced_words():
    for replaced in itertools.combinations(range(WINDOW), MAX_SUBSTITUTIONS):
        assert any(not {p + o for o in mask} & set(replaced) for mask in MASKS for p in range(WINDOW - mask[-1]))


def test_leaks_survive_replaced_words(spark, docs):
    item = [f"item{k}" for k in range(20)]
    noise = [f"noise{k}" for k in range(30)]
    changed = [w if k not in (4, 9) else "other" for k, w in enumerate(item)]
    spoiled = [w if k % 4 else "other" for k, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    texts = [(1, " ".join(noise + changed)), (2, " ".join(item[5:18])), (3, " ".join(spoiled)), (4, None), (5, " ".join(item[:12]).upper())]
    got = [tuple(r) for r in benchmark_overlaps(docs(texts), benchmark).orderBy("doc_id").collect()]
    assert got == [(1, 1, 18, 30), (2, 1, 13, -5)]


def test_leaks_equal_brute_force(spark, docs):
    """Random passages of made-up words, some replaced, against a comparison of every alignment."""
    rng = random.Random(12)
    words = [f"w{k}" for k in range(40)]
    items = [[rng.choice(words) for _ in range(n)] for n in (1, 2, 3, 4, 6, 7, 8, 10, 12, 13, 16, 25, 40)]
    texts = []
    for _ in range(120):
        text = [rng.choice(words) for _ in range(rng.randint(0, 20))]
        item = rng.choice(items)
        cut = rng.randint(0, len(item) // 2)
        text[len(text) // 2 : 0] = [w if rng.random() > 0.06 else "other" for w in item[cut:]]
        texts.append(text)

    def leaks(item, text):
        n, allowed = (WINDOW, MAX_SUBSTITUTIONS) if len(item) >= WINDOW else (len(item), 0)
        return n >= 3 and any(
            sum(x != y for x, y in zip(item[i : i + n], text[j : j + n])) <= allowed
            for i in range(len(item) - n + 1) for j in range(len(text) - n + 1))

    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if leaks(item, t)}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = benchmark_overlaps(docs([(d, " ".join(t)) for d, t in enumerate(texts)]), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == expected and len(expected) > 30


def test_rules_equal_brute_force(spark):
    """Made-up addresses against a plain search for the longest rule that fits."""
    rng = random.Random(13)
    hosts = ["example.org", "a.example.org", "xexample.org", "org", "Bad.net", "q.bad.net", "c.com"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/es', '/es/', '/es/1?x', '#f', '?/es/'])}" for _ in range(80)] + ["", "x://", "//a"]
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in filter_urls(spark.createDataFrame([(k, u, None) for k, u in enumerate(urls)], "page_id long, url string, html string"), RULES).collect()}
    for k, url in enumerate(urls):
        rest = url.partition("://")[2]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in RULES if f".{host}".endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: (len(r.host), len(r.path)), default=None)
        assert got[k] == ((best.host + best.path, best.verdict) if best else (None, "allow")), url


def test_empty_tables_give_empty_results(spark, docs):
    none = docs([])
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (benchmark_overlaps(none, benchmark), benchmark_overlaps(docs([(1, "a b c d")]), benchmark.limit(0)), filter_urls(pages, RULES),
                   score_quality(none, fit_quality(none, labels)), score_toxicity(none, fit_toxicity(none, labels))):
        assert result.count() == 0


def test_short_insults_are_learned_as_whole_words(spark, docs):
    # An invented insult of three letters.
    plain = [(k, f"river stone green {k}" + " zug" * (k % 3 == 0)) for k in range(60)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(60)], "doc_id long, toxic int")
    new = [(2**60 + 1, "green zug"), (None, "green zugs"), (3, "zig green")]
    score = {r["doc_id"]: r["score"] for r in score_toxicity(docs(new), fit_toxicity(docs(plain), labels)).collect()}
    assert score[2**60 + 1] > 0.5 > max(score[None], score[3])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distances_say():
    terms = [Term("idiot"), Term("scum"), Term("disgusting"), Term("loser", stem=True)]
    automaton = LexiconAutomaton(terms)
    rng = random.Random(2)
    spelled = []
    for _ in range(3_000):
        word = list(rng.choice(terms).text)
        for _ in range(rng.randint(0, 3)):
            k = rng.randrange(len(word) + 1)
            word[k : k + rng.randint(0, 1)] = rng.choice(["", "a", "s", "é"])
        spelled.append("".join(word) or "x")
    start, _, found = automaton.match(" ".join(spelled))
    by_start = dict(zip(start.tolist(), found.tolist()))
    at = 0
    for word in spelled:
        least = []
        for t in terms:
            e = min(edits(word[:k], t.text) for k in range(len(word) + 1)) if t.stem else edits(word, t.text)
            least += [e] * (e <= t.max_edits)
        assert by_start.get(at) == min(least, default=None), word
        at += len(word) + 1


def test_a_lexicon_in_groups_matches_like_one_automaton(monkeypatch):
    terms = [Term("idiot"), Term("scum"), Term("idiots"), Term("disgusting"), Term("loser", stem=True)]
    text = "idiot idiots idiotz scum losers loosers disgustin nothing"
    whole = LexiconAutomaton(terms).match(text)
    monkeypatch.setattr(automaton, "TOGETHER", 2)
    assert [x.tolist() for x in automaton.Lexicon(terms).match(text)] == [x.tolist() for x in whole]


@pytest.mark.parametrize("ending", ["", " {}"], ids=["equal", "numbered"])
def test_toxicity_learns_terms_beside_copies_of_a_long_text(spark, docs, ending):
    # Invented words and an invented insult, made up for the test.
    rng = random.Random(4)
    long = " ".join("".join(rng.choices("aeioulmnrst", k=10)) for _ in range(1_500))
    plain = [" ".join(rng.choice(["river", "stone", "green", "walks", "under"]) for _ in range(12)) for _ in range(60)]
    texts = [long + ending.format(k) for k in range(20)] + [t + " you grobnik" * (k < 10) for k, t in enumerate(plain)]
    labels = spark.createDataFrame([(k, int(k < 30)) for k in range(80)], "doc_id long, toxic int")
    model = fit_toxicity(docs(list(enumerate(texts))), labels)
    score = {r["doc_id"]: r["score"] for r in score_toxicity(docs([(1, "green grobnik river"), (2, "green river")]), model).collect()}
    assert score[1] > 0.5 > score[2]


def test_toxicity_learns_terms_and_spares_quotation(spark, docs):
    # Invented insult: no real word is needed to test the method.
    rng = random.Random(1)
    plain = [" ".join(rng.choice(["river", "stone", "green", "walks", "under"]) for _ in range(12)) for _ in range(80)]
    texts = [(k, t + (" you grobnik blatter" if k % 4 == 0 else "")) for k, t in enumerate(plain)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(80)] + [(None, 1), (1_000, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs(texts), labels)
    new = [(1, "green river grobnik blatter"), (2, "green gr0bnik bladter river"), (3, "green river"), (4, None), (5, 'they say "grobnik" is rude')]
    score = {r["doc_id"]: r["score"] for r in score_toxicity(docs(new), model).collect()}
    assert score[1] > 0.5 and score[2] > 0.5
    assert max(score[3], score[4], score[5]) < 0.3
    unlearned = fit_toxicity(docs(texts), labels.limit(0))
    assert {r["score"] for r in score_toxicity(docs(new), unlearned).collect()} == {0.5}


def test_quality_is_learned_from_good_and_unlabelled_text(spark, docs):
    rng = random.Random(3)
    vocabulary = [a + b + c for a in "bdfglm" for b in "aeiou" for c in ("n", "r", "st", "ling")]

    def good():
        return ". ".join(" ".join(rng.choice(vocabulary) for _ in range(9)).capitalize() for _ in range(rng.randint(2, 9))) + "."

    def junk():
        return " ".join(rng.choice(vocabulary).upper() + rng.choice(["!!!", "$$$", "###"]) for _ in range(40))

    texts = [(k, junk() if k % 5 == 0 else good()) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 5 != 0)) for k in range(0, 400, 2)], "doc_id long, quality int")
    model = fit_quality(docs(texts), labels)
    got = score_quality(docs([(10_000, None)] + texts), model).where(F.col("doc_id") % 2 == 1).collect()
    wrong = sum((r["score"] >= 0.3) != (r["doc_id"] % 5 != 0) for r in got)
    assert len(got) == 200 and wrong <= 6
    assert fit_quality(docs(texts), labels.limit(0)) is None
