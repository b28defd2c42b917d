from pathcast.llm.url_filter import Segmenter, host_words, judge_urls, word_counts

SCHEMA = "page_id long, url string, html string, verdict string"
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]

# Made-up addresses with the expected host, path, rule and verdict.
URLS = [
    ("https://News.Example.ORG/en/2?x=/en/1", "news.example.org", "/en/2", "org/", "allow"),
    ("https://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://a.example.org/es/", "a.example.org", "/es/", "example.org/es/", "block"),
    ("http://x.org", "x.org", "", None, "allow"), ("http://shop.com/de/1", "shop.com", "/de/1", "com/de/", "block"),
    ("http://cheappills.com/en/1", "cheappills.com", "/en/1", None, "block"),
    ("http://gardennews.com/en/1", "gardennews.com", "/en/1", None, "allow"),
    ("no address", "", "", None, "allow"), (None, "", "", None, "allow"), ("://", "", "", None, "allow"),
    ("a://b://c/d", "b:", "//c/d", None, "allow"),
]
TEXT = "<p>cheap garden news and pills for the garden, cheap news</p>"


def test_rules_and_words(spark):
    rows = [(i, url, TEXT, "clash") for i, (url, *_) in enumerate(URLS)]
    rows += [(100 + i, f"http://plain{i % 7}.net/en/{i}", None, "clash") for i in range(60)]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    assert [got[i] for i in range(len(URLS))] == [tuple(row[1:]) for row in URLS]
    assert {got[i][3] for i in got if i >= 100} == {"allow"}


def test_run_together_host_with_many_pages(spark):
    """Made-up addresses: a name stays two words however many pages it has."""
    rows = [(i, f"http://cheappills.com/a/{i}", TEXT, "clash") for i in range(40)]
    rows += [(100 + i, f"http://gardennews.net/b/{i}", TEXT, "clash") for i in range(60)]
    got = judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.host, r.verdict) for r in got} == {("cheappills.com", "block"), ("gardennews.net", "allow")}


def test_rare_words_count(spark):
    """Made-up text with more than 50000 words that are more frequent than the host's."""
    letters = "bcdfghjklm"
    common = " ".join(2 * ["".join(letters[int(d)] for d in f"{i:05}") for i in range(60_000)])
    pages = spark.createDataFrame([(1, "http://zebrafinch.org/", f"{common} ze bra ze bra fin ch fin ch zebra finch", "clash")], SCHEMA)
    words = host_words(pages.selectExpr("'zebrafinch.org' as host"), word_counts(pages, ["pills"])).first().words
    assert words == ["zebra", "finch", "org"]


def test_segmentation():
    words = Segmenter({"cheap": 5, "pills": 3, "ill": 9, "s": 2, "the": 50, "rapist": 1, "therapist": 4})
    assert words.split("cheappills") == ["cheap", "pills"]
    assert words.split("therapist") == ["therapist"]
    assert words.split("") == []


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).collect() == []
