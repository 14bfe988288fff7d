from fairline.llm.queries import URL_RULES
from fairline.llm.urls import TermBlocklist, classify_urls
from tests.helpers import collect_by_key, get_executed_plan, collect_records
from tests.llm.corpus import assert_passed_through, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
# All URLs in this module are synthetic test data.
URL_RULE_CASES = {
    "https://A.Example.ORG/es/X?q=/y#z": (
        "a.example.org",
        "/es/X",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/19": ("example.org", "/en/19", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://casino.example.com/fr/": ("casino.example.com", "/fr/", "com/fr/", "allow"),
    "http://example.org?to=x://com/de/": ("example.org", "", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "://com/de/a\nb": ("com", "/de/a\nb", "com/de/", "block"),
    "x://ÄB.test#/": ("Äb.test", "", None, "allow"),
    "example.com/de/": ("", "", None, "allow"),
}
URL_TERM_CASES = {
    "http://CASINO7.test/": (["casino"], [], "block"),
    "http://a.test/%70orn": (["porn"], [], "block"),
    "xxx": (["xxx"], [], "block"),
    "http://cheap-pills.test/": ([], ["cheap", "pills"], "block"),
    "http://free.test/?q=bets": ([], ["bets", "free"], "block"),
    "http://cheap.test/cheap/cheap": ([], ["cheap"], "allow"),
    "http://free.test/download": ([], ["download", "free"], "allow"),
    "http://sussex.test/specialist/alphabets/pornô": ([], [], "allow"),
}


def test_longest_matching_rule_takes_precedence(frame):
    rows_by_url = collect_by_key(
        classify_urls(frame(PAGES_SCHEMA, enumerate(URL_RULE_CASES)), URL_RULES), "url"
    )
    columns = ("host", "path", "rule", "verdict")
    assert {
        url: tuple(row[name] for name in columns) for url, row in rows_by_url.items()
    } == URL_RULE_CASES


def test_blocks_on_one_strict_or_multiple_soft_whole_word_matches(frame):
    classified = classify_urls(frame(PAGES_SCHEMA, enumerate(URL_TERM_CASES)))
    columns = ("strict_hits", "soft_hits", "verdict")
    assert {
        row["url"]: tuple(row[name] for name in columns)
        for row in collect_records(classified)
    } == URL_TERM_CASES
    assert "Exchange" not in get_executed_plan(classified)


def test_classification_handles_edge_cases(frame):
    long_url = "http://a.test/" + "b/" * 200_000 + "viagra"
    rows = [(1, None), (2, ""), (None, long_url), (3, "xxx"), (3, "xxx")]
    actual = collect_records(
        classify_urls(
            with_conflicting_columns(frame(PAGES_SCHEMA, rows), "host", "rule"),
            URL_RULES,
        )
    )
    assert_passed_through(actual, rows, ["page_id", "url"])
    assert [row["verdict"] for row in actual] == [
        "allow",
        "allow",
        "block",
        "block",
        "block",
    ]
    assert [row["host"] for row in actual] == ["", "", "a.test", "", ""]


def test_classification_handles_empty_input_or_blocklist(frame):
    assert collect_records(classify_urls(frame(PAGES_SCHEMA, []), URL_RULES)) == []
    [row] = collect_records(
        classify_urls(
            frame(PAGES_SCHEMA, [(1, "xxx")]), vocabulary=TermBlocklist((), {})
        )
    )
    assert row["verdict"] == "allow"
