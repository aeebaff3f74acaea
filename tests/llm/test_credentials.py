import random
import re

from tessera.llm.credentials import credential_spans, find_credentials

# Every name, key and address in this file is made up for the tests.
KEY = "AKIAMADEUPFORTEST0"
BARE = "aB3" + "xY9/kLmN0pQrStUvWz1A2b3C4d5E6f7G8h9I+" [:37]


def brute_force(text):
    found = []
    pattern = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, expression, group, least in (("assign", pattern, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16),
                                           ("hex", "[0-9a-f]+", 0, 32)):
        found += [(kind, m.start(), m.end()) for m in re.finditer(expression, text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_strong_kinds_match_the_plain_patterns():
    rng = random.Random(6)
    parts = ["password", "Secret", "token", "api_key", "apikey", '"', "'", " ", ":", "=", "abcd", "0123456789ab", "é\n",
             KEY, "AKIA", "deadbeef" * 5, "value.-_/", "x" * 9]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert [s for s in credential_spans(text) if s[0] in ("assign", "access", "hex")] == brute_force(text)


def test_weak_parts_need_a_complement_in_reach():
    assert len(BARE) == 40
    assert credential_spans(f"see {BARE} there") == []
    assert [s[0] for s in credential_spans(f"id {KEY} and {BARE} at https://db.example/x")] == ["access", "bare", "endpoint"]
    assert [s[0] for s in credential_spans(f"id {KEY}\n\n{BARE}")] == ["access"]
    assert [s[0] for s in credential_spans(f"id {KEY} {'far ' * 200}{BARE}")] == ["access"]
    assert [s[0] for s in credential_spans("user = someone")] == []
    assert [s[0] for s in credential_spans("user = someone password = made-up-one")] == ["login", "assign"]


def test_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (3, f"é {KEY}", 1), (3, f"é {KEY}", 1), (None, "plain " * 50_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in find_credentials(df, "doc_id").collect())
    assert got == [(0, []), (1, []), (2, []), (3, [("access", 2, 20)]), (3, [("access", 2, 20)])]
    assert find_credentials(df.limit(0), "doc_id").count() == 0
